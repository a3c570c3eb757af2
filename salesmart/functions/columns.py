"""Column expressions built only from Spark built-ins, so they stay inside
whole-stage code generation.

Parsing follows the warehouse's strict rules: a date or time is read only when
its untrimmed text starts with ``YYYY-MM-DD``; text that passes that guard but
is not a real value (``2026-02-30``), an integer written ``12.0`` or an amount
written ``1 234,5`` makes the job fail. Spark's ANSI casts raise exactly there,
so the session must keep ``spark.sql.ansi.enabled`` on (the default).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str) -> Column:
    """Date of a ``YYYY-MM-DD...`` text (time part dropped); NULL otherwise."""
    c = _c(col)
    return F.when(c.rlike(DATE_PREFIX), c.cast("timestamp_ntz").cast("date"))


def parse_timestamp(col: Column | str) -> Column:
    """Wall-clock timestamp of a ``YYYY-MM-DD...`` text; NULL otherwise."""
    c = _c(col)
    return F.when(c.rlike(DATE_PREFIX), c.cast("timestamp_ntz"))


def parse_integer(col: Column | str, dtype: str = "int") -> Column:
    """Trimmed integer text; blank is NULL."""
    return F.nullif(F.trim(_c(col)), F.lit("")).cast(dtype)


def parse_decimal(col: Column | str, default: int | None = 0) -> Column:
    """Exact decimal of a trimmed text with ``,`` or ``.`` as the decimal mark.

    Blank is ``default`` (0 for sales measures, NULL for plan amounts). The value
    is kept at 18 places so sums over it are exact; ``to_measure`` rounds it for
    storage.
    """
    text = F.nullif(F.replace(F.trim(_c(col)), F.lit(","), F.lit(".")), F.lit(""))
    value = text.cast("decimal(38,18)")
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("decimal(38,18)"))


def unreadable_time(col: Column | str) -> Column:
    """Whether ``parse_date`` and ``parse_timestamp`` fail on a text."""
    c = F.coalesce(_c(col), F.lit(""))
    return c.rlike(DATE_PREFIX) & c.try_cast("timestamp_ntz").isNull()


def unreadable_integer(col: Column | str, dtype: str = "int") -> Column:
    """Whether ``parse_integer`` fails on a text."""
    text = F.trim(F.coalesce(_c(col), F.lit("")))
    return (text != "") & text.try_cast(dtype).isNull()


def unreadable_measure(col: Column | str) -> Column:
    """Whether a text is no number, or one too large to be stored as a measure."""
    text = F.replace(F.trim(F.coalesce(_c(col), F.lit(""))), F.lit(","), F.lit("."))
    return (text != "") & text.try_cast("decimal(38,18)").try_cast("decimal(14,4)").isNull()


def to_measure(col: Column | str) -> Column:
    """Stored measure: rounded half away from zero to 4 places; over 10 integer
    digits raises."""
    return _c(col).cast("decimal(14,4)")


def round_half_away(col: Column | str, places: int, dtype: str) -> Column:
    """Round half away from zero to ``places`` and store as ``dtype``."""
    return F.round(_c(col), places).cast(dtype)


def clean_text(col: Column | str) -> Column:
    """NULL becomes ``''``; outer U+0020 spaces are stripped; case and inner
    spaces are kept."""
    return F.trim(F.coalesce(_c(col), F.lit("")))


def hash_key(prefix: str, *parts: Column | str) -> Column:
    """``prefix`` plus the first 16 hex digits of the MD5 of the parts joined
    by ``|``; NULL parts are skipped together with their separator."""
    text = F.concat_ws("|", *[_c(p).cast("string") for p in parts])
    return F.concat(F.lit(prefix), F.substring(F.md5(text), 1, 16))


def receipt_id(nk: Column | str = "receipt_nk") -> Column:
    """Receipt id of a receipt natural key: ``rnk_`` becomes ``receipt_``."""
    return F.replace(_c(nk), F.lit("rnk_"), F.lit("receipt_"))


def accounting_month(col: Column | str = "accounting_date") -> Column:
    """``YYYY-MM`` of a date: the month partition of facts and marts."""
    return F.date_format(_c(col), "yyyy-MM")


def plan_fact_delta(actual: Column | str, plan: Column | str) -> Column:
    """Actual minus plan; NULL when either side is missing."""
    return _c(actual) - _c(plan)


def plan_completion_rate(actual: Column | str, plan: Column | str) -> Column:
    """Actual divided by plan as a ratio; NULL when the plan is 0 or missing."""
    return F.try_divide(_c(actual), _c(plan))


def require_value(col: Column | str, message: str) -> Column:
    """The column itself, or a job failure on the first NULL it meets.

    The check runs inside the plan, so it costs nothing extra and fails the job
    before any of its output is committed.
    """
    return F.coalesce(_c(col), F.raise_error(F.lit(message)))
