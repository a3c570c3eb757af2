"""Build-stopping validations: required columns, unique keys, references.

Each returns a small report DataFrame; ``require_*`` helpers run it and raise,
so a build stops before it writes anything further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(RuntimeError):
    """A warehouse constraint does not hold."""


def require_unique(df: DataFrame, key: list[str] | tuple[str, ...], what: str) -> None:
    """Raises if any non-NULL key value occurs twice. Digests of the keys are counted first, as
    they are narrower; only if one repeats are the keys themselves."""
    keys = df.select(*key).dropna()
    if keys.groupBy(F.xxhash64(*key)).count().where(F.col("count") > 1).isEmpty():
        return
    repeated = (keys.groupBy(*key).count()
                .where(F.col("count") > 1).limit(1).collect())
    if repeated:
        raise ValidationError(f"{what}: key {tuple(key)} repeats, e.g. {tuple(repeated[0])[:-1]}")


def require_empty(report: DataFrame, what: str, count_col: str | None = None) -> None:
    """Raises if the report has a row (or a row with a positive ``count_col``)."""
    if count_col is not None:
        report = report.where(F.col(count_col) > 0)
    first = report.limit(1).collect()
    if first:
        raise ValidationError(f"{what}: {first[0].asDict()}")
