"""Scalar column functions: parsing raw sheet text, cleaning names, hashed keys."""

from salesmart.functions.columns import (
    accounting_month,
    clean_text,
    hash_key,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    plan_completion_rate,
    plan_fact_delta,
    receipt_id,
    require_value,
    round_half_away,
    to_measure,
)

__all__ = [
    "accounting_month", "clean_text", "hash_key", "parse_date", "parse_decimal",
    "parse_integer", "parse_timestamp", "plan_completion_rate", "plan_fact_delta",
    "receipt_id", "require_value", "round_half_away", "to_measure",
]
