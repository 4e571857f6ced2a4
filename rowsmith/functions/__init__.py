"""Column expressions used by every query; all of them are native Spark expressions."""

from rowsmith.functions.text import (
    field,
    split_fields,
    split_all_fields,
    year_token,
    month_token,
    mask_url,
    state_network_tag,
    MASK_FROM,
    MASK_TO,
)
from rowsmith.functions.numbers import (
    is_decimal_text,
    decimal_value,
    is_whole_text,
    whole_int,
    float_value,
    round_money,
)
from rowsmith.functions.dates import txn_date, is_us_date

__all__ = [
    "field",
    "split_fields",
    "split_all_fields",
    "year_token",
    "month_token",
    "mask_url",
    "state_network_tag",
    "MASK_FROM",
    "MASK_TO",
    "is_decimal_text",
    "decimal_value",
    "is_whole_text",
    "whole_int",
    "float_value",
    "round_money",
    "txn_date",
    "is_us_date",
]
