"""Reusable column expressions (normalisation, parsing, time and hashing)."""

from caresight.functions.columns import (
    days_between,
    fold_col,
    hours_between,
    is_train_col,
    key_hash,
    md5_hash32,
    norm_code,
    norm_dx,
    norm_text,
    norm_text_or_null,
    normalize_sex,
    parse_decimal,
    utc_day,
    utc_month,
    utc_year,
    whole_years,
)

__all__ = [
    "days_between",
    "fold_col",
    "hours_between",
    "is_train_col",
    "key_hash",
    "md5_hash32",
    "norm_code",
    "norm_dx",
    "norm_text",
    "norm_text_or_null",
    "normalize_sex",
    "parse_decimal",
    "utc_day",
    "utc_month",
    "utc_year",
    "whole_years",
]
