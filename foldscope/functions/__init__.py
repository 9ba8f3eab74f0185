"""Column expressions shared by the jobs. All are built-in Spark expressions unless noted."""

from foldscope.functions.text import (
    DECIMAL_PATTERN,
    DOMAIN_SEPARATOR,
    decimal_value,
    exact_mean,
    exact_sum,
    file_name,
    is_decimal,
    json_field_problem,
    json_string_field,
    plain_decimal,
    quote_tsv_cell,
    strip_suffix,
    structure_id,
)

__all__ = [
    "DECIMAL_PATTERN",
    "DOMAIN_SEPARATOR",
    "decimal_value",
    "exact_mean",
    "exact_sum",
    "file_name",
    "is_decimal",
    "json_field_problem",
    "json_string_field",
    "plain_decimal",
    "quote_tsv_cell",
    "strip_suffix",
    "structure_id",
]
