"""Text, number and JSON expressions for tool output and file names.

Everything here except ``plain_decimal`` is a built-in Catalyst expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The text between a structure id and its domain number in the tool's query column.
DOMAIN_SEPARATOR = "_merizo_"

# A decimal number as the tool writes confidences: optional sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Exact decimal type used to add confidences, so sums do not depend on row order or partitioning.
EXACT_SUM_TYPE = "decimal(38,12)"


def structure_id(query: Column | str, sep: str = DOMAIN_SEPARATOR) -> Column:
    """The text of ``query`` before the first ``sep``; the whole text when it has none."""
    return F.substring_index(F.col(query) if isinstance(query, str) else query, sep, 1)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def strip_suffix(value: Column | str, suffix: str) -> Column:
    """``value`` without a final ``suffix`` (a suffix, not a set of characters); NULL if it lacks it."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.endswith(suffix), c.substr(F.lit(1), F.length(c) - len(suffix)))


def is_decimal(value: Column | str) -> Column:
    """True when the text is a plain decimal number; blank, 'nan' and other text are not."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(value: Column | str) -> Column:
    """The number a decimal text holds, as a double; NULL for anything else."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(is_decimal(c), c.cast("double"))


def exact_sum(value: Column | str) -> Column:
    """Sum of decimal texts in exact decimal arithmetic (NULL texts are skipped)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(is_decimal(c), c.cast(EXACT_SUM_TYPE)))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count: one rounding to double, then one division."""
    return F.when(count > 0, total.cast("double") / count)


def _json(value: Column) -> Column:
    """The text as one JSON value; NULL for invalid JSON and for a value followed by other text.

    The parser stops after the first value. Inside a list and inside an object, no text that
    could follow the value is valid in both, but for a further list item.
    """
    items = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}")))
    alone = member.isNotNull() & F.variant_get(items, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(items, "$[0]", "variant"))


def json_field_problem(value: Column | str, field: str = "cath") -> Column:
    """Why a JSON text has no string ``field``: 'not_json', 'no_<field>', 'bad_<field>', or NULL.

    'not_json' covers empty text, invalid JSON and JSON that is not an object; 'bad_...' covers a
    JSON null or any non-string value. Plain ``from_json`` would turn numbers into text silently.
    """
    c = F.col(value) if isinstance(value, str) else value
    doc = _json(c)
    member = F.variant_get(doc, f"$['{field}']", "variant")
    return (
        F.when(doc.isNull() | ~F.schema_of_variant(doc).startswith("OBJECT"), F.lit("not_json"))
        .when(member.isNull(), F.lit(f"no_{field}"))
        .when(F.schema_of_variant(member) != "STRING", F.lit(f"bad_{field}"))
    )


def json_string_field(value: Column | str, field: str = "cath") -> Column:
    """The string value under ``field`` of a JSON object text, exactly; NULL when absent or not a string."""
    c = F.col(value) if isinstance(value, str) else value
    doc = _json(c)
    member = F.variant_get(doc, f"$['{field}']", "variant")
    return F.when(
        F.schema_of_variant(doc).startswith("OBJECT") & (F.schema_of_variant(member) == "STRING"),
        F.variant_get(doc, f"$['{field}']", "string"),
    )


def quote_tsv_cell(value: Column | str) -> Column:
    """A cell as the tool's TSV writer puts it: verbatim, or quoted when it holds a tab, quote or line break."""
    c = F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(""))
    needs_quotes = c.rlike("[\t\"\r\n]")
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def _format_plain(values: pd.Series) -> pd.Series:
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and np.isnan(v)):
            out.append(None if v is None else "nan")
        else:
            out.append(np.format_float_positional(float(v), unique=True, trim="0"))
    return pd.Series(out, dtype=object)


@F.pandas_udf(StringType())
def plain_decimal(values: pd.Series) -> pd.Series:
    """The shortest decimal that reads back as the same double, with '.0' if whole, never an exponent.

    Java's double printing switches to exponents and is not always the shortest form, so this one
    formatting step runs vectorised in Python over Arrow batches.
    """
    return _format_plain(values)
