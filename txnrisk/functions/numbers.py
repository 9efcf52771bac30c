"""Column expressions that read numbers from text.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, with an optional sign.
# Written without backslashes so it can sit inside SQL string literals unchanged.
DECIMAL_PATTERN = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
# Non-finite spellings a landed CSV field may hold, exactly as written.
CSV_SPECIALS = ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
# Number text inside a scoring request: sign and case free, spaces ignored.
REQUEST_NUMBER_PATTERN = (r"(?i)^ *[+-]?(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
                          r"|nan|inf|infinity) *$")


def is_finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)


def number_in_text(text: Column) -> Column:
    """The number a text holds, with spaces around it, any case and sign; null for other text."""
    bare = F.lower(F.trim(text))
    unsigned = F.regexp_replace(bare, "^[+-]", "")
    infinite = F.when(bare.startswith("-"), float("-inf")).otherwise(float("inf"))
    return (F.when(~text.rlike(REQUEST_NUMBER_PATTERN), F.lit(None).cast("double"))
            .when(unsigned == "nan", float("nan")).when(unsigned.isin("inf", "infinity"), infinite)
            .otherwise(bare.try_cast("double")))
