"""Column expressions that turn raw columns into fit inputs.

Every helper returns a ``Column`` built from Spark's own functions, so the
conversions run inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number with optional sign, point and exponent, e.g. 51.23 or 5.1230e+01.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType) + FRACTIONAL_TYPES


def clean_double(col: Column) -> Column:
    """Cast to double, map NaN to NULL and -0.0 to 0.0.

    NaN compares above every number in Spark SQL, so it would silently become
    the maximum of a feature; it is treated as missing instead.
    """
    x = col.try_cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).when(x == 0.0, F.lit(0.0)).otherwise(x)


def parse_decimal_text(col: Column) -> Column:
    """Parse text as a double when, trimmed, it is a plain decimal number.

    Comma decimals, ``N/A``, empty strings and words give NULL, and so do the
    forms the JVM parser would accept beyond plain decimals (``Infinity``,
    ``NaN``, hexadecimal or a trailing ``d``).
    """
    s = F.btrim(col.cast("string"), F.lit(" \t\n\r\f\v"))
    parsed = F.when(s.rlike(DECIMAL_TEXT_PATTERN), s.try_cast("double"))
    return F.when(parsed == 0.0, F.lit(0.0)).otherwise(parsed)


def truncated_label(col: Column) -> Column:
    """Integer class from a fractional label, truncating toward zero (2.7 gives 2)."""
    return F.when(F.isnan(col.try_cast("double")), F.lit(None).cast("int")).otherwise(col.try_cast("int"))


def is_fractional(data_type: T.DataType) -> bool:
    return isinstance(data_type, FRACTIONAL_TYPES)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)
