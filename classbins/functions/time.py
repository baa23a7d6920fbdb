"""Calendar keys of timestamps in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def utc_date(df: DataFrame, name: str) -> Column:
    """The UTC calendar date of timestamp column ``name``.

    A timestamp without time zone already holds UTC wall-clock time; an
    instant is converted through its microseconds since the epoch so that the
    session time zone plays no part.
    """
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.to_date(F.col(name))
    micros = F.unix_micros(F.col(name))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(df: DataFrame, name: str) -> Column:
    """``YYYY-MM`` of timestamp column ``name`` in UTC."""
    return F.date_format(utc_date(df, name), "yyyy-MM")


def utc_instant(df: DataFrame, name: str) -> Column:
    """Timestamp column ``name`` as an instant, reading a wall-clock value as UTC.

    Event-time watermarks need instants; a timestamp without time zone is
    rebuilt from its parts in UTC so the session time zone plays no part.
    """
    if not isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.col(name)
    c = F.col(name)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.date_part(F.lit("SECOND"), c), F.lit("UTC")
    )
