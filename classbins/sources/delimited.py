"""Delimited text in and out: header lines, quoted fields, dirty numbers.

Reading goes through Spark's CSV reader with every column as text, then each
column is converted by fixed rules, so a stray ``NA`` or a padded number never
turns a numeric column into strings the way type inference would. Writing
keeps text exactly (no trimming, doubled quotes) and timestamps to the
microsecond, so a written table reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classbins.functions.numeric import parse_decimal_text

INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"

# Options shared by reading and writing so that text survives a round trip.
TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

# Column for the text of lines whose field count differs from the schema's.
SHORT_LINE = "_short_line"


def parse_text(col: Column, data_type: T.DataType) -> Column:
    """Convert a text field: numbers after trimming (else NULL); text stays exact."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        s = F.trim(col)
        return F.when(s.rlike(INTEGER_TEXT_PATTERN), s.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return parse_decimal_text(col).cast(data_type)
    if isinstance(data_type, T.DecimalType):
        return parse_decimal_text(col).cast("string").try_cast(data_type)
    if isinstance(data_type, T.StringType):
        return col
    return F.trim(col).try_cast(data_type)


def read_delimited(
    spark: SparkSession,
    path: str,
    delimiter: str,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read every delimited file under ``path``, each starting with a header line.

    With a ``schema``, fields are read as text and converted by ``parse_text``:
    missing trailing fields and unparseable numbers give NULL, a text field that
    is present but empty stays empty, blank lines are skipped, and a byte-order
    mark or carriage return never reaches the data.
    Without one, column types are inferred from the data. Folders named like
    ``day=2026-01-01`` are read as plain folders, not as partition columns.
    """
    reader = spark.read.options(**TEXT_OPTIONS).option("sep", delimiter).option("header", "true")
    reader = reader.option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    struct = spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    as_text = T.StructType([T.StructField(name, T.StringType(), True) for name in [*struct.names, SHORT_LINE]])
    raw = reader.schema(as_text).option("columnNameOfCorruptRecord", SHORT_LINE).csv(path)
    # The reader gives NULL for empty and for missing fields, and keeps the text of lines with another field count.
    present = F.when(F.col(SHORT_LINE).isNull(), len(struct)).otherwise(count_fields(F.col(SHORT_LINE), F.lit(delimiter)))

    def field(i: int, f: T.StructField) -> Column:
        text = F.when(F.col(f.name).isNull() & (F.lit(i) < present), F.lit("")).otherwise(F.col(f.name))
        return parse_text(text if isinstance(f.dataType, T.StringType) else F.col(f.name), f.dataType).alias(f.name)

    return raw.select(*[field(i, f) for i, f in enumerate(struct.fields)])


def write_delimited(df: DataFrame, path: str, delimiter: str) -> None:
    """Write ``df`` as delimited files with a header; fails if ``path`` exists.

    Fields holding the delimiter, a quote or a line break are quoted, with
    inner quotes doubled; empty strings are written as ``""`` and NULL as
    nothing, so the two stay apart.
    """
    writer = df.write.options(**TEXT_OPTIONS).option("sep", delimiter).option("header", "true")
    writer.mode("errorifexists").csv(path)


# Stands for a quoted empty field while reading, so that it stays apart from
# an unquoted empty field, which is NULL.
EMPTY_TEXT_MARK = "\u0000"


def read_written(spark: SparkSession, path: str, delimiter: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``write_delimited`` with its own schema.

    An empty string was written as ``""`` and NULL as nothing; both would
    read as NULL by default, so quoted empty fields are read as a marker and
    turned back into empty strings.
    """
    reader = spark.read.options(**TEXT_OPTIONS).option("sep", delimiter).option("header", "true")
    reader = reader.option("multiLine", "true").option("mode", "FAILFAST").option("emptyValue", EMPTY_TEXT_MARK)
    raw = reader.schema(schema).csv(path)
    restored = [
        F.when(F.col(f.name) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*restored)


def count_fields(line: Column, delimiter: Column) -> Column:
    """Fields of a delimited line, splitting outside double quotes.

    Quoted fields (doubled quotes inside stand for one) are removed first, so
    a delimiter inside quotes does not count. A blank line has 0 fields.
    """
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    pattern = F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))
    n = F.size(F.split(unquoted, pattern, -1))
    return F.when(line == "", F.lit(0)).otherwise(n).cast("int")


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a byte-order mark at the start of a file and a carriage return at a line's end."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def validate_lines(lines: DataFrame, delimiter: Column, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Lines that are blank or whose field count differs from their file's header.

    ``lines`` holds ``(keys..., line_no, line)`` with line 1 the header;
    ``delimiter`` is an expression over those columns giving each file's
    delimiter. Returns ``(keys..., line_no, reason, n_fields)``.
    """
    keys = list(keys)
    cleaned = lines.select(*keys, "line_no", clean_line(F.col("line"), F.col("line_no")).alias("_line"), delimiter.alias("_sep"))
    counted = cleaned.select(*keys, "line_no", "_line", count_fields(F.col("_line"), F.col("_sep")).alias("n_fields"))
    headers = counted.where(F.col("line_no") == 1).select(*keys, F.col("n_fields").alias("_header_fields"))
    body = counted.where(F.col("line_no") > 1).join(headers, keys, "left")
    reason = F.when(F.col("_line") == "", F.lit("blank")).when(F.col("n_fields") != F.col("_header_fields"), F.lit("fields"))
    return body.select(*keys, "line_no", reason.alias("reason"), "n_fields").where(F.col("reason").isNotNull())
