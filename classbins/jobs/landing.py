"""Jobs over landed delimited text: reading feed folders, checking lines, binning files.

Four feeds land files under ``<feed>/day=YYYY-MM-DD/part-*.csv``, each with
its own delimiter and the header ``record_id,reading,qty,outcome,station,remark``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classbins.jobs.common import output_path, read_table
from classbins.operators.transform import apply_cut_points, boundary_list
from classbins.plans.discretize import fit_cut_points
from classbins.plans.files import discretize_files
from classbins.sources.cut_points import read_cut_point_lines, read_cut_points, write_cut_points
from classbins.sources.delimited import read_delimited, read_written, validate_lines, write_delimited

# Delimiter of each feed folder.
FEED_DELIMITERS = {
    "feed_semicolon": ";",
    "feed_comma": ",",
    "feed_pipe": "|",
    "feed_tab": "\t",
}

RECORD_SCHEMA = "record_id bigint, reading double, qty int, outcome int, station string, remark string"


def feed_delimiter(file_name: Column) -> Column:
    """The delimiter of a landed file, from the feed folder that starts its name."""
    feed = F.substring_index(file_name, "/", 1)
    expr = None
    for name, sep in FEED_DELIMITERS.items():
        expr = F.when(feed == name, F.lit(sep)) if expr is None else expr.when(feed == name, F.lit(sep))
    return expr


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed folder under ``folder`` read with its own delimiter, tagged with the feed."""
    parts = [
        read_delimited(spark, f"{folder.rstrip('/')}/{feed}", sep, RECORD_SCHEMA).select(F.lit(feed).alias("feed"), "*")
        for feed, sep in FEED_DELIMITERS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are blank or have a different field count from their header."""
    lines = read_table(spark, root, "landing_lines")
    return validate_lines(lines, feed_delimiter(F.col("file_name")))


def discretize_feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run the file job on the semicolon feed under ``folder``; returns the binned rows and boundary lines."""
    out = output_path(spark, "discretize-files")
    binned = discretize_files(
        spark,
        delimiter=";",
        input_path=folder,
        input_file="feed_semicolon",
        output_path=out,
        output_file="binned",
        cut_points_file="cut_points",
        label="outcome",
        feature="reading",
        schema=RECORD_SCHEMA,
    )
    return binned, read_cut_point_lines(spark, f"{out}/cut_points")


def bin_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bin the files of the newer feeds with the boundary file saved from the semicolon feed.

    The old feed is fitted and its boundaries are written as text; the other
    feeds are binned with what that file says, written with a header and their
    own delimiters, and returned. Readings above the range go to the last bin.
    """
    out = output_path(spark, "new-files")
    records = {feed: read_delimited(spark, f"{folder.rstrip('/')}/{feed}", sep, RECORD_SCHEMA) for feed, sep in FEED_DELIMITERS.items()}
    write_cut_points(fit_cut_points(records.pop("feed_semicolon"), "reading", "outcome").cut_points, f"{out}/cut_points")
    saved = boundary_list(read_cut_points(spark, f"{out}/cut_points"))
    written = []
    for feed, rows in records.items():
        binned = apply_cut_points(rows, "reading", saved, out_of_range="clamp")
        write_delimited(binned, f"{out}/{feed}", FEED_DELIMITERS[feed])
        written.append(read_written(spark, f"{out}/{feed}", FEED_DELIMITERS[feed], binned.schema).select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, written)


# Reference SQL (DuckDB) for validate_delimited over the landed lines.
VALIDATE_DELIMITED_SQL = """
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS line,
         CASE split_part(file_name, '/', 1) WHEN 'feed_semicolon' THEN ';' WHEN 'feed_comma' THEN ','
              WHEN 'feed_pipe' THEN '|' ELSE chr(9) END AS sep
  FROM landing_lines
),
c AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN 0
              ELSE len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), sep)) END AS n_fields
  FROM l
),
h AS (SELECT file_name, n_fields AS header_fields FROM c WHERE line_no = 1)
SELECT c.file_name, c.line_no, CASE WHEN c.line = '' THEN 'blank' ELSE 'fields' END AS reason, CAST(c.n_fields AS INTEGER) AS n_fields
FROM c JOIN h USING (file_name)
WHERE c.line_no > 1 AND (c.line = '' OR c.n_fields <> h.header_fields)
"""
