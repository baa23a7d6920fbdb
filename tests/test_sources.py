"""Delimited files, the boundary text file and the file-to-file job on files written here."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from classbins.plans.files import discretize_files
from classbins.sources.cut_points import read_cut_point_lines, write_cut_points
from classbins.sources.delimited import read_delimited, read_written, validate_lines, write_delimited


def write_text(path: str, lines: list[str], ending: str = "\n", bom: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        if bom:
            handle.write("\ufeff")
        handle.write("".join(line + ending for line in lines))


def test_file_job_round_trip(spark, scratch):
    write_text(f"{scratch}/in/data.csv", ["id;x;y"] + [f"{i};{x};{y}" for i, (x, y) in enumerate(zip(range(1, 7), [0, 0, 0, 1, 1, 1]))])
    binned = discretize_files(
        spark,
        delimiter=";",
        input_path=f"{scratch}/in",
        input_file="data.csv",
        output_path=f"{scratch}/out",
        output_file="binned",
        cut_points_file="cuts",
        label="y",
        feature="x",
    )
    assert binned.columns == ["id", "x", "y"]
    back = spark.read.csv(f"{scratch}/out/binned", sep=";", header=True, inferSchema=True)
    assert back.columns == ["id", "x", "y"]
    assert [r.x for r in back.orderBy("id").collect()] == [1, 1, 1, 2, 2, 2]
    lines = [r.line for r in read_cut_point_lines(spark, f"{scratch}/out/cuts").orderBy("line_no").collect()]
    assert lines == ["cutPoint 1.0, ID = 0", "cutPoint 3.0, ID = 1", "cutPoint 6.0, ID = 2"]
    part_files = [f for f in os.listdir(f"{scratch}/out/cuts") if f.startswith("part-")]
    assert len(part_files) == 1
    with pytest.raises(Exception):
        discretize_files(
            spark, delimiter=";", input_path=f"{scratch}/in", input_file="data.csv", output_path=f"{scratch}/out",
            output_file="binned", cut_points_file="cuts", label="y", feature="x",
        )


def test_file_job_requires_every_setting(spark, scratch):
    with pytest.raises(ValueError, match="label"):
        discretize_files(spark, delimiter=";", input_path=scratch, input_file="a", output_path=scratch, output_file="b", cut_points_file="c", feature="x")


def test_cut_point_file_prints_doubles_as_the_jvm_does(spark, scratch):
    cuts = spark.createDataFrame([(3.0, 0), (41.25, 1), (1e7, 2), (float("inf"), 3)], "cut_point double, id int")
    write_cut_points(cuts, f"{scratch}/cuts")
    write_cut_points(cuts, f"{scratch}/cuts")
    lines = [r.line for r in read_cut_point_lines(spark, f"{scratch}/cuts").orderBy("line_no").collect()]
    assert lines == ["cutPoint 3.0, ID = 0", "cutPoint 41.25, ID = 1", "cutPoint 1.0E7, ID = 2", "cutPoint Infinity, ID = 3"]


def test_reader_handles_dirty_files(spark, scratch):
    header = "record_id;reading;qty;station"
    write_text(f"{scratch}/feed/day=2026-01-01/a.csv", [header, "1; 2.5;3;north", "", '2;NA;;"a;""b"""', "3;4,5"], bom=True)
    write_text(f"{scratch}/feed/day=2026-01-02/b.csv", [header, "4;1e2;7; padded "], ending="\r\n")
    df = read_delimited(spark, f"{scratch}/feed", ";", "record_id bigint, reading double, qty int, station string")
    assert df.columns == ["record_id", "reading", "qty", "station"]
    rows = {r.record_id: (r.reading, r.qty, r.station) for r in df.collect()}
    assert rows == {1: (2.5, 3, "north"), 2: (None, None, 'a;"b"'), 3: (None, None, None), 4: (100.0, 7, " padded ")}


def test_writer_round_trip_keeps_text_and_times(spark, scratch):
    # Made-up rows with awkward text: delimiters, quotes, line breaks, spaces, empty strings.
    rows = [
        (1, datetime.datetime(2026, 1, 2, 3, 4, 5, 678901), "a;b", 1.5, Decimal("12.34")),
        (2, datetime.datetime(2026, 6, 30, 23, 59, 59, 1), 'say "hi"', float("nan"), None),
        (3, None, "line\nbreak", float("inf"), Decimal("0.01")),
        (4, datetime.datetime(2026, 3, 1), "  spaced  ", -0.5, Decimal("-7.00")),
        (5, datetime.datetime(2026, 3, 1), "", None, Decimal("1.00")),
        (6, datetime.datetime(2026, 3, 1), None, 2.0e15, Decimal("9.99")),
        (7, datetime.datetime(2026, 3, 1), "ünïcödé ł", 1.0, Decimal("5.50")),
    ]
    schema = "id bigint, at timestamp_ntz, note string, reading double, price decimal(12,2)"
    df = spark.createDataFrame(rows, schema)
    write_delimited(df, f"{scratch}/obs", ";")
    back = read_written(spark, f"{scratch}/obs", ";", df.schema)

    def key(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)
    with pytest.raises(Exception):
        write_delimited(df, f"{scratch}/obs", ";")


def test_validate_lines_reports_blank_and_short_lines(spark):
    # Made-up landed lines from two files with different delimiters.
    lines = spark.createDataFrame(
        [
            ("f_semi/a.csv", 1, "\ufeffa;b;c"),
            ("f_semi/a.csv", 2, '1;"x;y";3'),
            ("f_semi/a.csv", 3, ""),
            ("f_semi/a.csv", 4, "1;2\r"),
            ("f_pipe/b.csv", 1, "a|b|c\r"),
            ("f_pipe/b.csv", 2, "1|2|3\r"),
            ("f_pipe/b.csv", 3, '1|"say ""|"""|3|4'),
        ],
        "file_name string, line_no long, line string",
    )
    delimiter = F.when(F.col("file_name").startswith("f_semi"), F.lit(";")).otherwise(F.lit("|"))
    got = sorted((r.file_name, r.line_no, r.reason, r.n_fields) for r in validate_lines(lines, delimiter).collect())
    assert got == [("f_pipe/b.csv", 3, "fields", 4), ("f_semi/a.csv", 3, "blank", 0), ("f_semi/a.csv", 4, "fields", 2)]


def test_an_empty_text_field_is_not_a_missing_one(spark, scratch):
    """Made-up lines: an empty field, a quoted empty one, a short line, a long line, quotes around a delimiter."""
    lines = ["id;note;n;last", "1;;5;", '2;"";6;x', "3", "4;a", "", '5;"b;c"', "6;;;y;z", "7;;"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    rows = read_delimited(spark, f"{scratch}/lines", ";", "id int, note string, n int, last string").collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "", 5, ""), (2, "", 6, "x"), (3, None, None, None), (4, "a", None, None), (5, "b;c", None, None), (6, "", None, "y"), (7, "", None, None),
    ]
