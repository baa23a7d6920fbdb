"""The file-to-file job: read delimited files, bin one column, write the binned files and boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from classbins.plans.discretize import discretize
from classbins.sources.cut_points import write_cut_points
from classbins.sources.delimited import read_delimited, write_delimited


def _join(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name.lstrip('/')}"


def discretize_files(
    spark: SparkSession,
    *,
    delimiter: str | None = None,
    input_path: str | None = None,
    input_file: str | None = None,
    output_path: str | None = None,
    output_file: str | None = None,
    cut_points_file: str | None = None,
    label: str | None = None,
    feature: str | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Bin ``feature`` of the delimited files at ``input_path/input_file`` against ``label``.

    Writes the binned table to ``output_path/output_file`` (same delimiter,
    header and column order; fails if it exists) and the boundaries as text
    lines to ``output_path/cut_points_file`` (replacing an older file). All
    eight settings are required. ``schema`` gives the column types; without
    it they are inferred. Returns the binned table.
    """
    settings = {
        "delimiter": delimiter,
        "input_path": input_path,
        "input_file": input_file,
        "output_path": output_path,
        "output_file": output_file,
        "cut_points_file": cut_points_file,
        "label": label,
        "feature": feature,
    }
    missing = [k for k, v in settings.items() if v is None or v == ""]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    table = read_delimited(spark, _join(input_path, input_file), delimiter, schema)
    binned, cuts = discretize(table, feature, label)
    write_delimited(binned, _join(output_path, output_file), delimiter)
    write_cut_points(cuts, _join(output_path, cut_points_file))
    return binned
