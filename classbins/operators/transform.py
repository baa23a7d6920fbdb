"""Replace values by bin ids under fitted or stored boundaries.

A single feature's boundaries are few (at most one more than its classes), so
they are written into the plan as a comparison chain. Boundary *sets* stored
as a table are applied with a join on the feature name: small set tables are
inlined the same way, large ones are broadcast as arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classbins.execution import DEFAULT_MAX_BROADCAST_ROWS, materialize
from classbins.functions.binning import bin_id, bin_id_from_array

# Most boundaries written into one plan as literals; a larger set table is
# joined as data instead.
MAX_INLINE_BOUNDARIES = 10_000
# Most boundaries in a per-group table that is broadcast (about 16 MB of doubles).
MAX_BROADCAST_BOUNDARIES = 2_000_000


def row_bucket(df: DataFrame, buckets: int) -> Column:
    """A bucket from 0 that depends on the row's content alone, so a task that runs again deals its rows alike."""
    hashed = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    return F.pmod(F.xxhash64(*hashed), F.lit(buckets)).cast("int")


def boundary_list(boundaries: DataFrame | Sequence[float]) -> list[float]:
    """Boundaries of one feature as a list in id order.

    A DataFrame ``(cut_point, id)`` is collected, which is safe because a fit
    yields at most one boundary more than its classes; the size is checked.
    """
    if isinstance(boundaries, DataFrame):
        rows = boundaries.select("cut_point", "id").orderBy("id").limit(MAX_INLINE_BOUNDARIES + 1).collect()
        if len(rows) > MAX_INLINE_BOUNDARIES:
            raise ValueError("too many boundaries for one feature")
        return [float(r.cut_point) for r in rows]
    return [float(b) for b in boundaries]


def apply_cut_points(
    df: DataFrame,
    column: str,
    boundaries: DataFrame | Sequence[float],
    *,
    out_of_range: str = "error",
    output: str | None = None,
) -> DataFrame:
    """Replace ``column`` (or add ``output``) with its int bin id, keeping column order."""
    cuts = boundary_list(boundaries)
    ids = bin_id(F.col(column), cuts, out_of_range)
    if output is None or output == column:
        return df.select(*[ids.alias(c) if c == column else F.col(c) for c in df.columns])
    return df.withColumn(output, ids)


def boundary_sets(cut_sets: DataFrame, set_key: str = "set_id") -> DataFrame:
    """One row per set: ``(set_key, feature, cuts)`` with cuts ordered by id."""
    ordered = F.sort_array(F.collect_list(F.struct("id", "cut_point")))
    return cut_sets.groupBy(set_key, "feature").agg(
        F.transform(ordered, lambda e: e["cut_point"].cast("double")).alias("cuts")
    )


def apply_boundary_sets(
    rows: DataFrame,
    cut_sets: DataFrame,
    *,
    keep: Sequence[str] = (),
    out_of_range: str = "error",
    set_key: str = "set_id",
    max_inline_boundaries: int = MAX_INLINE_BOUNDARIES,
    max_broadcast_sets: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply every set of a feature to every row of that feature.

    ``rows`` holds ``(keep..., feature, value)``; ``cut_sets`` holds
    ``(set_key, feature, cut_point, id)``. Returns one row per (set, row):
    ``(set_key, keep..., bin_id)``.
    """
    sets = boundary_sets(cut_sets, set_key)
    small = sets.select(F.size("cuts").alias("n")).agg(F.count(F.lit(1)), F.sum("n")).first()
    n_sets, n_boundaries = small[0], small[1] or 0
    if n_boundaries <= max_inline_boundaries:
        by_feature: dict[str, list] = defaultdict(list)
        for r in sets.collect():
            by_feature[r.feature].append((r[set_key], list(r.cuts)))
        choices = None
        for feat, entries in sorted(by_feature.items()):
            applied = F.array(
                *[F.struct(F.lit(sid).alias(set_key), bin_id(F.col("value"), cuts, out_of_range).alias("bin_id")) for sid, cuts in sorted(entries)]
            )
            cond = F.col("feature") == F.lit(feat)
            choices = F.when(cond, applied) if choices is None else choices.when(cond, applied)
        if choices is None:
            return rows.where(F.lit(False)).select(F.lit(None).cast("long").alias(set_key), *keep, F.lit(None).cast("int").alias("bin_id"))
        out = rows.select(*keep, F.explode(choices).alias("_s"))
        return out.select(F.col(f"_s.{set_key}").alias(set_key), *keep, F.col("_s.bin_id").alias("bin_id"))
    if n_sets <= max_broadcast_sets:
        joined = rows.join(F.broadcast(sets), "feature")
    else:
        # Every row of a feature meets every set of that feature, so a plain
        # shuffle join would send a whole feature to one task. Rows are spread
        # over buckets by content and each set is copied into every bucket.
        buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_rows = rows.withColumn("_bucket", row_bucket(rows, buckets))
        salted_sets = sets.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        joined = salted_rows.join(salted_sets, ["feature", "_bucket"])
    return joined.select(set_key, *keep, bin_id_from_array(F.col("value"), F.col("cuts"), out_of_range).alias("bin_id"))


def group_boundaries(cut_points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group: ``(keys..., cuts)`` with the group's boundaries ordered by id."""
    ordered = F.sort_array(F.collect_list(F.struct("id", "cut_point")))
    return cut_points.groupBy(*keys).agg(F.transform(ordered, lambda e: e["cut_point"].cast("double")).alias("cuts"))


def apply_group_cut_points(
    df: DataFrame,
    column: str,
    cut_points: DataFrame,
    keys: Sequence[str],
    *,
    out_of_range: str = "error",
    output: str | None = None,
    max_broadcast_groups: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_boundaries: int = MAX_BROADCAST_BOUNDARIES,
) -> DataFrame:
    """Replace ``column`` (or add ``output``) with its bin id under its own group's boundaries.

    ``cut_points`` holds ``(keys..., cut_point, id)``, as a grouped fit returns
    them. Group keys match null-safely; a row whose group has no boundaries
    gets NULL. Every input row is kept, columns in order.

    Each group's boundaries are a short array. Up to ``max_broadcast_groups``
    groups holding at most ``max_broadcast_boundaries`` boundaries in all, the
    array table is broadcast and no input row moves. Beyond that,
    the rows are joined on the group key in a shuffle, except for hot groups
    (more than a partition's fair share of rows, so at most as many groups as
    shuffle partitions): their arrays are broadcast, and their rows carry a
    salt so they spread over all partitions of the shuffle instead of
    landing in one task.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("per-group boundaries need at least one group key; use apply_cut_points for one feature")
    # Group keys get fresh names on the boundary side, so a join with rows the
    # boundaries were fitted from is never a join of a column with itself.
    names = [f"_g{i}" for i in range(len(keys))]
    sets = group_boundaries(cut_points, keys).select(
        *[F.col(k).alias(n) for k, n in zip(keys, names)], F.col("cuts").alias("_cuts")
    )

    def same_group(rows: DataFrame, side: DataFrame) -> Column:
        cond = rows[keys[0]].eqNullSafe(side[names[0]])
        for k, n in zip(keys[1:], names[1:]):
            cond = cond & rows[k].eqNullSafe(side[n])
        return cond

    size = sets.agg(F.count(F.lit(1)), F.sum(F.size("_cuts"))).first()
    n_groups, n_boundaries = size[0], size[1] or 0
    if n_groups <= max_broadcast_groups and n_boundaries <= max_broadcast_boundaries:
        joined = df.join(F.broadcast(sets), same_group(df, sets), "left").select(*[df[c] for c in df.columns], "_cuts")
    else:
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Rows per group, written once: one scan of the input for the sizes.
        sizes = materialize(df.groupBy(*keys).count())
        total = sizes.agg(F.sum("count")).first()[0] or 0
        # Each hot group holds more than 1/buckets of the rows, so there are
        # fewer than `buckets` of them and their table is safe to broadcast.
        hot_keys = F.broadcast(
            sizes.where(F.col("count") > total / buckets).select(*[F.col(k).alias(n) for k, n in zip(keys, names)])
        )
        on_names = [sets[n].eqNullSafe(hot_keys[n]) for n in names]
        hot = sets.join(hot_keys, on_names, "left_semi").withColumnRenamed("_cuts", "_hot")
        tagged = df.join(F.broadcast(hot), same_group(df, hot), "left").select(*[df[c] for c in df.columns], "_hot")
        salt = F.when(F.col("_hot").isNotNull(), row_bucket(df, buckets) + 1).otherwise(F.lit(0))
        # The group keys and the salt form one struct key. Compared field by
        # field, the constant salt of the boundary side would be folded into
        # a filter and the shuffle would partition on the group keys alone,
        # sending a hot group's rows to one task. Struct fields that are NULL
        # on both sides compare equal.
        salted = tagged.withColumn("_row_key", F.struct(*[F.col(k).alias(n) for k, n in zip(keys, names)], salt.alias("_salt")))
        cold = sets.join(hot_keys, on_names, "left_anti").select(
            F.struct(*[F.col(n) for n in names], F.lit(0).alias("_salt")).alias("_set_key"), "_cuts"
        )
        joined = salted.join(cold, F.col("_row_key") == F.col("_set_key"), "left").select(
            *df.columns, F.coalesce(F.col("_hot"), F.col("_cuts")).alias("_cuts")
        )
    ids = F.when(F.col("_cuts").isNull(), F.lit(None).cast("int")).otherwise(
        bin_id_from_array(F.col(column), F.col("_cuts"), out_of_range)
    )
    if output is None or output == column:
        return joined.select(*[ids.alias(c) if c == column else F.col(c) for c in df.columns])
    return joined.select(*df.columns, ids.alias(output))
