"""Distributed positional ranks and running totals.

A global ``row_number()`` over one window partition runs in a single task.
These helpers get the same numbers with a range partitioning: rows are sorted
across many partitions, each partition numbers its own rows, and small
per-partition totals (one row per partition and group) supply the offsets.
The sort key must be unique, so the numbering is total and reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _durable(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint so partition ids stay fixed."""
    from pixaudit.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _as_list(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def rank_within(df: DataFrame, group_col: str | list[str], order_cols: list[str], out_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its group.

    Rows are ordered by ``order_cols`` (ascending), which together with the
    group columns must identify a row.  Group columns must not be NULL.
    """
    n = _partitions(df, num_partitions)
    groups = _as_list(group_col)
    keys = [*groups, *order_cols]
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = _durable(ordered.withColumn("_pid", F.spark_partition_id())
                      .withColumn("_row", F.monotonically_increasing_id()))
    blocks = tagged.groupBy("_pid", *groups).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_pid", *groups, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(blocks, on=["_pid", *groups], how="inner")
    return (joined.withColumn(out_col, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long"))
            .drop("_pid", "_row", "_first", "_offset"))


def running_totals(df: DataFrame, group_col: str | list[str], order_col: str, sum_cols: list[str],
                   descending: bool = True, prefix: str = "cum_",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the group up to this one.

    Rows are taken in ``order_col`` order (descending by default) and the
    current row is included.  ``order_col`` must be unique within a group, as
    after aggregating to one row per distinct value.
    """
    n = _partitions(df, num_partitions)
    groups = _as_list(group_col)
    order: Column = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = _durable(df.repartitionByRange(n, *[F.col(g) for g in groups], order)
                      .withColumn("_blk", F.spark_partition_id()))
    inside = Window.partitionBy(*groups, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_in_{c}") for c in sum_cols])
    blocks = ranged.groupBy(*groups, "_blk").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*groups, "_blk",
                            *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                              for c in sum_cols])
    out = local.join(offsets, on=[*groups, "_blk"], how="inner")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.col(f"_in_{c}") + F.col(f"_off_{c}"))
    return out.drop("_blk", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])
