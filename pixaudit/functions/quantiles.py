"""Exact quantiles without gathering a group's distinct values in one task.

``percentile`` keeps one counter per distinct value and merges them all in a
single task per group.  Here a ``percentile_approx`` sketch (rank error at
most n / ``accuracy``, bounded memory) first brackets each wanted order
statistic; a second pass counts the values below the bracket and aggregates
the values inside it as (value, count) pairs, so heavy ties stay one row.
The order statistics are then read off running counts over that small
table, and the linear interpolation of ``percentile`` is applied.  Each
bracket is widened to the nearest distinct value on either side, which
covers the sketch's rank convention at small counts; a bracket that still
misses its order statistic fails the job instead of returning a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.functions.numeric import is_missing

ACCURACY = 10_000
MARGIN = 3.0  # bracket half-width in units of the sketch's rank error


def exact_quantiles(df: DataFrame, value: str, probs: list[float], group: list[str] | None = None,
                    accuracy: int = ACCURACY) -> DataFrame:
    """One row per group: ``n`` and ``q0 … q{k-1}``, the exact linearly interpolated quantiles.

    NULL and NaN values are left out; a group without values gets no row.
    Group columns must not be NULL and must be few (classes, splits or
    statistics): the brackets, a row per group and quantile, go to every task,
    so that the table itself is never shuffled on them.
    """
    group = list(group or [])
    base = df.select(*group, F.col(value).cast("double").alias("_v")).where(~is_missing("_v"))
    eps = MARGIN / accuracy
    edges = [e for p in probs for e in (max(0.0, p - eps), min(1.0, p + eps))]
    keyed = base.withColumn("_g", F.lit(0)) if not group else base
    gcols = group or ["_g"]
    sketch = keyed.groupBy(*gcols).agg(F.count("*").alias("_n"),
                                       F.percentile_approx("_v", edges, accuracy).alias("_e"))
    probes = sketch.select(*gcols, "_n", F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "_p"),
                           "_e")
    probes = probes.select(*gcols, "_n", "_i", "_p", F.col("_e")[F.col("_i") * 2].alias("_lo"),
                           F.col("_e")[F.col("_i") * 2 + 1].alias("_hi"),
                           (F.col("_p") * (F.col("_n") - 1)).alias("_r"))
    outer = keyed.join(F.broadcast(probes), gcols).groupBy(*gcols, "_i").agg(
        F.max(F.when(F.col("_v") < F.col("_lo"), F.col("_v"))).alias("_pred"),
        F.min(F.when(F.col("_v") > F.col("_hi"), F.col("_v"))).alias("_succ"))
    probes = probes.join(outer, [*gcols, "_i"]).select(
        *gcols, "_n", "_i", "_p", "_r", F.coalesce("_pred", "_lo").alias("_lo"),
        F.coalesce("_succ", "_hi").alias("_hi"))
    joined = keyed.join(F.broadcast(probes), gcols)
    below = joined.groupBy(*gcols, "_i").agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))) \
        .groupBy(*gcols, "_i", "_v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*gcols, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.join(below, [*gcols, "_i"]).withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    k1, k2 = F.floor(F.col("_r")), F.ceil(F.col("_r"))
    picks = ranked.join(probes.select(*gcols, "_i", "_r", "_n"), [*gcols, "_i"]).groupBy(*gcols, "_i").agg(
        F.first("_r").alias("_r"), F.first("_n").alias("_n"), F.first("_below").alias("_below"),
        F.max("_cum").alias("_top"),
        F.min(F.when(F.col("_cum") > k1, F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_cum") > k2, F.col("_v"))).alias("_v2"))
    covered = (F.col("_below") <= F.floor(F.col("_r"))) & (F.col("_top") > F.ceil(F.col("_r")))
    q = F.when(covered, F.col("_v1") + (F.col("_r") - F.floor(F.col("_r"))) * (F.col("_v2") - F.col("_v1"))) \
        .otherwise(F.raise_error(F.lit("quantile bracket missed its order statistic")))
    values = picks.select(*gcols, "_i", "_n", q.alias("_q"))
    wide = values.groupBy(*gcols).agg(F.first("_n").alias("n"),
                                      *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}")
                                        for i in range(len(probs))])
    return wide.drop("_g") if not group else wide


def exact_median(df: DataFrame, value: str, group: list[str] | None = None) -> DataFrame:
    """One row per group: ``n`` and ``median``."""
    return exact_quantiles(df, value, [0.5], group).withColumnRenamed("q0", "median")


def exact_quantile_values(df: DataFrame, value: str, probs: list[float]) -> list[float | None]:
    """The exact quantiles of a whole column as Python floats (None without values).

    Only the k numbers reach the driver; using them as literals keeps later
    plans from re-running the quantile passes.
    """
    row = exact_quantiles(df, value, probs).first()
    return [None if row is None else row[f"q{i}"] for i in range(len(probs))]


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians of several columns in one grouped pass set, as Python floats."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "_column", "_value")
    rows = exact_quantiles(long, "_value", [0.5], ["_column"]).collect()
    found = {r["_column"]: r["q0"] for r in rows}
    return {c: found.get(c) for c in columns}
