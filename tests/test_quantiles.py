"""Two-pass exact quantiles equal Spark's exact percentile, ties and groups included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixaudit.functions.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


@pytest.mark.parametrize("kind", ["spread", "ties", "hot_value", "tiny"])
def test_matches_percentile(spark, kind):
    rng = np.random.default_rng(11)
    n = {"tiny": 3}.get(kind, 5000)
    if kind == "spread":
        v = rng.normal(size=n)
    elif kind == "ties":
        v = rng.integers(0, 20, n).astype(float)
    elif kind == "hot_value":
        v = np.where(rng.random(n) < 0.34, 0.0, rng.exponential(size=n))
    else:
        v = np.array([1.0, 2.0, 10.0])
    g = rng.choice(["a", "b", "c"], n)
    rows = [(str(a), float(b)) for a, b in zip(g, v)] + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy=200).collect()}
    clean = df.where(F.col("v").isNotNull() & ~F.isnan("v"))
    ref = {r["g"]: r for r in clean.groupBy("g").agg(F.percentile("v", PROBS).alias("p"),
                                                     F.count("*").alias("n")).collect()}
    assert set(got) == set(ref)
    for k in ref:
        assert got[k]["n"] == ref[k]["n"]
        for i in range(len(PROBS)):
            assert got[k][f"q{i}"] == pytest.approx(ref[k]["p"][i], rel=1e-12, abs=1e-12)


def test_global_median_of_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first()["q0"] == 3.0
