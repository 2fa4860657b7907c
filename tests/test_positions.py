"""Distributed ranks and running totals equal their single-machine definitions."""

import numpy as np
import pandas as pd
import pytest

from pixaudit.functions.positions import rank_within, running_totals


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_rank_within_matches_pandas(spark, parts):
    rng = np.random.default_rng(parts)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 500), "k": rng.permutation(500),
                        "t": rng.integers(0, 5, 500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = rank_within(df, "g", ["t", "k"], "r", num_partitions=parts).toPandas()
    exp = pdf.sort_values(["g", "t", "k"]).assign(r=lambda x: x.groupby("g").cumcount())
    m = got.merge(exp, on=["g", "k", "t"], suffixes=("", "_exp"))
    assert len(m) == 500 and (m["r"] == m["r_exp"]).all()


@pytest.mark.parametrize("descending", [True, False])
def test_running_totals_match_cumsum(spark, descending):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["x", "y"], 300), "s": rng.permutation(300).astype(float),
                        "v": rng.integers(0, 9, 300)})
    got = running_totals(spark.createDataFrame(pdf), "g", "s", ["v"], descending=descending,
                         num_partitions=5).toPandas()
    exp = pdf.sort_values(["g", "s"], ascending=[True, not descending])
    exp["cum_v"] = exp.groupby("g")["v"].cumsum()
    m = got.merge(exp, on=["g", "s"], suffixes=("", "_exp"))
    assert len(m) == 300 and (m["cum_v"] == m["cum_v_exp"]).all()
