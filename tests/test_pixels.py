"""Per-image statistics from raw bytes equal NumPy's, for every supported dtype."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from pixaudit.functions.pixels import profile_frame


def expected(values: np.ndarray, dtype: str):
    has_nan = bool(np.isnan(values).any())
    white = {"uint8": 255, "uint16": 65535}.get(dtype)
    return {
        "mean": np.nan if has_nan else values.mean(),
        "std": np.nan if has_nan else values.std(),
        "median": np.nan if has_nan else np.median(values),
        "min": None if has_nan else int(np.trunc(values.min())),
        "max": None if has_nan else int(np.trunc(values.max())),
        "frac_black": float((values == 0).mean()),
        "frac_white": None if white is None else float((values == white).mean()),
    }


def check_row(row, exp):
    for k in ("mean", "std", "median"):
        if np.isnan(exp[k]):
            assert bool(row["has_nan"])
        else:
            assert np.isclose(row[k], exp[k], rtol=1e-12, atol=1e-12)
    if exp["min"] is None:
        assert pd.isna(row["min"]) and pd.isna(row["max"])
    else:
        assert row["min"] == exp["min"] and row["max"] == exp["max"]
    assert np.isclose(row["frac_black"], exp["frac_black"])
    if exp["frac_white"] is None:
        assert np.isnan(row["frac_white"])
    else:
        assert np.isclose(row["frac_white"], exp["frac_white"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 255), min_size=1, max_size=64), st.integers(1, 4))
def test_uint8_batches(values, copies):
    arr = np.array(values, dtype=np.uint8)
    raw = pd.Series([arr.tobytes()] * copies + [np.roll(arr, 1).tobytes()])
    out = profile_frame(raw, pd.Series(["uint8"] * len(raw)))
    for i in range(len(raw)):
        v = np.frombuffer(raw[i], dtype=np.uint8).astype(float)
        check_row(out.iloc[i], expected(v, "uint8"))


def test_uint16_little_endian_and_white():
    arr = np.array([0, 65535, 4095, 12, 12, 3], dtype="<u2")
    out = profile_frame(pd.Series([arr.tobytes()]), pd.Series(["uint16"]))
    check_row(out.iloc[0], expected(arr.astype(float), "uint16"))


def test_float32_with_and_without_nan():
    good = np.array([0.0, 0.25, 0.5, 0.999], dtype="<f4")
    bad = np.array([0.1, np.nan, 0.3, 0.0], dtype="<f4")
    out = profile_frame(pd.Series([good.tobytes(), bad.tobytes()]), pd.Series(["float32", "float32"]))
    check_row(out.iloc[0], expected(good.astype(float), "float32"))
    assert out.iloc[0]["min"] == 0 and out.iloc[0]["max"] == 0  # truncation toward zero
    assert bool(out.iloc[1]["has_nan"]) and pd.isna(out.iloc[1]["min"])


def test_mixed_batch_and_unknown_dtype():
    a = np.arange(16, dtype=np.uint8)
    b = np.arange(9, dtype=np.uint8)
    out = profile_frame(pd.Series([a.tobytes(), b.tobytes(), a.tobytes()]),
                        pd.Series(["uint8", "uint8", "int64"]))
    check_row(out.iloc[0], expected(a.astype(float), "uint8"))
    check_row(out.iloc[1], expected(b.astype(float), "uint8"))
    assert np.isnan(out.iloc[2]["mean"]) and pd.isna(out.iloc[2]["n_values"])


def test_even_count_median_is_mean_of_middle_pair():
    arr = np.array([1, 2, 4, 10], dtype=np.uint8)
    out = profile_frame(pd.Series([arr.tobytes()]), pd.Series(["uint8"]))
    assert out.iloc[0]["median"] == 3.0


def test_profiles_of_a_large_batch_take_little_memory():
    import tracemalloc

    rng = np.random.default_rng(0)
    images = [rng.integers(0, 256, 784).astype(np.uint8) for _ in range(5_000)]
    raw, dtype = pd.Series([i.tobytes() for i in images]), pd.Series(["uint8"] * len(images))
    tracemalloc.start()
    got = profile_frame(raw, dtype)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000  # the pixels as doubles alone take 31 MB
    assert np.allclose(got["mean"], [i.mean() for i in images]) and np.allclose(got["median"], [np.median(i) for i in images])
