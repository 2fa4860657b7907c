"""Pixel decoding on executors.

Pixels travel as raw bytes (row-major, channels last, little-endian).  These
Arrow-batched pandas UDFs decode a whole batch at once: rows with the same
dtype and byte length are stacked into one NumPy matrix and reduced row-wise,
so Python cost is per batch, not per pixel.  Everything downstream (hashing,
grouping, joins) stays in the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Supported pixel dtypes: NumPy little-endian type codes, item sizes in bytes,
# and the value that counts as white (None where white is undefined).
PIXEL_DTYPES = {"uint8": "<u1", "uint16": "<u2", "float32": "<f4"}
ITEM_SIZE = {"uint8": 1, "uint16": 2, "float32": 4}
WHITE_LEVEL = {"uint8": 255.0, "uint16": 65535.0, "float32": None}

PROFILE_TYPE = T.StructType([
    T.StructField("n_values", T.LongType()),
    T.StructField("has_nan", T.BooleanType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("min", T.LongType()),
    T.StructField("max", T.LongType()),
    T.StructField("frac_black", T.DoubleType()),
    T.StructField("frac_white", T.DoubleType()),
])


def decode_matrix(blobs: list[bytes], dtype: str) -> np.ndarray:
    """Stack equally long blobs of one dtype into a float64 matrix, one row each."""
    code = PIXEL_DTYPES[dtype]
    flat = np.frombuffer(b"".join(blobs), dtype=code)
    return flat.reshape(len(blobs), -1).astype(np.float64)


def _profile_block(m: np.ndarray, dtype: str) -> dict[str, np.ndarray]:
    k, n = m.shape
    out: dict[str, np.ndarray] = {"n_values": np.full(k, n, dtype=np.int64)}
    if n == 0:
        return out
    nan_rows = np.isnan(m).any(axis=1)
    with np.errstate(invalid="ignore"):
        out["has_nan"] = nan_rows
        out["mean"] = m.mean(axis=1)
        out["std"] = m.std(axis=1)
        out["median"] = np.median(m, axis=1)
        lo, hi = np.trunc(m.min(axis=1)), np.trunc(m.max(axis=1))
    out["min"], out["max"] = lo, hi
    out["min_ok"] = ~nan_rows
    out["frac_black"] = (m == 0).mean(axis=1)
    white = WHITE_LEVEL[dtype]
    if white is not None:
        out["frac_white"] = (m == white).mean(axis=1)
    return out


VALUES_AT_ONCE = 500_000  # pixel values that a task decodes at once; each takes some 30 bytes of working memory


def profile_frame(raw: pd.Series, dtype: pd.Series) -> pd.DataFrame:
    """Per-image statistics for a batch of raw pixel blobs (plain pandas)."""
    raw = raw.reset_index(drop=True)
    dtype = dtype.reset_index(drop=True)
    size = len(raw)
    res = {
        "n_values": pd.array([None] * size, dtype="Int64"),
        "has_nan": pd.array([None] * size, dtype="boolean"),
        "mean": np.full(size, np.nan), "std": np.full(size, np.nan), "median": np.full(size, np.nan),
        "min": pd.array([None] * size, dtype="Int64"), "max": pd.array([None] * size, dtype="Int64"),
        "frac_black": np.full(size, np.nan), "frac_white": np.full(size, np.nan),
    }
    keys = pd.DataFrame({
        "dtype": dtype.astype(object).where(dtype.notna(), None),
        "length": raw.map(lambda b: -1 if b is None else len(b)),
    })
    for (dt, length), idx in keys.groupby(["dtype", "length"], dropna=True).groups.items():
        if dt not in PIXEL_DTYPES or length < 0:
            continue
        item = ITEM_SIZE[dt]
        usable = length - length % item
        rows = max(1, VALUES_AT_ONCE // max(1, usable // item))
        for at in range(0, len(idx), rows):
            pos = np.asarray(idx[at:at + rows], dtype=np.int64)
            blobs = [bytes(raw.iloc[p])[:usable] for p in pos]
            block = _profile_block(decode_matrix(blobs, dt), dt)
            res["n_values"][pos] = block["n_values"]
            if "mean" not in block:
                continue
            res["has_nan"][pos] = block["has_nan"]
            for name in ("mean", "std", "median", "frac_black"):
                res[name][pos] = block[name]
            ok = block["min_ok"]
            res["min"][pos[ok]] = block["min"][ok].astype(np.int64)
            res["max"][pos[ok]] = block["max"][ok].astype(np.int64)
            if "frac_white" in block:
                res["frac_white"][pos] = block["frac_white"]
    return pd.DataFrame(res)


@F.pandas_udf(PROFILE_TYPE)
def pixel_profile_udf(raw: pd.Series, dtype: pd.Series) -> pd.DataFrame:
    return profile_frame(raw, dtype)


def pixel_profile(raw: Column | str, dtype: Column | str) -> Column:
    """Struct of per-image statistics decoded from ``raw`` as ``dtype``.

    Fields: n_values, has_nan, mean, std (population), median, min and max
    (truncated to integers, NULL when a value is NaN), frac_black and
    frac_white.  Unsupported dtypes give NULL statistics.  Because Arrow turns
    NaN into NULL on the way back, NaN is carried as ``has_nan`` and restored
    by :func:`restore_nan`.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    dtype = F.col(dtype) if isinstance(dtype, str) else dtype
    return pixel_profile_udf(raw, dtype)


def restore_nan(value: Column, has_nan: Column) -> Column:
    """NaN where the image held a NaN value, else ``value``."""
    return F.when(has_nan, F.lit(float("nan"))).otherwise(value)


def scaled_pixels_udf(mean: np.ndarray | None = None, scale: np.ndarray | None = None,
                      divisor: float = 255.0):
    """A pandas UDF: uint8 bytes to ``(byte / divisor - mean) / scale`` arrays.

    ``mean`` and ``scale`` are per-feature vectors (their length is the image
    size, independent of the number of rows), shipped in the closure.
    """

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def features(raw: pd.Series) -> pd.Series:
        if len(raw) == 0:
            return pd.Series([], dtype=object)
        raw = raw.reset_index(drop=True)
        lengths = raw.map(len)
        out = [None] * len(raw)
        for length, idx in lengths.groupby(lengths).groups.items():
            pos = list(idx)
            m = np.frombuffer(b"".join(bytes(raw.iloc[p]) for p in pos), dtype=np.uint8)
            m = m.reshape(len(pos), length).astype(np.float64) / divisor
            if mean is not None:
                m = (m - mean) / scale
            for row, p in zip(m, pos):
                out[p] = row
        return pd.Series(out)

    return features


def decoded_values_udf():
    """A pandas UDF: raw bytes and dtype to the decoded values as doubles."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def values(raw: pd.Series, dtype: pd.Series) -> pd.Series:
        out = []
        for blob, dt in zip(raw, dtype):
            if blob is None or dt not in PIXEL_DTYPES:
                out.append(None)
                continue
            usable = len(blob) - len(blob) % ITEM_SIZE[dt]
            out.append(np.frombuffer(bytes(blob)[:usable], dtype=PIXEL_DTYPES[dt]).astype(np.float64))
        return pd.Series(out)

    return values
