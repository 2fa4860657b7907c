"""Bring images of any size, depth and channel count to one form."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.pixels import PIXEL_DTYPES
from pixaudit.operators.feed import valid_deliveries

SIDE = 28


@lru_cache(maxsize=64)
def cell_weights(length: int, cells: int) -> np.ndarray:
    """Share of each of ``length`` pixels in the mean of each of ``cells`` equal cells laid over them."""
    edges = np.arange(cells + 1) * length / cells
    at = np.arange(length)
    covered = np.minimum(edges[1:, None], at + 1) - np.maximum(edges[:-1, None], at)
    return np.clip(covered, 0, None) * cells / length


def harmonised(blob: bytes, dtype: str, height: int, width: int, channels: int, side: int, white: float) -> np.ndarray:
    """``side`` x ``side`` bytes: channels averaged, each cell the area-weighted mean of what it covers."""
    values = np.frombuffer(blob, PIXEL_DTYPES[dtype]).reshape(height, width, channels).astype(np.float64)
    values = values * {"uint8": 1.0, "uint16": 255.0 / white, "float32": 255.0}[dtype]
    grey = np.clip(np.nan_to_num(values, nan=0.0, posinf=255.0, neginf=0.0), 0, 255).mean(axis=2)
    cells = cell_weights(height, side) @ grey @ cell_weights(width, side).T
    return np.floor(np.round(cells, 9) + 0.5).astype(np.uint8)


def harmonise_deliveries(feed: DataFrame, side: int = SIDE, uint16_white: int = 4095) -> DataFrame:
    """Valid deliveries as ``side`` x ``side`` single-channel bytes with their mean; images without pixels are left out.

    Values go to 0-255 (``uint16_white`` is the white of 16-bit files) and NaN
    counts as 0.  Deliveries that have the form already keep their exact bytes.
    """
    @F.pandas_udf("pixels binary, mean_intensity double")
    def convert(blob: pd.Series, dtype: pd.Series, height: pd.Series, width: pd.Series, channels: pd.Series) -> pd.DataFrame:
        images = [harmonised(bytes(b), t, int(h), int(w), int(c), side, float(uint16_white))
                  for b, t, h, w, c in zip(blob, dtype, height, width, channels)]
        return pd.DataFrame({"pixels": [i.tobytes() for i in images], "mean_intensity": [float(i.mean()) for i in images]})

    valid = valid_deliveries(feed).where(F.length("pixels") > 0)
    same = (F.col("dtype") == "uint8") & (F.col("height") == side) & (F.col("width") == side) & (F.col("channels") == 1)
    return (valid.select("delivery_id", "label", (~same).alias("converted"),
                         convert("pixels", "dtype", "height", "width", "channels").alias("image"))
            .dropDuplicates(["delivery_id"])
            .select("delivery_id", "label", "converted", "image.mean_intensity", "image.pixels"))
