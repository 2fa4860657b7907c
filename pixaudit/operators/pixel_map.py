"""Where in the image the acquiring site shows, and where the class does.

Each pixel's variance over the images is divided into what the site explains,
what the class explains, and what the class explains once the site is known.
A pixel that follows the site more than the class is a marker, text or border
that a model could learn instead of the disease.

Tasks reduce their images to whole-number sums per site and class, so only a
few rows per task are shuffled and the result doesn't depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.numeric import round_half_away
from pixaudit.operators.model import eligible_images

PIXELS = 28 * 28


def _sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number of images, sums and sums of squares per pixel for every site and label of a task."""
    total: dict[tuple[str, int], np.ndarray] = {}
    for frame in frames:
        x = np.frombuffer(b"".join(map(bytes, frame["raw"])), np.uint8).reshape(len(frame), PIXELS).astype(np.int64)
        for key, at in frame.groupby(["site", "label"]).indices.items():
            own = np.stack([np.full(PIXELS, len(at)), x[at].sum(0), (x[at] ** 2).sum(0)])
            total[key] = total[key] + own if key in total else own
    yield pd.DataFrame([(site, label, *map(list, sums)) for (site, label), sums in total.items()],
                       columns=["site", "label", "n", "s", "q"])


def pixel_acquisition_map(records: DataFrame) -> DataFrame:
    """Per pixel (``feature``, row-major): ``site_share``, ``class_share`` and ``class_share_within_site`` of its variance.

    Images without a site are a site of their own.  Shares of a pixel that
    never varies are NULL, as all are without images.
    """
    images = (eligible_images(records).dropDuplicates(["record_id"])
              .select(F.coalesce(F.concat(F.lit("="), "site_code"), F.lit("")).alias("site"), "label", "raw"))
    cells = (images.mapInPandas(_sums, "site string, label long, n array<long>, s array<long>, q array<long>")
             .select("site", "label", F.posexplode(F.arrays_zip("n", "s", "q")).alias("feature", "of"))
             .groupBy("feature", "site", "label").agg(*[F.sum(f"of.{c}").alias(c) for c in "nsq"]))

    def between(*keys: str) -> DataFrame:
        """Sum of the squared group sums over the group sizes."""
        groups = cells.groupBy("feature", *keys).agg(F.sum("n").alias("n"), F.sum("s").cast("double").alias("s"))
        return groups.groupBy("feature").agg(F.sum(F.col("s") * F.col("s") / F.col("n")).alias("_".join(keys)))

    exact = lambda c: F.sum(c).cast("decimal(19,0)")
    whole = cells.groupBy("feature").agg(
        F.sum("n").alias("n"), (F.sum("s").cast("double") ** 2 / F.sum("n")).alias("none"),
        (exact("n") * exact("q") - exact("s") * exact("s")).cast("double").alias("spread"))  # exactly 0 for a constant pixel
    table = records.sparkSession.range(PIXELS).select(F.col("id").alias("feature"))
    for part in (whole, between("site"), between("label"), between("site", "label")):
        table = table.join(part, "feature", "left")

    def share(more: str, less: str) -> Column:
        of = (F.col(more) - F.col(less)) * F.col("n") / F.col("spread")
        return F.when(F.col("spread") > 0, round_half_away(F.least(F.greatest(of, F.lit(0.0)), F.lit(1.0)), 6))

    return table.select("feature", share("site", "none").alias("site_share"), share("label", "none").alias("class_share"),
                        share("site_label", "site").alias("class_share_within_site"))
