"""Control limits for what a site delivers, learned from its own earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.functions.numeric import nan_to_null, round_half_away
from pixaudit.functions.times import utc_week_start
from pixaudit.operators.feed import valid_deliveries
from pixaudit.operators.profile import profile_records

TO_BYTE_RANGE = {"uint8": 1.0, "uint16": 255.0 / 4095.0, "float32": 255.0}


def drift_alerts(feed: DataFrame, k: float = 3.0, min_before: int = 20) -> DataFrame:
    """Per site, week of acquisition and statistic: the week's mean against the limits of all earlier weeks.

    Statistics are the brightness and contrast of the images, on the scale 0
    to 255, and the share of label 1.  A week alerts when its mean lies more
    than ``k`` standard errors from the mean of the earlier values; with fewer
    than ``min_before`` of those there are no limits and no alert.  Images are
    reduced to weekly sums first, so the window runs over a few rows a site.
    """
    valid = valid_deliveries(feed).where(F.col("acquired_at").isNotNull())
    images = profile_records(valid.select("delivery_id", "site_code", "acquired_at", "label", "dtype", "pixels"), "pixels") \
        .dropDuplicates(["delivery_id"])
    scale = F.element_at(F.create_map(*[F.lit(x) for pair in TO_BYTE_RANGE.items() for x in pair]), F.col("dtype"))
    values = {"mean_intensity": nan_to_null("mean_intensity") * scale, "std_intensity": nan_to_null("std_intensity") * scale,
              "label_rate": F.col("label").cast("double")}
    long = images.select("site_code", utc_week_start("acquired_at").alias("week_start"),
                         F.inline(F.array(*[F.struct(F.lit(name).alias("statistic"), value.alias("value"))
                                            for name, value in values.items()]))).where("value IS NOT NULL")
    weekly = long.groupBy("site_code", "week_start", "statistic").agg(
        F.count("*").alias("n"), F.avg("value").alias("value"), F.sum("value").alias("total"),
        F.sum(F.col("value") * F.col("value")).alias("squares"))

    earlier = Window.partitionBy("site_code", "statistic").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    before = weekly.select("site_code", "week_start", "statistic", "n", "value",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                           F.sum("total").over(earlier).alias("total"), F.sum("squares").over(earlier).alias("squares"))
    known = F.col("n_before") >= max(min_before, 2)
    centre = F.when(known, F.col("total") / F.col("n_before"))
    spread = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("n_before"), F.lit(0.0))
    limits = before.withColumn("centre", centre).withColumn("sd", F.when(known, F.sqrt(spread / (F.col("n_before") - 1))))
    alert = F.abs(F.col("value") - F.col("centre")) > k * F.col("sd") / F.sqrt("n") + 1e-9
    return limits.select("site_code", "week_start", "statistic", "n", round_half_away("value", 6).alias("value"), "n_before",
                         round_half_away("centre", 6).alias("centre"), round_half_away("sd", 6).alias("sd"),
                         F.coalesce(alert, F.lit(False)).alias("alert"))
