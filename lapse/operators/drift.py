"""How far the values of a day's features lie from those of a reference set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_drift(samples: DataFrame, names: Sequence[str], reference_end: str) -> DataFrame:
    """Greatest difference between the cumulative shares of two sets of values
    (Kolmogorov-Smirnov distance), per feature and day after ``reference_end``.

    ``samples`` has ``dt`` and ``features``, an array with one value per name; those up
    to ``reference_end`` are the reference set. Returns ``dt, feature, samples,
    distance``; the distance is null without a reference set.

    Values are counted before anything is ordered, so a feature's running shares
    are taken over its distinct values, however many samples there are. The shares
    differ most at a value of the day or just before one, so only these are compared.
    """
    day = F.when(F.col("dt") > F.lit(reference_end).cast("date"), F.col("dt"))
    values = F.explode(F.arrays_zip(F.array(*map(F.lit, names)).alias("name"), F.col("features").alias("value")))
    counts = (
        samples.select(day.alias("dt"), values.alias("v"))
        .groupBy("dt", F.col("v.name").alias("feature"), F.col("v.value").alias("value")).agg(F.count("*").alias("n"))
    )
    by_value = Window.partitionBy("feature").orderBy("value")
    of_day = Window.partitionBy("dt", "feature")
    to_here = (Window.unboundedPreceding, Window.currentRow)
    reference = F.when(F.col("dt").isNull(), F.col("n")).otherwise(0)
    shares = counts.select(
        "dt", "feature", "n",
        F.sum(reference).over(Window.partitionBy("feature")).alias("reference"),
        F.sum(reference).over(by_value.rangeBetween(*to_here)).alias("reference_to"),
        F.sum(reference).over(by_value.rangeBetween(Window.currentRow, Window.currentRow)).alias("reference_at"),
        F.sum("n").over(of_day).alias("samples"),
        F.sum("n").over(of_day.orderBy("value").rowsBetween(*to_here)).alias("to"),
    ).where("dt is not null")
    at = F.abs(F.col("to") / F.col("samples") - F.try_divide("reference_to", "reference"))
    before = F.abs((F.col("to") - F.col("n")) / F.col("samples")
                   - F.try_divide(F.col("reference_to") - F.col("reference_at"), F.col("reference")))
    return shares.groupBy("dt", "feature").agg(F.max("samples").alias("samples"), F.max(F.greatest(at, before)).alias("distance"))
