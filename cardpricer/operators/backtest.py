"""Walk-forward backtest: fit on what had landed by a date, score on the prices that followed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import FEATURES
from . import features, gold, linear

RESULT = (
    "cutoff date, known boolean, n_past bigint, n bigint, rmse double, msle double, last_rmse double, last_msle double"
)


def months_later(day: dt.date, months: int) -> dt.date:
    """The same day of a later month, for days that every month has."""
    years, month = divmod(day.month - 1 + months, 12)
    return day.replace(year=day.year + years, month=month + 1)


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day} 00:00:00+00:00").cast("timestamp")


def walk_forward(raw: DataFrame, cutoffs: Sequence[dt.date], months: int = 3) -> DataFrame:
    """Errors per cutoff, of the model and of keeping the last known price.

    ``known`` tells printings with a past price from new ones, for which there
    is no last price. All past printings with features are fitted; later ones
    of a rarity that the past lacks are left out. A cutoff without past
    or later prices gives no row.
    """
    columns = ("id", "price_usd", *FEATURES)
    found = [raw.sparkSession.createDataFrame([], RESULT)]
    for cutoff in cutoffs:
        start, end = _midnight(cutoff), _midnight(months_later(cutoff, months))
        past = gold.latest_printings(raw.where(F.col("landed_at") < start), str(cutoff), columns).checkpoint()
        codes = features.fit_rarity_codes(past)
        fitted = features.feature_vectors(past, codes).checkpoint()
        if fitted.isEmpty():
            continue
        model = linear.fit_ridge(fitted, train_only=False)
        later = gold.latest_printings(raw.where((F.col("dumped_at") >= start) & (F.col("dumped_at") < end)), str(cutoff), columns)
        coded = later.join(codes.select(F.col("rarity").alias("_known")), features.rarity_text() == F.col("_known"), "left_semi")
        last = fitted.select("id", F.col("label").alias("last_label"), F.col("price_usd").alias("last_usd"))
        scored = features.feature_vectors(coded, codes).withColumn("pred", model.log_prediction()).join(last, "id", "left")

        def mean_square(one: Column, other: str) -> Column:
            return F.avg(F.pow(one - F.col(other), 2))

        found.append(
            scored.groupBy(F.col("last_label").isNotNull().alias("known"))
            .agg(
                F.count("*").alias("n"),
                F.sqrt(mean_square(F.expm1("pred"), "price_usd")).alias("rmse"),
                mean_square(F.col("pred"), "label").alias("msle"),
                F.sqrt(mean_square(F.col("last_usd"), "price_usd")).alias("last_rmse"),
                mean_square(F.col("last_label"), "label").alias("last_msle"),
            )
            .select(F.lit(cutoff).alias("cutoff"), "known", F.lit(model.n_train).cast("bigint").alias("n_past"), "n", "rmse", "msle", "last_rmse", "last_msle")
        )
    return reduce(DataFrame.unionByName, found)
