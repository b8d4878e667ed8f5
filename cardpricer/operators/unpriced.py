"""Price estimates for printings that no dump has given a usable price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import usd_is_valid
from ..schema import DEFAULT_AS_OF, FEATURES
from .features import encode_rarity
from .gold import feature_columns
from .linear import RidgeModel

DESCRIBING = ("name", "mana_cost", "cmc", "type_line", "rarity", "released_at", "power", "toughness")


def never_priced(raw: DataFrame) -> DataFrame:
    """The newest row of every printing without a single usable price.

    One grouped aggregate over all dump rows; each printing reaches the
    shuffle once per input partition.
    """
    newest = F.struct("dumped_at", "landed_at", (-F.col("file_id")).alias("order"), *DESCRIBING)
    per_printing = raw.groupBy("id").agg(F.max(newest).alias("row"), F.bool_or(usd_is_valid(F.col("prices.usd"))).alias("priced"))
    return per_printing.where(~F.col("priced")).select("id", "row.dumped_at", *(f"row.{c}" for c in DESCRIBING))


def estimate_unpriced(raw: DataFrame, model: RidgeModel, codes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimate each never-priced printing with a fitted model and its rarity codes.

    Where a feature is missing, the estimate is null and ``reason`` names the
    first of: no_cmc, no_release_date, unknown_rarity.
    """
    described = never_priced(raw).select("id", "name", "dumped_at", "cmc", "rarity", *feature_columns(as_of))
    coded = encode_rarity(described, codes, strict=False)
    reason = (
        F.when(F.col("cmc").isNull(), "no_cmc")
        .when(F.col("days_since_release").isNull(), "no_release_date")
        .when(F.col("rarity_code").isNull(), "unknown_rarity")
    )
    values = F.array(*(F.col("rarity_code" if f == "rarity" else f).cast("double") for f in FEATURES))
    pred = F.when(F.col("reason").isNull(), model.log_prediction())
    return (
        coded.select("id", "name", "dumped_at", values.alias("features"), reason.alias("reason"))
        .withColumn("pred_log", pred)
        .select("id", "name", "dumped_at", "pred_log", F.expm1("pred_log").alias("pred_usd"), "reason")
    )
