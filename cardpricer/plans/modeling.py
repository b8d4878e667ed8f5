"""Jobs that prepare model inputs, fit and score the linear model, and explain it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, backtest, features, linear, skew, unpriced
from ..schema import FEATURES
from ..session import run_dir, shared_dir
from ..sources.tables import read_card_dump, read_table
from .catalog import latest_printings


#: What the models read of each printing.
MODEL_COLUMNS = ("id", "price_usd", *FEATURES)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    """The model columns of every current printing, materialised once: code
    fitting, vectors and scoring all read them."""
    return latest_printings(spark, folder, *MODEL_COLUMNS).checkpoint()


def rarity_codes(spark: SparkSession, folder: str) -> DataFrame:
    return features.fit_rarity_codes(latest_printings(spark, folder, "rarity"))


def train_test_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return features.split_assignment(latest_printings(spark, folder, "id"))


def exact_size_split(spark: SparkSession, folder: str) -> DataFrame:
    """A test set of exactly one fifth of the trainable printings."""
    return features.exact_split(vectors(spark, folder))


def vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vectors of the current printings, with rarity codes fitted on them.

    The result is checkpointed to the shared folder: several fits and scores
    reuse it, and the checkpoint cuts the lineage back to the raw dumps.
    """
    latest = _latest(spark, folder)
    return features.feature_vectors(latest, features.fit_rarity_codes(latest)).checkpoint()


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest(spark, folder)
    return features.feature_vectors(latest, features.fit_rarity_codes(latest))


def scale_tabular_features(spark: SparkSession, folder: str) -> DataFrame:
    v = vectors(spark, folder)
    means, sds = features.fit_scaler(v)
    return features.scale(v, means, sds).select("id", "scaled", "is_test")


def text_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return latest_printings(spark, folder, "id", "oracle_text").select("id", features.normalize_text(F.col("oracle_text")).alias("text_norm"))


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return linear.fit_ridge(vectors(spark, folder)).terms(spark)


def predict_price_ridge(spark: SparkSession, folder: str) -> DataFrame:
    v = vectors(spark, folder)
    model = linear.fit_ridge(v)
    return linear.predict(model, v.where(F.col("is_test"))).drop("is_test")


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the ridge model with its rarity codes, then load it back and score."""
    latest = _latest(spark, folder)
    codes = features.fit_rarity_codes(latest)
    v = features.feature_vectors(latest, codes).checkpoint()
    path = run_dir(spark, "ridge_model")
    linear.save_model(linear.fit_ridge(v), codes, path)
    model, saved_codes = linear.load_model(spark, path)
    return linear.score_latest(model, saved_codes, latest)


def value_unpriced_printings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the printings that no dump has priced, with the model fitted on those that have a price."""
    latest = _latest(spark, folder)
    codes = features.fit_rarity_codes(latest)
    model = linear.fit_ridge(features.feature_vectors(latest, codes).checkpoint())
    return unpriced.estimate_unpriced(read_card_dump(spark, folder), model, codes)


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Feature by feature, how the printings that each model scored differ from the training rows."""
    return skew.feature_skew(vectors(spark, folder), read_table(spark, folder, "valuations"))


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly refits, each scored on the three months that followed."""
    shared_dir(spark)  # where checkpoints go
    cutoffs = [dt.date(2024, 7, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1), dt.date(2025, 4, 1)]
    return backtest.walk_forward(read_card_dump(spark, folder), cutoffs)


def mean_price_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return linear.mean_baseline(vectors(spark, folder))


def _ridge_attributions(spark: SparkSession, folder: str) -> DataFrame:
    v = vectors(spark, folder)
    model = linear.fit_ridge(v)
    test = v.where(F.col("is_test"))
    return attribution.linear_shap(model, test, test, "ridge")


def linear_shap(spark: SparkSession, folder: str) -> DataFrame:
    return _ridge_attributions(spark, folder)


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.importance(_ridge_attributions(spark, folder)).select(
        "model", "feature", "importance", "rank"
    )


def attribution_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store ridge attributions and a relabelled copy, rewrite ridge, read ridge back."""
    shap = _ridge_attributions(spark, folder).checkpoint()
    store = run_dir(spark, "attributions")
    both = shap.unionByName(shap.withColumn("model", F.lit("probe")))
    attribution.store_attributions(both, store)
    attribution.store_attributions(shap, store)
    return attribution.load_attributions(spark, store, "ridge")


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 features of each compared model from the attribution store, and its Markdown."""
    store = run_dir(spark, "attributions")
    attribution.store_attributions(_ridge_attributions(spark, folder), store)
    stored = attribution.load_all_attributions(spark, store)
    ranked = attribution.importance(stored)
    report = attribution.importance_report(spark, ranked).checkpoint()
    text = attribution.report_markdown(report.collect())  # at most ten rows per model
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{store}_report.md"
    )
    return report


def shap_summary(spark: SparkSession, folder: str) -> DataFrame:
    shap = _ridge_attributions(spark, folder).checkpoint()
    return attribution.summary(shap, attribution.importance(shap))
