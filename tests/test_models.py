"""Metrics on known predictions, exact ridge, attributions that add up, saved-model scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpricer.functions.metrics import error_aggregates
from cardpricer.operators import features
from cardpricer.plans import catalog


def test_error_metrics_on_known_predictions(spark):
    df = spark.createDataFrame([(0.5, 0.6), (2.0, 2.2), (15.0, 12.0), (120.0, 100.0)], "y double, p double")
    r = df.agg(*error_aggregates()).first()
    assert r["mape_bulk"] == pytest.approx(0.20)
    assert r["mape_mid"] == pytest.approx(0.15)
    assert r["mape_high_end"] == pytest.approx(0.166667, abs=1e-6)
    assert r["mape"] == pytest.approx(0.166667, abs=1e-6)
    assert r["rmse"] == pytest.approx(10.112492, abs=1e-6)


def test_band_edges_and_zero_price(spark):
    df = spark.createDataFrame(
        [(0.99, 1.0), (1.0, 1.0), (50.0, 1.0), (50.01, 1.0), (100.0, 1.0), (100.01, 1.0), (0.0, 2.0)],
        "y double, p double",
    )
    r = df.agg(*error_aggregates()).first()
    assert (r["n_bulk"], r["n_mid"], r["n_high_end"]) == (2, 2, 1)
    assert np.isfinite(r["mape"]) and r["mape"] > 1e10


@pytest.fixture(scope="module")
def vectors(spark, mid_dir):
    latest = catalog.latest_printings(spark, mid_dir)
    codes = features.fit_rarity_codes(latest)
    return features.feature_vectors(latest, codes).checkpoint(), codes, latest


def test_rarity_codes_alphabetical_with_none(spark):
    df = spark.createDataFrame([("common",), ("uncommon",), ("rare",), ("mythic",), (None,)], "rarity string")
    codes = {r["rarity"]: r["code"] for r in features.fit_rarity_codes(df).collect()}
    assert codes == {"None": 0, "common": 1, "mythic": 2, "rare": 3, "uncommon": 4}


def test_split_is_independent_of_partitioning(vectors):
    v, _, _ = vectors
    a = v.select("id", "is_test")
    b = v.repartition(7).select("id", "is_test")
    assert a.exceptAll(b).count() == 0
    share = v.where(F.col("is_test")).count() / v.count()
    assert 0.15 < share < 0.25


def test_feature_selection_rules(spark):
    df = spark.createDataFrame([(1.0, "rare", 2.0)], "cmc double, rarity string, price_usd double")
    with pytest.raises(ValueError, match="power_num"):
        features.select_features(df)
    assert features.select_features(df, ["cmc", "rarity"]).columns == ["cmc", "rarity", "price_usd"]
    assert features.select_available_features(df).columns == ["cmc", "rarity"]
    with pytest.raises(ValueError, match="rarity"):
        features.select_available_features(df.drop("rarity"))
