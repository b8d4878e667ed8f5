"""Saved models give the predictions that they gave before saving; encoders are compared by an exact fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpricer.operators import encoders, features, text
from cardpricer.plans.catalog import latest_printings
from cardpricer.plans.modeling import MODEL_COLUMNS


@pytest.fixture(scope="module")
def ready(spark, small_dir):
    latest = latest_printings(spark, small_dir, *MODEL_COLUMNS, "oracle_text").checkpoint()
    codes = features.fit_rarity_codes(latest)
    vectors = features.feature_vectors(latest, codes).checkpoint()
    vocabulary = text.build_vocabulary(text.tokenize_rows(latest)).checkpoint()
    encoded = text.encode(text.tokenize_rows(latest), vocabulary).checkpoint()
    return latest, codes, vectors, vocabulary, encoded


def close(found, expected):
    a, b = ({r["id"]: r["pred_log"] for r in df.collect()} for df in (found, expected))
    return a.keys() == b.keys() and all(np.isfinite(a[k]) and abs(a[k] - b[k]) <= 1e-6 * abs(b[k]) for k in b)


def test_encoders_are_compared_by_the_exact_fit(spark, ready):
    *_, vectors, _, encoded = ready
    examples = vectors.select("id", F.col("label").alias("target"), "is_test").join(encoded, "id")

    def length(ids, mask):
        return mask.sum(axis=1, keepdims=True)

    compared = {"terms": encoders.count_terms, "hashed": encoders.count_hashed, "length": length}
    found = {r.encoder: r for r in encoders.compare(examples, compared).collect()}
    rows = examples.toPandas()
    ids, mask, y = np.vstack(rows["input_ids"]), np.vstack(rows["attention_mask"]), rows["target"].to_numpy()
    test = rows["is_test"].to_numpy()
    for name, encoder in compared.items():
        x = np.column_stack([np.ones(len(y)), encoder(ids, mask)])
        penalty = np.eye(x.shape[1])
        penalty[0, 0] = 0
        w = np.linalg.solve(x[~test].T @ x[~test] + penalty, x[~test].T @ y[~test])
        error = x[test] @ w - y[test]
        assert (found[name].dimensions, found[name].n_train, found[name].n_test) == (x.shape[1] - 1, (~test).sum(), test.sum())
        assert found[name].msle == pytest.approx(np.mean(error**2), rel=1e-8)
        assert found[name].rmse == pytest.approx(np.sqrt(np.mean((np.expm1(x[test] @ w) - np.expm1(y[test])) ** 2)), rel=1e-8)
    counted = encoders.count_terms(np.array([[2, 4, 4, 38, 39, 3, 0]]), None)
    assert counted.shape == (1, 35) and counted[0, 0] == 2 and counted[0, 34] == 1 and counted.sum() == 3
