"""Compare text encoders by how well a linear model predicts prices from their vectors.

An encoder is a function that takes token ids and attention masks, two arrays with a
row per text, and returns an array with a vector per text. It runs within Spark's
tasks on one batch of rows at a time. The linear model is fitted exactly: every task
adds up its share of the normal equations, row by row of the matrix, so only a
matrix as wide as the vectors reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import error_aggregates
from .neural import Encoder, add_chunks
from .text import FIRST_CORPUS_ID, MARKERS

SUMS = "chunk int, values array<double>, n long, loss_sum double"
N_HASHED = 64


def count_classes(row: np.ndarray, found: np.ndarray, n_rows: int, n_classes: int) -> np.ndarray:
    return np.bincount(row * n_classes + found, minlength=n_rows * n_classes).reshape(n_rows, n_classes).astype(float)


def count_terms(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """How often each domain term occurs."""
    row, place = np.nonzero((ids >= len(MARKERS)) & (ids < FIRST_CORPUS_ID))
    return count_classes(row, ids[row, place] - len(MARKERS), len(ids), FIRST_CORPUS_ID - len(MARKERS))


def count_hashed(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """How many tokens fall into each of 64 classes by the remainder of their id."""
    row, place = np.nonzero(ids >= len(MARKERS))
    return count_classes(row, ids[row, place] % N_HASHED, len(ids), N_HASHED)


def vectors_of(batch: pd.DataFrame, encoder: Encoder) -> np.ndarray:
    found = encoder(np.vstack(batch["input_ids"].to_numpy()).astype(np.int64), np.vstack(batch["attention_mask"].to_numpy()))
    return np.asarray(found, np.float64)


def total(examples: DataFrame, run) -> np.ndarray:
    """Add up the matrices that ``run`` returns for the batches, one matrix row at a time."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            if len(batch):
                part = run(batch)
                found = part if found is None else found + part
        if found is not None:
            yield pd.DataFrame({"chunk": range(len(found)), "values": list(found), "n": 0, "loss_sum": 0.0})

    summed = examples.mapInPandas(add, SUMS).repartition("chunk").mapInPandas(add_chunks, SUMS)
    return np.array([r["values"] for r in sorted(summed.collect(), key=lambda r: r["chunk"])])


def fit_linear(examples: DataFrame, encoder: Encoder, alpha: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least squared error plus ``alpha`` times the squared weights."""

    def sums(batch: pd.DataFrame) -> np.ndarray:
        x = vectors_of(batch, encoder)
        return np.array([[len(x), batch["target"].sum(), *x.sum(axis=0)]])

    added = total(examples, sums)
    if not len(added):
        raise ValueError("no rows to fit")
    n, y_mean, x_mean = added[0, 0], added[0, 1] / added[0, 0], added[0, 2:] / added[0, 0]

    def products(batch: pd.DataFrame) -> np.ndarray:
        x = vectors_of(batch, encoder) - x_mean
        return x.T @ np.column_stack([x, batch["target"] - y_mean])

    matrix = total(examples, products)
    weights = np.linalg.solve(matrix[:, :-1] + alpha * np.eye(len(matrix)), matrix[:, -1])
    return weights, y_mean - float(x_mean @ weights)


def predict(examples: DataFrame, encoder: Encoder, weights: np.ndarray, intercept: float) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"target": batch["target"], "pred_log": vectors_of(batch, encoder) @ weights + intercept})

    return examples.mapInPandas(run, "target double, pred_log double")


def compare(examples: DataFrame, encoders: dict[str, Encoder]) -> DataFrame:
    """One row per encoder: its width, the rows fitted and scored, and the errors on test rows.

    ``examples`` has input_ids, attention_mask, target (log price) and is_test.
    """
    rows = examples.select("input_ids", "attention_mask", "target", "is_test")
    test, found = rows.where("is_test"), []
    n_train = rows.where("NOT is_test").count()
    for name, encoder in encoders.items():
        weights, intercept = fit_linear(rows.where("NOT is_test"), encoder)
        scored = predict(test, encoder, weights, intercept)
        scored = scored.select(
            ((F.col("pred_log") - F.col("target")) ** 2).alias("square"), F.expm1("target").alias("y"), F.expm1("pred_log").alias("p")
        )
        errors = scored.agg(F.avg("square").alias("msle"), *error_aggregates(bands=False)).first()
        found.append((name, len(weights), n_train, errors["n"], errors["msle"], errors["rmse"]))
    return examples.sparkSession.createDataFrame(found, "encoder string, dimensions int, n_train long, n_test long, msle double, rmse double")
