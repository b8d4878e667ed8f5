"""Score texts with a hidden Markov language model trained on the corpus.

Words fall into a bounded number of classes: the most frequent ones have a
class each, the rest share classes by hash. A text's probability is that of
its class sequence under the Markov model, times that of each word within its
class. The model's size is therefore fixed, while word counts cover the whole
vocabulary and stay distributed: texts look up frequent words in a bounded
table and meet the other counts in a join.

Training runs Baum-Welch: each pass sums expected counts over all training
texts, partition by partition. Scoring runs the scaled forward recursion over
the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpricer.llm import arrow
from cardpricer.session import shared_dir

FREQUENT = 131_072  # words whose counts every task knows
OWN = 4_095  # of these, words with a class of their own
END = OWN
SHARED = 1_024
CLASSES = OWN + 1 + SHARED
WINDOW = 64  # tokens that one training sequence holds


def count_words(texts: DataFrame) -> DataFrame:
    """Rows (word, count) over all texts, words as hashes; summed within each partition first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, held = [], [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(np.concatenate(words), return_inverse=True)
            return found, np.bincount(place, np.concatenate(counts)).astype(np.int64)

        for batch in arrow.slices(batches, "text"):
            hashes, _ = arrow.words(*arrow.text_bytes(batch.column(0)), arrow.LOWER)
            found, count = np.unique(hashes.view(np.int64), return_counts=True)
            words.append(found)
            counts.append(count)
            held += len(found)
            if held > 4_000_000:
                found, count = summed()
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["word", "count"])
                words, counts, held = [], [], 0
        if words:
            found, count = summed()
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(count)], ["word", "count"])

    return texts.mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Words:
    """What every task knows of the vocabulary; its size is bounded."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    end_count: int
    shared_total: np.ndarray  # per shared class: counts plus one for each word, plus one for all unknown words

    def look_up(self, column: pa.Array) -> list[pa.Array]:
        """Per text: tokens, known frequent ones, two sums of logarithms, the class sequence, and words left to look up."""
        hashes, first = arrow.words(*arrow.text_bytes(column), arrow.LOWER)
        words, size = hashes.view(np.int64), len(column)
        rows = np.repeat(np.arange(size), np.diff(first))
        place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[place] == words
        logs = np.where(known, np.log10(self.counts + 1.0)[place], 0.0)
        shared = (hashes % np.uint64(SHARED)).astype(np.int64)
        classes = np.where(known & (self.classes[place] >= 0), self.classes[place], OWN + 1 + shared)
        within = np.where(classes > OWN, logs - np.log10(self.shared_total)[shared], 0.0)
        bounds = first + np.arange(size + 1)
        sequence = np.insert(classes, first[1:], END).astype(np.uint16).tobytes()
        cold = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
        return [
            pa.array(np.diff(bounds)),
            pa.array(np.bincount(rows[known], minlength=size) + (self.end_count > 0)),
            pa.array(np.bincount(rows, logs, size) + np.log10(self.end_count + 1.0)),
            pa.array(np.bincount(rows, within, size)),
            pa.array([sequence[2 * a : 2 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
            pa.ListArray.from_arrays(pa.array(cold), pa.array(words[~known])),
        ]


def known_words(counts: DataFrame, end_count: int) -> Words:
    """Collect the most frequent words and the totals of the shared classes (both bounded)."""
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    hashes, count = top["word"].to_numpy(), top["count"].to_numpy()
    classes = np.where(np.arange(len(hashes)) < OWN, np.arange(len(hashes)), -1)
    # the remainder of the hash read as an unsigned number; 2^64 is a multiple of the number of classes
    totals = counts.groupBy(F.pmod("word", F.lit(SHARED)).alias("class")).agg(F.sum(F.col("count") + 1).alias("total")).toArrow()
    shared = np.ones(SHARED)
    np.add.at(shared, totals["class"].to_numpy(), totals["total"].to_numpy())
    own = hashes[:OWN]
    np.subtract.at(shared, (own.view(np.uint64) % np.uint64(SHARED)).astype(int), count[:OWN] + 1.0)
    order = np.argsort(hashes)
    if not len(hashes):
        return Words(np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, -1), end_count, shared)
    return Words(hashes[order], count[order], classes[order], end_count, shared)


@dataclass
class Model:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # one row per class, one column per state

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> Model:
        """Probabilities from expected counts, smoothed so that none is zero."""
        start, step, emit = start + 0.1, step + 0.1, emit + 0.1
        return cls(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(0))

    def expected_counts(self, sequences: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over windows of equal length: expected starts, steps and emissions.

        ``begins`` marks windows at the start of a text. Others start from the states' usual
        shares, and their first states don't count as starts.
        """
        count, length = sequences.shape
        states = len(self.start)
        seen = self.emit[sequences]
        forward, scales = np.empty((length, count, states)), np.empty((length, count, 1))
        usual = np.linalg.matrix_power(self.step, 1024)[0]
        now = np.where(begins[:, None], self.start, usual) * seen[:, 0]
        for t in range(length):
            if t:
                now = (now @ self.step) * seen[:, t]
            scales[t] = now.sum(1, keepdims=True)
            now = forward[t] = now / scales[t]
        back, step = np.ones((count, states)), np.zeros((states, states))
        for t in range(length - 1, 0, -1):
            ahead = back * seen[:, t] / scales[t]
            step += forward[t - 1].T @ ahead
            back = ahead @ self.step.T
            forward[t - 1] *= back
        classes = sequences.T.ravel()
        weights = forward.reshape(-1, states)
        emit = np.stack([np.bincount(classes, weights[:, s], CLASSES) for s in range(states)], axis=1)
        return forward[0][begins].sum(0), step * self.step, emit

    def log10(self, sequences: list[np.ndarray]) -> np.ndarray:
        """The log10 probability of each whole sequence; all advance together, the longest first in line."""
        lengths = np.array([len(x) for x in sequences])
        order = np.argsort(-lengths, kind="stable")
        flat, starts = np.concatenate(sequences), (np.cumsum(lengths) - lengths)[order]
        lengths, total = lengths[order], np.zeros(len(order))
        now = np.broadcast_to(self.start, (len(order), len(self.start)))
        active = len(order) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
        for t, count in enumerate(active):
            now = now[:count] @ self.step if t else now[:count]
            now = now * self.emit[flat[starts[:count] + t]]
            scale = now.sum(1)
            total[:count] += np.log10(scale)
            now /= scale[:, None]
        found = np.empty(len(order))
        found[order] = total
        return found


def train(sequences: DataFrame, states: int, passes: int) -> Model:
    """Baum-Welch over all class sequences (column ``classes``), cut into windows."""
    random = np.random.default_rng(5)
    context = sequences.sparkSession.sparkContext
    size = CLASSES * states

    def class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES)
        for batch in batches:
            found += np.bincount(arrow.text_bytes(batch.column(0))[0].view(np.uint16), minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(found)], ["place", "value"])

    def summed(run) -> np.ndarray:
        rows = sequences.select("classes").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        found = np.zeros(size + states * states + states)
        found[rows["place"].to_numpy()] = rows["value"].to_numpy()
        return found

    totals = summed(class_counts)[:CLASSES]
    emit = totals[:, None] * random.uniform(0.2, 1.8, (CLASSES, states))
    model = Model.from_counts(np.ones(states), np.ones((states, states)) + 9 * states * np.eye(states), emit)
    for _ in range(passes):
        shared = context.broadcast(vars(model))  # plain arrays, so that workers need not have this package

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))]
            now = Model(**shared.value)
            for batch in batches:
                for low in range(0, batch.num_rows, 256):
                    column = batch.column(0).slice(low, 256)
                    data, bounds = arrow.text_bytes(column)
                    classes, bounds = data.view(np.uint16), bounds // 2
                    for windows, begins in cut(classes, bounds):
                        for total, part in zip(found, now.expected_counts(windows, begins), strict=True):
                            total += part
            values = np.concatenate([found[2].ravel(), found[1].ravel(), found[0]])
            places = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values[places])], ["place", "value"])

        found = summed(expected)
        model = Model.from_counts(found[size + states * states :], found[size:-states].reshape(states, states), found[:size].reshape(CLASSES, states))
    return model


def cut(classes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of each sequence, and its rest, grouped by length, with those marked that begin it; all tokens are covered."""
    lengths = np.diff(bounds)
    full = lengths // WINDOW
    number = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
    starts = np.repeat(bounds[:-1], full) + WINDOW * number
    for low in range(0, len(starts), 4096):
        yield classes[starts[low : low + 4096, None] + np.arange(WINDOW)], number[low : low + 4096] == 0
    rest = lengths % WINDOW
    for length in np.unique(rest[rest > 0]):
        chosen = rest == length
        yield classes[(bounds[1:] - rest)[chosen][:, None] + np.arange(length)], full[chosen] == 0


def score(docs: DataFrame, learn: str, text: str = "text", states: int = 8, passes: int = 3) -> DataFrame:
    """Train on the rows where the condition ``learn`` holds and score all rows.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word
    frequencies) and ``score`` (under the hidden Markov model); the text is left
    out. Words are compared with A-Z in lower case. Null and empty texts are
    one end token. Without training rows every word is unknown.
    """
    spark = docs.sparkSession
    shared_dir(spark)  # where checkpoints go
    learnt = docs.filter(F.coalesce(F.expr(learn), F.lit(False)))
    counts = count_words(learnt.select(F.col(text).alias("text"))).checkpoint()
    ends = learnt.count()
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    words = spark.sparkContext.broadcast(vars(known_words(counts, ends)))

    kept = [c for c in docs.columns if c != text]
    numbered = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    names = ["row", "learn", "n_tokens", "n_known", "all_logs", "within_logs", "classes", "cold"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *Words(**words.value).look_up(batch.column(1))], names)

    fields = "n_tokens long, n_known long, all_logs double, within_logs double, classes binary, cold array<long>"
    row = numbered.schema["row"].dataType.simpleString()
    found = numbered.mapInArrow(run, f"row {row}, learn boolean, {fields}").withColumn("number", F.monotonically_increasing_id()).checkpoint()

    model = spark.sparkContext.broadcast(vars(train(found.filter("learn"), states, passes)))

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = [np.frombuffer(x.as_py(), np.uint16) for x in batch.column(1)]
            if sequences:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(Model(**model.value).log10(sequences))], ["number", "sequence_score"])

    sequence_scores = found.select("number", "classes").mapInArrow(likelihood, "number long, sequence_score double")
    rare = (
        found.select("number", F.explode("cold").alias("word"))
        .join(counts, "word")
        .groupBy("number")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    )
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return (
        found.drop("classes", "cold")
        .join(sequence_scores, "number")
        .join(rare, "number", "left")
        .select(
            "row.*",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("all_logs") + logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
            (F.col("sequence_score") + F.col("within_logs") + logs).alias("score"),
        )
    )
