"""Identify each document's language by weighing its text, its markup and where it comes from.

Letter trigrams give the likelihood of the text in each language. The declared
language is evidence as strong as declarations prove right over the corpus.
The prior is the host's mix of languages, smoothed towards that of its address
suffix, and that towards the whole corpus, so that a host with few documents
follows its neighbours. All counts are grouped aggregates over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpricer.llm import arrow

UNKNOWN = "und"
#: A language counts if this many documents are declared to be in it, and this share of those with a declaration.
LEAST_DECLARED, LEAST_SHARE = 10, 0.0001
BUCKETS = 1 << 16
LETTERS = np.array([b if b >= 128 else b | 32 if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for the three letters from each byte on, and document bounds; ``BUCKETS`` where there are none."""
    text, bounds = arrow.text_bytes(column)
    letters = np.concatenate([LETTERS[text], np.full(2, 32, np.uint32)])
    codes = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    found = (codes * np.uint32(2654435761)) >> np.uint32(16)
    found[codes == 0x202020] = BUCKETS
    ends = bounds[1:][np.diff(bounds) > 0]
    found[ends - 1] = BUCKETS
    found[np.maximum(ends - 2, 0)] = BUCKETS
    return found, bounds


def declared_languages(declared: DataFrame) -> tuple[str, ...]:
    """The languages that enough documents are declared to be in; the share bounds their number."""
    counts = declared.filter("_declared IS NOT NULL").groupBy("_declared").count()
    enough = F.greatest(F.lit(LEAST_DECLARED), F.col("all") * LEAST_SHARE)
    counts = counts.crossJoin(F.broadcast(counts.agg(F.sum("count").alias("all")))).filter(F.col("count") >= enough)
    return tuple(sorted(r["_declared"] for r in counts.select("_declared").collect()))


def fit_text_model(df: DataFrame, text: str, declared: Column, languages: tuple[str, ...]) -> np.ndarray:
    """Log probability of each bucket per language, from all documents declared to be in it; last, a flat one for none."""
    number = F.array_position(F.array(*map(F.lit, languages)), declared) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in arrow.slices(batches, "text"):
            buckets, bounds = grams(batch.column(1))
            keys = np.repeat(batch.column(0).to_numpy(), np.diff(bounds)) * (BUCKETS + 1) + buckets
            found += np.bincount(keys, minlength=found.size).reshape(found.shape)
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found.ravel()[places])], ["place", "count"])

    labelled = df.select(number.alias("number"), F.col(text).alias("text")).filter("number >= 0")
    rows = labelled.mapInArrow(count, "place long, count long").groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full(len(languages) * (BUCKETS + 1), 0.1)
    counts[rows["place"].to_numpy()] += rows["count"].to_numpy()
    counts = counts.reshape(len(languages), -1)[:, :BUCKETS]
    logs = np.log(counts / counts.sum(1, keepdims=True))
    logs = np.vstack([logs, np.full(BUCKETS, -np.log(BUCKETS))])
    return np.hstack([logs, np.zeros((len(logs), 1))]).astype(np.float32)


def text_evidence(df: DataFrame, text: str, model: np.ndarray) -> DataFrame:
    """Add ``_text``: the log likelihood per language, last that of none; a third of the sum, as trigrams overlap."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        buckets, bounds = grams(column)
        filled = np.diff(bounds) > 0
        sums = np.zeros((len(column), len(shared.value)))
        if filled.any():
            for k, logs in enumerate(shared.value):
                sums[filled, k] = np.add.reduceat(logs[buckets], bounds[:-1][filled], dtype=np.float64) / 3
        places = np.arange(len(column) + 1, dtype=np.int32) * sums.shape[1]
        return [pa.ListArray.from_arrays(pa.array(places), pa.array(sums.ravel()))]

    return arrow.add_columns(df, text, [T.StructField("_text", T.ArrayType(T.DoubleType()))], compute)


def priors(scored: DataFrame, languages: tuple[str, ...], strength: float) -> DataFrame:
    """Per suffix and host: the smoothed share of each language, and how often declarations agree with texts."""
    counts = [f"_n{k}" for k in range(len(languages))]
    best = F.array_position("_text", F.array_max("_text"))
    agrees = F.get(F.array(*map(F.lit, languages)), (best - 1).cast("int")) == F.col("_declared")
    hosts = scored.groupBy("_suffix", "_host").agg(
        *(F.count_if(best == k + 1).alias(c) for k, c in enumerate(counts)),
        F.count_if(agrees).alias("_agree"),
        F.count(F.when(F.col("_declared").isin(*languages), 1)).alias("_said"),
    )
    suffixes = hosts.groupBy(F.col("_suffix").alias("_of")).agg(*(F.sum(c).alias(f"{c}s") for c in counts))
    whole = hosts.agg(*(F.sum(c).alias(f"{c}a") for c in counts), F.sum("_agree").alias("_agrees"), F.sum("_said").alias("_saids"))

    def total(mark: str) -> Column:
        return reduce(Column.__add__, (F.col(c + mark) for c in counts))

    def share(count: str) -> Column:
        everywhere = (F.col(f"{count}a") + 1) / (total("a") + len(counts))
        suffix = (F.col(f"{count}s") + everywhere * strength) / (total("s") + strength)
        return (F.col(count) + suffix * strength) / (total("") + strength)

    trust = (F.col("_agrees") + 1) / (F.col("_saids") + 2)
    return (
        hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_of")))
        .crossJoin(F.broadcast(whole))
        .select(F.col("_suffix").alias("_at"), F.col("_host").alias("_by"), F.array(*map(share, counts)).alias("_prior"), trust.alias("_trust"))
    )


def identify(
    df: DataFrame,
    text: str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    suffix: Column | None = None,
    languages: tuple[str, ...] | None = None,
    strength: float = 20.0,
) -> DataFrame:
    """Add ``language`` and ``confidence``, its posterior probability.

    ``declared``, ``host`` and ``suffix`` are optional evidence; where they are
    null or name a language that isn't asked for, the rest decides. A text
    that fits none of the languages, or has no letters (null and empty texts
    too), is ``und``. The declared languages also label the texts from which
    the likelihoods are counted. ``languages`` are by default all that enough
    documents declare; if there are none, every text is ``und``.
    """
    nothing = F.lit(None).cast("string")
    given = {"_declared": declared, "_host": host, "_suffix": suffix}
    columns = [c for c in df.columns if c not in ("language", "confidence")]
    known = df.select(*columns, *((nothing if value is None else value).alias(name) for name, value in given.items()))
    languages = languages or declared_languages(known.select("_declared"))
    if not languages:
        return known.select(*columns, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"))
    model = fit_text_model(known, text, F.col("_declared"), languages)
    scored = text_evidence(known, text, model)

    def declaration(language: str) -> Column:
        said = F.col("_declared")
        return F.when(said == language, F.log("_trust")).when(said.isin(*languages), F.log((1 - F.col("_trust")) / max(1, len(languages) - 1))).otherwise(0.0)

    evidence = [F.col("_text")[k] + declaration(x) + F.log(F.col("_prior")[k]) for k, x in enumerate(languages)]
    evidence.append(F.col("_text")[len(languages)] + F.log(F.lit(0.01)))
    weights = F.transform("_logs", lambda x: F.exp(x - F.array_max("_logs")))
    place = F.array_position("_logs", F.array_max("_logs")).cast("int")
    lettered = F.col("_text")[0] != 0
    return (
        scored.join(priors(scored, languages, strength), F.col("_host").eqNullSafe(F.col("_by")) & F.col("_suffix").eqNullSafe(F.col("_at")))
        .withColumn("_logs", F.array(*evidence))
        .select(
            *columns,
            F.when(lettered, F.array(*map(F.lit, (*languages, UNKNOWN)))[place - 1]).otherwise(UNKNOWN).alias("language"),
            F.when(lettered, 1 / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)).otherwise(0.0).alias("confidence"),
        )
    )
