"""Filter documents by quality rules whose limits adapt to each language and source."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpricer.llm import arrow
from cardpricer.session import shared_dir

SYMBOLS = arrow.table(b"#*$%&|<>")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def distinct_in(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, group and count of each distinct (row, hash)."""
    keys = arrow.mix(hashes + arrow.mix(rows.astype(np.uint64) + np.uint64(1)))
    return np.unique(keys, return_index=True, return_inverse=True, return_counts=True)[1:]


def text_counts(column: pa.Array) -> list[pa.Array]:
    """The counts named in ``COUNTS`` for each text, from all of it."""
    text, bounds = arrow.text_bytes(column)
    size = len(column)

    def per_text(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    in_word = arrow.IN_WORD[text]
    hashes, first = arrow.words(text, bounds)
    n_words = np.diff(first)
    rows = np.repeat(np.arange(size), n_words)

    windows = arrow.ngrams(hashes, 3)
    inside = np.flatnonzero(rows[: len(windows)] == rows[2:]) if len(windows) else np.zeros(0, int)
    _, group, count = distinct_in(rows[inside], windows[inside])
    again = inside[count[group] > 1]
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[again + k] = True

    starts, ends = arrow.runs(text, bounds, arrow.IN_LINE)
    sums = np.concatenate([[0], np.cumsum(in_word, dtype=np.int64)])
    filled = sums[ends] > sums[starts]
    lines = np.searchsorted(bounds, starts[filled], side="right") - 1
    once = lines[distinct_in(lines, arrow.run_hashes(text, starts, ends)[filled])[0]]
    n_lines = np.bincount(lines, minlength=size)

    found = (
        n_words,
        per_text(in_word & ((text & 0xC0) != 0x80)),
        per_text(SYMBOLS[text]),
        n_lines,
        n_lines - np.bincount(once, minlength=size),
        np.bincount(rows[repeated], minlength=size),
    )
    return [pa.array(x, pa.int64()) for x in found]


def count_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each text; null and empty texts count nothing."""
    return arrow.add_columns(df, text, [T.StructField(x, T.LongType()) for x in COUNTS], text_counts)


#: Rates compared with other documents: name, expression, the least distance from the median that counts as odd, the upper
#: quantile that the spread is measured to, and how many times that spread is normal. Most texts repeat nothing, so for
#: repetition the spread shows only further up.
RATES = (
    ("symbol_rate", "n_symbols / greatest(word_chars, 1)", 0.02, 0.75, 8),
    ("dup_line_rate", "n_dup_lines / greatest(n_lines, 1)", 0.2, 0.93, 10),
    ("repeat_rate", "n_repeat_words / greatest(n_words, 1)", 0.2, 0.93, 10),
    ("word_length", "word_chars / greatest(n_words, 1)", 1.5, 0.75, 8),
)
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def adaptive_limits(counted: DataFrame, groups: tuple[str, str], least_rows: int) -> DataFrame:
    """Lowest and highest normal value of each rate, for every pair of group values.

    Quantile sketches of all documents that pass the base rules are built per
    pair and merged upwards: a pair with fewer than ``least_rows`` of them uses
    the sketch of its first group, and that failing, the sketch of all.
    """
    first, _ = groups
    passing = ~F.expr(BASE_FAILED)
    names = [name for name, *_ in RATES]
    sketches = [F.kll_sketch_agg_double(F.when(passing, F.expr(rate).cast("double"))).alias(name) for name, rate, *_ in RATES]
    pairs = counted.groupBy(*groups).agg(F.count_if(passing).alias("n"), *sketches)

    def merged(suffix: str) -> list[Column]:
        return [F.sum("n").alias(f"n{suffix}"), *(F.kll_merge_agg_double(x).alias(x + suffix) for x in names)]

    wider = pairs.groupBy(F.col(first).alias("_first")).agg(*merged("_first"))
    limits = pairs.join(wider, F.col(first).eqNullSafe(F.col("_first"))).crossJoin(F.broadcast(pairs.agg(*merged("_all"))))

    def limit(name: str, least: float, upper: float, spread: float) -> Column:
        sketch = F.when(F.col("n") >= least_rows, F.col(name)).when(F.col("n_first") >= least_rows, F.col(f"{name}_first")).otherwise(F.col(f"{name}_all"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, upper))
        reach = F.greatest((high - low) * spread, F.lit(least))
        return F.when(F.col("n_all") > 0, F.struct((middle - reach).alias("low"), (middle + reach).alias("high"))).alias(f"{name}_limits")

    return limits.select(*groups, *(limit(name, *rule) for name, _, *rule in RATES))


def judge(
    df: DataFrame, text: str = "text", groups: tuple[str, str] = ("lang", "source"), least_rows: int = 200
) -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept``; the text itself is left out.

    A document is kept if it passes the base rules and each of its rates lies
    within its language's and source's limits: the median, give or take a
    multiple of the distance between the lower quartile and the upper quantile in
    ``RATES``, and at least the distance there. What more documents have than lie
    above that quantile counts as normal in their group. Null is a group of its
    own; null and empty texts fail the base rules. Columns of the added names are
    replaced.
    """
    shared_dir(df.sparkSession)  # where checkpoints go
    counted = count_texts(df, text).drop(text).checkpoint()
    limits = adaptive_limits(counted, groups, least_rows).withColumnsRenamed({x: f"_{x}" for x in groups})
    same = F.col(groups[0]).eqNullSafe(F.col(f"_{groups[0]}")) & F.col(groups[1]).eqNullSafe(F.col(f"_{groups[1]}"))
    normal = [F.expr(rate).between(F.col(f"{name}_limits.low"), F.col(f"{name}_limits.high")) for name, rate, *_ in RATES]
    kept = ~F.col("base_failed") & F.coalesce(reduce(Column.__and__, normal), F.lit(False))
    return (
        counted.join(limits, same, "left")
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", kept)
        .select(*(c for c in counted.columns if c not in ("base_failed", "kept")), "base_failed", "kept")
    )
