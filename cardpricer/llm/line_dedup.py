"""Remove passages of lines that repeat anywhere in a corpus, keeping the first.

A passage counts if it has several lines with text, or a long one, and enough
characters. Each text is covered with the shortest passages that count: one from
every line on, one up to every line. A longer passage repeats just where the
short ones in it do, so together these cover it to its first and last line.
Hashes find candidates; a passage goes only if its text equals an earlier one
byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpricer.llm import arrow


def shortest_passages(column: pa.Array, least: int, long_line: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of each; a place is the first line's number times 2^32 plus the last one's."""
    text, bounds = arrow.text_bytes(column)
    starts, ends = arrow.runs(text, bounds, arrow.IN_LINE)
    visible = np.flatnonzero(arrow.IN_WORD[text])
    low, high = np.searchsorted(visible, starts), np.searchsorted(visible, ends)
    starts, ends, low, high = (x[high > low] for x in (starts, ends, low, high))
    chars = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    size = chars[visible[high - 1] + 1] - chars[visible[low]]
    rows = np.searchsorted(bounds, starts, side="right") - 1

    count = len(starts)
    each, long = np.arange(count), np.flatnonzero(size >= long_line)
    sums = np.concatenate([[0], np.cumsum(size + 1)])
    enough = np.maximum(each + 1, np.searchsorted(sums, sums[:-1] + least + 1) - 1)
    last = np.minimum(enough, np.append(long, count)[np.searchsorted(long, each)])
    enough = np.minimum(each - 1, np.searchsorted(sums, sums[1:] - least - 1, side="right") - 1)
    first = np.maximum(enough, np.append(-1, long)[np.searchsorted(long, each, side="right")])
    pairs = np.concatenate([np.stack([each, last]), np.stack([first, each])], axis=1)
    pairs = pairs[:, (pairs[0] >= 0) & (pairs[1] < count)]
    pairs = pairs[:, rows[pairs[0]] == rows[pairs[1]]]
    first, last = np.divmod(np.unique(pairs[0] * count + pairs[1]), max(count, 1))

    breaks = np.concatenate([[0], np.cumsum(text == 10)])
    number = breaks[starts] - breaks[bounds[rows]]
    return rows[first], (number[first] << 32) + number[last], arrow.run_hashes(text, starts[first], ends[last]).view(np.int64)


def find_passages(texts: DataFrame, least: int, long_line: int) -> DataFrame:
    """Rows (row, place, hash) of the shortest passages in ``texts`` (row, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches, "text"):
            rows, places, hashes = shortest_passages(batch.column(1), least, long_line)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(places), pa.array(hashes)], ["row", "place", "hash"])

    return texts.mapInArrow(run, f"row {texts.schema['row'].dataType.simpleString()}, place long, hash long")


def first_line(place: Column) -> Column:
    return F.shiftright(place, 32).cast("int")


def last_line(place: Column) -> Column:
    return place.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def without(text: Column, places: Column) -> Column:
    """What is left (text) and how many separate passages went (removed); neither end of ``places`` may step back."""

    def cut(x: Column) -> Column:
        lines, gone = x["lines"], x["gone"]

        def after(k: Column) -> Column:
            return F.coalesce(last_line(F.get(gone, k - 1)) + 1, F.lit(0))

        def between(k: Column) -> Column:
            stop = F.coalesce(first_line(F.get(gone, k)), F.size(lines))
            return F.slice(lines, after(k) + 1, F.greatest(stop - after(k), F.lit(0)))

        kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), between)), "\n")
        apart = F.filter(gone, lambda place, k: (k == 0) | (first_line(place) > after(k)))
        return F.struct(F.when(kept.rlike(r"\S"), kept).otherwise("").alias("text"), F.size(apart).alias("removed"))

    return F.transform(F.array(F.struct(F.split(text, "\n", -1).alias("lines"), F.array_sort(places).alias("gone"))), cut)[0]


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", long_line: int = 100, least: int = 40) -> DataFrame:
    """Replace ``text`` by what is left of it and add ``removed_chunks``, the number of passages that went.

    A passage counts if it has several lines with text, or one of at least
    ``long_line`` characters, and at least ``least`` characters in all, without
    white space at the ends of lines. Of equal passages the one with the
    smallest key, then the first in its text, stays. A document made of repeats
    alone keeps an empty text. Rows that are equal in key and text are one
    document, so neither loses text to the other. Null texts stay null.
    """
    columns = [c for c in df.columns if c != "removed_chunks"]
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    texts = df.select(row.alias("row"), F.col(text).alias("text"))
    found = find_passages(texts, least, long_line)
    repeated = found.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    suspects = found.join(repeated, "hash").groupBy("row").agg(F.collect_set("place").alias("places"))

    def passage(lines: Column, place: Column) -> Column:
        return F.array_join(F.slice(lines, first_line(place) + 1, last_line(place) - first_line(place) + 1), "\n")

    here = F.transform("places", lambda place: F.struct(place.alias("place"), passage(F.col("lines"), place).alias("passage")))
    candidates = texts.join(suspects, "row").withColumn("lines", F.split("text", "\n", -1)).select("row", F.explode(here).alias("x")).select("row", "x.*")
    first = candidates.groupBy("passage").agg(F.min(F.struct("row", "place")).alias("first")).select("first.*")
    stay = first.groupBy("row").agg(F.collect_set("place").alias("stay"))
    gone = suspects.join(stay, "row", "left").select(
        F.col("row").alias("_row"), F.array_except("places", F.coalesce("stay", F.array().cast("array<bigint>"))).alias("_gone")
    )
    left = F.when(F.col("_gone").isNotNull(), without(F.col(text), F.col("_gone")))
    joined = df.join(gone.filter(F.size("_gone") > 0), row == F.col("_row"), "left").withColumn("_left", left)
    return joined.select(
        *(F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.col("_left.text")).alias(text) if c == text else df[c] for c in columns),
        F.coalesce("_left.removed", F.lit(0)).alias("removed_chunks"),
    )
