"""Find for each card a cheaper one with nearly the same rules text.

Two texts are alike if the distinct tokens they share are at least four fifths of
those that either has. Cards with equal token sets are handled as one, as only the
cheapest of them can be an alternative. Two different sets that are alike must share
one of their rarest tokens and be of similar size, so sets meet only in groups of
one token and a range of sizes. Each group compares its sets with matrix products, and
hands on only the best alternative of each set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .text import build_vocabulary, tokenize

#: Sets of a group that are held together; larger groups meet part by part.
PART_SETS = 8192
#: Sets compared with all others of their group at once.
ROWS_COMPARED = 256
#: Sizes of like sets differ by a quarter at most, so they lie in the same range or in neighbouring ones.
SIZE_RANGE = 1.26


def least_shared(n: Column) -> Column:
    """Tokens that a set of ``n`` shares at least with any set it is like: four fifths of ``n``, rounded up."""
    return F.floor((n * 4 + 4) / 5).cast("int")


def token_sets(latest: DataFrame) -> DataFrame:
    """One row per card with text: its lowest price and the distinct tokens of its lowest printing id."""
    cards = latest.where("oracle_id IS NOT NULL").groupBy("oracle_id").agg(
        F.min(F.col("price_usd").cast("double")).alias("usd"), F.min_by("oracle_text", "id").alias("text")
    )
    return cards.select("oracle_id", "usd", F.array_sort(F.array_distinct(tokenize(F.col("text")))).alias("tokens")).where(F.size("tokens") > 0)


def best_in_group(sets: pd.DataFrame) -> pd.DataFrame:
    """For each set (key, usd, ids) the best alternative among the others, if there is one."""
    sets = sets.sort_values(["usd", "key"])
    keys, usd, n = sets["key"].to_numpy(), sets["usd"].to_numpy(), sets["ids"].str.len().to_numpy()
    tokens, place = np.unique(np.concatenate(sets["ids"].to_numpy()), return_inverse=True)
    has = np.zeros((len(sets), len(tokens)), np.float32)
    has[np.repeat(np.arange(len(sets)), n), place] = 1
    cheaper = np.searchsorted(usd, usd)  # so many sets cost less
    found = []
    for start in range(0, len(sets), ROWS_COMPARED):
        rows = np.arange(start, min(start + ROWS_COMPARED, len(sets)))
        end = cheaper[rows[-1]]
        if end:
            shared = has[rows] @ has[:end].T
            similarity = shared / (n[rows, None] + n[:end] - shared.astype(np.float64))
            similarity[np.arange(end) >= cheaper[rows, None]] = 0
            best = similarity.argmax(axis=1)  # the first of equals, which is the cheapest
            similarity = similarity[np.arange(len(rows)), best]
            like = similarity >= 0.8
            found.append((keys[rows[like]], similarity[like], usd[best[like]], keys[best[like]]))
    columns = [np.concatenate(c) for c in zip(*found)] or [[]] * 4
    return pd.DataFrame(dict(zip(["key", "similarity", "alt_usd", "alt_key"], columns)))


def similar_and_cheaper(sets: DataFrame) -> DataFrame:
    """For each set (key, usd, tokens) the most similar set with a lower price, then the cheapest, then the lowest key."""
    vocabulary = build_vocabulary(sets.select("key", "tokens")).select("token", "token_id")
    numbered = sets.select("key", F.explode("tokens").alias("token")).join(vocabulary, "token")
    # Ids rise as tokens get rarer, so the rarest come first here.
    numbered = numbered.groupBy("key").agg(F.sort_array(F.collect_list("token_id"), asc=False).alias("ids"))
    numbered = numbered.join(sets.select("key", "usd"), "key").withColumn("n", F.size("ids")).checkpoint()
    rarest = F.explode(F.slice("ids", F.lit(1), F.col("n") - least_shared(F.col("n")) + 1)).alias("token_id")
    sizes = F.floor(F.log("n") / F.log(F.lit(SIZE_RANGE)))
    listed = numbered.where("usd IS NOT NULL").select("key", "usd", "ids", sizes.alias("own"), rarest)
    listed = listed.select("*", F.explode(F.array(F.col("own"), F.col("own") - 1)).alias("sizes"))
    groups = listed.groupBy("token_id", "sizes").agg(F.ceil(F.count("*") / PART_SETS).alias("parts"), F.min(F.col("own") - F.col("sizes")).alias("least"))
    # Sets of the larger sizes alone meet in the next group.
    placed = listed.join(groups.where("least = 0"), ["token_id", "sizes"]).withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = placed.groupBy("token_id", "sizes", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    key = numbered.schema["key"].dataType.simpleString()
    like = met.applyInPandas(best_in_group, f"key {key}, similarity double, alt_usd double, alt_key {key}")
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "alt_usd", "alt_key"))
    return like.groupBy("key").agg(best.alias("best")).select("key", (-F.col("best.order")).alias("similarity"), "best.alt_usd", "best.alt_key")


def budget_alternatives(latest: DataFrame) -> DataFrame:
    """One row per card with a cheaper card like it: the most similar, then the cheapest, then the lowest oracle_id.

    ``latest`` has id, oracle_id, price_usd and oracle_text of the current
    printings. Cards without any token in their text are left out.
    """
    shared_dir(latest.sparkSession)
    cards = token_sets(latest).checkpoint()
    sets = cards.groupBy("tokens").agg(F.min(F.struct("usd", "oracle_id")).alias("first"))
    sets = sets.select("tokens", F.col("first.oracle_id").alias("key"), "first.usd").checkpoint()
    others = similar_and_cheaper(sets)
    placed = cards.join(sets.select("tokens", "key", F.col("usd").alias("set_usd")), "tokens").join(others, "key", "left")
    same = F.col("usd") > F.col("set_usd")  # a cheaper card has the same tokens
    return placed.select(
        "oracle_id",
        F.when(same, F.col("key")).otherwise(F.col("alt_key")).alias("alt_oracle_id"),
        F.when(same, 1.0).otherwise(F.col("similarity")).alias("similarity"),
        "usd",
        F.when(same, F.col("set_usd")).otherwise(F.col("alt_usd")).alias("alt_usd"),
    ).where("alt_oracle_id IS NOT NULL")
