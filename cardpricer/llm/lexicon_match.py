"""Fingerprint documents by the middling words they use (I-Match with randomised lexicons).

Words that most documents share and words that hardly any has say little about
whether two texts are versions of each other. The lexicon holds the words in
between. A document's distinct lexicon words, sorted, are hashed once as a whole
and once for each of many random subsets of the lexicon: a changed word spoils
only the subsets that contain it. The subsets come in several sizes, so that
short texts keep words in the large ones and long texts differ little in the
small ones.

All of it runs as built-in column functions on whole texts, within each row.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpricer.session import shared_dir

#: A word is in the lexicon if this share of all documents has it, from and up to.
BAND = (0.0001, 0.1)
#: With fewer lexicon words than this, a document is fingerprinted by all its words.
LEAST_WORDS = 8
#: The words' hashes deal the lexicon into 16 random parts; each part is hashed whole, and a half, a quarter ... of it.
PARTS, HALVES = 16, (1, 2, 4, 8, 16, 32)
SLOTS = 1 << 16
#: The hash of no words at all.
NO_WORDS = "002A"


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def distinct_words(text: Column) -> Column:
    """Hashes of the distinct runs of letters and digits, whatever their case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def slot(word: Column) -> Column:
    return F.pmod(word, F.lit(SLOTS)).cast("int")


def build_lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """One row with the words that a share of the documents within ``band`` has, in slots by hash.

    Its size has a bound that doesn't grow with the corpus: at most the mean number
    of distinct words in a document, divided by the band's lower end, can be so
    common. Null texts have no words; without documents the lexicon is empty.
    """
    shared_dir(docs.sparkSession)
    least, most = (F.lit(share) * F.col("n_docs") for share in band)
    counts = docs.select(F.explode(distinct_words(F.col(text))).alias("word")).groupBy("word").count()
    common = counts.join(F.broadcast(docs.agg(F.count("*").alias("n_docs"))), F.col("count").between(least, most))
    slots = common.groupBy(slot(F.col("word")).alias("slot")).agg(F.collect_list("word").alias("words"))
    every = docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(slots, "slot", "left")
    entry = F.struct("slot", F.coalesce("words", F.array().cast("array<bigint>")).alias("words"))
    return every.agg(F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["words"]).alias("lexicon")).checkpoint()


def signatures(words: Column) -> Column:
    """A short hash of the sorted words as a whole, and of those in each subset of the lexicon."""

    def short_hash(some: Column) -> Column:
        return F.lpad(F.hex(F.xxhash64(some).bitwiseAND(F.lit(0xFFFF).cast("bigint"))), 4, "0")

    def subsets(part: Column) -> Column:
        inside = F.filter(words, lambda word: word.bitwiseAND(F.lit(PARTS - 1).cast("bigint")) == part)
        masks = F.array(*(F.lit((n - 1) * PARTS).cast("bigint") for n in HALVES))
        return bound(inside, lambda some: F.transform(masks, lambda mask: short_hash(F.filter(some, lambda word: word.bitwiseAND(mask) == 0))))

    parts = F.array(*(F.lit(k).cast("bigint") for k in range(PARTS)))
    return F.concat(F.array(short_hash(words)), F.flatten(F.transform(parts, subsets)))


def add_fingerprint(df: DataFrame, lexicon: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column: hashes of four hex digits, separated by spaces.

    ``lexicon`` comes from ``build_lexicon``, of these or of other documents. Equal
    texts have equal fingerprints, and so have texts that differ only in case,
    punctuation, word order or repeated words. A text without any word is
    fingerprinted as it stands; a null text counts as empty. A column of the same
    name is replaced.
    """
    spark = df.sparkSession
    variable = f"lexicon_{uuid.uuid4().hex}"
    # A variable's value is a constant of the query, sent once, and no row holds a copy.
    spark.sql(f"DECLARE VARIABLE {variable} ARRAY<ARRAY<BIGINT>>")
    spark.sql(f"SET VARIABLE {variable} = (SELECT lexicon FROM {{lexicon}})", lexicon=lexicon)
    slots = F.expr(f"session.{variable}")

    def chosen(words: Column) -> Column:
        known = F.filter(words, lambda word: F.array_contains(F.element_at(slots, slot(word) + 1), word))
        return bound(known, lambda some: F.when(F.size(some) >= LEAST_WORDS, some).otherwise(words))

    def all_words(whole: Column) -> Column:
        return bound(distinct_words(whole), lambda found: F.when(F.size(found) > 0, chosen(found)).otherwise(F.array(F.xxhash64(whole))))

    words = F.sort_array(bound(F.coalesce(F.col(text), F.lit("")), all_words))
    found = df.withColumn(name, F.array_join(bound(words, signatures), " "))
    spark.sql(f"DROP TEMPORARY VARIABLE {variable}")
    return found


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes, 0 to 1, among the subsets of which either text has a word."""
    pairs = F.arrays_zip(F.split(one, " ").alias("a"), F.split(other, " ").alias("b"))
    used = F.filter(pairs, lambda x: (x["a"] != NO_WORDS) | (x["b"] != NO_WORDS))
    return bound(used, lambda some: F.size(F.filter(some, lambda x: x["a"] == x["b"])) / F.size(some))
