"""Rules-text tokens, vocabulary and fixed-length encodings, as column operators.

Tokenising is one JVM regular expression per row (``regexp_extract_all``), so
it runs inside the scan's generated code. The vocabulary is a grouped count
of exploded tokens; ids are assigned over the distinct tokens, range
partitioned so no single task numbers the whole vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import log1p_price
from ..functions.ranking import global_row_number, values_at_ranks_from_counts, rank_of_quantile

# Game symbols kept whole by the tokenizer, lower-cased.
DOMAIN_SYMBOLS = [
    "{w}", "{u}", "{b}", "{r}", "{g}", "{c}", "{x}", "{t}",
    "{1}", "{2}", "{3}", "{4}", "{5}", "{6}", "{7}", "{8}", "{9}", "{10}",
]
# Game keywords kept whole by the tokenizer, lower-cased; two are two words long.
DOMAIN_KEYWORDS = [
    "prowess", "trample", "flying", "lifelink", "deathtouch", "vigilance", "hexproof",
    "indestructible", "haste", "first strike", "double strike", "flash", "menace", "reach",
    "scry", "mill", "exile",
]
DOMAIN_TERMS = DOMAIN_SYMBOLS + DOMAIN_KEYWORDS

# Special markers and their fixed ids.
MARKERS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
PAD, UNK, CLS, SEP = 0, 1, 2, 3
FIRST_CORPUS_ID = len(MARKERS) + len(DOMAIN_TERMS)

#: Vocabularies of up to this many tokens (some MB) are sent to the tasks, larger ones are joined.
SENT_TOKENS = 200_000

# White space: tab, line breaks, space separators (no-break spaces too), next line.
_WS = r"\t\n\x0B\f\r\x{85}\p{Z}"


def token_pattern(terms: list[str] = DOMAIN_TERMS) -> str:
    """Java regex: the longest domain term at a position, else a run of letters and
    digits that stops where a term starts, else one other non-space character."""
    alternatives = "|".join(re.escape(t).replace("\\ ", " ") for t in sorted(terms, key=len, reverse=True))
    terms_group = f"(?:{alternatives})"
    return f"{terms_group}|(?:(?!{terms_group})[\\p{{L}}\\p{{N}}])+|[^\\p{{L}}\\p{{N}}{_WS}]"


TOKEN_PATTERN = token_pattern()


def tokenize(text: Column) -> Column:
    """Uncased tokens of a text in text order; null or empty text gives an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(TOKEN_PATTERN), 0)


def tokenize_rows(latest: DataFrame) -> DataFrame:
    return latest.select("id", tokenize(F.col("oracle_text")).alias("tokens"))


def build_vocabulary(tokens: DataFrame) -> DataFrame:
    """Markers (ids 0-3, count 0), domain terms (ids 4-38) and then corpus tokens by
    descending count, then code-point order, from id 39."""
    spark = tokens.sparkSession
    # Token counts feed the fixed ids, the corpus ids and their numbering:
    # materialise them once rather than re-tokenising the corpus per use.
    counts = (
        tokens.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
        .checkpoint()
    )
    fixed = spark.createDataFrame(
        [(m, i) for i, m in enumerate(MARKERS)]
        + [(t, len(MARKERS) + i) for i, t in enumerate(DOMAIN_TERMS)],
        "token string, token_id int",
    )
    fixed_counts = fixed.join(counts, "token", "left").select(
        "token", "token_id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )
    rest = counts.join(F.broadcast(fixed.select("token")), "token", "left_anti")
    numbered = global_row_number(
        rest, [F.desc("count"), F.asc("token")], "token_id", start=FIRST_CORPUS_ID
    )
    return fixed_counts.unionByName(numbered.select("token", "token_id", "count"))


def encode(tokens: DataFrame, vocabulary: DataFrame, max_length: int = 128, most_sent: int = SENT_TOKENS) -> DataFrame:
    """``[CLS]``, the ids of the first ``max_length - 2`` tokens, ``[SEP]``, then ``[PAD]``;
    the mask is 1 up to ``[SEP]``. Unknown tokens map to ``[UNK]``.

    A vocabulary of up to ``most_sent`` tokens is looked up where the rows are,
    without a shuffle; a larger one is joined.
    """
    found = vocabulary.select("token", "token_id").limit(most_sent + 1).toArrow()
    if found.num_rows > most_sent:
        return encode_by_join(tokens, vocabulary, max_length)
    known, known_ids = found.column(0).combine_chunks(), found.column(1).to_numpy().astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            place = pc.index_in(batch.column(1).flatten(), value_set=known.cast(batch.column(1).type.value_type))
            place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False)
            at = np.arange(max_length)
            ids = np.full((len(n), max_length), PAD, np.int32)
            ids[:, 0] = CLS
            ids[(at > 0) & (at <= n[:, None])] = np.where(place < 0, UNK, known_ids[place]) if len(known_ids) else UNK
            ids[np.arange(len(n)), n + 1] = SEP
            mask = (at < n[:, None] + 2).astype(np.int32)
            starts = pa.array(np.arange(len(n) + 1, dtype=np.int32) * max_length)
            lists = [pa.ListArray.from_arrays(starts, pa.array(x.ravel())) for x in (ids, mask)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["id", "input_ids", "attention_mask"])

    body = tokens.select("id", F.slice("tokens", 1, max_length - 2).alias("tokens"))
    id_type = tokens.schema["id"].dataType.simpleString()
    return body.mapInArrow(run, f"id {id_type}, input_ids array<int>, attention_mask array<int>")


def encode_by_join(tokens: DataFrame, vocabulary: DataFrame, max_length: int = 128) -> DataFrame:
    """The same encodings with a vocabulary of any size.

    Tokens are exploded with their positions, joined to the vocabulary and regrouped per id.
    """
    body_len = max_length - 2
    exploded = tokens.select("id", F.posexplode_outer(F.slice("tokens", 1, body_len)).alias("pos", "token"))
    joined = exploded.join(vocabulary.select("token", "token_id"), "token", "left")
    pair = F.when(
        F.col("pos").isNotNull(), F.struct("pos", F.coalesce("token_id", F.lit(UNK)).alias("tid"))
    )
    grouped = joined.groupBy("id").agg(F.array_sort(F.collect_list(pair)).alias("_pairs"))
    body = F.transform("_pairs", lambda p: p["tid"])
    n = F.size("_pairs")
    ids = F.concat(
        F.array(F.lit(CLS)), body, F.array(F.lit(SEP)), F.array_repeat(F.lit(PAD), F.lit(body_len) - n)
    )
    mask = F.concat(F.array_repeat(F.lit(1), n + 2), F.array_repeat(F.lit(0), F.lit(body_len) - n))
    return grouped.select("id", ids.cast("array<int>").alias("input_ids"), mask.cast("array<int>").alias("attention_mask"))


def encode_with_target(latest: DataFrame, vocabulary: DataFrame, max_length: int = 128) -> DataFrame:
    enc = encode(tokenize_rows(latest), vocabulary, max_length)
    target = latest.select("id", log1p_price("price_usd").alias("target"))
    return enc.join(target, "id")


def truncation_report(tokens: DataFrame, max_length: int = 128) -> DataFrame:
    """Token counts of the texts and how many exceed the room left by the two markers."""
    n = F.size("tokens")
    return tokens.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(n > max_length - 2).alias("n_truncated"),
        F.coalesce(F.max(n), F.lit(0)).cast("int").alias("max_tokens"),
        F.avg(n).alias("mean_tokens"),
    )


def keyword_price_lift(latest: DataFrame) -> DataFrame:
    """Median current price of printings with and without each keyword, and their ratio.

    Both medians come from price histograms: the per-keyword histogram of rows
    having it, and its complement against the all-rows histogram (one row per
    keyword and distinct price), so no group of rows is ever sorted.
    """
    rows = latest.select(
        F.col("price_usd").cast("double").alias("price"), tokenize(F.col("oracle_text")).alias("tokens")
    )
    kw_array = F.array(*[F.lit(k) for k in DOMAIN_KEYWORDS])
    has = rows.select(
        "price",
        F.explode(F.array_distinct(F.array_intersect("tokens", kw_array))).alias("keyword"),
    )
    with_hist = has.groupBy("keyword", "price").agg(F.count(F.lit(1)).alias("_with"))
    all_hist = rows.groupBy("price").agg(F.count(F.lit(1)).alias("_all"))
    per_kw = all_hist.select("price", "_all", F.explode(kw_array).alias("keyword"))
    combined = per_kw.join(with_hist, ["keyword", "price"], "left").select(
        "keyword",
        "price",
        F.coalesce("_with", F.lit(0)).alias("_with"),
        (F.col("_all") - F.coalesce("_with", F.lit(0))).alias("_without"),
    )
    median = {"median": lambda n: rank_of_quantile(n, 1, 2)}
    w = values_at_ranks_from_counts(combined, ["keyword"], "price", "_with", median, "n_with")
    wo = values_at_ranks_from_counts(combined, ["keyword"], "price", "_without", median, "n_without")
    keywords = latest.sparkSession.range(1).select(F.explode(kw_array).alias("keyword"))
    out = (
        keywords.join(w.withColumnRenamed("median", "median_with"), "keyword", "left")
        .join(wo.withColumnRenamed("median", "median_without"), "keyword", "left")
        .fillna(0, ["n_with", "n_without"])
    )
    lift = F.when(
        F.col("median_with").isNotNull()
        & F.col("median_without").isNotNull()
        & (F.col("median_without") != 0),
        F.col("median_with") / F.col("median_without"),
    )
    return out.select(
        "keyword", "n_with", "n_without", "median_with", "median_without", lift.alias("lift")
    )
