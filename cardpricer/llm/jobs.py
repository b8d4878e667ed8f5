"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Each job runs one operator of this package over a whole table with production
settings and reports per row what it decided, with digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpricer.llm import bpe, hmm, jaccard_join, language, line_dedup, mixing, pii, quality, sharding, topk


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its output shard."""
    return sharding.place(table(spark, folder, "documents"), "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them."""
    tokenizer = word_tokenizer()
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of sources with weights 1, 2, 3 takes, and for which shards."""
    sized, plan = mixing.plan_mix(table(spark, folder, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.with_plan(sized, plan).select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken, "source", "shards")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = pii.find_spans(table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("pii", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE]
    return found.select("doc_id", *counts, F.sha2(listed(of(*pii.BASE)), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether quality rules keep it."""
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model of the six sevenths that a hash of the id selects."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return hmm.score(docs.select("doc_id", held_out.alias("held_out"), "text"), learn="not held_out")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_dedup.remove_repeats(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = language.identify(docs, declared=F.col("lang"), host=F.col("source"))
    return found.select("doc_id", "lang", "source", "language", "confidence", (F.col("language") != language.UNKNOWN).alias("kept"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, its markup and its address."""
    hidden = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[#\w]+;"
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    pages = table(spark, folder, "pages").select(
        "page_id",
        "url",
        F.regexp_replace("html", hidden, " ").alias("text"),
        F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1)).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
    )
    suffix = F.substring_index("host", ".", -1)
    found = language.identify(pages, declared=F.col("declared"), host=F.col("host"), suffix=suffix)
    return found.select("page_id", "url", "declared", "language", "confidence")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest id."""
    return jaccard_join.group_similar(table(spark, folder, "documents"))
