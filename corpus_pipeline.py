"""Prepare a training corpus: from raw documents to token ids of a deduplicated, mixed set.

Each stage takes (spark, docs, folder) and works on all rows that the one
before kept. ``run`` writes every stage's result to the shared folder and reads
it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpricer.llm import bpe, jaccard_join, jobs, language, line_dedup, mixing
from cardpricer.session import run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in a known language, and correct ``lang`` to it."""
    found = language.identify(docs, declared=F.col("lang"), host=F.col("source"))
    found = found.filter(F.col("language") != language.UNKNOWN).withColumn("lang", F.col("language"))
    return found.select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has; documents of nothing else go."""
    left = line_dedup.remove_repeats(docs)
    left = left.filter((F.col("removed_chunks") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source in its target share; a document may come up to three times, or not at all."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    encoded = bpe.encode(docs, jobs.word_tokenizer())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of a folder and return the last one's result."""
    base = run_dir(spark, "corpus")
    docs = jobs.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
