"""Jobs over rules text: tokens, vocabulary, encodings, truncation and keyword lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import log1p_price
from ..operators import text
from .catalog import latest_printings


def domain_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize_rows(latest_printings(spark, folder, "id", "oracle_text"))


def corpus_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return text.build_vocabulary(domain_tokenize(spark, folder))


def encode_fixed_length(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens are computed once and checkpointed; the vocabulary and the
    encodings both read them."""
    latest = latest_printings(spark, folder, "id", "oracle_text", "price_usd")
    tokens = latest.select(
        "id", text.tokenize(F.col("oracle_text")).alias("tokens"), log1p_price("price_usd").alias("target")
    ).checkpoint()
    vocab = text.build_vocabulary(tokens)
    return text.encode(tokens, vocab, 128).join(tokens.select("id", "target"), "id")


def truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    return text.truncation_report(domain_tokenize(spark, folder), 128)


def keyword_price_lift(spark: SparkSession, folder: str) -> DataFrame:
    return text.keyword_price_lift(latest_printings(spark, folder, "oracle_text", "price_usd"))
