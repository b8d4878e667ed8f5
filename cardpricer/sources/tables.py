"""Readers for the landed Parquet tables of the price workload.

Each table lives in one Parquet dataset named after it inside a folder. The
readers only declare the scan; Catalyst prunes columns and pushes filters
into it for whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RAW_DUMP_SCHEMA
from .json_records import json_records, typed_records

TABLES = ("card_dump", "card_sets", "bulk_catalog", "name_lookups", "valuations")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_card_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw dump rows with the fixed raw schema (no inference)."""
    return spark.read.schema(RAW_DUMP_SCHEMA).parquet(table_path(folder, "card_dump"))


def data_version(spark: SparkSession, folder: str, name: str = "card_dump") -> int:
    """A number that changes whenever a file of the table is added, removed or rewritten."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(folder, name))
    files = listed.select(F.xxhash64("path", "length", "modificationTime").alias("file"))  # reads no contents
    return files.agg(F.coalesce(F.bit_xor("file"), F.lit(0))).first()[0]


def read_cards(spark: SparkSession, path: str, schema=RAW_DUMP_SCHEMA) -> DataFrame:
    """Read a card table by its suffix: Parquet for ``.parquet``, otherwise JSON records.

    JSON files hold one array of records each (as bulk dumps do), or one record
    per line; each file shows which. JSON is read with the given schema (the raw
    dump schema by default), never inferred; Parquet keeps its own schema. Records
    that aren't valid JSON or don't fit the schema give no row; ``typed_records``
    lists them.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return typed_records(json_records(spark, path), schema).where("row IS NOT NULL").select("row.*")
