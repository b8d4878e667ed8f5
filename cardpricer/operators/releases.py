"""Published releases of the gold table, and what changed from one to the next.

A release is written whole before its marker is, so readers of the location
switch from the old release to the new one at once. Releases stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.commits import commit, committed
from .gold import LATEST_COLUMNS

#: Columns that tell where a row came from, not what the printing is.
ORIGIN = ("id", "file_id", "dumped_at", "landed_at")


def publish(table: DataFrame, location: str) -> int:
    """Write ``table`` as the current release of ``location`` and return its number."""
    spark = table.sparkSession
    found = committed(spark, location)
    version = 0 if found is None else found[0] + 1
    folder = f"{location}/v{version:010d}-{uuid.uuid4().hex}"
    table.write.mode("errorifexists").parquet(folder)
    commit(spark, location, version, folder)
    return version


def read_release(spark: SparkSession, location: str, previous: bool = False) -> DataFrame:
    """The current release of ``location``, or the one before it."""
    found = committed(spark, location)
    if found is not None and previous:
        found = committed(spark, location, before=found[0])
    if found is None:
        raise FileNotFoundError(f"no {'previous ' if previous else ''}release in {location}")
    return spark.read.parquet(found[1])


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per printing that was added, removed or changed.

    Both tables hold one row per id. ``changed_columns`` names the columns that
    differ; two nulls are equal, and where a row came from doesn't count.
    """
    compared = [c for c in LATEST_COLUMNS if c not in ORIGIN]
    sides = [table.select("id", F.struct(*compared).alias(side)) for table, side in ((old, "old"), (new, "new"))]
    differing = F.array_compact(
        F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = sides[0].join(sides[1], "id", "full_outer").withColumn("change", change)
    return both.select(
        "id",
        "change",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old.price_usd").cast("double").alias("old_usd"),
        F.col("new.price_usd").cast("double").alias("new_usd"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
