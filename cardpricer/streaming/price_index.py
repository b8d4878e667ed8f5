"""A weekly mean-price index per rarity, maintained from dump rows as they land.

Every micro-batch is summed up by Monday-aligned week of ``dumped_at`` and
rarity, and ``foreachBatch`` appends these counts and sums as a partition named
by the micro-batch id. The index adds them up when it is read. So a row counts
however late it lands, and no state is kept besides the stored sums. A replayed
micro-batch appends identical rows under the same id, of which one counts:
replays and restarts neither lose nor double count rows, and nothing is
overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.cleaning import utc_date
from ..operators.gold import gold_rows
from ..schema import DEFAULT_AS_OF
from .ingest import landed_stream

# 1970-01-05, four days after the epoch, was a Monday: windows start on Mondays.
MONDAY_OFFSET = "4 days"


def weekly_index(gold: DataFrame) -> DataFrame:
    """Weekly count and sum of prices per rarity."""
    week = F.window("dumped_at", "7 days", "7 days", MONDAY_OFFSET)
    return gold.groupBy(week.alias("week"), "rarity").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("price_usd").cast("double")).alias("sum_usd"),
    )


def _by_date(grouped: DataFrame) -> DataFrame:
    return grouped.select(utc_date("week.start").alias("week_start"), "rarity", "n", "sum_usd")


def _finish(sums: DataFrame) -> DataFrame:
    return sums.select("week_start", "rarity", "n", (F.col("sum_usd") / F.col("n")).alias("mean_usd"))


def batch_weekly_index(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The same index computed in one pass over all rows."""
    return _finish(_by_date(weekly_index(gold_rows(raw, as_of))))


def start_weekly_index(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the index of rows landing in ``landing_dir`` under ``out_dir``."""

    def append_sums(batch: DataFrame, batch_id: int) -> None:
        # appended, never overwritten: a replayed micro-batch appends the same
        # rows again under the same batch id, which the reader collapses
        (
            _by_date(weekly_index(gold_rows(batch)))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    writer = (
        landed_stream(spark, landing_dir, file_format, max_files_per_trigger)
        .writeStream.foreachBatch(append_sums)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weekly_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current index: the stored sums of all micro-batches, each counted once."""
    try:
        log = spark.read.parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], "week_start date, rarity string, n bigint, mean_usd double")
    once = log.groupBy("batch_id", "week_start", "rarity").agg(F.max(F.struct("n", "sum_usd")).alias("v"))
    return _finish(once.groupBy("week_start", "rarity").agg(F.sum("v.n").alias("n"), F.sum("v.sum_usd").alias("sum_usd")))
