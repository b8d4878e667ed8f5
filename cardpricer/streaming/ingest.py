"""Continuous ingestion of landed dump files into the latest-price gold store.

Landed files are read as a file stream with the fixed raw schema. Each
micro-batch is cleaned into gold candidates and merged into the versioned
store (``sources.latest_store``) under the micro-batch id as its version:

* Spark records the stream's progress in the checkpoint folder, so a
  restarted job continues with the files it has not committed;
* a micro-batch appends only the printings it holds, as one version; replayed
  after a failure it is skipped or written anew, so nothing is lost or counted
  twice;
* late rows are merged like any other: the merge keeps the row with the
  latest dump time, so an older row never replaces a newer one.

No streaming state is kept by Spark itself: the store is the state. It is
merged on reading, and compacted after every ``COMPACT_AFTER`` micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.gold import gold_rows
from ..schema import DEFAULT_AS_OF, RAW_DUMP_SCHEMA
from ..sources import latest_store

COMPACT_AFTER = 50

INGEST_COLUMNS = [
    "id", "oracle_id", "file_id", "dumped_at", "landed_at", "price_usd", "rarity",
    "days_since_release", "n_dumps",
]


def landed_stream(spark: SparkSession, landing_dir: str, file_format: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw dump rows as a stream of the files appearing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(RAW_DUMP_SCHEMA).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(landing_dir)


def start_dump_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    checkpoint_dir: str,
    as_of: str = DEFAULT_AS_OF,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging newly landed dump files into the store at ``store_dir``.

    With ``available_now`` the query processes everything landed so far (in
    micro-batches of ``max_files_per_trigger`` files) and stops; otherwise it
    keeps running and picks up files as they land.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        candidates = gold_rows(batch, as_of, keep=("landed_at",))
        latest_store.merge_batch(batch.sparkSession, store_dir, candidates, version=batch_id)
        latest_store.compact(batch.sparkSession, store_dir, COMPACT_AFTER)

    writer = (
        landed_stream(spark, landing_dir, file_format, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"dump_ingest_{abs(hash(store_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's current table, narrowed to the ingestion report's columns."""
    return latest_store.read_table(spark, store_dir).select(*INGEST_COLUMNS)
