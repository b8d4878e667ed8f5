"""An append-only Parquet store of the latest priced row of every printing.

Each merge writes one delta: the printings of its batch, sorted by id, in a folder
of its own, and then a small marker that names it. Readers merge all deltas, which
gives the same table in any order (see ``merge_state``). Now and then ``compact``
writes the merged table as a new base, so that readers have few deltas to merge.
Nothing is ever overwritten or deleted:

* a job that dies mid-write leaves a folder without a marker that no reader
  looks at; the retry writes a fresh one;
* merging a version that is already committed (a replayed micro-batch) does
  nothing.

Deltas and bases that newer bases contain stay readable until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.gold import latest_state, merge_state, state_to_table
from .commits import all_committed, commit, committed


def live_parts(spark: SparkSession, store: str) -> tuple[str | None, dict[int, str]]:
    """The newest base's folder, and the deltas since by version."""
    base = committed(spark, f"{store}/bases")
    deltas = all_committed(spark, f"{store}/deltas")
    return (None, deltas) if base is None else (base[1], {v: path for v, path in deltas.items() if v > base[0]})


def read_state(spark: SparkSession, store: str) -> DataFrame | None:
    """The merged state (``id, row, file_ids``), or None when the store is empty."""
    base, deltas = live_parts(spark, store)
    folders = [path for path in (base, *deltas.values()) if path]
    if not folders:
        return None
    parts = spark.read.parquet(*folders)  # all have the same columns
    return parts if len(folders) == 1 else merge_state(parts)


def read_table(spark: SparkSession, store: str) -> DataFrame:
    """The latest-printing table with ``n_dumps``."""
    state = read_state(spark, store)
    if state is None:
        raise FileNotFoundError(f"no committed version in {store}")
    return state_to_table(state)


def merge_batch(spark: SparkSession, store: str, candidates: DataFrame, version: int | None = None) -> int:
    """Merge gold candidates (gold rows with ``landed_at``) into the store by id, writing only their printings.

    Commits version ``version`` (default: the next one) and returns it. A
    version that is already committed is left as it is.
    """
    found = committed(spark, f"{store}/deltas")
    current = -1 if found is None else found[0]
    target = current + 1 if version is None else version
    if target <= current:
        return current
    if found is not None and target > current + 1:
        raise ValueError(f"version {target} would skip versions after {current}")
    folder = f"{store}/deltas/v{target:010d}-{uuid.uuid4().hex}"
    latest_state(candidates).sortWithinPartitions("id").write.mode("errorifexists").parquet(folder)
    commit(spark, f"{store}/deltas", target, folder)
    return target


def compact(spark: SparkSession, store: str, most: int = 1) -> None:
    """Merge the base and its deltas into a new base if there are more than ``most`` deltas."""
    _, deltas = live_parts(spark, store)
    if len(deltas) > most:
        folder = f"{store}/bases/v{max(deltas):010d}-{uuid.uuid4().hex}"
        read_state(spark, store).sortWithinPartitions("id").write.mode("errorifexists").parquet(folder)
        commit(spark, f"{store}/bases", max(deltas), folder)
