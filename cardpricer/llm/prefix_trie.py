"""Find what conversations have in common from their first turn on: a trie of shared openings.

Training and serving can process an opening that several conversations share only
once. Each node of the trie is a distinct sequence of first turns. It is built as
a burst trie: a container holds the conversations below one node, starting with
all of them below the root. Containers with too many are burst: their node joins
the heads of the trie, and each next turn gets a container of its own. What is
left fits into memory, and is sorted and swept into nodes, many containers at the
same time. Exact copies are counted first and then travel as one conversation, so
they never fill a container. Turns travel as digests, not as texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpricer.session import shared_dir

#: Distinct conversations that a container holds at most.
CONTAINER = 256
#: Copies of a conversation are listed in blocks of this many consecutive ids.
ID_BLOCK = 4096

NODE = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long,
n_leaves long, saved_tokens long, ends_sha256 string"""
NO_ENDS = hashlib.sha256(b"").hexdigest()


def pack(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: digests and text sizes of its turns in order, and a digest of them all."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.length(role), role, text))
    order = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("n_bytes"))
    items = turns.select("conv_id", order.alias("item"))
    if conversations is not None:
        items = items.union(conversations.select("conv_id", F.lit(None).cast(items.schema["item"].dataType)))
    packed = items.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    digests = F.transform("items", lambda x: x["digest"])
    sizes = F.transform("items", lambda x: x["n_bytes"])
    return packed.select("conv_id", digests.alias("turns"), sizes.alias("sizes"), F.md5(F.array_join(digests, "")).alias("whole"))


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each group's lists joined by commas; rows come sorted by group and hold (whole, ids, n, conv_id)."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def finish(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string()))], names=["conv_id", "n_convs", "ends"])

    found = []
    for _, blocks in groupby(rows(), key=lambda row: row[0]):
        digest, total, first = hashlib.sha256(), 0, None
        for _, ids, n, conv_id in blocks:
            digest.update(f"{',' if total else ''}{ids}".encode())
            total, first = total + n, conv_id if first is None else first
        found.append((first, total, digest.hexdigest()))
        if len(found) == 10_000:
            yield finish(found)
            found = []
    if found:
        yield finish(found)


def merge_copies(packed: DataFrame) -> DataFrame:
    """One row per distinct conversation, under its smallest id, with the number and a digest of all its ids."""
    ids = F.sort_array(F.collect_list("conv_id"))
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    blocks = packed.groupBy("whole", block).agg(ids.alias("ids"))
    blocks = blocks.select("whole", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("joined"), F.size("ids").alias("n"), F.element_at("ids", 1).alias("conv_id"))
    ordered = blocks.repartition("whole").sortWithinPartitions("whole", "block").drop("block")
    counted = ordered.mapInArrow(hash_lists, "conv_id long, n_convs long, ends string")
    return packed.drop("whole").join(counted, "conv_id")


def burst(conversations: DataFrame, limit: int) -> DataFrame:
    """Add each conversation's container: ``heads``, the burst nodes above it, and ``head``, its own node.

    Heads are named by a digest of their turns and the text size of the last. A
    conversation that ends at a burst node has no container; its ``head`` is null.
    """
    left = conversations.select("*", F.array().cast("array<string>").alias("heads"), F.lit(":0").alias("head"))
    settled = None
    while True:
        left = left.checkpoint()
        full = left.filter("head IS NOT NULL").groupBy("head").count().filter(F.col("count") > limit).select("head").checkpoint()
        if full.isEmpty():
            return left if settled is None else settled.union(left)
        fits = left.join(full, "head", "left_anti").select(left.columns)
        settled = fits if settled is None else settled.union(fits)
        turn, size = (F.get(c, F.size("heads")) for c in ("turns", "sizes"))
        left = left.join(full, "head", "left_semi").select(
            *conversations.columns,
            F.concat("heads", F.array("head")).alias("heads"),
            F.concat(F.md5(F.concat("head", turn)), F.lit(":"), size).alias("head"),
        )


def sweep(depth: int, rows: list[tuple]) -> list[list]:
    """The nodes of one container, its own node first, from conversations sorted by their turns.

    Rows hold (conv_id, n_convs, ends, turns, sizes). Nodes hold the fields of NODE and then their text size.
    """
    nodes, path, before = [], [], []  # path: the open nodes, from the container's own on
    for conv_id, n, ends, turns, sizes in rows:
        shared = depth
        while shared < min(len(before), len(turns)) and before[shared] == turns[shared]:
            shared += 1
        del path[shared - depth + 1 :]
        for at in range(depth + len(path), len(turns) + 1):
            path.append(len(nodes))
            nodes.append([conv_id, at, path[-2] if at > depth else None, 0, 0, 0, 0, NO_ENDS, sizes[at - 1] if at else 0])
        own = nodes[path[-1]]
        own[0], own[3], own[7] = min(own[0], conv_id), n, ends
        before = turns
    for node in reversed(nodes):  # children come after their parent
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        if node[2] is not None:
            above = nodes[node[2]]
            above[0] = min(above[0], node[0])
            above[3] += node[3]
            above[4] += 1
            above[5] += node[5]
            above[6] += node[6]
    for node in nodes:
        node[2] = None if node[2] is None else nodes[node[2]][0]
    return nodes


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep containers one after the other; rows come sorted by (heads, head, turns)."""
    types = [pa.int64()] * 7 + [pa.string()] * 3
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "heads", "head"]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def finish(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    found = []
    for (heads, head), container in groupby(rows(), key=lambda row: row[:2]):
        nodes = sweep(len(heads.split()), [row[2:] for row in container])
        found += [(*node[:8], None, None) for node in nodes[1:]]
        found.append((*nodes[0][:8], heads, head))
        if len(found) >= 10_000:
            yield finish(found)
            found = []
    if found:
        yield finish(found)


def join_heads(tops: DataFrame, ended: DataFrame) -> DataFrame:
    """The burst nodes, from the nodes right below them and the conversations that end at them.

    Both tables have the path of burst nodes above each row as ``heads``. Sums over a
    subtree add up in one aggregate, as each row counts for all nodes of its path.
    """
    above = F.posexplode("heads").alias("at", "head")
    path, direct = F.slice("heads", 1, F.col("at") + 1).alias("path"), F.col("at") == F.size("heads") - 1
    below = tops.select("conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"), F.lit(1).alias("node"), "heads")
    below = below.union(ended.select("conv_id", "n_convs", F.lit(0), F.lit(0), "ends", F.lit(0), "heads"))
    heads = below.select("*", above).select("*", path, direct.alias("direct")).groupBy("path")
    heads = heads.agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_below"),
        F.sum(F.when(F.col("direct"), F.col("node")).otherwise(0)).alias("n_containers"),
        F.coalesce(F.max(F.when(F.col("direct"), F.col("ends"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    ).checkpoint()
    size = F.substring_index(F.element_at("path", -1), ":", -1).cast("long")
    own = heads.select(F.col("path").alias("heads"), ((F.col("n_convs") - 1) * size).alias("saved"))
    own = own.select("*", above).select(path, "saved", (F.col("at") == F.size("heads") - 2).cast("long").alias("child"))
    own = own.groupBy("path").agg(F.sum("saved").alias("saved"), F.sum("child").alias("n_heads"))
    return heads.join(own, "path").select(
        "conv_id",
        (F.size("path") - 1).cast("long").alias("depth"),
        "n_convs",
        (F.col("n_containers") + F.col("n_heads")).alias("n_children"),
        "n_leaves",
        (F.col("saved_below") + F.col("saved")).alias("saved_tokens"),
        "ends_sha256",
        F.element_at("path", -1).alias("head"),
        F.slice("path", 1, F.size("path") - 1).alias("heads"),
    )


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row for each distinct sequence of first turns, with what the conversations save by sharing it.

    ``turns`` has conv_id, turn, role and text; turns count in the order of ``turn``,
    nulls first, equal ones by their content. Null roles and texts are empty.
    ``conversations`` may list further conv_ids, which have no turns and end at the
    root. Rows without a conv_id take no part, and other columns don't matter.
    Without any conversation there are no nodes.

    Columns: ``conv_id``, the smallest conversation that starts like this, which
    names the node together with ``depth``, its number of turns; ``parent_conv_id``;
    ``n_convs``, how many start like this; ``n_children``; ``n_leaves`` below the node
    or the node itself; ``saved_tokens``, the text bytes of the subtree that need not be
    processed again; ``ends_sha256``, a digest of the ids that end here.

    A container and the digests of one conversation's turns must fit into memory.
    """
    shared_dir(turns.sparkSession)
    placed = burst(merge_copies(pack(turns, conversations).checkpoint()), container)
    columns = (F.array_join("heads", " ").alias("heads"), "head", "conv_id", "n_convs", "ends", "turns", "sizes")
    inside = placed.filter("head IS NOT NULL").select(*columns).repartition("head").sortWithinPartitions("heads", "head", "turns")
    nodes = inside.mapInArrow(sweep_containers, f"{NODE}, heads string, head string").checkpoint()
    tops = nodes.filter("head IS NOT NULL").withColumn("heads", F.filter(F.split("heads", " "), lambda x: x != ""))
    heads = join_heads(tops, placed.filter("head IS NULL"))
    fields = [c for c in nodes.columns if c not in ("heads", "head", "parent_conv_id")]
    upper = tops.select(*fields, "heads").union(heads.select(*fields, "heads"))
    parents = heads.select(F.col("head").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    upper = upper.withColumn("parent", F.try_element_at("heads", F.lit(-1))).join(parents, "parent", "left")
    result = [c for c in nodes.columns if c not in ("heads", "head")]
    return nodes.filter("head IS NULL").select(result).union(upper.select(result))
