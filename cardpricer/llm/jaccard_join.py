"""Group documents whose word n-grams overlap, with a prefix-tree join.

A document is the set of its n-grams, ordered by their hash, which is one order
for all. Equal sets are joined first and stand for one node. A node takes part
if most of its first n-grams occur in other nodes' first ones. Similar sets have runs
of neighbouring n-grams in common, so nodes that share a run of three near the
start are candidates. Candidates that hang together form a cell. Sets that
can't reach the threshold with all that the cell holds leave it. The others are
stored in a prefix tree and each set walks it once: common beginnings are
compared once, and a subtree is left when the n-grams that remain cannot reach
the threshold, or when all below already belongs with the set.

Sets of up to ``HEAD`` n-grams cannot miss a partner this way: the bound allows
for what a larger partner has beyond its own first ``HEAD``. Larger ones are
judged by their first ``HEAD`` n-grams, which hashing picks at random: half of
them must be shared. For two sets with a similarity of 0.8 that fails with a
chance of about 1e-8, and the run of three with one of 1e-10.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpricer.llm import arrow
from cardpricer.llm.components import connected
from cardpricer.session import shared_dir

HEAD = 64
CELL_SETS = 4_000


def ngram_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-grams of each text in ascending order; a shorter text is one n-gram."""
    hashes, first = arrow.words(*arrow.text_bytes(column), arrow.LOWER)
    whole = arrow.ngrams(hashes, size)
    sets = []
    for low, high in zip(first[:-1], first[1:], strict=True):
        if 0 < high - low < size:
            sets.append(arrow.ngrams(hashes[low:high], int(high - low)))
        else:
            sets.append(np.unique(whole[low : max(low, high - size + 1)]))
    return sets


def node_of(ngrams: np.ndarray) -> int:
    """One number for the set."""
    return int(arrow.mix(np.array([arrow.mix(ngrams + np.uint64(len(ngrams))).sum()], np.uint64)).view(np.int64)[0])


def runs_of(head: Column) -> Column:
    """Hashes of neighbouring n-grams: runs of three, in very small sets of two as well."""

    def run(length: int) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(head)), lambda k: k + length <= F.size(head))
        return F.transform(starts, lambda k: F.xxhash64(*(F.get(head, k + j) for j in range(length))))

    return F.when(F.size(head) <= 5, F.concat(run(3), run(2), run(1))).otherwise(run(3))


def peel(sets: dict[int, np.ndarray], percent: int) -> dict[int, np.ndarray]:
    """Drop sets of which too little occurs in any other, until all that remain might have a partner."""
    while sets:
        found, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
        common = found[counts > 1]
        if not len(common):
            return {}
        shared = {k: np.count_nonzero(common[np.minimum(np.searchsorted(common, x), len(common) - 1)] == x) for k, x in sets.items()}
        left = {k: x for k, x in sets.items() if 100 * shared[k] >= percent * len(x)}
        if len(left) == len(sets):
            break
        sets = left
    return sets


class Tree:
    """A prefix tree of ordered sets, which links each new set to those it resembles."""

    def __init__(self, percent: int):
        self.percent = percent
        self.leader: list[int] = []  # by set, towards the first of its group
        self.top: dict = {"part": np.zeros(0, np.uint64), "next": [], "ends": [], "least": 0, "most": 0, "any": None, "one": True}

    def group(self, k: int) -> int:
        while self.leader[k] != k:
            self.leader[k] = self.leader[self.leader[k]]
            k = self.leader[k]
        return k

    def enough(self, common: int, one: int, other: int) -> bool:
        return 100 * common >= self.percent * (one + other - common)

    def add(self, ngrams: np.ndarray) -> None:
        own = len(self.leader)
        self.leader.append(own)
        if self.top["any"] is not None:
            self.link(own, ngrams)
        self.store(own, ngrams)

    def link(self, own: int, ngrams: np.ndarray) -> None:
        size, open_nodes = len(ngrams), [(self.top, 0, 0)]
        while open_nodes:
            node, common, depth = open_nodes.pop()
            if node["one"] and self.group(node["any"]) == self.group(own):
                continue
            part, passed = node["part"], 0
            if len(part):
                places = np.searchsorted(ngrams, part)
                passed = int(places[-1])
                common += int(np.count_nonzero(ngrams[np.minimum(places, size - 1)] == part))
                depth += len(part)
            # the best case below: all that remains on the shorter side is common, in a set no longer than that takes
            best = common + min(size - passed, node["most"] - depth)
            if not self.enough(best, size, max(best, node["least"])):
                continue
            if node["ends"] and self.enough(common, size, depth):
                for other in node["ends"]:
                    self.leader[self.group(own)] = self.group(other)
            open_nodes += [(x, common, depth) for x in node["next"]]

    def store(self, own: int, ngrams: np.ndarray) -> None:
        node, left = self.top, ngrams
        while True:
            if node["any"] is None:
                node |= {"any": own, "least": len(ngrams), "most": len(ngrams)}
            node["one"] = node["one"] and self.group(node["any"]) == self.group(own)
            node["least"], node["most"] = min(node["least"], len(ngrams)), max(node["most"], len(ngrams))
            if not len(left):
                node["ends"].append(own)
                return
            child = next((x for x in node["next"] if x["part"][0] == left[0]), None)
            if child is None:
                leaf = {"part": left, "next": [], "ends": [own], "least": len(ngrams), "most": len(ngrams), "any": own, "one": True}
                node["next"].append(leaf)
                return
            shared = min(len(left), len(child["part"]))
            differs = np.flatnonzero(left[:shared] != child["part"][:shared])
            shared = int(differs[0]) if len(differs) else shared
            if shared < len(child["part"]):  # split the child where the set leaves it
                lower = child | {"part": child["part"][shared:]}
                child |= {"part": child["part"][:shared], "next": [lower], "ends": []}
            node, left = child, left[shared:]


def describe(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per row: key, hash of the text, number of n-grams, node (null without words) and first n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.slices(batches, "text"):
            sets = ngram_sets(batch.column(2), size)
            heads = [x[:HEAD].view(np.int64) for x in sets]
            bounds = np.cumsum([0, *map(len, heads)], dtype=np.int32)
            found = [
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([node_of(x) if len(x) else None for x in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(heads))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], ["key", "hash", "n", "node", "head"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, hash long, n long, node long, head array<long>"
    )


def shared_by_nodes(rows: DataFrame, value: str) -> DataFrame:
    """The values that several nodes have, each with the smallest of these nodes."""
    return rows.groupBy(value).agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last").select(value, "first")


def sociable(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes of which enough first n-grams are among those of other nodes.

    A whole set needs ``percent`` of its own. A partner with more than ``HEAD``
    n-grams shows fewer: its head may hold all that it has besides the set, at
    most n * (100 - percent) / percent. A longer set needs half of its head.
    """
    ngrams = nodes.select("node", F.explode("head").alias("ngram"))
    shared = ngrams.join(shared_by_nodes(ngrams, "ngram"), "ngram").groupBy("node").agg(F.count("*").alias("shared"))
    whole = F.col("shared") * 100 >= F.col("n") * percent
    cut = (HEAD - F.col("shared")) * percent <= F.col("n") * (100 - percent)
    enough = F.when(F.col("n") <= HEAD, whole | cut).otherwise(F.col("shared") * 2 >= HEAD)
    return nodes.join(shared, "node").filter(enough).select("node", "head").checkpoint()


def cells(nodes: DataFrame, clusters: DataFrame, cell_sets: int) -> DataFrame:
    """Give each node of a cluster its cells.

    A cluster of up to ``cell_sets`` nodes is one cell. A larger one is dealt
    into blocks, and every two blocks meet in a cell, so that no cell is large
    and no pair is left out.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") * 2 / cell_sets).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = F.when(F.col("blocks") <= 2, F.array(F.lit("all"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.concat_ws("-", F.least(k, own), F.greatest(k, own)))
    )
    return clusters.join(sizes, "component").join(nodes, "node").select("rep", "node", "component", F.explode(met).alias("part"))


def find_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (node, leader): within each cell, every set that resembles another is tied to the first of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets = None, {}

        def tied() -> pa.RecordBatch:
            tree, names = Tree(percent), []
            for name, ngrams in peel(sets, percent).items():
                names.append(name)
                tree.add(ngrams)
            pairs = [(name, names[tree.group(k)]) for k, name in enumerate(names) if tree.group(k) != k]
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in pairs], pa.int64()) for k in (0, 1)], ["node", "leader"])

        for batch in arrow.slices(batches, "text"):
            for component, part, node, ngrams in zip(*(batch.column(k).to_pylist() for k in range(3)), ngram_sets(batch.column(3), size), strict=True):
                if (component, part) != cell:
                    yield tied()
                    cell, sets = (component, part), {}
                if node_of(ngrams) == node:
                    sets[node] = ngrams
        yield tied()

    placed = members.repartition("component", "part").sortWithinPartitions("component", "part")
    return placed.select("component", "part", "node", "text").mapInArrow(run, "node long, leader long")


def grouped_rows(docs: DataFrame, key: str, text: str, size: int, percent: int, cell_sets: int) -> DataFrame:
    """Rows (key, hash, n, component), one for each document; ``component`` is null without words."""
    shared_dir(docs.sparkSession)  # where checkpoints go
    rows = describe(docs, key, text, size).checkpoint()
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("key", "hash")).alias("rep"), F.any_value("n").alias("n"), F.any_value("head").alias("head")
    )
    runs = sociable(nodes, percent).select("node", F.explode(runs_of(F.col("head"))).alias("run"))
    clusters = connected(runs.join(shared_by_nodes(runs, "run"), "run").select("node", "first"))
    members = cells(nodes.select("node", "rep"), clusters, cell_sets)
    texts = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("rep"), F.col(text).alias("text"))
    groups = connected(find_links(members.join(texts, "rep"), size, percent))
    return rows.select("key", "hash", "n", "node").join(groups, "node", "left").select("key", "hash", "n", F.coalesce("component", "node").alias("component"))


def group_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, cell_sets: int = CELL_SETS
) -> DataFrame:
    """Rows (key, n_shingles, component_id), one for each document.

    Two documents are linked when the n-grams they share are at least
    ``percent`` in a hundred of those that either has. ``component_id`` is the
    smallest key that links lead to. Words are compared with A-Z in lower case.
    Documents without words (null and empty texts) have no n-grams and no links.
    Rows that repeat a key are documents of their own.
    """
    named = grouped_rows(docs, key, text, size, percent, cell_sets)
    lowest = named.filter("component is not null").groupBy("component").agg(F.min("key").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("lowest", "key").alias("component_id")
    )


def drop_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, cell_sets: int = CELL_SETS
) -> DataFrame:
    """One row of each group that ``group_similar`` finds: the one with the smallest key, null keys last.

    Rows are told apart by key and text. Those that are equal in both are one
    document, of which one row stays.
    """
    named = grouped_rows(docs, key, text, size, percent, cell_sets).filter("component is not null")
    named = named.select("component", F.struct("key", "hash").alias("_row"))
    first = named.groupBy("component").agg(F.min(F.struct(F.isnull("_row.key"), "_row")).getField("_row").alias("first"))
    copies = named.join(first, "component").filter("_row != first").select("_row")
    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    return docs.withColumn("_row", row).dropDuplicates(["_row"]).join(copies, "_row", "left_anti").select(docs.columns)
