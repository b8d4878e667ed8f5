"""Mix sources to target weights, in shards whose composition is drawn without replacement.

Documents fall into blocks by a hash of their id. A source's target says how
many passes over its blocks the mix takes, the last one in part. The blocks
taken are dealt to output shards by a splitting tree: each node halves its
range of shards and draws, source by source, how many of its blocks go left
(a multivariate hypergeometric draw), so every quota is met exactly. Shards
then take disjoint runs of blocks in permuted order and shuffle their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpricer.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(blocks: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Share all words among sources by weight; none gets more than ``most`` times its own.

    Weights repeat over the sources in code-point order, null last. What a
    capped source leaves is shared among the others by weight. In order of
    room per weight the capped sources come first, so one pass of running sums
    finds them. There is one row per source.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "position")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*map(F.lit, weights))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        blocks.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", F.get(cycle, (F.col("position") - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("share", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select("source", "source_size", "position", F.least(F.col("cap").cast("double"), F.col("share") * F.col("weight")).alias("target"))
    )


def taken_blocks(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each block is taken: whole passes over the source, then part of its blocks.

    The part goes through a source's blocks from the largest down and takes one
    when that brings the words taken nearer to the wanted part of those seen, so
    large blocks are taken as often as small ones and small ones even out the rest.
    """
    picked = F.expr(
        """aggregate(blocks, named_struct('seen', 0D, 'got', 0L, 'out', cast(array() as array<struct<block:int,extra:int>>)),
            (a, b) -> transform(array(int(a.got + b.words / 2 < (a.seen + b.words) * part)),
                x -> named_struct('seen', a.seen + b.words, 'got', a.got + x * b.words,
                    'out', concat(a.out, array(named_struct('block', b.block, 'extra', x)))))[0],
            a -> a.out)"""
    )
    per_source = blocks.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("words", "block")), asc=False).alias("blocks"))
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        per_source.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")))
        .withColumn("part", passes - F.floor(passes))
        .select("source", "source_size", "target", "position", F.floor(passes).cast("int").alias("passes"), F.explode(picked).alias("x"))
        .select("source", "source_size", "target", "position", "x.block", (F.col("passes") + F.col("x.extra")).alias("copies"))
    )


def draw_left(seed: int) -> Column:
    """Blocks of each source that go to the left half: one draw without replacement per block."""
    return F.expr(
        f"""aggregate(quotas,
            named_struct('left', cast(array() as array<bigint>), 'rest', aggregate(quotas, 0L, (a, q) -> a + q), 'room', room),
            (a, q) -> transform(array(
                aggregate(array_repeat(0, cast(q as int)), named_struct('rest', a.rest, 'room', a.room),
                    (b, x) -> named_struct('rest', b.rest - 1,
                        'room', b.room - if(pmod(xxhash64({seed}L, low, high, b.rest), b.rest) < b.room, 1L, 0L)))),
                b -> named_struct('left', concat(a.left, array(a.room - b.room)), 'rest', b.rest, 'room', b.room))[0],
            a -> a.left)"""
    )


def deal_blocks(taken: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows (position, place, shard): where the n-th taken block of each source goes.

    Each pass of the loop splits all nodes of one level. A node holds one quota
    per source; shards get the same number of blocks, give or take one.
    """
    quotas = taken.groupBy("position").agg(F.sum("copies").alias("quota"))
    nodes = quotas.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "quota"))), lambda x: x["quota"]).alias("quotas"),
        F.lit(0).alias("low"),
        F.lit(shards).alias("high"),
        F.sum("quota").alias("total"),
    )
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    room = F.floor(F.col("total") * middle / shards) - F.floor(F.col("total") * F.col("low") / shards)

    def halves(left: Column) -> Column:
        right = F.zip_with("quotas", left, lambda q, x: q - x)
        return F.array(
            F.struct(left.alias("quotas"), F.col("low").alias("low"), middle.alias("high")),
            F.struct(right.alias("quotas"), middle.alias("low"), F.col("high").alias("high")),
        )

    for _ in range((shards - 1).bit_length()):
        split = F.transform(F.array(draw_left(seed)), halves)[0]
        whole = F.array(F.struct("quotas", "low", "high"))
        nodes = (
            nodes.withColumn("room", room)
            .select("total", F.explode(F.when(F.col("high") - F.col("low") > 1, split).otherwise(whole)).alias("node"))
            .select("total", "node.*")
        )
    dealt = nodes.select(F.col("low").alias("shard"), F.posexplode("quotas").alias("position", "quota"))
    up_to = F.sum("quota").over(Window.partitionBy("position").orderBy("shard"))
    return (
        dealt.withColumn("up_to", up_to)
        .filter("quota > 0")
        .select((F.col("position") + 1).alias("position"), F.explode(F.expr("sequence(up_to - quota, up_to - 1)")).alias("place"), "shard")
    )


def plan_mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    blocks: int = 1024,
    shards: int = 64,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Decide what the mix takes of each document.

    Returns the documents as (key, source, size, block), sizes in words, and the
    plan: one row per source and block with its source's size and target, the
    copies taken and the output shard of each copy. The plan has at most
    ``blocks`` rows per source, however many documents there are; take more
    blocks than shards. Null texts have size 0, a null source is a source of
    its own, and rows with one key stay together. Reruns give the same mix.
    """
    shared_dir(docs.sparkSession)  # where checkpoints go
    sized = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(blocks)).cast("int").alias("block"),
    ).checkpoint()
    summed = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    taken = taken_blocks(summed, source_targets(summed, weights, most)).checkpoint()
    order = Window.partitionBy("position").orderBy("copy", "block")
    placed = (
        taken.filter("copies > 0")
        .select("position", "block", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
        .withColumn("place", F.row_number().over(order) - 1)
        .join(deal_blocks(taken, shards, seed), ["position", "place"])
        .groupBy("position", "block")
        .agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    plan = taken.join(placed, ["position", "block"], "left").select(
        "source", "block", "source_size", "target", "copies", F.coalesce("shards", F.array().cast("array<int>")).alias("shards")
    )
    return sized, plan


def with_plan(df: DataFrame, plan: DataFrame, source: str = "source", block: str = "block") -> DataFrame:
    """Join rows to the plan of their source and block; a null source matches itself."""
    plan = plan.withColumnsRenamed({"source": "_source", "block": "_block"})
    return df.join(plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col(block) == F.col("_block"))).drop("_source", "_block")


def mix(
    docs: DataFrame, key: str = "doc_id", source: str = "source", blocks: int = 1024, shards: int = 64, seed: int = 17, task_words: int = 50_000_000, **options
) -> DataFrame:
    """The mixed rows themselves, with the columns of ``docs``: dealt to shards, shuffled within each.

    A shard of more than ``task_words`` words is written by several tasks, each with a random part of it.
    """
    _, plan = plan_mix(docs, key=key, source=source, blocks=blocks, shards=shards, seed=seed, **options)
    words = plan.groupBy("source").agg(F.first("target").alias("target")).agg(F.sum("target")).first()[0]
    parts = int((words or 0) / shards / task_words) + 1
    plan = plan.filter("copies > 0").select("source", "block", F.col("shards").alias("_shards"))
    block = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(blocks)).cast("int")
    order = F.xxhash64(F.col(key), "_copy", F.lit(seed))
    dealt = with_plan(docs.withColumn("_of", block), plan, source, "_of").select(*docs.columns, F.posexplode("_shards").alias("_copy", "_shard"))
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    return dealt.repartition("_shard", "_part").sortWithinPartitions("_shard", "_part", order).drop("_copy", "_shard", "_part")
