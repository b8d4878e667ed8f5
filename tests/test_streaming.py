"""Streaming jobs equal their one-pass batch results, across a stop and restart."""

from pyspark.sql import functions as F

from cardpricer.operators import gold
from cardpricer.session import run_dir
from cardpricer.sources.tables import read_card_dump
from cardpricer.streaming import ingest, price_index


def land_in_order(raw, landing, parts):
    """Append rows to the landing folder in arrival order, one slice per write."""
    t = F.unix_micros("landed_at")
    lo, hi = raw.agg(F.min(t), F.max(t)).first()
    sliced = raw.withColumn("_s", F.floor((t - F.lit(lo)) * len(parts) / F.lit(hi - lo + 1)))
    for group in parts:
        for s in group:
            sliced.where(F.col("_s") == s).drop("_s").coalesce(1).write.mode("append").parquet(landing)
        yield


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_survives_restart_and_equals_one_pass(spark, data_root):
    raw = read_card_dump(spark, f"{data_root}/odd")
    base = run_dir(spark, "test_ingest")
    steps = land_in_order(raw, f"{base}/landing", [[0, 1], [2, 3]])
    next(steps)
    run(ingest.start_dump_ingest(spark, f"{base}/landing", f"{base}/store", f"{base}/ck"))
    next(steps)
    run(ingest.start_dump_ingest(spark, f"{base}/landing", f"{base}/store", f"{base}/ck"))
    # a third start with nothing new must not change anything
    run(ingest.start_dump_ingest(spark, f"{base}/landing", f"{base}/store", f"{base}/ck"))
    got = ingest.ingested_table(spark, f"{base}/store")
    want = gold.latest_printings(raw).select(*ingest.INGEST_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_weekly_index_survives_restart_and_equals_one_pass(spark, data_root):
    raw = read_card_dump(spark, f"{data_root}/odd")
    base = run_dir(spark, "test_index")
    steps = land_in_order(raw, f"{base}/landing", [[0, 1], [2, 3]])
    next(steps)
    run(price_index.start_weekly_index(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
    next(steps)
    run(price_index.start_weekly_index(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
    got = price_index.read_weekly_index(spark, f"{base}/out")
    want = price_index.batch_weekly_index(raw)
    joined = got.alias("g").join(
        want.alias("w"),
        (F.col("g.week_start") == F.col("w.week_start")) & F.col("g.rarity").eqNullSafe(F.col("w.rarity")),
        "full",
    )
    bad = joined.where(
        F.col("g.n").isNull() | F.col("w.n").isNull() | (F.col("g.n") != F.col("w.n"))
        | (F.abs(F.col("g.mean_usd") - F.col("w.mean_usd")) > 1e-9)
    )
    assert bad.count() == 0
    mondays = got.select(F.dayofweek("week_start").alias("d")).distinct().collect()
    assert [r["d"] for r in mondays] == [2]


def test_weekly_index_counts_rows_that_land_months_late(spark, data_root):
    raw = read_card_dump(spark, f"{data_root}/odd")
    late = raw.withColumn("dumped_at", F.col("dumped_at") - F.expr("interval 60 days"))
    base = run_dir(spark, "test_late_index")
    for rows in (raw, late):
        rows.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        run(price_index.start_weekly_index(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
    got = {(r.week_start, r.rarity): r.n for r in price_index.read_weekly_index(spark, f"{base}/out").collect()}
    want = {(r.week_start, r.rarity): r.n for r in price_index.batch_weekly_index(raw.unionByName(late)).collect()}
    assert got == want
