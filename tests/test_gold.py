"""Gold rows: cleaning rules on hand-made edge cases, quarantine law, profile, plan shape, upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardpricer.operators import gold
from cardpricer.schema import GOLD_COLUMNS, RAW_DUMP_SCHEMA
from cardpricer.session import run_dir
from cardpricer.sources import latest_store

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw_row(**kw):
    base = dict(
        id=1, oracle_id=10, file_id=100, dump_type="default_cards", dumped_at=T0, landed_at=T0,
        name="Card", printed_name=None, lang="en", mana_cost="{1}", cmc=1.0, type_line="Instant",
        oracle_text="text", power=None, toughness=None, colors=[], keywords=[], rarity="common",
        set_code="abc", set_name="Set", collector_number="1", released_at="2020-01-01",
        artist=None, flavor_text=None, image_uri=None, prices=("1.00", None, None, None),
    )
    base.update(kw)
    return tuple(base[f.name] for f in RAW_DUMP_SCHEMA.fields)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_DUMP_SCHEMA)


def test_stats_devotion_dates_and_creature_flag(spark):
    rows = [
        raw_row(id=1, power=None, toughness=""),
        raw_row(id=2, power="*", toughness="1+*"),
        raw_row(id=3, power="-1", toughness="2.5"),
        raw_row(id=4, power="99999999999", toughness="007"),
        raw_row(id=5, mana_cost="{W/U}{G/P}{G}", type_line="Artifact Creature — Golem"),
        raw_row(id=6, mana_cost="{r}", type_line="creature"),
        raw_row(id=7, mana_cost="{R} // {R}", type_line=None),
        raw_row(id=8, mana_cost=None, released_at="2025-07-02"),
        raw_row(id=9, released_at="2021-02-30"),
        raw_row(id=10, released_at="15/03/2020"),
        raw_row(id=11, released_at="2019-7-4"),
    ]
    out = {r["id"]: r for r in gold.gold_rows(frame(spark, rows), "2025-07-01").collect()}
    assert (out[1]["power_num"], out[1]["toughness_num"]) == (0, 0)
    assert (out[2]["power_num"], out[2]["toughness_num"]) == (0, 0)
    assert (out[3]["power_num"], out[3]["toughness_num"]) == (0, 0)
    assert (out[4]["power_num"], out[4]["toughness_num"]) == (0, 7)
    assert (out[5]["devotion_G"], out[5]["devotion_W"], out[5]["devotion_U"]) == (1, 0, 0)
    assert out[5]["is_creature"] == 1
    assert out[6]["devotion_R"] == 0 and out[6]["is_creature"] == 0
    assert out[7]["devotion_R"] == 2 and out[7]["is_creature"] == 0
    assert out[8]["devotion_W"] == 0 and out[8]["days_since_release"] == -1
    assert out[9]["days_since_release"] is None
    assert out[10]["days_since_release"] is None
    assert out[11]["days_since_release"] is None
    assert out[1]["days_since_release"] == (dt.date(2025, 7, 1) - dt.date(2020, 1, 1)).days


@pytest.mark.parametrize(
    "usd,kept",
    [
        ("0.35", True), (" 0.35 ", True), ("-0.50", True), ("1e3", True), ("0.00", True),
        ("", False), ("abc", False), ("NaN", False), ("Infinity", False), ("1,25", False),
        ("$3.10", False), (None, False),
    ],
)
def test_price_rule(spark, usd, kept):
    df = frame(spark, [raw_row(prices=(usd, None, None, None))])
    assert gold.gold_rows(df).count() == (1 if kept else 0)
    assert gold.quarantined_rows(df).count() == (0 if kept else 1)


def test_quarantine_reasons(spark):
    df = frame(spark, [raw_row(id=1, prices=None), raw_row(id=2, prices=(None, "1", None, None)), raw_row(id=3, prices=("abc", None, None, None))])
    reasons = {r["id"]: (r["reason"], r["raw_usd"]) for r in gold.quarantined_rows(df).collect()}
    assert reasons == {1: ("no_prices", None), 2: ("no_usd", None), 3: ("bad_usd", "abc")}


def test_repeated_rows_stay_repeated_and_counts_add_up(spark, small_dir):
    from cardpricer.sources.tables import read_card_dump

    raw = read_card_dump(spark, f"{small_dir}/../odd")
    assert gold.gold_rows(raw).count() + gold.quarantined_rows(raw).count() == raw.count()


def test_gold_plan_has_no_shuffle_and_no_python(spark, small_dir):
    from cardpricer.sources.tables import read_card_dump

    plan = gold.gold_rows(read_card_dump(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan


def test_write_gold_writes_table_quarantine_and_profile(spark, small_dir):
    from cardpricer.sources.tables import read_card_dump

    out = run_dir(spark, "test_gold")
    written = gold.write_gold(read_card_dump(spark, small_dir), out)
    assert written.columns == GOLD_COLUMNS
    text = "\n".join(r["value"] for r in spark.read.text(f"{out}/v*/gold_profile.md").collect())
    assert "priced rows: " in text and "* `price_usd` (float): Target Variable" in text
    assert spark.read.parquet(f"{out}/v*/quarantine").count() > 0


def test_profile_of_empty_table(spark):
    empty = gold.gold_rows(frame(spark, [raw_row(prices=None)]))
    rows = gold.gold_profile(empty).collect()
    assert len(rows) == len(GOLD_COLUMNS)
    assert rows[0]["total_records"] == 0 and rows[0]["price_mean"] is None
    assert "N/A" in gold.profile_markdown(rows)


def test_upsert_is_order_free_and_idempotent(spark, data_root):
    from cardpricer.sources.tables import read_card_dump

    raw = read_card_dump(spark, f"{data_root}/odd")
    candidates = gold.gold_rows(raw, keep=("landed_at",))
    one_pass = gold.latest_printings(raw)
    store = run_dir(spark, "test_upsert")
    # newest files first, each batch merged twice, then an older batch again
    newest_first = candidates.withColumn("_b", F.pmod(F.col("file_id"), F.lit(3)))
    for b in (2, 1, 0, 2, 1):
        latest_store.merge_batch(spark, store, newest_first.where(F.col("_b") == b).drop("_b"))
    merged = latest_store.read_table(spark, store)
    assert merged.exceptAll(one_pass).count() == 0
    assert one_pass.exceptAll(merged).count() == 0


def test_a_batch_writes_only_its_printings(spark, small_dir):
    from cardpricer.sources.tables import read_card_dump

    candidates = gold.gold_rows(read_card_dump(spark, small_dir), keep=("landed_at",))
    store = run_dir(spark, "test_deltas")
    few = candidates.where("id % 50 = 1")
    latest_store.merge_batch(spark, store, candidates)
    latest_store.merge_batch(spark, store, few)
    latest_store.merge_batch(spark, store, candidates, version=1)  # committed already
    _, deltas = latest_store.live_parts(spark, store)
    assert list(deltas) == [0, 1]
    assert spark.read.parquet(deltas[1]).count() == few.select("id").distinct().count()

    before = latest_store.read_table(spark, store).collect()
    latest_store.compact(spark, store, most=2)
    assert latest_store.live_parts(spark, store)[0] is None
    latest_store.compact(spark, store)
    base, deltas = latest_store.live_parts(spark, store)
    assert base and not deltas
    assert sorted(map(str, latest_store.read_table(spark, store).collect())) == sorted(map(str, before))
    latest_store.merge_batch(spark, store, few)
    assert latest_store.read_table(spark, store).count() == len(before)
    assert latest_store.read_state(spark, f"{store}/none") is None


def test_a_second_run_replaces_the_gold_table(spark, small_dir):
    from cardpricer.sources.tables import read_card_dump

    out, raw = run_dir(spark, "test_gold"), read_card_dump(spark, small_dir)
    first = gold.write_gold(raw, out).count()
    few = gold.write_gold(raw.filter("id % 2 = 0"), out).count()
    assert 0 < few < first
    assert gold.read_gold(spark, out).count() == few


def test_latest_table_reads_only_the_named_columns(spark, small_dir):
    from cardpricer.plans import catalog

    plan = catalog.price_summary_by_rarity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "rarity" in plan and "oracle_text" not in plan


def test_data_version_follows_the_files(spark, small_dir):
    from cardpricer.sources.tables import data_version, read_card_dump

    folder = run_dir(spark, "test_version")
    rows = read_card_dump(spark, small_dir).limit(20)
    rows.write.parquet(f"{folder}/card_dump.parquet")
    before = data_version(spark, folder)
    assert data_version(spark, folder) == before
    rows.write.mode("append").parquet(f"{folder}/card_dump.parquet")
    assert data_version(spark, folder) != before
