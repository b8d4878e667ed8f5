"""Jobs over the landed dumps: gold table, quarantine, dump health and price reports.

Each job takes a Spark session and the folder holding the landed tables and
returns its result as a DataFrame. Jobs that persist something write below
the session's shared checkpoint folder (see ``cardpricer.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alternatives, dumps, gold, language_gap, prices, releases
from ..schema import DEFAULT_AS_OF
from ..session import run_dir, shared_dir
from ..sources import latest_store, profile_store
from ..sources.tables import read_card_dump, read_table


def gold_candidates(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Gold rows of every landed dump row, with their arrival time."""
    return gold.gold_rows(read_card_dump(spark, folder), as_of, keep=("landed_at",))


def latest_printings(spark: SparkSession, folder: str, *columns: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The latest priced gold row of every printing, with the named columns or all, computed in one pass."""
    return gold.latest_printings(read_card_dump(spark, folder), as_of, columns)


def gold_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gold table, its quarantine and its profile in place of the last ones; return the gold table."""
    out = f"{shared_dir(spark)}/cardpricer/gold"
    return gold.write_gold(read_card_dump(spark, folder), out, DEFAULT_AS_OF)


def quarantine_bad_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dump rows the gold job drops, with reasons, as their own table."""
    out = run_dir(spark, "quarantine")
    gold.quarantined_rows(read_card_dump(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def gold_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows of the gold table, also written as a Markdown document."""
    out = run_dir(spark, "gold_profile")
    rows = gold.gold_profile(gold.gold_rows(read_card_dump(spark, folder), DEFAULT_AS_OF)).checkpoint()
    text = gold.profile_markdown(rows.collect())  # one row per gold column
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{out}/gold_profile.md"
    )
    return rows


def incremental_gold_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table's profile after each dump file, from summaries that are stored once per file."""
    store = run_dir(spark, "gold_profiles")
    profile_store.add_files(spark, store, gold.gold_rows(read_card_dump(spark, folder), DEFAULT_AS_OF))
    return profile_store.running_profile(profile_store.read_summaries(spark, store))


def gold_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all landed dump rows into a fresh latest-price store and read it back."""
    store = run_dir(spark, "latest_store")
    latest_store.merge_batch(spark, store, gold_candidates(spark, folder))
    return latest_store.read_table(spark, store)


def gold_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dumps of before 2025 and then the later ones as releases of one location, and compare them."""
    location = run_dir(spark, "releases")
    raw = read_card_dump(spark, folder)
    early = F.col("dumped_at") < F.lit("2025-01-01 00:00:00+00:00").cast("timestamp")
    for part in (early, ~early):
        releases.publish(gold.latest_printings(raw.where(part)), location)
    return releases.diff(releases.read_release(spark, location, previous=True), releases.read_release(spark, location))


def dedupe_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.dedupe_rows(read_card_dump(spark, folder))


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.late_arrivals(read_card_dump(spark, folder))


def dump_file_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.file_coverage(read_table(spark, folder, "bulk_catalog"), read_card_dump(spark, folder))


def latest_dump_per_type(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.latest_dump_files(read_table(spark, folder, "bulk_catalog"), "2025-01-01 00:00:00")


def attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.text_changes(read_card_dump(spark, folder))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.missing_values(read_card_dump(spark, folder))


def distinct_cards_approx(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.distinct_cards_per_set(read_card_dump(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_history(gold_candidates(spark, folder))


def price_change_between_dumps(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_changes(price_history(spark, folder))


def rolling_price_avg_30d(spark: SparkSession, folder: str) -> DataFrame:
    return prices.rolling_card_average(price_history(spark, folder), 30)


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_volatility(price_history(spark, folder))


def price_summary_by_set(spark: SparkSession, folder: str) -> DataFrame:
    return prices.summary_by_set(latest_printings(spark, folder, "set_code", "price_usd"), read_table(spark, folder, "card_sets"))


def price_summary_by_rarity(spark: SparkSession, folder: str) -> DataFrame:
    return prices.summary_by_rarity(latest_printings(spark, folder, "rarity", "price_usd"))


def price_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prices.approx_percentiles_by_rarity(latest_printings(spark, folder, "rarity", "price_usd"))


def outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    return prices.filter_outliers(latest_printings(spark, folder, "id", "rarity", "price_usd"))


def price_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prices.band_counts(latest_printings(spark, folder, "price_usd"))


def oracle_card_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return prices.card_rollup(
        latest_printings(spark, folder, "id", "oracle_id", "name", "set_code", "released_at", "price_usd")
    )


def budget_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    """A cheaper card with nearly the same rules text, for every card that has one."""
    return alternatives.budget_alternatives(latest_printings(spark, folder, "id", "oracle_id", "price_usd", "oracle_text"))


def card_price_elasticity_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price gap between each card's English printings and those in other languages."""
    return language_gap.monthly_gap(gold.gold_rows(read_card_dump(spark, folder), keep=("lang",)))


def set_release_price_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median price by weeks since release, per set type."""
    return prices.release_price_curve(gold_candidates(spark, folder), read_table(spark, folder, "card_sets"))


def reprint_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Older printings' mean price in the four weeks before and after each reprint's release."""
    return prices.reprint_impact(
        price_history(spark, folder),
        latest_printings(spark, folder, "id", "oracle_id", "set_code"),
        read_table(spark, folder, "card_sets")
    )
