"""The gold feature table: cleaning, quarantine, profile and latest-price merge.

``gold_rows`` is one filter and one projection over the raw scan: no shuffle
and no Python, so it runs at scan speed and keeps the raw table's partitioning.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import (
    creature_flag,
    days_since,
    devotion,
    stat_to_int,
    trimmed_usd,
    usd_is_valid,
)
from ..schema import COLORS, DEFAULT_AS_OF, GOLD_COLUMNS, GOLD_PASSTHROUGH
from ..sources.commits import commit, committed


def derived_columns(as_of: str = DEFAULT_AS_OF) -> list[Column]:
    """The gold price and feature expressions, valid on rows that passed the price filter."""
    return [trimmed_usd(F.col("prices.usd")).try_cast("float").alias("price_usd"), *feature_columns(as_of)]


def feature_columns(as_of: str = DEFAULT_AS_OF) -> list[Column]:
    """The feature expressions, which need no price."""
    return [
        stat_to_int("power").alias("power_num"),
        stat_to_int("toughness").alias("toughness_num"),
        *[devotion("mana_cost", c).alias(f"devotion_{c}") for c in COLORS],
        days_since("released_at", as_of).alias("days_since_release"),
        creature_flag("type_line").alias("is_creature"),
    ]


def gold_rows(raw: DataFrame, as_of: str = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """One gold row per raw row with a finite USD price; repeated rows stay repeated.

    ``keep`` names extra raw columns (such as ``landed_at``) carried after the
    pass-through ones.
    """
    return raw.where(usd_is_valid(F.col("prices.usd"))).select(
        *GOLD_PASSTHROUGH, *keep, *derived_columns(as_of)
    )


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Every raw row the gold job drops, with the reason it was dropped."""
    usd = F.col("prices.usd")
    reason = (
        F.when(F.col("prices").isNull(), "no_prices")
        .when(usd.isNull(), "no_usd")
        .otherwise("bad_usd")
    )
    return raw.where(~usd_is_valid(usd)).select(
        "id",
        "file_id",
        "landed_at",
        F.when(F.col("prices").isNotNull(), usd).alias("raw_usd"),
        reason.alias("reason"),
    )


def price_stats(gold: DataFrame) -> DataFrame:
    """One row: record count and price statistics (null on an empty table)."""
    p = F.col("price_usd").cast("double")
    return gold.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(p).alias("price_count"),
        F.avg(p).alias("price_mean"),
        F.stddev_samp(p).alias("price_stddev"),
        F.min(p).alias("price_min"),
        F.max(p).alias("price_max"),
    )


def gold_profile(gold: DataFrame) -> DataFrame:
    """One row per gold column with its type and role, beside the table-wide price stats.

    The schema rows are literals of the plan, exploded next to the single
    aggregate row, so the job is one scan and one global aggregate.
    """
    schema_rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("field"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.lit("Target Variable" if f.name == "price_usd" else "ML Feature").alias("role"),
            )
            for f in gold.schema.fields
        ]
    )
    stats = price_stats(gold)
    return stats.select(F.inline(schema_rows), *stats.columns)


def profile_markdown(profile_rows: list, processed_at: _dt.datetime | None = None) -> str:
    """Render collected ``gold_profile`` rows (one per column) as a Markdown document."""
    processed_at = processed_at or _dt.datetime.now(_dt.timezone.utc)
    first = profile_rows[0] if profile_rows else None

    def money(v):
        return "N/A" if v is None else f"${v:.2f}"

    row = first.asDict() if first else {}
    summary = {
        "rows": row.get("total_records", 0),
        "priced rows": row.get("price_count", 0),
        "lowest price": money(row.get("price_min")),
        "mean price": money(row.get("price_mean")),
        "highest price": money(row.get("price_max")),
        "written": processed_at.isoformat(timespec="seconds"),
    }
    columns = [f"* `{r['field']}` ({r['type']}): {r['role']}" for r in profile_rows]
    return "\n".join(["Gold card table", "===============", "", *(f"{k}: {v}  " for k, v in summary.items()), "", "Columns", "-------", "", *columns, ""])


def write_gold(raw: DataFrame, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the gold table, its quarantine and its profile as the new version of ``out_dir``.

    Readers (``read_gold``) get the new version once all three are written, in
    place of the one before. The profile is computed from the written Parquet
    and reads only ``price_usd``. Returns the written gold table.
    """
    spark = raw.sparkSession
    found = committed(spark, out_dir)
    version = 0 if found is None else found[0] + 1
    folder = f"{out_dir}/v{version:010d}-{uuid.uuid4().hex}"
    gold_rows(raw, as_of).write.mode("errorifexists").parquet(f"{folder}/gold")
    quarantined_rows(raw).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    written = spark.read.parquet(f"{folder}/gold").select(*GOLD_COLUMNS)
    rows = gold_profile(written).collect()  # one row per column: bounded by the schema
    text = profile_markdown(rows)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{folder}/gold_profile.md")
    commit(spark, out_dir, version, folder)
    return written


def read_gold(spark: SparkSession, out_dir: str) -> DataFrame:
    """The gold table that was last written to ``out_dir``."""
    found = committed(spark, out_dir)
    if found is None:
        raise FileNotFoundError(f"no gold table in {out_dir}")
    return spark.read.parquet(f"{found[1]}/gold").select(*GOLD_COLUMNS)


# --- latest priced row per printing (merge / upsert) -------------------------

LATEST_COLUMNS = GOLD_PASSTHROUGH[:4] + ["landed_at"] + GOLD_PASSTHROUGH[4:] + [
    c for c in GOLD_COLUMNS if c not in GOLD_PASSTHROUGH
]


# Columns that decide between rows of one printing with equal times, price and
# file, so that the winner is the same whatever the order rows arrive in.
TIE_BREAK = [
    "oracle_id", "name", "mana_cost", "cmc", "type_line", "oracle_text", "rarity",
    "released_at", "set_code", "set_name", "power", "toughness",
]


def latest_state(candidates: DataFrame, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Reduce gold candidates (with ``landed_at``) to the mergeable per-printing state.

    State rows are ``(id, row, file_ids)``: the winning candidate and the sorted
    set of dump files seen for the printing. Both aggregates combine map-side
    before the shuffle, so even a printing holding a large share of all rows
    reaches the shuffle as one row per input partition.
    """
    return candidates.groupBy("id").agg(
        F.max_by(F.struct(*columns), _recency()).alias("row"),
        F.array_sort(F.collect_set("file_id")).alias("file_ids"),
    )


def _recency(prefix: str = "") -> Column:
    """What makes a row the latest, as one comparable struct (greatest wins)."""
    return F.struct(
        F.col(prefix + "dumped_at"),
        F.col(prefix + "landed_at"),
        F.col(prefix + "price_usd"),
        (-F.col(prefix + "file_id")).alias("neg_file_id"),
        *[F.col(prefix + c) for c in TIE_BREAK],
    )


def merge_state(states: DataFrame) -> DataFrame:
    """Merge state rows of any number of batches into one per id.

    The newer row wins and file sets are unioned, so merging is associative,
    commutative and idempotent: batches in any order, or repeated, give the
    same table, and an older row never replaces a newer one.
    """
    return states.groupBy("id").agg(
        F.max_by(F.col("row"), _recency("row.")).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("file_ids")))).alias("file_ids"),
    )


def state_to_table(state: DataFrame, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """Flatten state rows into the latest-printing table with ``n_dumps``."""
    return state.select(
        *[F.col("row." + c).alias(c) for c in columns],
        F.size("file_ids").cast("bigint").alias("n_dumps"),
    )


def latest_printings(raw: DataFrame, as_of: str = DEFAULT_AS_OF, columns: tuple[str, ...] = ()) -> DataFrame:
    """The latest priced gold row of every printing, in one pass over raw rows.

    Name the ``columns`` that are needed: Spark cannot prune inside the struct
    that carries the winning row, so only these are read and shuffled. Without
    names all columns come, with ``n_dumps``.
    """
    candidates = gold_rows(raw, as_of, keep=("landed_at",))
    if not columns:
        return state_to_table(latest_state(candidates))
    order = [F.col("dumped_at"), F.col("landed_at"), F.col("price_usd"), -F.col("file_id")]
    carried = sorted((c for c in columns if c != "id"), key=lambda c: TIE_BREAK.index(c) if c in TIE_BREAK else len(TIE_BREAK))
    row = F.struct(*(x.alias(f"order{k}") for k, x in enumerate(order)), *(F.col(c).alias(f"_{c}") for c in carried))
    return candidates.groupBy("id").agg(F.max(row).alias("row")).select(
        *(F.col("id") if c == "id" else F.col(f"row._{c}").alias(c) for c in columns)
    )


# Checks in SQL of the same results, over the tables as views of their names.

GOLD_ROWS_CTE = """
gold AS (
  SELECT id, oracle_id, file_id, dumped_at, landed_at, name, mana_cost, cmc, type_line,
         oracle_text, rarity, released_at, set_code, set_name, power, toughness,
         CAST(trim(prices.usd) AS FLOAT) AS price_usd,
         CASE WHEN regexp_full_match(power, '[0-9]+') THEN coalesce(TRY_CAST(power AS INTEGER), 0) ELSE 0 END AS power_num,
         CASE WHEN regexp_full_match(toughness, '[0-9]+') THEN coalesce(TRY_CAST(toughness AS INTEGER), 0) ELSE 0 END AS toughness_num,
         CAST(coalesce((length(mana_cost) - length(replace(mana_cost, '{W}', ''))) // 3, 0) AS INTEGER) AS devotion_W,
         CAST(coalesce((length(mana_cost) - length(replace(mana_cost, '{U}', ''))) // 3, 0) AS INTEGER) AS devotion_U,
         CAST(coalesce((length(mana_cost) - length(replace(mana_cost, '{B}', ''))) // 3, 0) AS INTEGER) AS devotion_B,
         CAST(coalesce((length(mana_cost) - length(replace(mana_cost, '{R}', ''))) // 3, 0) AS INTEGER) AS devotion_R,
         CAST(coalesce((length(mana_cost) - length(replace(mana_cost, '{G}', ''))) // 3, 0) AS INTEGER) AS devotion_G,
         CAST(CASE WHEN regexp_full_match(released_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN date_diff('day', TRY_CAST(released_at AS DATE), DATE '2025-07-01') END AS INTEGER)
           AS days_since_release,
         CASE WHEN contains(type_line, 'Creature') THEN 1 ELSE 0 END AS is_creature
  FROM card_dump
  WHERE regexp_full_match(trim(prices.usd), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(prices.usd) AS FLOAT))
)"""

LATEST_TAIL_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY dumped_at DESC, landed_at DESC,
                                                      price_usd DESC, file_id ASC,
           oracle_id DESC NULLS LAST, name DESC NULLS LAST, mana_cost DESC NULLS LAST,
           cmc DESC NULLS LAST, type_line DESC NULLS LAST, oracle_text DESC NULLS LAST,
           rarity DESC NULLS LAST, released_at DESC NULLS LAST, set_code DESC NULLS LAST,
           set_name DESC NULLS LAST, power DESC NULLS LAST, toughness DESC NULLS LAST) AS rn
  FROM gold
),
dumps AS (SELECT id, count(DISTINCT file_id) AS n_dumps FROM gold GROUP BY id),
latest AS (
  SELECT r.id, oracle_id, file_id, dumped_at, landed_at, name, mana_cost, cmc, type_line,
         oracle_text, rarity, released_at, set_code, set_name, power, toughness, price_usd,
         power_num, toughness_num, devotion_W, devotion_U, devotion_B, devotion_R, devotion_G,
         days_since_release, is_creature, d.n_dumps
  FROM ranked r JOIN dumps d ON d.id = r.id
  WHERE rn = 1
)"""

LATEST_CTE = GOLD_ROWS_CTE + "," + LATEST_TAIL_CTE

HISTORY_CTE = GOLD_ROWS_CTE + """,
hranked AS (
  SELECT id, dumped_at, oracle_id, CAST(price_usd AS DOUBLE) AS price_usd,
         row_number() OVER (PARTITION BY id, dumped_at
                            ORDER BY landed_at DESC, price_usd DESC, oracle_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id, dumped_at) AS n_rows
  FROM gold
),
history AS (SELECT id, dumped_at, oracle_id, price_usd, n_rows FROM hranked WHERE rn = 1)"""

GOLD_ETL_SQL = "WITH " + GOLD_ROWS_CTE + """
SELECT id, oracle_id, file_id, dumped_at, name, mana_cost, cmc, type_line, oracle_text, rarity,
       released_at, set_code, set_name, power, toughness, price_usd, power_num, toughness_num,
       devotion_W, devotion_U, devotion_B, devotion_R, devotion_G, days_since_release, is_creature
FROM gold
"""

LATEST_PRINTINGS_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"
