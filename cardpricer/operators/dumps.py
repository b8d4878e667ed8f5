"""Health checks of the landed dump files: copies, lateness, coverage, errata, nulls.

All of these are single aggregations or one keyed window over raw dump rows;
group keys are printings or dump files, whose groups are bounded by the
number of dumps and partially aggregated before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_HOUR = 3_600_000_000


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC, independent of the session time zone."""
    moment = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def dedupe_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns, nulls equal), with its copy count.

    A digest of the whole row stands for it in the shuffle. The times are keys of
    their own, as JSON text cuts them to milliseconds.
    """
    digest = F.sha2(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), 256)
    keys = ["id", "file_id", "dumped_at", "landed_at"]
    return raw.groupBy(*keys, digest.alias("row")).agg(F.count(F.lit(1)).alias("n_copies")).select(
        "id", "file_id", "landed_at", "n_copies"
    )


def late_arrivals(raw: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per dump file: row count, rows landing more than ``late_after_hours`` late, worst delay."""
    delay = F.unix_micros("landed_at") - F.unix_micros("dumped_at")
    return raw.groupBy("file_id").agg(
        F.min("dump_type").alias("dump_type"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > F.lit(late_after_hours * MICROS_PER_HOUR)).alias("n_late"),
        (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def file_coverage(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Every catalogued dump file with what actually landed from it (zeros when nothing)."""
    landed = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_printings"),
        F.count_distinct("oracle_id").alias("n_cards"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return catalog.select("file_id", "dump_type", "updated_at").join(landed, "file_id", "left").select(
        "file_id",
        "dump_type",
        "updated_at",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_printings", F.lit(0)).cast("bigint").alias("n_printings"),
        F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
        "first_landed_at",
        "last_landed_at",
    )


def latest_dump_files(catalog: DataFrame, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """The newest catalogued file of each dump type updated at or before ``as_of`` (UTC)."""
    chosen = (
        catalog.where(F.col("updated_at") <= utc_timestamp(as_of))
        .groupBy("dump_type")
        .agg(
            F.max_by(
                F.struct("file_id", "updated_at", "download_uri", "size_bytes"),
                F.struct("updated_at", "file_id"),
            ).alias("f")
        )
    )
    return chosen.select("dump_type", "f.file_id", "f.updated_at", "f.download_uri", "f.size_bytes")


def text_changes(raw: DataFrame) -> DataFrame:
    """Rules-text changes of each printing between successive dump rows.

    Exact repeated rows sort next to each other, so they make no change between
    them and need not be removed first.
    """
    slim = raw.select("id", "file_id", "dumped_at", "landed_at", "oracle_text")
    w = Window.partitionBy("id").orderBy(
        "dumped_at", "landed_at", "file_id", F.col("oracle_text").asc_nulls_first()
    )
    with_prev = slim.select(
        "id",
        "file_id",
        "dumped_at",
        F.lag("oracle_text").over(w).alias("old_text"),
        F.col("oracle_text").alias("new_text"),
        F.row_number().over(w).alias("_rn"),
    )
    return with_prev.where(
        (F.col("_rn") > 1) & ~F.col("old_text").eqNullSafe(F.col("new_text"))
    ).drop("_rn")


def _profiled_fields(raw: DataFrame) -> list[tuple[str, Column, T.DataType]]:
    fields = [(f.name, F.col(f.name), f.dataType) for f in raw.schema.fields]
    prices = raw.schema["prices"].dataType
    fields += [(f"prices.{f.name}", F.col("prices").getField(f.name), f.dataType) for f in prices.fields]
    return fields


def missing_values(raw: DataFrame) -> DataFrame:
    """Null and empty counts for every raw column and every price inside ``prices``.

    One global aggregate computes all counts in a single scan; the result is
    turned into one row per column with ``inline``.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    rows = []
    for i, (name, c, dtype) in enumerate(_profiled_fields(raw)):
        if isinstance(dtype, T.StringType):
            empty = F.count_if(c == F.lit(""))
        elif isinstance(dtype, T.ArrayType):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("bigint")
        aggs += [F.count_if(c.isNull()).alias(f"_null{i}"), empty.alias(f"_empty{i}")]
        rows.append(
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"_null{i}").alias("n_null"),
                F.col(f"_empty{i}").cast("bigint").alias("n_empty"),
            )
        )
    counts = raw.agg(*aggs)
    out = counts.select("n_rows", F.inline(F.array(*rows)))
    return out.select(
        "column",
        "n_rows",
        "n_null",
        "n_empty",
        F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).alias("null_fraction"),
    )


def distinct_cards_per_set(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct cards and printings per set with HyperLogLog++ sketches.

    Sketches merge partially before the shuffle, so memory per set is a few
    kilobytes whatever the set's size.
    """
    return raw.groupBy("set_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("oracle_id", relative_error).alias("approx_cards"),
        F.approx_count_distinct("id", relative_error).alias("approx_printings"),
    )


# Checks in SQL of the same results, over the tables as views of their names.

DEDUPE_ROWS_SQL = """
SELECT id, file_id, landed_at, count(*) AS n_copies
FROM card_dump
GROUP BY id, oracle_id, file_id, dump_type, dumped_at, landed_at, name, printed_name, lang,
         mana_cost, cmc, type_line, oracle_text, power, toughness, colors, keywords, rarity,
         set_code, set_name, collector_number, released_at, artist, flavor_text, image_uri, prices
"""

LATE_ARRIVALS_SQL = """
SELECT file_id, min(dump_type) AS dump_type, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(dumped_at) > 86400000000) AS n_late,
       max(epoch_us(landed_at) - epoch_us(dumped_at)) / 3600000000.0 AS max_delay_hours
FROM card_dump
GROUP BY file_id
"""

FILE_COVERAGE_SQL = """
SELECT b.file_id, b.dump_type, b.updated_at,
       coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_printings, 0) AS n_printings,
       coalesce(c.n_cards, 0) AS n_cards, c.first_landed_at, c.last_landed_at
FROM bulk_catalog b
LEFT JOIN (
  SELECT file_id, count(*) AS n_rows, count(DISTINCT id) AS n_printings,
         count(DISTINCT oracle_id) AS n_cards, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at
  FROM card_dump GROUP BY file_id
) c ON c.file_id = b.file_id
"""

LATEST_DUMP_FILES_SQL = """
SELECT dump_type, file_id, updated_at, download_uri, size_bytes
FROM (
  SELECT *, row_number() OVER (PARTITION BY dump_type ORDER BY updated_at DESC, file_id DESC) AS rn
  FROM bulk_catalog
  WHERE updated_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
WHERE rn = 1
"""

TEXT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT id, file_id, dumped_at, landed_at, oracle_text FROM card_dump),
o AS (
  SELECT id, file_id, dumped_at, oracle_text,
         lag(oracle_text) OVER w AS old_text, row_number() OVER w AS rn
  FROM d
  WINDOW w AS (PARTITION BY id ORDER BY dumped_at, landed_at, file_id, oracle_text NULLS FIRST)
)
SELECT id, file_id, dumped_at, old_text, oracle_text AS new_text
FROM o
WHERE rn > 1 AND old_text IS DISTINCT FROM oracle_text
"""

_STRING_COLUMNS = [
    "dump_type", "name", "printed_name", "lang", "mana_cost", "type_line", "oracle_text",
    "power", "toughness", "rarity", "set_code", "set_name", "collector_number", "released_at",
    "artist", "flavor_text", "image_uri",
]
_LIST_COLUMNS = ["colors", "keywords"]
_OTHER_COLUMNS = ["id", "oracle_id", "file_id", "dumped_at", "landed_at", "cmc", "prices"]
_PRICE_FIELDS = ["usd", "usd_foil", "eur", "tix"]


def _missing_values_sql() -> str:
    def entry(label, null_cond, empty_cond):
        empty = f"count(*) FILTER (WHERE {empty_cond})" if empty_cond else "0"
        return (
            f"struct_pack(c := '{label}', nn := count(*) FILTER (WHERE {null_cond}), "
            f"ne := CAST({empty} AS BIGINT))"
        )

    items = [entry(c, f"{c} IS NULL", f"{c} = ''") for c in _STRING_COLUMNS]
    items += [entry(c, f"{c} IS NULL", f"len({c}) = 0") for c in _LIST_COLUMNS]
    items += [entry(c, f"{c} IS NULL", None) for c in _OTHER_COLUMNS]
    items += [
        entry(f"prices.{f}", f"prices.{f} IS NULL", f"prices.{f} = ''") for f in _PRICE_FIELDS
    ]
    body = ",\n         ".join(items)
    return f"""
WITH s AS (
  SELECT count(*) AS n_rows,
         [{body}] AS cols
  FROM card_dump
)
SELECT u.c AS "column", n_rows, u.nn AS n_null, u.ne AS n_empty,
       CASE WHEN n_rows > 0 THEN u.nn / n_rows END AS null_fraction
FROM (SELECT n_rows, unnest(cols) AS u FROM s)
"""


MISSING_VALUES_SQL = _missing_values_sql()
