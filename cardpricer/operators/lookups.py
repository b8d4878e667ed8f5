"""Resolving requested card names against the dumps.

The dumps are first reduced to one winning printing per exact name (a
partial aggregate, so the hot card collapses map-side), and requests are then
joined to that one-row-per-name table. A hot name therefore skews only the
request side of the join, which adaptive execution splits.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import iso_date, time_bucket, utc_date
from .gold import GOLD_ROWS_CTE

# Every Unicode white space character: tab, line breaks, space separators
# (including no-break spaces) and the next-line control.
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def name_winners(raw: DataFrame) -> DataFrame:
    """One row per exact card name: the printing with the newest valid release, then lowest id."""
    released = iso_date("released_at")
    return (
        raw.where(F.col("name").isNotNull())
        .select("name", "id", released.alias("released"))
        .groupBy("name")
        .agg(
            F.max_by(
                F.struct("id", "released"),
                F.struct(F.col("released").isNotNull(), F.col("released"), -F.col("id")),
            ).alias("w")
        )
        .select("name", F.col("w.id").alias("match_id"), F.col("w.released").alias("match_released"))
    )


def resolve_names(lookups: DataFrame, raw: DataFrame) -> DataFrame:
    """Every request with its matched printing (null on a miss), keeping request columns."""
    winners = name_winners(raw)
    return lookups.join(
        winners, lookups["requested_name"] == winners["name"], "left"
    ).drop(winners["name"])


def lookup_by_name(lookups: DataFrame, raw: DataFrame) -> DataFrame:
    return resolve_names(lookups, raw).select(
        "request_id", "requested_name", "match_id", "match_released"
    )


@F.pandas_udf(T.StringType())
def nfc_lower(names: pd.Series) -> pd.Series:
    """Unicode NFC form, then default lower case (Spark has no normalisation form built in)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def name_key(c: Column) -> Column:
    """The normalised name used to judge whether a miss is fixable: NFC, lower case,
    white space runs collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(nfc_lower(c), WHITESPACE_RUN, " "))


def lookup_misses(lookups: DataFrame, raw: DataFrame) -> DataFrame:
    """Requested names matching no card exactly, with counts and whether normalising would fix them.

    Normalisation runs in Python only on distinct names (card names and missed
    names), not on every request or dump row.
    """
    resolved = resolve_names(lookups, raw)
    misses = (
        resolved.where(F.col("match_id").isNull() & F.col("requested_name").isNotNull())
        .groupBy("requested_name")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )
    card_keys = (
        raw.where(F.col("name").isNotNull())
        .select("name")
        .distinct()
        .select(name_key(F.col("name")).alias("key"))
        .distinct()
        .withColumn("fixable", F.lit(True))
    )
    keyed = misses.withColumn("key", name_key(F.col("requested_name")))
    return keyed.join(card_keys, "key", "left").select(
        "requested_name",
        "n_requests",
        "first_at",
        "last_at",
        F.coalesce("fixable", F.lit(False)).alias("fixable"),
    )


def hit_rate_daily(lookups: DataFrame, raw: DataFrame) -> DataFrame:
    """Requests, exact hits and misses per UTC day."""
    resolved = resolve_names(lookups, raw)
    daily = resolved.groupBy(utc_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("match_id").alias("n_hits"),
    )
    return daily.select(
        "day",
        "n_requests",
        "n_hits",
        (F.col("n_requests") - F.col("n_hits")).alias("n_misses"),
        (F.col("n_hits") / F.col("n_requests")).alias("hit_rate"),
    )


def price_intervals(gold_with_landed: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per printing, the price known from each dump time until the next dump time.

    Rows are first reduced to one per (printing, dump time) -- at most one per
    dump file -- and ``until`` is the next dump time of the printing (null for
    the newest). With ``ids``, only those printings are kept (a semi-join).
    The per-dump aggregate combines map-side, so the window sees one row per
    printing and dump however many copies landed.
    """
    rows = gold_with_landed if ids is None else gold_with_landed.join(ids, "id", "left_semi")
    per_dump = rows.groupBy("id", "dumped_at").agg(
        F.max_by(F.col("price_usd"), F.struct("landed_at", "price_usd")).alias("price_usd")
    )
    w = Window.partitionBy("id").orderBy("dumped_at")
    return per_dump.withColumn("until", F.lead("dumped_at").over(w))


def prices_at_request(lookups: DataFrame, raw: DataFrame, gold_with_landed: DataFrame) -> DataFrame:
    """Each request with its matched printing's price as known at request time (an as-of join).

    The as-of join is an equi-join on (printing, time bucket): every price
    interval is copied into the 28-day buckets it overlaps -- the newest, open
    interval up to the last request's bucket, a scalar subquery -- so a
    request meets only the few intervals of its own bucket, and a
    much-requested printing is spread over buckets instead of landing in one
    task. No request is compared with all of its printing's dumps. Only
    requested printings' dumps are turned into intervals.
    """
    resolved = resolve_names(lookups, raw).select(
        "request_id", "match_id", "requested_at", time_bucket("requested_at").alias("_bucket")
    )
    last_bucket = lookups.select(F.max(time_bucket("requested_at"))).scalar()
    requested = resolved.where(F.col("match_id").isNotNull()).select(F.col("match_id").alias("id")).distinct()
    intervals = price_intervals(gold_with_landed, requested)
    start = time_bucket("dumped_at")
    end = F.when(F.col("until").isNotNull(), time_bucket("until")).otherwise(F.greatest(start, last_bucket))
    spread = intervals.select(
        F.col("id").alias("_id"),
        F.col("dumped_at").alias("_from"),
        F.col("until").alias("_until"),
        F.col("price_usd").alias("_price"),
        F.explode(F.sequence(start, end)).alias("_ibucket"),
    )
    joined = resolved.join(
        spread,
        (resolved["match_id"] == spread["_id"])
        & (resolved["_bucket"] == spread["_ibucket"])
        & (spread["_from"] <= resolved["requested_at"])
        & (spread["_until"].isNull() | (resolved["requested_at"] < spread["_until"])),
        "left",
    )
    return joined.select(
        "request_id",
        "match_id",
        "requested_at",
        F.col("_price").alias("price_usd"),
        F.col("_from").alias("price_dumped_at"),
    )


def top_requested_names(lookups: DataFrame, min_percent: int = 1) -> DataFrame:
    """Names holding at least ``min_percent`` percent of all non-null requests, with counts.

    Counts are exact (a partial aggregate per name), which meets any approximate
    bound; the total is a scalar subquery broadcast to the filter, and the
    share test is integer arithmetic.
    """
    named = lookups.where(F.col("requested_name").isNotNull())
    counts = named.groupBy("requested_name").agg(F.count(F.lit(1)).alias("est_count"))
    total = named.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") * 100 >= total * min_percent).select(
        "requested_name", "est_count", total.alias("n_total")
    )


# Checks in SQL of the same results, over the tables as views of their names.

NAME_WINNERS_CTE = """
winners AS (
  SELECT name, id AS match_id, released AS match_released
  FROM (
    SELECT name, id,
           CASE WHEN regexp_full_match(released_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(released_at AS DATE) END AS released,
           row_number() OVER (
             PARTITION BY name
             ORDER BY (CASE WHEN regexp_full_match(released_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            THEN TRY_CAST(released_at AS DATE) END) DESC NULLS LAST, id ASC) AS rn
    FROM card_dump WHERE name IS NOT NULL
  ) WHERE rn = 1
),
resolved AS (
  SELECT l.*, w.match_id, w.match_released
  FROM name_lookups l LEFT JOIN winners w ON w.name = l.requested_name
)"""

LOOKUP_BY_NAME_SQL = "WITH " + NAME_WINNERS_CTE + """
SELECT request_id, requested_name, match_id, match_released FROM resolved
"""

LOOKUP_MISSES_SQL = "WITH " + NAME_WINNERS_CTE + """,
m AS (
  SELECT requested_name, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at
  FROM resolved WHERE match_id IS NULL AND requested_name IS NOT NULL
  GROUP BY requested_name
),
k AS (
  SELECT DISTINCT trim(regexp_replace(lower(nfc_normalize(name)), '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+', ' ', 'g')) AS key
  FROM card_dump WHERE name IS NOT NULL
)
SELECT requested_name, n_requests, first_at, last_at,
       trim(regexp_replace(lower(nfc_normalize(requested_name)), '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+', ' ', 'g'))
         IN (SELECT key FROM k) AS fixable
FROM m
"""

HIT_RATE_DAILY_SQL = "WITH " + NAME_WINNERS_CTE + """
SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_requests,
       count(match_id) AS n_hits, count(*) - count(match_id) AS n_misses,
       count(match_id) / count(*) AS hit_rate
FROM resolved GROUP BY 1
"""

TOP_REQUESTED_NAMES_SQL = """
WITH c AS (SELECT requested_name, count(*) AS est_count FROM name_lookups
           WHERE requested_name IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS n_total FROM name_lookups WHERE requested_name IS NOT NULL)
SELECT requested_name, est_count, n_total FROM c, t WHERE est_count * 100 >= n_total
"""

PRICES_AT_REQUEST_SQL = "WITH " + GOLD_ROWS_CTE + ",\n" + NAME_WINNERS_CTE + """,
ans AS (
  SELECT request_id, price_usd, dumped_at FROM (
    SELECT r.request_id, g.price_usd, g.dumped_at,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY g.dumped_at DESC, g.landed_at DESC, g.price_usd DESC) AS rn
    FROM (SELECT DISTINCT request_id, requested_at, match_id FROM resolved) r
    LEFT JOIN gold g ON g.id = r.match_id AND g.dumped_at <= r.requested_at
  ) WHERE rn = 1
)
SELECT r.request_id, r.match_id, r.requested_at, a.price_usd, a.dumped_at AS price_dumped_at
FROM resolved r JOIN ans a ON a.request_id = r.request_id
"""
