"""The price gap between a card's English printings and those in other languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import utc_date


def monthly_gap(gold: DataFrame) -> DataFrame:
    """Mean prices per card, month and foreign language beside the English mean of that month.

    ``gold`` holds gold rows with ``lang``. Repeated rows count once, rows
    without a card are left out, and so are months without an English row. Prices
    are averaged before cards are brought together, so a card with very many
    rows reaches the window as one row per language and month.
    """
    key = ["oracle_id", "id", "lang", "dumped_at", "price_usd"]
    means = (
        gold.where(F.col("oracle_id").isNotNull())
        .select(*key)
        .distinct()
        .groupBy("oracle_id", F.trunc(utc_date("dumped_at"), "month").alias("month"), "lang")
        .agg(F.count("*").alias("n_foreign"), F.avg(F.col("price_usd").cast("double")).alias("foreign_usd"))
    )
    month = Window.partitionBy("oracle_id", "month")

    def english(column: str):
        return F.max(F.when(F.col("lang") == "en", F.col(column))).over(month)

    both = means.withColumns({"n_en": english("n_foreign"), "en_usd": english("foreign_usd")})
    return both.where((F.col("lang") != "en") & F.col("n_en").isNotNull()).select(
        "oracle_id",
        "month",
        "lang",
        "n_foreign",
        "n_en",
        "foreign_usd",
        "en_usd",
        (F.col("foreign_usd") - F.col("en_usd")).alias("gap_usd"),
        F.when(F.col("en_usd") > 0, F.col("foreign_usd") / F.col("en_usd")).alias("ratio"),
    )


MONTHLY_GAP_SQL = """
WITH priced AS (
  SELECT DISTINCT oracle_id, id, lang, dumped_at, CAST(trim(prices.usd) AS FLOAT) AS usd
  FROM card_dump
  WHERE regexp_full_match(trim(prices.usd), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(trim(prices.usd) AS FLOAT)) AND oracle_id IS NOT NULL
),
means AS (
  SELECT oracle_id, CAST(date_trunc('month', CAST(dumped_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, lang,
         count(*) AS n, avg(CAST(usd AS DOUBLE)) AS usd
  FROM priced GROUP BY ALL
)
SELECT f.oracle_id, f.month, f.lang, f.n AS n_foreign, e.n AS n_en, f.usd AS foreign_usd, e.usd AS en_usd,
       f.usd - e.usd AS gap_usd, CASE WHEN e.usd > 0 THEN f.usd / e.usd END AS ratio
FROM means f JOIN means e ON e.oracle_id = f.oracle_id AND e.month = f.month AND e.lang = 'en'
WHERE f.lang <> 'en'
"""
