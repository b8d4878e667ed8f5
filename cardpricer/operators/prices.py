"""Price trends and price summaries over the gold rows.

Trend jobs start from ``price_history`` (one price per printing per dump).
Summary jobs start from the latest-printing table. Exact medians and
percentiles use value histograms (``values_at_ranks``), so no group is ever
sorted in one task; the hot card's rows are combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import iso_date, log1p_price, utc_date, week_monday
from ..functions.ranking import rank_of_quantile, values_at_ranks
from .gold import GOLD_ROWS_CTE, HISTORY_CTE, LATEST_CTE, LATEST_TAIL_CTE


def price_history(gold_with_landed: DataFrame) -> DataFrame:
    """One row per (printing, dump time): the latest-arrived row's price, widened to double.

    The aggregate combines map-side, so repeated rows of a printing, however
    many, reach the shuffle once per input partition; the per-printing windows
    of the trend jobs then see one row per dump.
    """
    return gold_with_landed.groupBy("id", "dumped_at").agg(
        F.max_by(
            F.struct(F.col("oracle_id"), F.col("price_usd").cast("double").alias("price_usd")),
            F.struct("landed_at", "price_usd", "oracle_id"),
        ).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("id", "dumped_at", "w.oracle_id", "w.price_usd", "n_rows")


def price_changes(history: DataFrame) -> DataFrame:
    """Each history row with its printing's previous dump and the relative change."""
    w = Window.partitionBy("id").orderBy("dumped_at")
    prev = history.select(
        "id",
        "dumped_at",
        F.lag("dumped_at").over(w).alias("prev_dumped_at"),
        "price_usd",
        F.lag("price_usd").over(w).alias("prev_price_usd"),
    )
    return prev.where(F.col("prev_dumped_at").isNotNull()).withColumn(
        "pct_change",
        F.when(
            F.col("prev_price_usd") != 0,
            (F.col("price_usd") - F.col("prev_price_usd")) / F.col("prev_price_usd"),
        ),
    )


def rolling_card_average(history: DataFrame, days: int = 30) -> DataFrame:
    """Rolling mean price of each card over all its printings, per dump day.

    History rows are first summed per (card, day) -- a partial aggregate that
    shrinks the hot card to one row per day -- and the window then runs over
    days, not rows.
    """
    daily = (
        history.where(F.col("oracle_id").isNotNull())
        .withColumn("day", utc_date("dumped_at"))
        .groupBy("oracle_id", "day")
        .agg(F.sum("price_usd").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    w = (
        Window.partitionBy("oracle_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "oracle_id",
        "day",
        F.sum("_n").over(w).alias("n_obs"),
        (F.sum("_sum").over(w) / F.sum("_n").over(w)).alias("avg_usd"),
    )


def price_volatility(history: DataFrame) -> DataFrame:
    """Spread of each printing's log price across dumps (printings with two or more)."""
    lp = log1p_price("price_usd")
    return (
        history.where(F.col("price_usd") > -1)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg(lp).alias("mean_log"),
            F.stddev_samp(lp).alias("stddev_log"),
            F.min("price_usd").alias("min_usd"),
            F.max("price_usd").alias("max_usd"),
        )
        .where(F.col("n_obs") >= 2)
    )


def _median_rank(n):
    return rank_of_quantile(n, 1, 2)


def summary_by_set(latest: DataFrame, sets: DataFrame) -> DataFrame:
    """Price summary of every catalogued set; sets without priced printings get zeros and nulls."""
    priced = latest.select("set_code", F.col("price_usd").cast("double").alias("price_usd"))
    stats = priced.groupBy("set_code").agg(
        F.avg("price_usd").alias("mean_usd"), F.max("price_usd").alias("max_usd")
    )
    medians = values_at_ranks(priced, ["set_code"], "price_usd", {"median_usd": _median_rank})
    per_set = stats.join(medians, "set_code")
    return sets.select("set_code", "set_name", "set_type", "released_at").join(
        per_set, "set_code", "left"
    ).select(
        "set_code",
        "set_name",
        "set_type",
        "released_at",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_printings"),
        "mean_usd",
        "median_usd",
        "max_usd",
    )


def summary_by_rarity(latest: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and range of prices per exact rarity text."""
    p = F.col("price_usd").cast("double")
    return latest.groupBy("rarity").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(p).alias("mean_usd"),
        F.stddev_samp(p).alias("stddev_usd"),
        F.min(p).alias("min_usd"),
        F.max(p).alias("max_usd"),
    )


def approx_percentiles_by_rarity(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile price per rarity from mergeable quantile sketches.

    ``percentile_approx`` with ``accuracy`` A keeps rank error within n / A,
    here 0.0001 n, far inside the 0.01 n the report promises.
    """
    p = F.col("price_usd").cast("double")
    return latest.groupBy("rarity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(p, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "rarity",
        "n",
        F.col("_q")[0].alias("p50_usd"),
        F.col("_q")[1].alias("p90_usd"),
        F.col("_q")[2].alias("p99_usd"),
    )


def filter_outliers(latest: DataFrame, lower_pct: int = 1, upper_pct: int = 99) -> DataFrame:
    """Keep printings priced between their rarity's lower and upper percentile (inclusive).

    Percentiles are exact: the value at position ``ceil(q * n)`` of the group.
    The per-rarity bounds table (one row per rarity text) is broadcast back to
    the rows when its size check allows.
    """
    priced = latest.select("id", "rarity", F.col("price_usd").cast("double").alias("price_usd"))
    bounds = values_at_ranks(
        priced,
        ["rarity"],
        "price_usd",
        {
            "lower_usd": lambda n: rank_of_quantile(n, lower_pct),
            "upper_usd": lambda n: rank_of_quantile(n, upper_pct),
        },
    ).select(F.col("rarity").alias("_rarity"), "lower_usd", "upper_usd")
    joined = priced.join(bounds, F.col("rarity").eqNullSafe(F.col("_rarity")))
    return joined.where(
        (F.col("price_usd") >= F.col("lower_usd")) & (F.col("price_usd") <= F.col("upper_usd"))
    ).select("id", "rarity", "price_usd", "lower_usd", "upper_usd")


BANDS = ["bulk", "mid", "gap", "high_end"]


def band_of(price) -> F.Column:
    """Price band used in error reports: below 1, 1 to 50, the unbinned gap, above 100."""
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p < 1, "bulk")
        .when(p <= 50, "mid")
        .when(p <= 100, "gap")
        .when(p > 100, "high_end")
    )


def band_counts(latest: DataFrame) -> DataFrame:
    """Printings per price band, all four bands always present, with their share."""
    band = band_of(F.col("price_usd"))
    counts = latest.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(band == b).alias(f"_{b}") for b in BANDS],
    )
    rows = F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"_{b}").alias("n")) for b in BANDS])
    return counts.select("_total", F.inline(rows)).select(
        "band", "n", F.when(F.col("_total") > 0, F.col("n") / F.col("_total")).alias("share")
    )


def card_rollup(latest: DataFrame) -> DataFrame:
    """One row per card (oracle id) over its printings."""
    p = F.col("price_usd").cast("double")
    return (
        latest.where(F.col("oracle_id").isNotNull())
        .groupBy("oracle_id")
        .agg(
            F.min_by("name", "id").alias("name"),
            F.count(F.lit(1)).alias("n_printings"),
            F.count_distinct("set_code").alias("n_sets"),
            F.min(p).alias("min_usd"),
            F.max(p).alias("max_usd"),
            F.min_by("id", F.struct(F.col("price_usd"), F.col("id"))).alias("cheapest_id"),
            F.min(iso_date("released_at")).alias("first_release"),
        )
    )


def release_price_curve(gold_with_landed: DataFrame, sets: DataFrame) -> DataFrame:
    """Price level by weeks since a set's release, per set type.

    Each printing's price per dump (as in ``price_history``) is placed at its
    set's age in whole weeks on the dump's UTC day (negative before release).
    One row per (set type, week): observations, sets seen, mean and median
    price. Printings of sets missing from the catalogue are left out.
    """
    per_dump = gold_with_landed.groupBy("id", "dumped_at").agg(
        F.max_by(
            F.struct("set_code", F.col("price_usd").cast("double").alias("price_usd")),
            F.struct("landed_at", "price_usd", "oracle_id"),
        ).alias("w")
    ).select("dumped_at", "w.set_code", "w.price_usd")
    catalogue = sets.select("set_code", "set_type", F.col("released_at").alias("_released"))
    aged = per_dump.join(catalogue, "set_code").select(
        "set_type",
        "set_code",
        "price_usd",
        F.floor(F.datediff(utc_date("dumped_at"), F.col("_released")) / 7).cast("int").alias("weeks_since_release"),
    )
    keys = ["set_type", "weeks_since_release"]
    stats = aged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count_distinct("set_code").alias("n_sets"),
        F.avg("price_usd").alias("mean_usd"),
    )
    medians = values_at_ranks(aged, keys, "price_usd", {"median_usd": _median_rank}).drop("n")
    return stats.join(medians, keys).select(*keys, "n_obs", "n_sets", "mean_usd", "median_usd")


def reprint_impact(history: DataFrame, latest: DataFrame, sets: DataFrame, weeks: int = 4) -> DataFrame:
    """How a card's older printings are priced around the release of a new printing.

    For every printing whose set was released after the card's first printing
    (a reprint), the mean price of the card's printings from earlier releases
    over the ``weeks`` weeks before the reprint's release week and the
    ``weeks`` weeks from it on, and the relative change.

    Prices are first summed per (card, release of the printing, week) -- a
    partial aggregate, so the hot card shrinks to one row per release and
    week -- and each reprint is then joined to its card's weeks on
    (card, week), meeting only the card's release cohorts of those weeks.
    """
    released = sets.select("set_code", F.col("released_at").alias("_released"))
    printing = latest.where(F.col("oracle_id").isNotNull()).select("id", "oracle_id", "set_code").join(
        released, "set_code"
    )
    weekly = (
        history.select("id", "dumped_at", "price_usd")
        .join(printing.select("id", "oracle_id", "_released"), "id")
        .select(
            "oracle_id",
            F.col("_released").alias("_cohort"),
            week_monday(utc_date("dumped_at")).alias("_week"),
            "price_usd",
        )
        .groupBy("oracle_id", "_cohort", "_week")
        .agg(F.sum("price_usd").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    releases = printing.select("oracle_id", "set_code", "_released").distinct()
    first = releases.groupBy("oracle_id").agg(F.min("_released").alias("_first"))
    reprints = releases.join(first, "oracle_id").where(F.col("_released") > F.col("_first"))
    around = reprints.select(
        "oracle_id",
        "set_code",
        "_released",
        F.explode(F.sequence(F.lit(-weeks), F.lit(weeks - 1))).alias("_k"),
    ).select(
        "oracle_id",
        "set_code",
        "_released",
        F.date_add(week_monday(F.col("_released")), F.col("_k") * 7).alias("_week"),
        (F.col("_k") < 0).alias("_before"),
    )
    joined = around.join(weekly, ["oracle_id", "_week"]).where(F.col("_cohort") < F.col("_released"))
    before, after = F.col("_before"), ~F.col("_before")
    agg = joined.groupBy("oracle_id", "set_code", "_released").agg(
        F.sum(F.when(before, F.col("_n"))).alias("n_before"),
        F.sum(F.when(after, F.col("_n"))).alias("n_after"),
        (F.sum(F.when(before, F.col("_sum"))) / F.sum(F.when(before, F.col("_n")))).alias("mean_before"),
        (F.sum(F.when(after, F.col("_sum"))) / F.sum(F.when(after, F.col("_n")))).alias("mean_after"),
    )
    out = reprints.select("oracle_id", "set_code", "_released").join(
        agg, ["oracle_id", "set_code", "_released"], "left"
    )
    return out.select(
        "oracle_id",
        "set_code",
        F.col("_released").alias("released_at"),
        F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"),
        "mean_before",
        "mean_after",
        F.when(F.col("mean_before") != 0, F.col("mean_after") / F.col("mean_before") - 1).alias("change"),
    )


# Checks in SQL of the same results, over the tables as views of their names.

PRICE_HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history"

PRICE_CHANGES_SQL = "WITH " + HISTORY_CTE + """,
p AS (
  SELECT id, dumped_at, lag(dumped_at) OVER w AS prev_dumped_at, price_usd,
         lag(price_usd) OVER w AS prev_price_usd
  FROM history WINDOW w AS (PARTITION BY id ORDER BY dumped_at)
)
SELECT *, CASE WHEN prev_price_usd <> 0 THEN (price_usd - prev_price_usd) / prev_price_usd END AS pct_change
FROM p WHERE prev_dumped_at IS NOT NULL
"""

ROLLING_AVG_SQL = "WITH " + HISTORY_CTE + """,
d AS (
  SELECT oracle_id, CAST(dumped_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(price_usd) AS s, count(*) AS c
  FROM history WHERE oracle_id IS NOT NULL GROUP BY 1, 2
)
SELECT oracle_id, day,
       sum(c) OVER w AS n_obs, sum(s) OVER w / sum(c) OVER w AS avg_usd
FROM d
WINDOW w AS (PARTITION BY oracle_id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

VOLATILITY_SQL = "WITH " + HISTORY_CTE + """
SELECT id, count(*) AS n_obs, avg(ln(1 + price_usd)) AS mean_log,
       stddev_samp(ln(1 + price_usd)) AS stddev_log, min(price_usd) AS min_usd, max(price_usd) AS max_usd
FROM history WHERE price_usd > -1
GROUP BY id HAVING count(*) >= 2
"""

SUMMARY_BY_SET_SQL = "WITH " + LATEST_CTE + """,
agg AS (
  SELECT set_code, count(*) AS n, avg(CAST(price_usd AS DOUBLE)) AS mean_usd,
         quantile_disc(CAST(price_usd AS DOUBLE), 0.5) AS median_usd,
         max(CAST(price_usd AS DOUBLE)) AS max_usd
  FROM latest GROUP BY set_code
)
SELECT s.set_code, s.set_name, s.set_type, s.released_at, coalesce(a.n, 0) AS n_printings,
       a.mean_usd, a.median_usd, a.max_usd
FROM card_sets s LEFT JOIN agg a ON a.set_code = s.set_code
"""

SUMMARY_BY_RARITY_SQL = "WITH " + LATEST_CTE + """
SELECT rarity, count(*) AS n, avg(CAST(price_usd AS DOUBLE)) AS mean_usd,
       stddev_samp(CAST(price_usd AS DOUBLE)) AS stddev_usd,
       min(CAST(price_usd AS DOUBLE)) AS min_usd, max(CAST(price_usd AS DOUBLE)) AS max_usd
FROM latest GROUP BY rarity
"""

OUTLIER_FILTER_SQL = "WITH " + LATEST_CTE + """,
r AS (
  SELECT id, rarity, CAST(price_usd AS DOUBLE) AS p,
         row_number() OVER (PARTITION BY rarity ORDER BY price_usd) AS pos,
         count(*) OVER (PARTITION BY rarity) AS n
  FROM latest
),
b AS (
  SELECT rarity,
         min(p) FILTER (WHERE pos >= greatest(1, (n + 99) // 100)) AS lower_usd,
         min(p) FILTER (WHERE pos >= greatest(1, (99 * n + 99) // 100)) AS upper_usd
  FROM r GROUP BY rarity
)
SELECT r.id, r.rarity, r.p AS price_usd, b.lower_usd, b.upper_usd
FROM r JOIN b ON r.rarity IS NOT DISTINCT FROM b.rarity
WHERE r.p BETWEEN b.lower_usd AND b.upper_usd
"""

BAND_COUNTS_SQL = "WITH " + LATEST_CTE + """,
t AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE price_usd < 1) AS bulk,
             count(*) FILTER (WHERE price_usd >= 1 AND price_usd <= 50) AS mid,
             count(*) FILTER (WHERE price_usd > 50 AND price_usd <= 100) AS gap,
             count(*) FILTER (WHERE price_usd > 100) AS high_end
      FROM latest)
SELECT band, n, CASE WHEN total > 0 THEN n / total END AS share
FROM (
  SELECT 'bulk' AS band, bulk AS n, total FROM t UNION ALL
  SELECT 'mid', mid, total FROM t UNION ALL
  SELECT 'gap', gap, total FROM t UNION ALL
  SELECT 'high_end', high_end, total FROM t
)
"""

CARD_ROLLUP_SQL = "WITH " + LATEST_CTE + """
SELECT oracle_id, arg_min(name, id) AS name, count(*) AS n_printings,
       count(DISTINCT set_code) AS n_sets,
       min(CAST(price_usd AS DOUBLE)) AS min_usd, max(CAST(price_usd AS DOUBLE)) AS max_usd,
       arg_min(id, (price_usd, id)) AS cheapest_id,
       min(CASE WHEN regexp_full_match(released_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(released_at AS DATE) END) AS first_release
FROM latest WHERE oracle_id IS NOT NULL
GROUP BY oracle_id
"""

RELEASE_CURVE_SQL = "WITH " + GOLD_ROWS_CTE + """,
r AS (
  SELECT id, dumped_at, set_code, CAST(price_usd AS DOUBLE) AS price_usd,
         row_number() OVER (PARTITION BY id, dumped_at
                            ORDER BY landed_at DESC, price_usd DESC, oracle_id DESC NULLS LAST) AS rn
  FROM gold
),
aged AS (
  SELECT s.set_type, r.set_code, r.price_usd,
         CAST(floor(date_diff('day', s.released_at, CAST(r.dumped_at AT TIME ZONE 'UTC' AS DATE)) / 7) AS INTEGER)
           AS weeks_since_release
  FROM r JOIN card_sets s ON s.set_code = r.set_code
  WHERE rn = 1
)
SELECT set_type, weeks_since_release, count(*) AS n_obs, count(DISTINCT set_code) AS n_sets,
       avg(price_usd) AS mean_usd, quantile_disc(price_usd, 0.5) AS median_usd
FROM aged GROUP BY set_type, weeks_since_release
"""

REPRINT_IMPACT_SQL = "WITH " + HISTORY_CTE + "," + LATEST_TAIL_CTE + """,
printing AS (
  SELECT l.id, l.oracle_id, l.set_code, s.released_at AS released
  FROM latest l JOIN card_sets s ON s.set_code = l.set_code
  WHERE l.oracle_id IS NOT NULL
),
weekly AS (
  SELECT p.oracle_id, p.released AS cohort,
         CAST(date_trunc('week', CAST(h.dumped_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week,
         sum(h.price_usd) AS s, count(*) AS n
  FROM history h JOIN printing p ON p.id = h.id
  GROUP BY 1, 2, 3
),
releases AS (SELECT DISTINCT oracle_id, set_code, released FROM printing),
reprints AS (
  SELECT r.* FROM releases r
  WHERE r.released > (SELECT min(released) FROM releases x WHERE x.oracle_id = r.oracle_id)
),
around AS (
  SELECT r.oracle_id, r.set_code, r.released, k < 0 AS before,
         CAST(date_trunc('week', r.released) AS DATE) + CAST(7 * k AS INTEGER) AS week
  FROM reprints r, range(-4, 4) t(k)
),
agg AS (
  SELECT a.oracle_id, a.set_code, a.released,
         sum(CASE WHEN a.before THEN w.n END) AS n_before,
         sum(CASE WHEN NOT a.before THEN w.n END) AS n_after,
         sum(CASE WHEN a.before THEN w.s END) / sum(CASE WHEN a.before THEN w.n END) AS mean_before,
         sum(CASE WHEN NOT a.before THEN w.s END) / sum(CASE WHEN NOT a.before THEN w.n END) AS mean_after
  FROM around a JOIN weekly w ON w.oracle_id = a.oracle_id AND w.week = a.week AND w.cohort < a.released
  GROUP BY 1, 2, 3
)
SELECT r.oracle_id, r.set_code, r.released AS released_at,
       coalesce(g.n_before, 0) AS n_before, coalesce(g.n_after, 0) AS n_after,
       g.mean_before, g.mean_after,
       CASE WHEN g.mean_before <> 0 THEN g.mean_after / g.mean_before - 1 END AS change
FROM reprints r LEFT JOIN agg g
  ON g.oracle_id = r.oracle_id AND g.set_code = r.set_code AND g.released = r.released
"""
