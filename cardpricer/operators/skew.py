"""How far the printings that a model scored differ from those it could learn from.

Each side is first counted by feature value. Features are small numbers or ages
in days, so these counts stay a few thousand rows per model at any scale, and
the distributions are compared on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import FEATURES
from .features import VECTORS_CTE
from .gold import LATEST_CTE


def _value_counts(vectors: DataFrame, group: list[str], weight: str) -> DataFrame:
    """Rows per group, feature and value; ``weight`` says how often a row counts."""
    values = vectors.select(*group, F.expr(weight).alias("weight"), F.posexplode("features").alias("place", "x"))
    counts = values.groupBy(*group, "place", "x").agg(F.sum("weight").alias("n"))
    names = F.array(*map(F.lit, FEATURES))
    return counts.select(*group, F.get(names, F.col("place")).alias("feature"), "x", "n")


def feature_skew(vectors: DataFrame, valuations: DataFrame) -> DataFrame:
    """Per run, model and feature: row counts, means, and the greatest distance
    between the cumulative shares of training and served rows.

    Served rows are the held-out rows that were scored, each score once; the
    same printing counts as often as it was scored.
    """
    scores = valuations.where(F.col("split").isin("test", "validation")).select("score_id", "run_id", "model", "print_id")
    often = scores.dropDuplicates(["score_id"]).groupBy("run_id", "model", "print_id").agg(F.count("*").alias("times"))
    scored = often.join(vectors.select(F.col("id").alias("print_id"), "features"), "print_id")
    served = _value_counts(scored, ["run_id", "model"], "times")
    train = _value_counts(vectors.where(~F.col("is_test")), [], "1")

    groups = served.select("run_id", "model", "feature").distinct()
    zero = F.lit(0).cast("bigint")
    points = (
        served.select("run_id", "model", "feature", "x", zero.alias("train"), F.col("n").alias("served"))
        .unionByName(groups.join(train, "feature").select("run_id", "model", "feature", "x", F.col("n").alias("train"), zero.alias("served")))
        .groupBy("run_id", "model", "feature", "x")
        .agg(F.sum("train").alias("train"), F.sum("served").alias("served"))
    )
    whole = Window.partitionBy("run_id", "model", "feature")
    upto = whole.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def share(side: str):
        return F.try_divide(F.sum(side).over(upto), F.sum(side).over(whole))

    def mean(side: str):
        return F.try_divide(F.sum(F.col("x") * F.col(side)), F.sum(side))

    return (
        points.withColumn("distance", F.abs(share("train") - share("served")))
        .groupBy("run_id", "model", "feature")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("served").alias("n_served"),
            mean("train").alias("mean_train"),
            mean("served").alias("mean_served"),
            F.max("distance").alias("skew"),
        )
    )


FEATURE_SKEW_SQL = "WITH " + LATEST_CTE + "," + VECTORS_CTE + f""",
named AS (SELECT unnest({FEATURES}) AS feature, unnest(range(1, {len(FEATURES) + 1})) AS place),
train AS (SELECT feature, features[place] AS x FROM vectors, named WHERE NOT is_test),
scores AS (SELECT DISTINCT score_id, run_id, model, print_id FROM valuations WHERE split IN ('test', 'validation')),
served AS (SELECT run_id, model, feature, features[place] AS x FROM scores JOIN vectors ON id = print_id, named),
points AS (
  SELECT run_id, model, feature, x, sum(t) AS t, sum(s) AS s
  FROM (SELECT *, 0 AS t, 1 AS s FROM served
        UNION ALL
        SELECT run_id, model, feature, x, 1, 0 FROM (SELECT DISTINCT run_id, model FROM served), train)
  GROUP BY ALL
),
shares AS (
  SELECT *, sum(t) OVER upto / sum(t) OVER whole - sum(s) OVER upto / sum(s) OVER whole AS distance
  FROM points
  WINDOW whole AS (PARTITION BY run_id, model, feature), upto AS (PARTITION BY run_id, model, feature ORDER BY x)
)
SELECT run_id, model, feature, CAST(sum(t) AS BIGINT) AS n_train, CAST(sum(s) AS BIGINT) AS n_served,
       sum(x * t) / sum(t) AS mean_train, sum(x * s) / sum(s) AS mean_served, max(abs(distance)) AS skew
FROM shares GROUP BY ALL
"""
