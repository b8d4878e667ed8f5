"""Model inputs: rarity codes, the seeded train/test split, feature vectors, scaling.

Fitting (rarity codes, scaler statistics) is one aggregate whose result is
bounded by the number of distinct rarity texts or by the eleven features;
applying it is a projection, or a broadcast join with the tiny code table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import FEATURES
from ..session import shared_dir
from .gold import LATEST_CTE

SPLIT_SEED = 42
TEST_PER_10000 = 2000


def rarity_text() -> Column:
    """The rarity label as encoded: exact text, null becoming the text ``None``."""
    return F.coalesce(F.col("rarity"), F.lit("None"))


def fit_rarity_codes(latest: DataFrame) -> DataFrame:
    """One row per distinct rarity text: its 0-based rank in code-point order, and its count.

    The ranking window runs over the aggregated distinct labels only. Fitting
    is eager, like any estimator's fit: the small code table is checkpointed,
    so encoding and its size check do not recompute the input.
    """
    shared_dir(latest.sparkSession)
    counts = latest.groupBy(rarity_text().alias("rarity")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "rarity",
        (F.row_number().over(Window.orderBy("rarity")) - 1).cast("int").alias("code"),
        "n",
    ).checkpoint()


def encode_rarity(df: DataFrame, codes: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``rarity_code``; with ``strict`` a label missing from ``codes`` raises an error."""
    table = codes.select(F.col("rarity").alias("_label"), F.col("code").alias("_code"))
    joined = df.join(table, rarity_text() == F.col("_label"), "left")
    code = F.col("_code")
    if strict:
        code = F.when(
            code.isNull(),
            F.raise_error(F.concat(F.lit("rarity not in the saved codes: "), rarity_text())),
        ).otherwise(code)
    return joined.withColumn("rarity_code", code.cast("int")).drop("_label", "_code")


def is_test(id_col: str = "id", seed: int = SPLIT_SEED) -> Column:
    """Seeded hash split: MD5 of ``'<seed>:<id>'``, first 8 hex digits, mod 10000 below 2000.

    Depends on the id alone, so it is the same under any order or partitioning.
    """
    return split_hash(id_col, seed) % 10000 < TEST_PER_10000


def split_hash(id_col: str = "id", seed: int = SPLIT_SEED) -> Column:
    """A number from 0 to 2^32 - 1 that depends on the id alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_assignment(latest: DataFrame) -> DataFrame:
    return latest.select("id", is_test().alias("is_test"))


def exact_split(rows: DataFrame, parts: int = 5) -> DataFrame:
    """Mark exactly one row in ``parts`` (rounded up) as a test row: those with the smallest hashes, then ids.

    The last test row is found from counts per range of hashes and a sort within
    one range, so no task ever ranks all rows. ``rows`` holds each id once.
    """
    hashed = rows.select("id", split_hash().alias("h"))
    width = 1 << 16
    ranges = hashed.groupBy(F.floor(F.col("h") / width).alias("range")).agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.orderBy("range"))  # at most 65,536 ranges
    wanted = F.ceil(F.sum("n").over(Window.partitionBy()) / parts)
    edge = (
        ranges.select("range", (wanted - upto + F.col("n")).alias("left"), (upto >= wanted).alias("reached"))
        .where("reached")
        .orderBy("range")
        .first()
    )
    if edge is None:
        return hashed.select("id", F.lit(False).alias("is_test"))
    within = hashed.where(F.floor(F.col("h") / width) == edge["range"])
    last = within.orderBy("h", "id").limit(edge["left"]).agg(F.max(F.struct("h", "id")).alias("last")).first()["last"]
    return hashed.select("id", ((F.col("h") < last["h"]) | ((F.col("h") == last["h"]) & (F.col("id") <= last["id"]))).alias("is_test"))


def feature_vectors(latest: DataFrame, codes: DataFrame, names: list[str] = FEATURES) -> DataFrame:
    """The named features in order, log-price label and split flag per trainable printing."""
    usable = latest.where(
        F.col("cmc").isNotNull()
        & F.col("days_since_release").isNotNull()
        & (F.col("price_usd") > -1)
    )
    encoded = encode_rarity(usable, codes)
    values = [
        (F.col("rarity_code") if f == "rarity" else F.col(f)).cast("double") for f in names
    ]
    price = F.col("price_usd").cast("double")
    return encoded.select(
        "id",
        F.array(*values).alias("features"),
        F.log1p(price).alias("label"),
        price.alias("price_usd"),
        is_test().alias("is_test"),
    )


def select_features(df: DataFrame, feature_names: list[str] = FEATURES, target: str = "price_usd") -> DataFrame:
    """The configured features and the target, in order; a missing column is an error."""
    missing = [c for c in [*feature_names, target] if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*feature_names, target)


def select_available_features(df: DataFrame, feature_names: list[str] = FEATURES, required: tuple[str, ...] = ("rarity",)) -> DataFrame:
    """The configured features present in ``df``, in configured order; absent ones are
    skipped, except the ``required`` ones, whose absence is an error."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns not found: {missing}")
    return df.select(*[c for c in feature_names if c in df.columns])


def fit_scaler(vectors: DataFrame, train_only: bool = True) -> tuple[list[float], list[float]]:
    """Means and population deviations of each feature position (training rows by default)."""
    rows = vectors.where(~F.col("is_test")) if train_only else vectors
    k = len(FEATURES)
    stats = rows.agg(
        *[F.avg(F.col("features")[j]).alias(f"m{j}") for j in range(k)],
        *[F.stddev_pop(F.col("features")[j]).alias(f"s{j}") for j in range(k)],
    ).first()
    means = [float(stats[f"m{j}"]) if stats[f"m{j}"] is not None else 0.0 for j in range(k)]
    sds = [float(stats[f"s{j}"]) if stats[f"s{j}"] is not None else 0.0 for j in range(k)]
    return means, sds


def scale(vectors: DataFrame, means: list[float], sds: list[float], out: str = "scaled") -> DataFrame:
    """``(x - mean) / sd`` per position, 0 where the deviation is 0."""
    scaled = [
        F.lit(0.0) if sd == 0 else (F.col("features")[j] - F.lit(m)) / F.lit(sd)
        for j, (m, sd) in enumerate(zip(means, sds))
    ]
    return vectors.withColumn(out, F.array(*scaled))


def normalize_text(text: Column) -> Column:
    """Lower case, every white space run as one space, no surrounding blanks; null as ``""``."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.trim(F.regexp_replace(lowered, r"[\t\n\x0B\f\r\x{85}\p{Z}]+", " "))


# Checks in SQL of the same results, over the tables as views of their names.

RARITY_CODES_CTE = """
codes AS (
  SELECT rarity, CAST(row_number() OVER (ORDER BY rarity) - 1 AS INTEGER) AS code, n
  FROM (SELECT coalesce(rarity, 'None') AS rarity, count(*) AS n FROM latest GROUP BY 1)
)"""

SPLIT_EXPR = (
    "(CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) % 10000 < 2000)"
)

VECTORS_CTE = RARITY_CODES_CTE + f""",
vectors AS (
  SELECT l.id,
         [CAST(cmc AS DOUBLE), CAST(c.code AS DOUBLE), CAST(power_num AS DOUBLE),
          CAST(toughness_num AS DOUBLE), CAST(days_since_release AS DOUBLE),
          CAST(is_creature AS DOUBLE), CAST(devotion_W AS DOUBLE), CAST(devotion_U AS DOUBLE),
          CAST(devotion_B AS DOUBLE), CAST(devotion_R AS DOUBLE), CAST(devotion_G AS DOUBLE)] AS features,
         ln(1 + CAST(price_usd AS DOUBLE)) AS label,
         CAST(price_usd AS DOUBLE) AS price_usd,
         {SPLIT_EXPR} AS is_test
  FROM latest l JOIN codes c ON c.rarity = coalesce(l.rarity, 'None')
  WHERE cmc IS NOT NULL AND days_since_release IS NOT NULL AND price_usd > -1
)"""

RARITY_CODES_SQL = "WITH " + LATEST_CTE + "," + RARITY_CODES_CTE + "\nSELECT * FROM codes"

SPLIT_ASSIGNMENT_SQL = "WITH " + LATEST_CTE + f"\nSELECT id, {SPLIT_EXPR} AS is_test FROM latest"

EXACT_SPLIT_SQL = "WITH " + LATEST_CTE + "," + VECTORS_CTE + """,
hashed AS (SELECT id, CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) AS h FROM vectors)
SELECT id, row_number() OVER (ORDER BY h, id) <= ceil(count(*) OVER () / 5.0) AS is_test FROM hashed
"""

FEATURE_VECTORS_SQL = "WITH " + LATEST_CTE + "," + VECTORS_CTE + "\nSELECT * FROM vectors"


def _scaled_sql() -> str:
    k = len(FEATURES)
    stats = ", ".join(
        f"avg(features[{j + 1}]) AS m{j}, stddev_pop(features[{j + 1}]) AS s{j}" for j in range(k)
    )
    scaled = ", ".join(
        f"CASE WHEN s{j} = 0 THEN 0.0 ELSE (features[{j + 1}] - m{j}) / s{j} END" for j in range(k)
    )
    return (
        "WITH " + LATEST_CTE + "," + VECTORS_CTE + f""",
stats AS (SELECT {stats} FROM vectors WHERE NOT is_test)
SELECT id, [{scaled}] AS scaled, is_test FROM vectors, stats
"""
    )


SCALED_FEATURES_SQL = _scaled_sql()

NORMALIZED_TEXT_SQL = "WITH " + LATEST_CTE + """
SELECT id, trim(regexp_replace(lower(coalesce(oracle_text, '')),
                               '[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]+', ' ', 'g')) AS text_norm
FROM latest
"""
