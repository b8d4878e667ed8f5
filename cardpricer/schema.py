"""Schemas and column lists shared by every job.

The raw dump schema is fixed, never inferred: a drifting JSON field must not
silently change a column's type in the gold table.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICES_TYPE = T.StructType(
    [
        T.StructField("usd", T.StringType()),
        T.StructField("usd_foil", T.StringType()),
        T.StructField("eur", T.StringType()),
        T.StructField("tix", T.StringType()),
    ]
)

# One landed row of a weekly catalogue dump, as it arrives.
RAW_DUMP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("oracle_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("dump_type", T.StringType()),
        T.StructField("dumped_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("printed_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("mana_cost", T.StringType()),
        T.StructField("cmc", T.DoubleType()),
        T.StructField("type_line", T.StringType()),
        T.StructField("oracle_text", T.StringType()),
        T.StructField("power", T.StringType()),
        T.StructField("toughness", T.StringType()),
        T.StructField("colors", T.ArrayType(T.StringType())),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("rarity", T.StringType()),
        T.StructField("set_code", T.StringType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("collector_number", T.StringType()),
        T.StructField("released_at", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("flavor_text", T.StringType()),
        T.StructField("image_uri", T.StringType()),
        T.StructField("prices", PRICES_TYPE),
    ]
)

# Columns copied unchanged from a raw row into a gold row, in output order.
GOLD_PASSTHROUGH = [
    "id",
    "oracle_id",
    "file_id",
    "dumped_at",
    "name",
    "mana_cost",
    "cmc",
    "type_line",
    "oracle_text",
    "rarity",
    "released_at",
    "set_code",
    "set_name",
    "power",
    "toughness",
]

COLORS = ["W", "U", "B", "R", "G"]

# Columns derived by the gold job, in output order after the pass-through ones.
GOLD_DERIVED = (
    ["price_usd", "power_num", "toughness_num"]
    + [f"devotion_{c}" for c in COLORS]
    + ["days_since_release", "is_creature"]
)

GOLD_COLUMNS = GOLD_PASSTHROUGH + GOLD_DERIVED

# The eleven model features, in the order every model sees them.
FEATURES = [
    "cmc",
    "rarity",
    "power_num",
    "toughness_num",
    "days_since_release",
    "is_creature",
    "devotion_W",
    "devotion_U",
    "devotion_B",
    "devotion_R",
    "devotion_G",
]

TARGET = "price_usd"

# Date the card age is measured against unless a caller passes another one.
DEFAULT_AS_OF = "2025-07-01"
