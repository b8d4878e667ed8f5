"""Tokenizer against a plain scanner, vocabulary ids, encodings, approximate reports, lookups."""

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardpricer.operators import lookups, text
from cardpricer.plans import catalog, requests
from cardpricer.plans import text as text_jobs


def scan(s):
    """Left-to-right scanner with the documented rules, for comparison."""
    s = (s or "").lower()
    terms = sorted(text.DOMAIN_TERMS, key=len, reverse=True)

    def term_at(i):
        return next((t for t in terms if s.startswith(t, i)), None)

    def space(ch):
        return ch in "\t\n\x0b\f\r\x85" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")

    def alnum(ch):
        return unicodedata.category(ch)[0] in "LN"

    out, i = [], 0
    while i < len(s):
        t = term_at(i)
        if t:
            out.append(t)
            i += len(t)
        elif space(s[i]):
            i += 1
        elif alnum(s[i]):
            j = i + 1
            while j < len(s) and alnum(s[j]) and term_at(j) is None:
                j += 1
            out.append(s[i:j])
            i = j
        else:
            out.append(s[i])
            i += 1
    return out


SAMPLES = [
    "{W}: Gain Lifelink.",
    "Flashback {2}{R}",
    "Breach — When this enters, scry 1.",
    "First strike, double strike\n• Choose one —",
    "{10}{1}{X} menace",
    "Ærøskøbing's café−2: exile",
    "",
    None,
]


def test_tokenizer_matches_scanner(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SAMPLES)], "id long, oracle_text string")
    got = {r["id"]: r["tokens"] for r in text.tokenize_rows(df).collect()}
    for i, s in enumerate(SAMPLES):
        assert got[i] == scan(s), s
    assert got[0][0] == "{w}" and "lifelink" in got[0]
    assert got[1][:2] == ["flash", "back"]
    assert got[2][:2] == ["b", "reach"]


def test_tokens_on_landed_text(spark, small_dir):
    latest = catalog.latest_printings(spark, small_dir)
    rows = latest.select("id", "oracle_text").collect()
    tokens = {r["id"]: r["tokens"] for r in text.tokenize_rows(latest).collect()}
    assert all(tokens[r["id"]] == scan(r["oracle_text"]) for r in rows)


def test_vocabulary_ids_and_counts(spark, small_dir):
    vocab = text_jobs.corpus_vocabulary(spark, small_dir).collect()
    toks = [t for r in text_jobs.domain_tokenize(spark, small_dir).collect() for t in r["tokens"]]
    counts = Counter(toks)
    by_id = sorted(vocab, key=lambda r: r["token_id"])
    assert [r["token_id"] for r in by_id] == list(range(len(by_id)))
    assert [r["token"] for r in by_id[:4]] == text.MARKERS
    assert [r["token"] for r in by_id[4:39]] == text.DOMAIN_TERMS
    rest = by_id[39:]
    assert [(r["token"], r["count"]) for r in rest] == sorted(
        [(t, c) for t, c in counts.items() if t not in text.DOMAIN_TERMS], key=lambda tc: (-tc[1], tc[0])
    )


def test_encoding_shape_markers_and_truncation(spark):
    df = spark.createDataFrame(
        [(1, None, 1.0), (2, "", 2.0), (3, "word " * 300, 3.0), (4, "Card 2 with {U}", 4.0)],
        "id long, oracle_text string, price_usd float",
    )
    vocab = text.build_vocabulary(text.tokenize_rows(df))
    enc = {r["id"]: r for r in text.encode_with_target(df, vocab, 128).collect()}
    assert enc[1]["input_ids"] == [2, 3] + [0] * 126 and sum(enc[1]["attention_mask"]) == 2
    assert enc[2]["input_ids"] == enc[1]["input_ids"]
    assert len(enc[3]["input_ids"]) == 128 and enc[3]["input_ids"][-1] == 3 and sum(enc[3]["attention_mask"]) == 128
    assert enc[4]["input_ids"][:1] == [2] and 5 in enc[4]["input_ids"] and sum(enc[4]["attention_mask"]) == 6
    assert enc[4]["target"] == pytest.approx(math.log1p(4.0))


def test_percentiles_within_rank_error(spark, mid_dir):
    latest = catalog.latest_printings(spark, mid_dir).select("rarity", F.col("price_usd").cast("double").alias("p"))
    groups = {}
    for r in latest.collect():
        groups.setdefault(r["rarity"], []).append(r["p"])
    for r in catalog.price_percentiles_approx(spark, mid_dir).collect():
        values = sorted(groups[r["rarity"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_counts_within_five_percent(spark, mid_dir):
    from cardpricer.sources.tables import read_card_dump

    exact = (
        read_card_dump(spark, mid_dir)
        .groupBy("set_code")
        .agg(F.count_distinct("oracle_id").alias("c"), F.count_distinct("id").alias("p"))
    )
    got = catalog.distinct_cards_approx(spark, mid_dir).join(exact, "set_code").collect()
    assert got
    for r in got:
        assert abs(r["approx_cards"] - r["c"]) <= 0.05 * r["c"]
        assert abs(r["approx_printings"] - r["p"]) <= 0.05 * r["p"]


def test_heavy_hitters(spark, mid_dir):
    from cardpricer.sources.tables import read_table

    names = [r["requested_name"] for r in read_table(spark, mid_dir, "name_lookups").collect() if r["requested_name"] is not None]
    counts = Counter(names)
    got = {r["requested_name"]: r for r in requests.top_requested_names_approx(spark, mid_dir).collect()}
    for name, c in counts.items():
        if c >= 0.01 * len(names):
            assert name in got and abs(got[name]["est_count"] - c) <= 0.001 * len(names)
        if c < 0.005 * len(names):
            assert name not in got


def test_name_resolution_prefers_newest_release_then_lowest_id(spark):
    from cardpricer.schema import RAW_DUMP_SCHEMA

    def card(i, name, released):
        vals = {f.name: None for f in RAW_DUMP_SCHEMA.fields}
        vals.update(id=i, name=name, released_at=released)
        return tuple(vals[f.name] for f in RAW_DUMP_SCHEMA.fields)

    raw = spark.createDataFrame(
        [card(5, "A", "2020-01-01"), card(3, "A", "2021-05-05"), card(2, "A", "2021-05-05"),
         card(1, "A", "bad"), card(9, "B", None), card(8, "B", "2021-02-30")],
        RAW_DUMP_SCHEMA,
    )
    asks = spark.createDataFrame([(1, "A"), (2, "B"), (3, "a"), (4, None), (5, "A")], "request_id long, requested_name string")
    got = {r["request_id"]: (r["match_id"], r["match_released"]) for r in lookups.lookup_by_name(asks, raw).collect()}
    assert got[1][0] == 2 and str(got[1][1]) == "2021-05-05"
    assert got[5] == got[1]
    assert got[2] == (8, None)
    assert got[3] == (None, None) and got[4] == (None, None)


def test_miss_fixable_after_normalising(spark):
    from cardpricer.schema import RAW_DUMP_SCHEMA

    vals = {f.name: None for f in RAW_DUMP_SCHEMA.fields}
    vals.update(id=1, name="Café Wall")
    raw = spark.createDataFrame([tuple(vals[f.name] for f in RAW_DUMP_SCHEMA.fields)], RAW_DUMP_SCHEMA)
    import datetime as dt

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    asks = spark.createDataFrame(
        [(1, " café  WALL\t", t), (2, "Nothing", t), (3, "", t)],
        "request_id long, requested_name string, requested_at timestamp",
    )
    got = {r["requested_name"]: r["fixable"] for r in lookups.lookup_misses(asks, raw).collect()}
    assert got == {" café  WALL\t": True, "Nothing": False, "": False}


def test_keyword_lift_lists_all_keywords_of_an_empty_table(spark):
    from cardpricer.operators import text

    found = text.keyword_price_lift(spark.createDataFrame([], "oracle_text string, price_usd float")).collect()
    assert len(found) == len(text.DOMAIN_KEYWORDS)
    assert all((r.n_with, r.n_without, r.median_with, r.lift) == (0, 0, None, None) for r in found)
