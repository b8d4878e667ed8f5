"""Jobs without a SQL statement, against plain-Python recomputations and held-out accuracy."""

import math
from statistics import mean

import numpy as np
import pytest

from cardpricer.operators import text
from cardpricer.plans import catalog, modeling
from cardpricer.plans import text as text_jobs
from test_text_and_approx import scan


def median_at_half(values):
    values = sorted(values)
    return values[math.ceil(len(values) / 2) - 1] if values else None


def test_keyword_lift_and_truncation_match_python(spark, small_dir):
    rows = catalog.latest_printings(spark, small_dir).select("oracle_text", "price_usd").collect()
    toks = [(scan(r["oracle_text"]), float(r["price_usd"])) for r in rows]
    got = {r["keyword"]: r for r in text_jobs.keyword_price_lift(spark, small_dir).collect()}
    assert sorted(got) == sorted(text.DOMAIN_KEYWORDS)
    for kw in text.DOMAIN_KEYWORDS:
        with_kw = [p for t, p in toks if kw in t]
        without = [p for t, p in toks if kw not in t]
        r = got[kw]
        assert (r["n_with"], r["n_without"]) == (len(with_kw), len(without))
        assert r["median_with"] == median_at_half(with_kw)
        assert r["median_without"] == median_at_half(without)
    report = text_jobs.truncation_report(spark, small_dir).first()
    lengths = [len(t) for t, _ in toks]
    assert report["n_rows"] == len(lengths)
    assert report["n_truncated"] == sum(n > 126 for n in lengths)
    assert report["max_tokens"] == max(lengths)
    assert report["mean_tokens"] == pytest.approx(mean(lengths))


def test_gold_profile_matches_python(spark, small_dir):
    from cardpricer.operators import gold
    from cardpricer.sources.tables import read_card_dump

    g = gold.gold_rows(read_card_dump(spark, small_dir))
    prices = [float(r["price_usd"]) for r in g.select("price_usd").collect()]
    rows = catalog.gold_profile(spark, small_dir).collect()
    assert {r["field"] for r in rows} == set(g.columns)
    assert {r["role"] for r in rows if r["field"] == "price_usd"} == {"Target Variable"}
    r = rows[0]
    assert r["total_records"] == len(prices) == r["price_count"]
    assert r["price_mean"] == pytest.approx(mean(prices))
    assert r["price_stddev"] == pytest.approx(float(np.std(prices, ddof=1)))
    assert (r["price_min"], r["price_max"]) == (min(prices), max(prices))


@pytest.fixture(scope="module")
def ridge_shap(spark, mid_dir):
    return modeling.linear_shap(spark, mid_dir).checkpoint()
