"""Cheaper cards with similar text, against a comparison of all pairs. The texts are made up for the test."""

import random

from pyspark.sql import functions as F

from cardpricer.operators import alternatives
from cardpricer.operators.alternatives import budget_alternatives, token_sets


def all_pairs(cards):
    found = {}
    for key, (usd, tokens) in cards.items():
        offers = []
        for other, (other_usd, others) in cards.items():
            shared = len(tokens & others)
            either = len(tokens | others)
            if other_usd < usd and shared * 5 >= either * 4:
                offers.append((-shared / either, other_usd, other))
        if offers:
            order, other_usd, other = min(offers)
            found[key] = (other, -order, usd, other_usd)
    return found


def check(latest):
    cards = {r.oracle_id: (r.usd, set(r.tokens)) for r in token_sets(latest).collect()}
    found = {r.oracle_id: tuple(r)[1:] for r in budget_alternatives(latest).collect()}
    assert found == all_pairs(cards)
    return found


def test_made_up_texts_match_all_pairs(spark):
    draw = random.Random(8)
    words = [f"word{k}" for k in range(30)]
    base = [draw.sample(words, draw.randint(1, 14)) for _ in range(25)]
    rows = []
    for k in range(500):
        text = list(draw.choice(base))
        for _ in range(draw.randint(0, 2)):
            text[draw.randrange(len(text))] = draw.choice(words)
        draw.shuffle(text)
        rows.append((k, k % 400, float(draw.randint(0, 9)), " ".join(text + text[:2]).upper()))
    rows += [(900 + k, 900 + k, float(k % 3), "Common text, the same for many") for k in range(60)]
    rows += [(990, 990, 1.0, None), (991, 991, 0.5, " "), (992, None, 0.1, "word1"), (993, 993, 0.2, "Flying")]
    latest = spark.createDataFrame(rows, "id long, oracle_id long, price_usd float, oracle_text string")
    assert len(check(latest)) > 200
    assert budget_alternatives(latest.limit(0)).count() == 0


def test_landed_cards_match_all_pairs(spark, small_dir):
    from cardpricer.plans.catalog import latest_printings

    check(latest_printings(spark, small_dir, "id", "oracle_id", "price_usd", "oracle_text").where(F.col("price_usd").isNotNull()))


def test_parts_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(alternatives, "PART_SETS", 8)
    monkeypatch.setattr(alternatives, "ROWS_COMPARED", 3)
    rows = [(k, k, float(k % 7), " ".join(f"word{j}" for j in range(12) if j != k % 11) + f" other{k // 11}") for k in range(60)]
    assert len(check(spark.createDataFrame(rows, "id long, oracle_id long, price_usd float, oracle_text string"))) > 40
