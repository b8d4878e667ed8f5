"""Hand-written cases: release differences, estimates of unpriced printings, the backtest and the exact split."""

import datetime as dt
import math

import pytest

from cardpricer.operators import backtest, features, gold, releases, unpriced
from cardpricer.schema import RAW_DUMP_SCHEMA


def printing(spark, *rows):
    """Raw dump rows made up for the tests; what a row doesn't name has a plain value."""
    day = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    plain = {"file_id": 1, "dumped_at": day, "landed_at": day, "name": "Moss Hound", "cmc": 2.0, "rarity": "common", "released_at": "2020-01-01", "usd": "1.00"}
    made = []
    for row in rows:
        row = {**plain, **row}
        row["landed_at"] = max(row["landed_at"], row["dumped_at"])
        row["prices"] = {"usd": row.pop("usd")}
        made.append(tuple(row.get(c) for c in RAW_DUMP_SCHEMA.names))
    return spark.createDataFrame(made, RAW_DUMP_SCHEMA)


def test_second_release_replaces_the_first_and_differences_are_named(spark, tmp_path):
    place = str(tmp_path / "gold")
    old = gold.latest_printings(printing(spark, {"id": 1}, {"id": 2}, {"id": 3, "power": None}, {"id": 4}))
    new = gold.latest_printings(
        printing(spark, {"id": 1, "file_id": 9}, {"id": 3, "power": "2", "usd": "3.00"}, {"id": 4, "name": "moss hound"}, {"id": 5})
    )
    releases.publish(old, place)
    with pytest.raises(FileNotFoundError):
        releases.read_release(spark, place, previous=True)
    releases.publish(new, place)
    current, previous = releases.read_release(spark, place), releases.read_release(spark, place, previous=True)
    assert {r.id for r in current.collect()} == {1, 3, 4, 5}
    assert {r.id for r in previous.collect()} == {1, 2, 3, 4}
    found = {r.id: (r.change, r.changed_columns, r.old_usd, r.new_usd) for r in releases.diff(previous, current).collect()}
    assert found == {
        2: ("removed", [], 1.0, None),
        3: ("changed", ["power", "price_usd", "power_num"], 1.0, 3.0),
        4: ("changed", ["name"], 1.0, 1.0),
        5: ("added", [], None, 1.0),
    }


def test_backtest_scores_known_and_new_printings(spark):
    june, august = (dt.datetime(2024, m, 10, tzinfo=dt.timezone.utc) for m in (6, 8))
    raw = printing(
        spark,
        *({"id": k, "cmc": float(k), "usd": f"{k}.00", "dumped_at": june} for k in range(1, 6)),
        {"id": 1, "cmc": 1.0, "usd": "4.00", "dumped_at": august},
        {"id": 9, "cmc": 2.0, "usd": "2.00", "dumped_at": august},
        {"id": 10, "rarity": "unseen before", "dumped_at": august},
        {"id": 11, "usd": None, "dumped_at": august},
    )
    found = {r.known: r for r in backtest.walk_forward(raw, [dt.date(2024, 1, 1), dt.date(2024, 7, 1)]).collect()}
    assert set(found) == {True, False}
    assert (found[True].n_past, found[True].n, found[False].n) == (5, 1, 1)
    assert math.isclose(found[True].last_rmse, 3.0)
    assert math.isclose(found[True].last_msle, (math.log(5) - math.log(2)) ** 2)
    assert found[False].last_rmse is None and found[False].rmse > 0


def test_backtest_quarters_cross_the_year():
    assert backtest.months_later(dt.date(2024, 10, 1), 3) == dt.date(2025, 1, 1)
    assert backtest.months_later(dt.date(2024, 9, 1), 3) == dt.date(2024, 12, 1)


@pytest.mark.parametrize(("rows", "tests"), [(0, 0), (1, 1), (5, 1), (6, 2), (1000, 200)])
def test_exact_split_size(spark, rows, tests):
    split = features.exact_split(spark.range(rows)).collect()
    assert len(split) == rows and sum(r.is_test for r in split) == tests
