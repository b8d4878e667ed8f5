"""Physical plans keep the shape the jobs are designed for."""

from cardpricer.plans import catalog, requests
from cardpricer.sources.tables import read_card_dump


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_changes_combine_map_side_before_the_window(spark, small_dir):
    plan = plan_of(catalog.price_change_between_dumps(spark, small_dir))
    assert "partial_max_by" in plan
    assert "Window [lag(" in plan


def test_top_k_limits_rows_before_the_shuffle(spark, small_dir):
    plan = plan_of(requests.top_k_overlap(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = read_card_dump(spark, small_dir).where("file_id = 1").select("id", "landed_at")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id,1)]" in plan
    assert "ReadSchema: struct<id:bigint,file_id:bigint,landed_at:timestamp>" in plan


def test_latest_rows_combine_map_side_and_shuffle_once(spark, small_dir):
    plan = plan_of(catalog.latest_printings(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan and "partial_collect_set" in plan
    assert "Python" not in plan
