"""Physical plan checks: the plans Spark picks for the heavy operators."""

from crashlake.plans import crash_stats, roads
from crashlake.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join_on_cells(spark, sf0001):
    plan = plan_text(roads.run_match_points_to_ways(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "cell_lat" in plan


def test_crash_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(crash_stats.run_crashes_by_hour(spark, sf0001))
    assert "ReadSchema: struct<crash_hour:int>" in plan


def test_no_python_udf_outside_name_folding(spark, sf0001):
    for df in [
        crash_stats.run_label_value_counts(spark, sf0001),
        roads.run_road_features_from_ways(spark, sf0001),
        roads.run_crash_way_snap(spark, sf0001),
    ]:
        plan = plan_text(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_hot_street_counts_are_partial_aggregates(spark, sf0001):
    plan = plan_text(crash_stats.heavy_streets(read_table(spark, sf0001, "crash_reports")))
    assert plan.count("HashAggregate") >= 2
