"""Plan shape: no Cartesian products, nested-loop joins or Python evaluation in the jobs' plans."""

import pytest

from plantstar.plans import jobs

ANALYTICS = ["migration_audit", "failure_type_counts", "failure_rate_by_shift", "failure_rules", "sensor_deviation_rank",
             "compressor_hourly_profile", "compressor_signal_duty_cycle", "fleet_vehicle_summary",
             "pump_health_summary", "spec_failure_rates", "sensor_summary_stats", "check_unique_keys",
             "check_text_length", "label_conflicts", "sensor_text_rejects", "profile_raw_tables", "distinct_assets",
             "count_distinct_assets", "incident_coverage", "merge_overlapping_incidents", "failure_episodes",
             "pump_vibration_rolling", "late_compressor_readings", "fleet_counter_deltas", "fleet_readout_gaps",
             "fleet_latest_readout", "sensor_bag_lookup", "approx_sensor_quantiles", "pump_minutes_to_failure",
             "compressor_anomaly_scores"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", ANALYTICS)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_are_pruned(spark, data_dir):
    plan = jobs.fleet_vehicle_summary(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "sensor_171_0" not in plan


def test_unused_position_costs_nothing(spark, data_dir):
    from plantstar.sources.raw import read_positioned
    df = read_positioned(spark, f"{data_dir}/sf0.001", "pump_readings")
    unused = df.select("pump_id", "vibration")._jdf.queryExecution().executedPlan().toString()
    used = df.select("pump_id", "position")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in unused and "Aggregate" not in unused
    assert "BroadcastHashJoin" in used
