"""Plan checks: no Python evaluation outside the fetchers, and no fact table funnelled into one partition."""

from __future__ import annotations

import re

import pytest

from wxspark.plans import forecast, observations

QUERIES = [
    (forecast, "forecast_table_depth"), (forecast, "forecast_transposed"), (forecast, "forecast_run_coverage"),
    (forecast, "daily_wind_sector_mode"), (forecast, "daily_raw_mode"), (forecast, "request_params"),
    (forecast, "horizon_align"), (observations, "observation_clean"), (observations, "station_summary"),
    (observations, "latest_observations"), (observations, "obs_duplicate_conflicts"),
    (observations, "obs_temperature_quantiles"),
]

PYTHON_NODES = ("PythonUDF", "MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plans,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_plan_is_jvm_side_and_partitioned(spark, small_tables, plans, name):
    plan = executed_plan(getattr(plans, name)(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # a single-partition exchange may only feed the per-partition counts of arrival numbering
    for match in re.finditer(r"Exchange SinglePartition.*", plan):
        assert "_part" in plan[match.start(): match.start() + 600], plan


def test_forecast_reduction_runs_on_one_exchange_of_the_responses(spark, small_tables):
    plan = executed_plan(forecast.forecast_table_depth(spark, small_tables))
    exchanges = [re.sub(r"#\d+L?", "", e) for e in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]
    # the response log by series, the (run, station) pairs, and the small skeleton side of the final join
    assert sorted(exchanges) == sorted([
        "run_id, station, layer, 8", "run_id, station, 8", "run_id, station, layer, 8",
    ]), exchanges


@pytest.mark.parametrize("name", ["obs_duplicate_conflicts", "obs_qc_counts", "station_summary", "snowpack_delta", "obs_temperature_quantiles"])
def test_results_without_arrival_numbers_read_the_tables_alone(spark, small_tables, name):
    read = getattr(observations, name)(spark, small_tables).inputFiles()
    assert read and all(small_tables in path for path in read), read
