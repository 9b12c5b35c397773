"""Plan checks: the feature job stays JVM-side and reads only the columns it needs."""

from __future__ import annotations

import os

from gridlens.operators import features
from gridlens.plans import jobs
from gridlens.plans.inputs import GridInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python(spark, data_root):
    g = GridInputs(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(features.build_feature_table(g.demand, g.generation_wide, g.weather, g.demographics))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_reports_read_only_their_columns_of_the_stored_features(spark, data_root):
    plan = _plan(jobs.stress_heatmap(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(scans) == 1 and "ReadSchema: struct<datetime:timestamp_ntz,region:string,grid_stress_score:double>" in scans[0]


def test_hourly_rows_never_shuffle_by_area_alone(spark, data_root):
    # per-area demographics are broadcast, so no exchange keyed on the area alone
    # sits under the join that adds them to the hourly rows
    plan = _plan(jobs.weather_demographics_join(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin [region" in plan
