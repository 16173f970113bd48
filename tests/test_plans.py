"""Physical plans: no Python evaluation, pruned scans, one dedupe shuffle for row-level splits."""

import re

import pytest

from fleetscope.jobs import JOBS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


@pytest.mark.parametrize("name", ["container_details", "container_mounts", "container_image"])
def test_splits_shuffle_once(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(JOBS["hosts_per_image"](spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<key:string,value:string>" in plan
    plan = _plan(JOBS["count_by_image"](spark, f"{data_dir}/sf0.001"))
    assert "timestamp" not in re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
