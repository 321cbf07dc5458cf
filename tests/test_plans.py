"""Physical plans of the main jobs: Python only where pages are read, no cartesian products."""

import pytest

from shelfspark.plans import jobs

JOBS = ["product_records", "new_product_details", "category_links", "catalog_diff", "late_captures",
        "price_history", "crawl_listings"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    python_nodes = {n for n in ("MapInArrow", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas") if n in plan}
    assert python_nodes <= {"MapInArrow", "ArrowEvalPython"}


def test_flagship_scans_prune_columns(spark, data_dir):
    df = jobs.new_product_details(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<url:string>" in plan or "struct<url:string>" in plan
