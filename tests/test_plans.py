"""Physical plans: Python only for the HTML walk, no cartesian products, partitioned windows."""

from __future__ import annotations

import inspect
import re

import pytest

from tickerlens.plans import batch

PYTHON_OPERATORS = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
# Queries whose plans may hold a Python stage: they walk the HTML of stored pages.
HTML_QUERIES = {"extract_posts", "post_fields"}
# Queries that number their top-k rows with a window over the limited result.
TOP_K_QUERIES = {"top_posts", "spotlight", "industry_spotlight", "approx_top_mentioned"}

QUERIES = sorted(name for name, fn in inspect.getmembers(batch, inspect.isfunction)
                 if fn.__module__ == batch.__name__ and not name.startswith("_")
                 and name != "signal_frame")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs without partition columns: their first element is a sort key or the frame."""
    specs = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [s for s in specs if re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", s)
            or s.startswith("specifiedwindowframe")]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_shape(spark, sf0001, name):
    plan = plan_of(getattr(batch, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    if name not in HTML_QUERIES:
        assert not any(op in plan for op in PYTHON_OPERATORS), name
    unpartitioned = unpartitioned_windows(plan)
    if name in TOP_K_QUERIES:
        assert unpartitioned, name
    else:
        assert not unpartitioned, (name, unpartitioned)


def test_filters_reach_the_scan(spark, sf0001):
    from pyspark.sql import functions as F
    df = batch.scan_posts(spark, sf0001).where(F.col("line_id") < 100).select("line_id", "text")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(line_id), LessThan(line_id,100)]" in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
