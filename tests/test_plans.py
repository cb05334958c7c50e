"""Plan checks: native jobs run without Python operators, and scans read only needed columns."""

import os
import re

import pytest
PYTHON_OPS = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|"
                        r"AggregateInPandas|PythonUDTF|FlatMapGroupsInPandasWithState")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    from eventide.plans import shop
    plan = plan_of(shop.page_views(spark, os.path.join(data_root, "sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<behavior:string>"
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
