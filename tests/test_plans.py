"""Physical plans of the linkage stay shuffle joins with no pairwise or Python nodes."""

import pytest

from unirec.operators import consolidation as C
from unirec.plans.context import SourceBuild

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("variant", C.VARIANTS)
def test_consolidation_plan_has_no_pairwise_nodes(spark, sf001, variant):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = SourceBuild(spark, sf001)
        plan = b.records(variant, stored=False)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    for node in FORBIDDEN:
        assert node not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def test_scans_are_pruned_to_used_columns(spark, sf001):
    b = SourceBuild(spark, sf001)
    from unirec.operators.reports import openings_by_year

    plan = openings_by_year(b.registry())._jdf.queryExecution().executedPlan().toString()
    assert "razao_social" not in plan.split("ReadSchema")[1].split("\n")[0]
