"""Physical plans of every job stay distributed and JVM-side."""

from __future__ import annotations

import pytest

from santelake import jobs
from santelake.operators.integrity import check_duplicate_ids_all

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "santelake.jobs")

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(plan: str) -> int:
    """Windows fed by a shuffle into one partition (a bounded top-k needs no shuffle)."""
    lines = plan.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        for below in lines[i + 1:]:
            if "Exchange" in below or "Scan" in below or "TakeOrderedAndProject" in below:
                found += "Exchange SinglePartition" in below
                break
    return found


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_product_or_row_udf(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert single_partition_windows(plan) == 0


def test_single_partition_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(100).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert single_partition_windows(_plan(bad)) == 1


def test_view_filter_reaches_the_scan(spark, medium):
    view = jobs.v_analyse_resultat(spark, medium)
    plan = _plan(view.filter("date_resultat >= DATE'2024-01-01'").select("id", "labo_nom"))
    assert "PushedFilters: [IsNotNull(date_resultat), GreaterThanOrEqual(date_resultat" in plan
    scan = [line for line in plan.splitlines() if "analyse_resultat" in line and "FileScan" in line]
    assert scan and "resume_texte" not in scan[0]


def test_repeated_ids_are_counted_by_many_tasks(spark):
    from pyspark.sql import functions as F
    twice = spark.range(1000).union(spark.range(1000))
    found = check_duplicate_ids_all([(twice, "patient")])
    assert found.count() == 1000
    assert found.select(F.spark_partition_id()).distinct().count() > 1
