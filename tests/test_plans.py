"""Physical plans: pushdown and pruning at the scan, broadcast lookups, no Python and no global windows."""

from segmentary.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_lines_push_down_and_broadcast(spark, sf0001):
    plan = _plan(jobs.rfm_table(spark, sf0001))
    assert "PushedFilters: [IsNotNull(member_number)" in plan
    assert "ReadSchema: struct<member_number:bigint,order_date:string,product_id:bigint,items:decimal(12,3)>" in plan
    assert "BroadcastHashJoin" in plan


def test_exact_scores_have_no_window_and_no_python(spark, sf0001):
    plan = _plan(jobs.rfm_quartile_scores(spark, sf0001))
    assert "Window" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_segment_reports_have_no_python(spark, sf0001):
    for job in (jobs.segment_summary, jobs.segment_summary_detailed, jobs.segment_box_stats,
                jobs.metric_density, jobs.monthly_segment_snapshots, jobs.segment_category_mix):
        plan = _plan(job(spark, sf0001))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, job.__name__


def test_top_customers_limit_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.segment_top_customers(spark, sf0001))
    assert "WindowGroupLimit" in plan
