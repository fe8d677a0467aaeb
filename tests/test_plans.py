"""Physical-plan properties: pruned scans, no Python in the row path."""

import os


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_plans_read_only_their_columns(spark, data_dir):
    from tillstar.plans import retail
    plan = _plan(retail.clean_amount(spark, os.path.join(data_dir, "sf0.001")))
    read = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert read == "ReadSchema: struct<amount:string,source_file:string,line_no:bigint>"


def test_pipeline_and_reports_stay_in_the_jvm(spark, data_dir):
    from tillstar.operators import reports
    from tillstar.plans import retail
    tables = os.path.join(data_dir, "sf0.001")
    run = retail.silver_run(spark, tables)
    plans = [_plan(run.fact), _plan(run.dq_metrics()),
             _plan(reports.loyalty_by_spend(run.star())),
             _plan(retail.dedup_keep_latest(spark, tables))]
    for plan in plans:
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The winners per transaction are aggregated map-side before the shuffle.
    assert "partial_max" in plans[3]
