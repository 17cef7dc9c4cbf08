"""Physical plans: pushed filters, pruned columns, few shuffles, no Python."""

import pytest

from tallyhouse.plans.employees import employee_roster_job
from tallyhouse.plans.feedback import partner_scores_job
from tallyhouse.plans.sales import sales_fact_job, sales_fact_from
from tallyhouse.plans.sales_reports import daily_store_sales_job
from tallyhouse.sources import SourceTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted") \
        if hasattr(df._sc._jvm, "PythonSQLUtils") else plan_text(df)


@pytest.fixture()
def source_dir(data_root):
    return f"{data_root}/sf0.001"


def no_python(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython",
                                             "FlatMapGroupsInPandas", "MapInPandas"))


def test_sales_fact_scans_each_table_once_with_pushed_cutoff(spark, source_dir):
    plan = formatted(sales_fact_from(SourceTables(spark, source_dir)))
    assert plan.count("pos_checks.parquet") == 1
    assert "GreaterThanOrEqual(date,20240101)" in plan
    assert plan.count("GreaterThanOrEqual(date,20240101)") == 3
    assert no_python(plan)


def test_partner_scores_pushes_shifted_cutoff_and_shuffles_once(spark, source_dir):
    df = partner_scores_job(spark, source_dir)
    plan = formatted(df)
    assert "GreaterThanOrEqual(date,2023-08-31T17:00)" in plan
    assert plan_text(df).count("Exchange hashpartitioning") == 1
    assert no_python(plan)


def test_roster_has_no_shuffle(spark, source_dir):
    plan = plan_text(employee_roster_job(spark, source_dir))
    assert "Exchange" not in plan
    assert no_python(plan)


def test_report_reads_only_needed_columns(spark, source_dir):
    plan = formatted(daily_store_sales_job(spark, source_dir))
    scan = [line for line in plan.splitlines()
            if line.startswith("ReadSchema") and "tablestarttime" in line]
    assert scan == []


def test_results_do_not_depend_on_partitions_or_time_zone(spark, source_dir):
    base = sorted(tuple(r) for r in sales_fact_job(spark, source_dir).collect())
    old = (spark.conf.get("spark.sql.shuffle.partitions"),
           spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        other = sorted(tuple(r) for r in sales_fact_job(spark, source_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert base == other


def test_reports_plan_only_the_lookups_they_read(spark, source_dir):
    plan = plan_text(daily_store_sales_job(spark, source_dir))
    assert "order_lines" not in plan and "check_lines" not in plan
    assert "Join" not in plan


def test_large_lookups_are_combined_before_their_shuffles(spark, source_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = plan_text(sales_fact_from(SourceTables(spark, source_dir)))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    lines = plan.splitlines()
    below_shuffles = [lines[i + 1] for i, line in enumerate(lines)
                      if "Exchange hashpartitioning" in line and "orderno" in line]
    lookups = [line for line in below_shuffles if "Aggregate" in line]
    # first order lines and voucher lines: each combined map-side before its shuffle
    assert len(lookups) == 2 and all("partial_" in line for line in lookups)
    assert "collect_list" not in plan


def test_large_lookups_do_not_sort_the_checks(spark, source_dir):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        plan = plan_text(sales_fact_from(SourceTables(spark, source_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    joins = [line for line in plan.splitlines() if "Join" in line and "orderno" in line.split("], [")[0]]
    assert len(joins) == 2 and all("ShuffledHashJoin" in line for line in joins)


def test_time_buckets_do_not_depend_on_the_session_time_zone(spark, source_dir):
    from tallyhouse.sources import read_source
    from tallyhouse.streaming.feedback import store_feedback_hourly
    from tallyhouse.streaming.sales import check_windows

    def buckets():
        checks = read_source(spark, source_dir, "pos_checks")
        responses = read_source(spark, source_dir, "feedback")
        return (sorted(map(repr, map(tuple, check_windows(checks).collect()))),
                sorted(map(repr, map(tuple, store_feedback_hourly(responses).collect()))))

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = buckets()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert buckets() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_window_floor_in_a_daylight_saving_gap(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tallyhouse.streaming.common import floor_to_minutes
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:20 on this day does not exist in New York; as a wall-clock value it still floors
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 20),)], "t timestamp_ntz")
        assert df.select(floor_to_minutes(F.col("t"), 15)).first()[0] == \
            dt.datetime(2024, 3, 10, 2, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_and_failures_do_not_depend_on_ansi_mode(spark, source_dir):
    from pyspark.sql import functions as F

    from tallyhouse.functions import business_date, exact_mean, parse_rating
    from tallyhouse.plans.employees import employee_roster_job
    from tallyhouse.plans.feedback import partner_scores_job

    def results():
        return [sorted(map(repr, map(tuple, job(spark, source_dir).collect())))
                for job in (sales_fact_job, partner_scores_job, employee_roster_job)]

    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = results()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert results() == strict
        ratings = spark.createDataFrame([("4",), ("x",)], "rating string")
        with pytest.raises(Exception, match="rating is not a number"):
            ratings.agg(exact_mean(parse_rating(F.col("rating")))).collect()
        dates = spark.createDataFrame([("20240230",)], "d string")
        with pytest.raises(Exception, match="invalid business date"):
            dates.select(business_date(F.col("d"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_fact_projection_runs_in_generated_code(spark, source_dir):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        # the plan before adaptive re-planning shows the code-generation stages
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = plan_text(sales_fact_from(SourceTables(spark, source_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    projects = [line for line in plan.splitlines() if "Project [" in line]
    assert projects and all("*(" in line for line in projects)
