"""The command line runs jobs and loads end to end."""

import re

import pyspark.sql

from tallyhouse import __main__ as cli


def test_job_and_loads(spark, data_root, tmp_path, monkeypatch):
    # reuse the test session instead of building and stopping a new one
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(pyspark.sql.SparkSession, "stop", lambda self: None)
    raw = f"{data_root}/sf0.001"
    cli.main(["job", "store_dimension", raw, str(tmp_path / "dim")])
    cli.main(["explain", "daily_store_sales", raw])
    assert spark.read.parquet(str(tmp_path / "dim")).count() == 36
    table = str(tmp_path / "sales")
    cli.main(["load-sales", raw, table, "--since", "20240601"])
    cli.main(["refresh-sales-day", raw, table, "2024-06-02"])
    from tallyhouse.plans.loads import sales_fact_table
    loaded = sales_fact_table(spark, table).read()
    assert loaded.count() == loaded.select("id").distinct().count() > 0
    cli.main(["refresh-sales-changed", raw, table, "2024-12-01 00:00:00"])
    cli.main(["load-scores", raw, str(tmp_path / "scores"), "--merge-partner-variants"])
    cli.main(["refresh-scores", raw, str(tmp_path / "scores"), "2024-12-01 00:00:00"])


def test_reports_read_the_loaded_fact(spark, data_root, tmp_path):
    from tallyhouse.plans.loads import sales_fact_table
    from tallyhouse.plans.sales import sales_fact_from
    from tallyhouse.plans.sales_reports import daily_store_sales_job
    from tallyhouse.sources import SourceTables
    raw = f"{data_root}/sf0.001"
    table = str(tmp_path / "fact")
    sales_fact_table(spark, table).create(sales_fact_from(SourceTables(spark, raw)))
    from_raw = sorted(map(tuple, daily_store_sales_job(spark, raw).collect()))
    from_table = daily_store_sales_job(spark, raw, fact_path=table)
    assert sorted(map(tuple, from_table.collect())) == from_raw
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*\(date#\d+ >= 2024-01-01\)", plan)
