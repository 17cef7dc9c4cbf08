"""Streaming jobs: their transformations against reference SQL, and a real
stream run in two sittings from one checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.plans.feedback import partner_scores, unique_responses
from tallyhouse.plans.loads import partner_scores_table
from tallyhouse.plans.reference_sql import reference_sql
from tallyhouse.schemas import FEEDBACK, POS_CHECKS
from tallyhouse.sources import read_source
from tallyhouse.streaming.feedback import (
    partner_score_totals, scores_from_totals, start_partner_scores_stream,
    store_feedback_hourly)
from tallyhouse.streaming.roster import latest_records
from tallyhouse.streaming.sales import check_windows
from tests.compare import compare_bags, duckdb_with_tables


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transformations_match_reference_sql(spark, source_folder, folder):
    source_dir = source_folder(folder)
    con = duckdb_with_tables(source_dir)
    results = {
        "streaming_check_windows": check_windows(read_source(spark, source_dir, "pos_checks")),
        "streaming_store_feedback_hourly": store_feedback_hourly(
            read_source(spark, source_dir, "feedback")),
        "streaming_partner_scores": scores_from_totals(
            partner_score_totals(read_source(spark, source_dir, "feedback"))),
        "streaming_roster": latest_records(read_source(spark, source_dir, "hr_exports")),
    }
    for name, df in results.items():
        rel = con.execute(reference_sql(name))
        columns = [c[0] for c in rel.description]
        rows = [tuple(r) for r in df.select(*columns).collect()]
        assert compare_bags(rows, rel.fetchall(), columns) is None, name


def test_stream_resumes_from_its_checkpoint(spark, data_root, tmp_path):
    feedback = read_source(spark, f"{data_root}/sf0.001", "feedback")
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    ids = feedback.agg(F.min("response_id"), F.max("response_id")).first()
    middle = (ids[0] + ids[1]) // 2
    for part in (feedback.where(F.col("response_id") <= middle),
                 feedback.where(F.col("response_id") > middle),
                 feedback.where(F.col("response_id") <= middle)):  # delivered again
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FEEDBACK).option("maxFilesPerTrigger", 1).parquet(landing)
        query = start_partner_scores_stream(stream, table, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    expected = partner_scores(unique_responses(feedback), merge_partner_variants=True)
    assert bag(partner_scores_table(spark, table).read()) == bag(expected)


def test_watermarked_hourly_stream_on_ordered_input(spark, data_root, tmp_path):
    from tallyhouse.operators.upsert import KeyedTable
    from tallyhouse.streaming.feedback import HOURLY, start_store_feedback_hourly_stream
    feedback = read_source(spark, f"{data_root}/sf0.001", "feedback")
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    # land the responses in order of receipt, in two files
    ordered = feedback.orderBy("received_at", "response_id")
    middle = ordered.select(F.percentile_approx("received_at", 0.5)).first()[0]
    for part in (feedback.where(F.col("received_at") <= middle),
                 feedback.where(F.col("received_at") > middle)):
        part.coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(FEEDBACK).option("maxFilesPerTrigger", 1).parquet(landing)
    query = start_store_feedback_hourly_stream(stream, table, checkpoint, watermark="48 hours")
    query.awaitTermination()
    assert query.exception() is None
    result = KeyedTable(spark, table, HOURLY, ["store_code", "hour_start"], ["month"],
                        null_keys="equal").read()
    assert bag(result) == bag(store_feedback_hourly(feedback))


def test_window_floor_for_windows_that_cross_midnight(spark):
    import datetime as dt

    from tallyhouse.streaming.common import floor_to_minutes
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 0, 10),)], "t timestamp_ntz")
    # 7-hour windows counted from the epoch: the last one to start before the value
    assert df.select(floor_to_minutes(F.col("t"), 420)).first()[0] == dt.datetime(2024, 1, 1, 23, 0)


def windows_table(spark, path, table_class=None):
    from tallyhouse.operators.upsert import KeyedTable
    from tallyhouse.streaming.sales import CHECK_WINDOWS
    return (table_class or KeyedTable)(spark, path, CHECK_WINDOWS, ["storecode", "window_start"],
                                       ["month"], null_keys="equal")


def run_windows(spark, landing, table, checkpoint):
    from tallyhouse.streaming.common import start_upsert_stream
    stream = spark.readStream.schema(POS_CHECKS).parquet(landing)
    start_upsert_stream(check_windows(stream), table, "windows", checkpoint).awaitTermination()


def test_stream_recovers_from_a_crash_in_the_middle_of_a_load(spark, data_root, tmp_path):
    from tallyhouse.operators.upsert import KeyedTable

    class Crashing(KeyedTable):
        """Stops when a part of the months is in place, as a lost driver would."""
        def replace_partitions(self, rows):
            super().replace_partitions(rows.where(F.col("month") < "2024-06-01"))
            raise RuntimeError("stopped on purpose")

    checks = read_source(spark, f"{data_root}/sf0.001", "pos_checks")
    landing, path, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    checks.coalesce(1).write.parquet(landing)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_windows(spark, landing, windows_table(spark, path, Crashing), checkpoint)
    assert len(windows_table(spark, path).pending_loads()) == 1
    run_windows(spark, landing, windows_table(spark, path), checkpoint)
    assert bag(windows_table(spark, path).read()) == bag(check_windows(checks))


def test_load_reads_a_micro_batch_in_few_tasks(spark, data_root, tmp_path):
    from tallyhouse.operators.upsert import KeyedTable
    from tallyhouse.streaming.common import TASKS_PER_CORE, start_upsert_stream
    tasks = []

    class Counting(KeyedTable):
        def upsert(self, batch, load_id=None):
            tasks.append(batch.rdd.getNumPartitions())
            return super().upsert(batch, load_id)

    checks = read_source(spark, f"{data_root}/sf0.001", "pos_checks")
    landing, path, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    checks.write.parquet(landing)
    few = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    stream = spark.readStream.schema(POS_CHECKS).parquet(landing)
    start_upsert_stream(check_windows(stream), windows_table(spark, path, Counting), "windows", checkpoint,
                        prepare=lambda rows: rows.repartition(4 * few)).awaitTermination()
    assert tasks == [few]
    assert bag(windows_table(spark, path).read()) == bag(check_windows(checks))


def test_new_checkpoint_loads_all_rows_into_an_existing_table(spark, data_root, tmp_path):
    checks = read_source(spark, f"{data_root}/sf0.001", "pos_checks")
    path = str(tmp_path / "table")
    for name, part in (("first", checks.where("date < '20240701'")), ("second", checks)):
        part.write.parquet(str(tmp_path / name))
        run_windows(spark, str(tmp_path / name), windows_table(spark, path), str(tmp_path / f"{name}-ck"))
    assert bag(windows_table(spark, path).read()) == bag(check_windows(checks))


def test_stale_check_does_not_replace_a_newer_one(spark, data_root, tmp_path):
    from tallyhouse.plans.loads import sales_fact_table
    from tallyhouse.streaming.sales import start_sales_fact_stream
    raw = f"{data_root}/sf0.001"
    check = read_source(spark, raw, "pos_checks").where(
        "date >= '20240101' AND update IS NOT NULL").orderBy("date", "storecode", "checkno").limit(1)
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    for total, age in ((222, 0), (111, 1)):
        check.withColumns({"totalamount": F.lit(total).cast(POS_CHECKS["totalamount"].dataType),
                           "update": F.col("update") - F.expr(f"INTERVAL {age} DAY")}
                          ).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(POS_CHECKS).parquet(landing)
        start_sales_fact_stream(stream, raw, table, checkpoint).awaitTermination()
    assert [int(r.totalamount) for r in sales_fact_table(spark, table).read().collect()] == [222]


def test_sales_fact_stream_with_late_checks(spark, data_root, tmp_path):
    from tallyhouse.plans.loads import sales_fact_table
    from tallyhouse.plans.sales import sales_fact_from
    from tallyhouse.sources import SourceTables
    from tallyhouse.streaming.sales import start_sales_fact_stream
    raw = f"{data_root}/sf0.001"
    checks = read_source(spark, raw, "pos_checks")
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "ck"))
    # checks land in date order, except those edited days after their business
    # day, which arrive only at the end
    late = F.to_date("update") > F.date_add(F.to_date("date", "yyyyMMdd"), 1)
    for part in (checks.where(~late & (F.col("date") < "20240701")),
                 checks.where(~late & (F.col("date") >= "20240701")), checks.where(late)):
        part.coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(POS_CHECKS).option("maxFilesPerTrigger", 1).parquet(landing)
    query = start_sales_fact_stream(stream, raw, table, checkpoint)
    query.awaitTermination()
    assert query.exception() is None
    expected = sales_fact_from(SourceTables(spark, raw))
    assert bag(sales_fact_table(spark, table).read()) == bag(expected)


def test_only_days_with_repeated_checks_are_searched_for_the_latest(spark):
    import datetime as dt

    from tallyhouse.sources import SourceTables
    from tallyhouse.streaming.sales import fact_of_checks
    from tests.builders import table

    def check(number, date, hour, guest):
        return {"storecode": "001001", "date": date, "checkno": number, "guest": guest,
                "update": dt.datetime(2024, 5, 3, hour)}

    src = SourceTables(spark, "unused")
    for name in ("check_lines", "order_lines", "stores", "guest_attributes", "seats"):
        setattr(src, name, table(spark, name, []))
    once = [check("1", "20240501", 9, 1), check("2", "20240501", 9, 2)]
    fact = fact_of_checks(table(spark, "pos_checks", once), src)
    assert "max_by" not in fact._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.checkno, r.guest) for r in fact.collect()) == [("1", 1), ("2", 2)]
    again = [check("1", "20240502", 9, 3), check("1", "20240502", 11, 4), check("1", "20240502", 10, 5)]
    fact = fact_of_checks(table(spark, "pos_checks", once + again), src)
    assert sorted((str(r.date), r.checkno, r.guest) for r in fact.collect()) == [
        ("2024-05-01", "1", 1), ("2024-05-01", "2", 2), ("2024-05-02", "1", 4)]
