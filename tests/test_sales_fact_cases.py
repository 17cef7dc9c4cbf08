"""Sales fact on hand-made checks: lookups, defaults and NULL handling.

Every row here is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.operators.keys import KeyConflictError, assert_unique
from tallyhouse.plans.sales import require_unique_ids, sales_fact, sales_fact_key_check
from tallyhouse.schemas import MONEY_COLUMNS, SALES_FACT
from tests.builders import table

MONEY = {c: Decimal(i) + Decimal("0.25") for i, c in enumerate(MONEY_COLUMNS)}


def check(**over):
    row = {"storecode": "001001", "date": "20240101", "checkno": "00000001",
           "orderno": "000000001", "posno": "001", "tableno": "01",
           "guestattribute": "0111", "tablestarttime": "1200", "systemtime": "1230",
           "isdelete": "0", "guest": 2, "update": dt.datetime(2024, 1, 1, 3, 0), **MONEY}
    row.update(over)
    return row


@pytest.fixture()
def dims(spark):
    stores = table(spark, "stores", [
        {"storecode": "001001", "shortname": "S1", "city": "SGN"},
        {"storecode": "001017", "shortname": None, "city": "sgn"}])
    attrs = table(spark, "guest_attributes", [
        {"storecode": "001001", "attributecode": "01", "attributename": "Vietnamese"},
        {"storecode": "001001", "attributecode": "00", "attributename": "Staff"}])
    seats = table(spark, "seats", [
        {"storecode": "001001", "tableno": "01", "tabletype": "1"},
        {"storecode": "001001", "tableno": "02", "tabletype": "3"}])
    return stores, attrs, seats


def run(spark, dims, checks, lines=(), orders=()):
    stores, attrs, seats = dims
    fact = sales_fact(table(spark, "pos_checks", checks),
                      table(spark, "check_lines", list(lines)),
                      table(spark, "order_lines", list(orders)), stores, attrs, seats)
    return {r["checkno"]: r for r in fact.collect()}, fact


def test_schema_and_basic_row(spark, dims):
    rows, fact = run(spark, dims, [check()])
    assert fact.schema.simpleString() == SALES_FACT.simpleString()
    r = rows["00000001"]
    assert r["id"] == "0010012024010100000001"
    assert r["storename"] == "001001-S1" and r["city"] == "(VN)SOUTH"
    assert r["date"] == dt.date(2024, 1, 1) and r["weekday"] == "Monday   "
    assert r["cashsaletime"] == "1230"
    assert r["nationality"] == "Vietnamese"
    assert r["feedback_id"] == "001001-000000001-20240101"
    assert r["tabletype"] == "Take-away" and r["servicetype"] == "Restaurant"
    assert r["orderbyfirstturn"] == "POS" and r["vouchersale"] == Decimal("0.00")
    assert r["updated_at"] == dt.datetime(2023, 12, 31, 20, 0)
    assert [r[c] for c in MONEY_COLUMNS] == [MONEY[c] for c in MONEY_COLUMNS]


def test_cutoff_keeps_deleted_checks(spark, dims):
    rows, _ = run(spark, dims, [check(checkno="1", date="20231231"),
                                check(checkno="2", isdelete="1")])
    assert set(rows) == {"2"}


def test_unknown_store_label(spark, dims):
    rows, _ = run(spark, dims, [check(storecode="001024")])
    r = rows["00000001"]
    assert r["storename"] == "001024-" and r["city"] is None


@pytest.mark.parametrize("attribute,nationality,has_feedback_id", [
    ("0011", "Other", True), ("9911", None, True), ("", None, True), ("0", None, True),
    (None, None, False)])
def test_nationality_cases(spark, dims, attribute, nationality, has_feedback_id):
    rows, _ = run(spark, dims, [check(guestattribute=attribute)])
    r = rows["00000001"]
    assert r["nationality"] == nationality
    assert (r["feedback_id"] is not None) == has_feedback_id


def test_first_order_line_and_vouchers(spark, dims):
    orders = [
        {"storecode": "001001", "date": "20240101", "orderno": "000000001",
         "orderturn": "1", "orderline": "1", "orderby": "Z"},
        {"storecode": "001001", "date": "20240101", "orderno": "000000002",
         "orderturn": "01", "orderline": "1", "orderby": "5"}]
    lines = [
        {"storecode": "001001", "date": "20240101", "checkno": "00000001",
         "orderno": "000000001", "itemcode": "99880001", "totalwithoutvat": Decimal("10.50")},
        {"storecode": "001001", "date": "20240101", "checkno": "00000001",
         "orderno": "000000001", "itemcode": "99880001", "totalwithoutvat": Decimal("10.50")},
        {"storecode": "001001", "date": "20240101", "checkno": "00000002",
         "orderno": "000000002", "itemcode": "99000060", "totalwithoutvat": Decimal("5.00")}]
    rows, _ = run(spark, dims, [check(), check(checkno="00000002", orderno="000000002")],
                  lines, orders)
    assert rows["00000001"]["orderbyfirstturn"] == "Unknown"
    assert rows["00000001"]["vouchersale"] == Decimal("21.00")
    assert rows["00000002"]["orderbyfirstturn"] == "POS"
    assert rows["00000002"]["vouchersale"] == Decimal("0.00")


def test_service_type_by_till(spark, dims):
    rows, _ = run(spark, dims, [check(storecode="001017", posno="003", checkno="1"),
                                check(storecode="001017", posno="001", checkno="2")])
    assert rows["1"]["servicetype"] == "Bar" and rows["2"]["servicetype"] == "Restaurant"
    assert rows["1"]["storename"] == "001017-" and rows["1"]["city"] is None


def test_unmapped_table_type_is_null(spark, dims):
    rows, _ = run(spark, dims, [check(tableno="02", checkno="1"),
                                check(tableno="99", checkno="2")])
    assert rows["1"]["tabletype"] is None and rows["2"]["tabletype"] is None


def test_lookup_matching_twice_fails_and_is_reported(spark, dims):
    stores, attrs, seats = dims
    doubled = seats.unionByName(seats)
    inputs = (table(spark, "pos_checks", [check()]), table(spark, "check_lines", []),
              table(spark, "order_lines", []), stores, attrs, doubled)
    with pytest.raises(Exception, match="seat lookup matches more than one row"):
        sales_fact(*inputs).collect()
    report = sales_fact_key_check(*inputs).collect()
    assert [(r["id"], r["n"]) for r in report] == [("0010012024010100000001", 2)]


def test_repeated_checks_fail(spark, dims):
    stores, attrs, seats = dims
    fact = sales_fact(table(spark, "pos_checks", [check(), check()]),
                      table(spark, "check_lines", []), table(spark, "order_lines", []),
                      stores, attrs, seats)
    with pytest.raises(Exception, match="repeated id"):
        require_unique_ids(fact).collect()
    with pytest.raises(KeyConflictError):
        assert_unique(fact, ["id"])


def test_repeated_sentinel_lookup_is_not_read(spark, dims):
    stores, attrs, seats = dims
    doubled = attrs.unionByName(attrs.where("attributecode = '00'"))
    inputs = (table(spark, "pos_checks", [check(guestattribute="0011")]),
              table(spark, "check_lines", []), table(spark, "order_lines", []),
              stores, doubled, seats)
    (row,) = sales_fact(*inputs).collect()
    assert row["nationality"] == "Other"
    assert sales_fact_key_check(*inputs).count() == 0


def test_load_with_a_doubled_seat_fails_and_keeps_the_table(spark, dims, tmp_path):
    from tallyhouse.plans.loads import sales_fact_table
    stores, attrs, seats = dims
    no_lines = (table(spark, "check_lines", []), table(spark, "order_lines", []))
    fact_table = sales_fact_table(spark, str(tmp_path / "fact"))
    fact_table.create(sales_fact(table(spark, "pos_checks", [check()]), *no_lines,
                                 stores, attrs, seats))
    before = sorted(map(tuple, fact_table.read().collect()))
    bad = sales_fact(table(spark, "pos_checks", [check(totalamount=Decimal("1.00"))]),
                     *no_lines, stores, attrs, seats.unionByName(seats))
    with pytest.raises(Exception, match="seat lookup matches more than one row"):
        fact_table.upsert(bad)
    assert sorted(map(tuple, fact_table.read().collect())) == before


def test_quarantine_writes_violations_and_passes_clean_checks_on(spark, dims, tmp_path):
    from tallyhouse.plans.sales_quality import quarantine_checks
    stores, _, _ = dims
    checks = table(spark, "pos_checks", [
        check(checkno="ok"), check(checkno="bad_date", date="20240230"),
        check(checkno="bad_both", storecode="009999", tablestarttime="2460"),
        check(checkno="no_times", tablestarttime=None, systemtime=None)])
    clean = quarantine_checks(checks, stores, str(tmp_path / "quarantine"))
    assert sorted(r["checkno"] for r in clean.collect()) == ["no_times", "ok"]
    assert clean.columns == checks.columns
    side = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted((r["checkno"], r["rule"]) for r in side.collect()) == [
        ("bad_both", "bad_time"), ("bad_both", "unknown_store"), ("bad_date", "bad_date")]


def test_own_channel_labels_are_parameters(spark, dims):
    stores, attrs, seats = dims
    orders = [{"storecode": "001001", "date": "20240101", "orderno": "000000001",
               "orderturn": "1", "orderline": "1", "orderby": "9"},
              {"storecode": "001001", "date": "20240101", "orderno": "000000002",
               "orderturn": "1", "orderline": "1", "orderby": "O"}]
    fact = sales_fact(table(spark, "pos_checks", [check(), check(checkno="2", orderno="000000002")]),
                      table(spark, "check_lines", []), table(spark, "order_lines", orders),
                      stores, attrs, seats, own_delivery="Fleet", own_byod="Table app")
    labels = {r["checkno"]: r["orderbyfirstturn"] for r in fact.collect()}
    assert labels == {"00000001": "Fleet", "2": "Table app"}
