"""Raw table scans and HR export parsing.

The HR records below are made up for the test.
"""

import json

import pytest

from tallyhouse.operators.filters import by_guest_code
from tallyhouse.plans.employees import employee_roster
from tallyhouse.sources import employee_records, employee_records_from_files, read_source
from tallyhouse.schemas import SOURCE_SCHEMAS, schema_of
from tests.builders import table

RECORDS = [
    {"EmployeeCode": "E1", "AltLangName": "Tran Van An", "Age": 30, "DateResign": "2024-01-15",
     "Extra": "ignored"},
    {"EmployeeCode": "E2", "AltLangName": " An", "DateResign": ""},
    {"EmployeeCode": "E3", "DateResign": "2025-03-01T08:00:00", "Email": None},
]


def pages(spark, payloads):
    rows = [{"page_id": i, "export_id": 7, "page": i, "http_status": status, "payload": p,
             "interface_code": "HR"} for i, (status, p) in enumerate(payloads)]
    return table(spark, "hr_exports", rows)


def test_every_source_reads_with_its_declared_schema(spark, data_root):
    for name, schema in SOURCE_SCHEMAS.items():
        df = read_source(spark, f"{data_root}/sf0.001", name)
        assert df.schema.simpleString() == schema.simpleString()


def test_empty_export_page_gives_no_rows(spark):
    assert employee_records(pages(spark, [(200, "[]"), (200, " [ ] ")])).count() == 0


def test_payload_records_keep_position_and_skip_failed_pages(spark):
    df = employee_records(pages(spark, [(200, json.dumps(RECORDS)), (500, None),
                                        (200, json.dumps(RECORDS[:1]))]))
    rows = sorted((r["page_id"], r["ord"], r["EmployeeCode"], r["Age"]) for r in df.collect())
    assert rows == [(0, 1, "E1", 30), (0, 2, "E2", None), (0, 3, "E3", None), (2, 1, "E1", 30)]


@pytest.mark.parametrize("payload", ['{"EmployeeCode": "E1"}', "[1, 2]", "[{]",
                                     '[{"EmployeeCode": "E1"}, null]'])
def test_malformed_payload_fails(spark, payload):
    with pytest.raises(Exception):
        employee_records(pages(spark, [(200, payload)])).collect()


def test_roster_from_payloads(spark):
    roster = {r["EmployeeCode"]: r for r in employee_roster(
        employee_records(pages(spark, [(200, json.dumps(RECORDS))])),
        "2025-01-01 00:00:00").collect()}
    assert (roster["E1"]["LastName"], roster["E1"]["FirstName"]) == ("Tran", "An")
    assert (roster["E2"]["LastName"], roster["E2"]["FirstName"]) == ("", "An")
    assert roster["E1"]["Active"] == "No"
    assert roster["E2"]["DateResign"] is None and roster["E2"]["Active"] == "Yes"
    assert roster["E3"]["Active"] == "Yes"


def test_records_from_landed_files(spark, tmp_path):
    for i, chunk in enumerate((RECORDS[:2], RECORDS[2:])):
        (tmp_path / f"export-{i}.json").write_text(json.dumps(chunk, indent=2))
    df = employee_records_from_files(spark, str(tmp_path))
    assert sorted(r["EmployeeCode"] for r in df.collect()) == ["E1", "E2", "E3"]
    roster = {r["EmployeeCode"]: r for r in employee_roster(df, "2025-01-01 00:00:00").collect()}
    assert roster["E2"]["FirstName"] == "An" and roster["E1"]["Active"] == "No"


def test_guest_code_filter(spark):
    checks = table(spark, "pos_checks", [
        {"checkno": "1", "guestattribute": "0011"}, {"checkno": "2", "guestattribute": "0111"},
        {"checkno": "3", "guestattribute": None}])
    assert [r["checkno"] for r in by_guest_code(checks).collect()] == ["1"]
    assert [r["checkno"] for r in by_guest_code(checks, match=False).collect()] == ["2"]


def test_schema_helper_parses_decimals():
    schema = schema_of("a decimal(18,2), b string")
    assert schema.simpleString() == "struct<a:decimal(18,2),b:string>"


@pytest.mark.parametrize("resigned,active", [
    ("2024-12-31T23:59:59", "No"), ("2025-01-01T00:00:00", "No"), ("2025-01-01", "No"),
    ("2025-01-01T00:00:01", "Yes"), (None, "Yes"), ("", "Yes")])
def test_active_flag_around_as_of(spark, resigned, active):
    record = [{"EmployeeCode": "E9", "DateResign": resigned}]
    roster = employee_roster(employee_records(pages(spark, [(200, json.dumps(record))])),
                             "2025-01-01 00:00:00").first()
    assert roster["Active"] == active


def test_tables_kept_elsewhere_and_in_other_formats(spark, data_root, tmp_path):
    from tallyhouse.plans.sales import store_dimension
    from tallyhouse.sources import SourceTables
    stores = read_source(spark, f"{data_root}/sf0.001", "stores")
    stores.write.json(str(tmp_path / "master" / "stores"))
    src = SourceTables(spark, str(tmp_path), paths={"stores": str(tmp_path / "master" / "stores")},
                       fmt="json")
    assert sorted(map(tuple, store_dimension(src.stores).collect())) == \
        sorted(map(tuple, store_dimension(stores).collect()))
