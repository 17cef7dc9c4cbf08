"""Declared schemas of the raw tables and of the job outputs.

Codes are text because leading zeros and letters matter. Business dates
arrive as ``yyyyMMdd`` text, times of day as ``HHmm`` text, timestamps carry no
zone, and money is ``decimal(18,2)``.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(5, 2)

# The fifteen money columns of a check, in the order the fact keeps them.
MONEY_COLUMNS = [
    "totalbyprice", "totalwithoutvat", "itemdiscountbyprice",
    "itemdiscountwithoutvat", "billdiscountbyprice", "billdiscountwithoutvat",
    "taxexclude", "taxinclude", "voucher", "credit", "accountreceivable",
    "emoney", "other", "cash", "totalamount",
]


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "double": T.DoubleType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def schema_of(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"`` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name.strip("`"), _type(type_name.strip())))
    return T.StructType(fields)


STORES = schema_of(
    "storecode string, storename string, shortname string, city string, "
    "brand string, opened_on date")

GUEST_ATTRIBUTES = schema_of(
    "storecode string, attributecode string, attributename string")

SEATS = schema_of("storecode string, tableno string, tabletype string, capacity int")

POS_CHECKS = schema_of(
    "storecode string, date string, checkno string, orderno string, "
    "posno string, tableno string, guestattribute string, "
    "tablestarttime string, systemtime string, isdelete string, guest int, "
    "`update` timestamp_ntz, "
    + ", ".join(f"{c} decimal(18,2)" for c in MONEY_COLUMNS))

CHECK_LINES = schema_of(
    "storecode string, date string, checkno string, orderno string, "
    "lineno int, itemcode string, itemname string, qty int, "
    "unitprice decimal(18,2), discount decimal(18,2), "
    "totalbyprice decimal(18,2), totalwithoutvat decimal(18,2)")

ORDER_LINES = schema_of(
    "storecode string, date string, orderno string, orderturn string, "
    "orderline string, orderby string, itemcode string, qty int, "
    "ordertime string")

FEEDBACK = schema_of(
    "response_id bigint, date timestamp_ntz, received_at timestamp_ntz, "
    "store_code string, partner_code string, rating string, status string, "
    "channel string, order_ref string, comment string, device string")

VISITS = schema_of(
    "response_id bigint, greet_minutes int, food_minutes int, bill_minutes int, "
    "staff_calls int, remade_dishes int, zone string")

HR_EXPORTS = schema_of(
    "page_id bigint, export_id bigint, page int, exported_at timestamp_ntz, "
    "interface_code string, http_status int, payload string")

# One employee object inside an HR export payload.
EMPLOYEE_FIELDS = [
    "EmployeeCode", "AltLangName", "CreateOn", "UpdateOn", "AddressLine1",
    "Age", "BirthDate", "BirthPlace", "DateJoin", "DateResign",
    "DepartmentCode", "DesignationCode", "Email", "NationalityCode",
    "TelephoneNo", "Gender", "OFR10",
]
EMPLOYEE_RECORD = T.StructType([
    T.StructField(name, T.LongType() if name == "Age" else T.StringType())
    for name in EMPLOYEE_FIELDS
])

SOURCE_SCHEMAS = {
    "stores": STORES,
    "guest_attributes": GUEST_ATTRIBUTES,
    "seats": SEATS,
    "pos_checks": POS_CHECKS,
    "check_lines": CHECK_LINES,
    "order_lines": ORDER_LINES,
    "feedback": FEEDBACK,
    "visits": VISITS,
    "hr_exports": HR_EXPORTS,
}

SALES_FACT = schema_of(
    "id string, storecode string, storename string, city string, date date, "
    "weekday string, tablestarttime string, cashsaletime string, "
    "checkno string, guest int, nationality string, feedback_id string, "
    "totalbyprice decimal(18,2), totalwithoutvat decimal(18,2), "
    "itemdiscountbyprice decimal(18,2), itemdiscountwithoutvat decimal(18,2), "
    "billdiscountbyprice decimal(18,2), billdiscountwithoutvat decimal(18,2), "
    "vouchersale decimal(18,2), taxexclude decimal(18,2), "
    "taxinclude decimal(18,2), voucher decimal(18,2), credit decimal(18,2), "
    "accountreceivable decimal(18,2), emoney decimal(18,2), "
    "other decimal(18,2), cash decimal(18,2), totalamount decimal(18,2), "
    "orderno string, tableno string, isdelete string, "
    "orderbyfirstturn string, tabletype string, servicetype string, "
    "updated_at timestamp_ntz")
SALES_FACT_KEY = ["id"]

PARTNER_SCORES = schema_of(
    "result_month string, result_year string, store_code string, "
    "partner_code string, p_score decimal(5,2), five_star bigint, "
    "four_star bigint, three_star bigint, two_star bigint, one_star bigint")
PARTNER_SCORES_KEY = ["result_month", "result_year", "store_code", "partner_code"]
PARTNER_SCORES_MEASURES = [
    "p_score", "five_star", "four_star", "three_star", "two_star", "one_star"]

LATEST_ROSTER = schema_of(
    "export_id bigint, EmployeeCode string, AltLangName string, FirstName string, "
    "LastName string, CreateOn string, UpdateOn string, AddressLine1 string, Age bigint, "
    "BirthDate string, BirthPlace string, DateJoin string, DateResign timestamp_ntz, "
    "DepartmentCode string, DesignationCode string, Email string, NationalityCode string, "
    "TelephoneNo string, Gender string, OFR10 string, Active string, "
    "exported_at timestamp_ntz")
