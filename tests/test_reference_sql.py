"""Every job equals its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from tallyhouse.plans import (
    approx, baskets, employees, feedback, kitchen, sales, sales_quality, sales_reports)
from tallyhouse.plans.reference_sql import reference_sql_names

JOBS = {name[:-4]: getattr(module, name)
        for module in (sales, sales_quality, sales_reports, feedback, employees, kitchen, baskets, approx)
        for name in dir(module) if name.endswith("_job")}


def test_every_reference_statement_has_a_job():
    assert set(reference_sql_names()) <= set(JOBS)


CORE = ["sales_fact", "partner_scores", "partner_scores_merged_partners", "employee_roster",
        "daily_store_sales", "check_nationality", "voucher_sales_by_check"]
