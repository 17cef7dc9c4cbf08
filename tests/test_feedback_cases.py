"""Partner scores on hand-made responses.

Every row here is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.plans.feedback import partner_scores, partner_scores_key_check
from tallyhouse.schemas import PARTNER_SCORES
from tests.builders import table


def response(i, date, partner="P1", rating="5", status="Completed", channel="Dine-in",
             store="001001"):
    return {"response_id": i, "date": date, "received_at": date, "store_code": store,
            "partner_code": partner, "rating": rating, "status": status, "channel": channel}


def scores(spark, rows, **kw):
    return partner_scores(table(spark, "feedback", rows), **kw)


def test_cutoff_and_month_use_local_time(spark):
    rows = [response(1, dt.datetime(2023, 8, 31, 16, 59, 59)),
            response(2, dt.datetime(2023, 8, 31, 17, 0, 0)),
            response(3, dt.datetime(2023, 12, 31, 17, 0, 0))]
    out = {(r["result_month"], r["result_year"]): r for r in scores(spark, rows).collect()}
    assert set(out) == {("9", "2023"), ("1", "2024")}
    assert out[("9", "2023")]["five_star"] == 1


def test_filters(spark):
    day = dt.datetime(2024, 3, 1, 3)
    rows = [response(1, day, status="completed"), response(2, day, channel="Dine-In "),
            response(3, day, channel="DINE-IN"), response(4, day, status=None)]
    out = scores(spark, rows).collect()
    assert len(out) == 1 and out[0]["five_star"] == 1


def test_partner_variants_and_null(spark):
    day = dt.datetime(2024, 3, 1, 3)
    rows = [response(1, day, partner="A"), response(2, day, partner="A "),
            response(3, day, partner=None), response(4, day, partner="Unknown"),
            response(5, day, partner="")]
    raw = scores(spark, rows)
    assert raw.schema.simpleString() == PARTNER_SCORES.simpleString()
    assert sorted(r["partner_code"] for r in raw.collect()) == ["", "A", "A", "Unknown", "Unknown"]
    assert {r["partner_code"]: r["n"] for r in partner_scores_key_check(raw).collect()} == \
        {"A": 2, "Unknown": 2}
    merged = scores(spark, rows, merge_partner_variants=True).collect()
    assert sorted(r["partner_code"] for r in merged) == ["", "A", "Unknown"]


def test_mean_and_stars(spark):
    day = dt.datetime(2024, 3, 1, 3)
    rows = [response(1, day, rating="5"), response(2, day, rating="4.5"),
            response(3, day, rating=None), response(4, day, rating="5.0")]
    (r,) = scores(spark, rows).collect()
    assert r["p_score"] == Decimal("4.83")
    assert (r["five_star"], r["four_star"], r["one_star"]) == (1, 0, 0)


def test_only_null_ratings(spark):
    day = dt.datetime(2024, 3, 1, 3)
    (r,) = scores(spark, [response(1, day, rating=None)]).collect()
    assert r["p_score"] is None
    assert [r[c] for c in ("five_star", "four_star", "three_star", "two_star", "one_star")] \
        == [0, 0, 0, 0, 0]


def test_empty_rating_fails_only_when_kept(spark):
    day = dt.datetime(2024, 3, 1, 3)
    assert scores(spark, [response(1, day, rating="", status="Pending")]).count() == 0
    with pytest.raises(Exception, match="rating is not a number"):
        scores(spark, [response(1, day, rating="")]).collect()
