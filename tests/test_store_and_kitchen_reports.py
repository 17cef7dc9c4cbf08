"""Level shifts and dish sequences against a search of all possibilities, on made-up rows."""

from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest

from tallyhouse.plans.kitchen import dish_sequences, kitchen_line_values
from tallyhouse.plans.level_shifts import best_cuts, daily_takings, store_level_shifts
from tests.builders import table


def cost(takings, cuts):
    total = 40 * len(cuts) * np.mean((takings[7:] - takings[:-7]) ** 2) / 2
    for start, end in zip([0, *cuts], [*cuts, len(takings)]):
        days = np.arange(start, end)
        total += sum(((takings[days[days % 7 == k]] - takings[days[days % 7 == k]].mean()) ** 2).sum() for k in range(7) if (days % 7 == k).any())
    return total


@pytest.mark.parametrize("seed", range(8))
def test_cuts_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    takings = 100 + 20 * (np.arange(80) % 7) + rng.normal(0, 5, 80) + 80 * (np.arange(80) >= 30 + seed) * (seed % 2)
    options = [[], *[[k] for k in range(28, 53)]]
    assert best_cuts(takings) == min(options, key=lambda cuts: cost(takings, cuts))
    assert len(best_cuts(takings)) == seed % 2


def test_short_and_flat_series_have_no_shift():
    assert best_cuts(np.ones(5)) == best_cuts(np.arange(55.0)) == best_cuts(np.full(300, 7.0)) == []


def test_store_level_shifts(spark):
    rows = [{"storecode": "001001", "checkno": str(day), "isdelete": None, "totalamount": Decimal(100 if day < 60 else 300),
             "date": str(np.datetime64("2024-01-01") + day).replace("-", "")} for day in range(120)]
    rows += [{"storecode": "001002", "checkno": "1", "date": "20240401", "isdelete": "0"},
             {"storecode": "001003", "checkno": "1", "date": "20240401", "isdelete": "1", "totalamount": Decimal(5)}]
    takings = daily_takings(table(spark, "pos_checks", rows))
    assert {row["storecode"]: row["count"] for row in takings.groupBy("storecode").count().collect()} == {"001001": 120, "001002": 29}
    (shift,) = store_level_shifts(takings).collect()
    assert (shift.storecode, str(shift.shifted_on), shift.usual_before, shift.usual_after) == ("001001", "2024-03-01", 100, 300)


def test_dish_sequences_equal_a_count_of_all(spark):
    rng, rows, orders = np.random.default_rng(3), [], []
    for order in range(60):
        turns = [rng.choice(list("abcde"), rng.integers(1, 4)).tolist() for _ in range(rng.integers(1, 5))]
        orders.append([set(turn) for turn in turns])
        rows += [{"storecode": "s", "date": "20240101", "orderno": str(order), "orderturn": f"{k + 1:02}" if line else str(k + 1),
                  "orderline": str(line), "itemcode": item} for k, turn in enumerate(turns) for line, item in enumerate(turn)]
    rows += [{"storecode": "s", "date": "20240101", "orderno": "x", "orderturn": turn, "orderline": "1", "itemcode": item}
             for turn, item in (("1", "a"), ("x", "b"), ("2", None), (None, "c"))]
    orders = [order for order in orders if len(order) > 1]
    held = {}
    for order in orders:
        for sequence in {items for size in range(1, 5) for some in combinations(order, size) for items in product(*some)}:
            held[sequence] = held.get(sequence, 0) + 1
    expected = {">".join(s): (len(s), n, n / len(orders), n / held[s[:-1]]) for s, n in held.items() if len(s) > 1 and n >= 2}
    got = {row["items"]: tuple(row)[1:] for row in dish_sequences(table(spark, "order_lines", rows)).collect()}
    assert got == expected
    assert dish_sequences(table(spark, "order_lines", [])).collect() == []


def test_kitchen_lines_take_the_latest_earlier_price(spark):
    line = {"storecode": "s", "orderno": "1", "orderturn": "1", "qty": 2}
    orders = table(spark, "order_lines", [
        {**line, "orderline": "1", "itemcode": "a", "date": "20240105"}, {**line, "orderline": "2", "itemcode": "a", "date": "20240103"},
        {**line, "orderline": "3", "itemcode": None, "date": "20240105"}, {**line, "orderline": "4", "itemcode": "a", "date": "20240105", "qty": None}])
    sold = table(spark, "check_lines", [
        {"storecode": "s", "itemcode": "a", "date": date, "unitprice": price and Decimal(price)}
        for date, price in (("20240103", 5), ("20240104", 6), ("20240104", 7), ("20240105", 9), ("20240104", 7), ("20240104", None))])
    got = {row.orderline: (row.priced_on, row.unitprice, row.value) for row in kitchen_line_values(orders, sold).collect()}
    assert got == {"1": ("20240104", 7, 14), "2": (None, None, None), "3": (None, None, None), "4": ("20240104", 7, None)}
