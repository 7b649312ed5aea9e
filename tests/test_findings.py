"""Dish pairs, exact quantiles, cost outliers and cohorts against plain Python versions."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.bundles import dish_bundles
from orderlens.operators.customers import customer_cohort_retention
from orderlens.operators.outliers import logistics_cost_outliers
from orderlens.operators.quantiles import exact_quantiles

RNG = random.Random(9)


def test_bundles_match_counting_all_pairs(spark):
    dishes = [f"Dish {i}" for i in range(12)] + [f"Rare {i}" for i in range(300)]
    rows = []
    for order in range(400):
        picked = RNG.sample(dishes[:12], RNG.randrange(1, 5)) + RNG.sample(dishes[12:], RNG.randrange(2))
        rows.append((f"O{order}", "; ".join(f"{RNG.randrange(1, 20)}x {d.upper() if order % 2 else d} " for d in picked)))
    rows += [("all", ";".join(dishes))] * 50 + [(None, "Dish 1;Dish 2"), ("O1", None), ("none", " ; "), ("O2", "x2 Tea;2x\tTea;3xTea")]
    baskets = {}
    for order, items in rows:
        for piece in (items or "").split(";") if order else ():
            words = piece.strip().lower().split(None, 1)
            name = words[1] if len(words) == 2 and words[0][:-1].isdigit() and words[0].endswith("x") else piece.strip().lower()
            if name:
                baskets.setdefault(order, set()).add(name)
    n, held, pairs = len(baskets), Counter(), Counter()
    for basket in baskets.values():
        held.update(basket)
        pairs.update(combinations(sorted(basket), 2))
    expected = {p: (c, c / n, c * n / (held[p[0]] * held[p[1]])) for p, c in pairs.items() if c * 50 >= n}
    found = {(r.dish_a, r.dish_b): (r.orders, r.support, r.lift) for r in dish_bundles(spark.createDataFrame(rows, "order_number string, items string"), one_in=50).collect()}
    assert found.keys() == expected.keys() and len(found) > 20
    assert all(found[p] == pytest.approx(expected[p]) for p in found)


def test_quantiles_of_skewed_groups_match_sorting(spark):
    values = {"hot": [RNG.choice([0.1, 5.0, RNG.lognormvariate(3, 4)]) for _ in range(4000)], "pair": [1.0, 4.0], "one": [7.5],
              "same": [2.0] * 9, None: [-1e308, 1e308, 0.0, 3.0], "wide": [-(10.0**k) for k in range(-20, 20)]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("hot", None), ("empty", None)]
    fractions = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0}
    found = {r["name"]: r for r in exact_quantiles(spark.createDataFrame(rows, "name string, v double").repartition(5), "name", "v", fractions).collect()}
    assert found.keys() == values.keys()
    for name, vs in values.items():
        for column, p in fractions.items():
            assert found[name][column] == pytest.approx(np.quantile(vs, p), rel=1e-12)


def test_outliers_are_judged_by_vendor(spark):
    rows = [(1, i, f"O{i}", vendor, "10", str(10 + i % 5)) for i in range(40) for vendor in ("A",)]
    rows += [(2, i, None, None, "10", str(10 + i % 5 * 100)) for i in range(40)]
    rows += [(3, 1, "high", "A", "10", " 30 "), (3, 1, "high", "A", "10", " 30 "), (3, 2, "low", "A", "50", "1e1"), (3, 3, "edge", "A", "10", "17"),
             (3, 4, "no plan", "A", "N/A", "500"), (3, 5, "blank", "A", "10", None), (3, 6, "usual here", None, "10", "400")]
    columns = "file_id long, source_row int, order_number string, vendor string, smartlogistics_cost string, act_smartlogistics_cost string"
    found = {r.order_number: (r.planned_cost, r.actual_cost, r.variance, r.lower_limit, r.upper_limit) for r in logistics_cost_outliers(spark.createDataFrame(rows, columns)).collect()}
    kept = [i % 5 for i in range(40)] + [20, -40, 7]
    q1, q3 = np.quantile(kept, [0.25, 0.75])
    limits = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    expected = {"high": (10.0, 30.0, 20.0), "low": (50.0, 10.0, -40.0), "edge": (10.0, 17.0, 7.0)}
    assert found == {k: (*v, *limits) for k, v in expected.items() if not limits[0] <= v[2] <= limits[1]} and len(found) >= 2


def test_cohorts_follow_first_months(spark):
    rows = [("a", "2025-01-31 23:59:59"), ("a", "2025-01-05"), ("a", "2025-03-01"), ("b", "2025-01-10"), ("c", "2024-12-31"), ("c", "2025-12-01"),
            ("d", None), (None, "2025-01-01"), ("a", "2025-03-01"), ("A", "2025-03-02")]
    df = spark.createDataFrame(rows, "customer_id string, created_at string").withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    found = {(r.cohort_month, r.months_since): (r.active_customers, r.cohort_size, r.retention) for r in customer_cohort_retention(df).collect()}
    assert found == {("2025-01", 0): (2, 2, 1.0), ("2025-01", 2): (1, 2, 0.5), ("2024-12", 0): (1, 1, 1.0), ("2024-12", 12): (1, 1, 1.0), ("2025-03", 0): (1, 1, 1.0)}
