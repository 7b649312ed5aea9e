"""Persons behind customer IDs, returning customers, and the timeline of all years; all rows are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.operators import identity, returns
from orderlens.plans import customers
from tests.test_uploads import ROWS, tables

HISTORY = ("line_id long, created_at timestamp_ntz, order_number string, customer_id string, vendor string, channel string, order_type string, "
           "delivery_type string, items string, promo string, delivery_status string, total_revenue double, discount double, delivery_fee double, "
           "refund_amount double")


def history_line(i, time, order="O", customer="C", vendor="V", status=None, revenue=1.0, refund=0.0):
    return (i, time, order, customer, vendor, "web", None, None, "rice", None, status, revenue, None, float("inf"), refund)


def returns_by_hand(lines):
    orders = defaultdict(list)
    for line in lines:
        if line[3] is not None and line[2] is not None:
            orders[line[3], line[2]].append(line)
    facts = [(c, min(x[1] for x in of), any((x[10] or "").strip().lower() == "red" for x in of), any(x[14] is not None and 0 < x[14] < float("inf") for x in of))
             for (c, _), of in orders.items()]
    last, wait = max(x[1] for x in lines), timedelta(days=90)
    found = defaultdict(lambda: [0, 0])
    for customer, time, late, refunded in facts:
        if time <= last - wait:
            others = [t for c, t, _, _ in facts if c == customer]
            cell = found[not any(t < time for t in others), late, refunded]
            cell[0] += 1
            cell[1] += any(time < t <= time + wait for t in others)
    return {key: (n, back, back / n) for key, (n, back) in found.items()}


def test_returns_match_a_plain_version(spark):
    rng, start = random.Random(5), datetime(2023, 1, 1)
    lines = [history_line(i, start + timedelta(hours=12 * rng.randrange(900)), rng.choice([None, *[f"O{n}" for n in range(150)]]),
                          rng.choice([None, "hot", "hot", *[f"C{n}" for n in range(30)]]), status=rng.choice([None, "Green", " RED\t", "dark red"]),
                          refund=rng.choice([None, 0.0, 0.0, 3.0, float("nan"), float("inf")])) for i in range(900)]
    # A return after exactly 90 days counts; one a second later doesn't.
    lines += [history_line(1000, start, "E1", "exact"), history_line(1001, start + timedelta(days=90), "E2", "exact"),
              history_line(1002, start, "L1", "late"), history_line(1003, start + timedelta(days=90, seconds=1), "L2", "late")]
    got = returns.return_after_bad_order(spark.createDataFrame(lines, HISTORY)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == returns_by_hand(lines)
    assert returns.return_after_bad_order(spark.createDataFrame([], HISTORY)).collect() == []


def test_persons_match_a_plain_version(spark):
    rng, start = random.Random(9), datetime(2025, 1, 1)
    rows = [(rng.choice([None, *[f"C{n}" for n in range(40)]]), rng.choice([None, " ", "Ann", " Ann", "Bo", "bo"]), rng.choice([None, "", f"P{rng.randrange(60)}@x.test "]),
             None, rng.choice([None, *[f"O{n}" for n in range(50)]]), rng.choice([None, start + timedelta(hours=rng.randrange(999))]), float(rng.randrange(50)))
            for _ in range(400)]
    names = "customer_id string, customer string, customer_email string, customer_mobile string, order_number string, created_at timestamp_ntz, revenue double"
    df = spark.createDataFrame(rows, names)
    clusters = identity.customer_identity_clusters(df)
    person = {r.customer_id: r.cluster_id for r in clusters.collect()}
    of = defaultdict(list)
    for row in rows:
        if row[0] is not None:
            of[person[row[0]]].append(row)

    def favourite(texts):
        counts = Counter(t for t in texts if t)
        return min(counts, key=lambda t: (-counts[t], t)) if counts else None

    expected = {}
    for key, mine in of.items():
        times, orders = [r[5] for r in mine if r[5]], {r[4] for r in mine if r[4]}
        band = next(name for name, most in (("1", 1), ("2-5", 5), ("6-10", 10), ("11-20", 20), ("21+", 10**9)) if len(orders) <= most)
        expected[key] = (len({r[0] for r in mine}), favourite((r[1] or "").strip() for r in mine), favourite((r[2] or "").strip().lower() for r in mine),
                         len(orders), band, sum(r[6] for r in mine), min(times, default=None), max(times, default=None))
    got = {r.person_id: tuple(r)[1:] for r in identity.customer_master(df, clusters).collect()}
    assert got == expected


def test_master_binds_revenue_by_file_and_lists_members(spark, tmp_path, scratch):
    persons, members = customers.customer_master_job(spark, tables(spark, str(tmp_path), ROWS), scratch)
    # C1 has two current lines of 10.002 in all and one, landed twice, whose file binds the gross revenue of 30.
    assert {r.person_id: (r.name, r.orders, r.segment, round(r.revenue, 3)) for r in persons.collect()} == {"C1": ("Ann", 2, "2-5", 40.002), "C2": ("Bo", 1, "1", 60.0)}
    assert {tuple(r) for r in members.collect()} == {("C1", "C1"), ("C2", "C2")}


def test_return_model_ranks_customers_and_reads_nothing_later(spark, data_dir, scratch, tmp_path):
    folder = os.path.join(data_dir, "sf0.1")
    scored = customers.customer_return_model(spark, folder, model_path=os.path.join(scratch, "model"))
    history = spark.read.parquet(os.path.join(folder, "order_history.parquet"))
    end = customers.CUTOFF + returns.HORIZON
    came = history.where((F.col("created_at") >= F.lit(customers.CUTOFF)) & (F.col("created_at") < F.lit(end))).select("customer_id").distinct()
    judged = scored.join(came.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(0.0, ["label"]).cache()
    means = judged.agg(F.avg("p_return"), F.avg("label"), F.count(F.lit(1)), F.count("p_return")).first()
    assert means[2] == means[3] >= 1000 and abs(means[0] - means[1]) <= 0.1
    assert BinaryClassificationEvaluator(rawPredictionCol="p_return").evaluate(judged) >= 0.75
    history.where(F.col("created_at") < F.lit(customers.CUTOFF)).write.parquet(str(tmp_path / "order_history.parquet"))
    assert sorted(map(tuple, customers.customer_return_model(spark, str(tmp_path)).collect())) == sorted(map(tuple, scored.collect()))


def test_return_model_without_earlier_quarters(spark, tmp_path):
    lines = [history_line(1, datetime(2024, 10, 1)), history_line(2, datetime(2024, 10, 7), customer="new")]
    spark.createDataFrame(lines, HISTORY).write.parquet(str(tmp_path / "order_history.parquet"))
    got = customers.customer_return_model(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("C", 1, datetime(2024, 10, 1), returns.UNKNOWN)]
