"""Identity clusters against union-find, and the data-quality checks."""

import random

from orderlens.operators import identity, quality


def union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_clusters_match_union_find(spark):
    rng = random.Random(3)
    # Made-up contacts: a long chain plus random links and blanks.
    rows = [(f"C{i:03d}", f"p{i}@x.test", None) for i in range(40)]
    rows += [(f"C{i:03d}", f"P{i + 1}@X.test ", None) for i in range(0, 20)]
    rows += [(f"C{rng.randrange(40, 80):03d}", None, f"+60-12-{rng.randrange(20):04d}") for _ in range(60)]
    rows += [("C099", " ", "12-34"), (None, "p1@x.test", None)]
    df = spark.createDataFrame(rows, "customer_id string, customer_email string, customer_mobile string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(df).collect()}
    contacts = {}
    for cid, email, mobile in rows:
        if cid is None:
            continue
        if email and email.strip():
            contacts.setdefault("e" + email.strip().lower(), set()).add(cid)
        digits = "".join(ch for ch in (mobile or "") if ch.isdigit())
        if len(digits) >= 6:
            contacts.setdefault("m" + digits, set()).add(cid)
    pairs = [(min(g), x) for g in contacts.values() for x in g]
    assert got == union_find(pairs, {r[0] for r in rows if r[0] is not None})


def test_repeated_lines_and_double_landing(spark):
    cols = ("order_number", "vendor")
    df = spark.createDataFrame([
        (1, 2, "A", "V"), (1, 5, "A", "V"), (1, 9, "A", "V"), (1, 9, "A", "V"),
        (1, 3, None, "V"), (1, 4, None, "V"), (2, 2, "A", "V"),
    ], "file_id long, source_row int, order_number string, vendor string")
    rep = sorted(tuple(r) for r in quality.repeated_order_lines(df, cols).collect())
    assert rep == [(1, 4, 3, None), (1, 5, 2, "A"), (1, 9, 2, "A")]
    dbl = [tuple(r) for r in quality.double_landed_rows(df).collect()]
    assert dbl == [(1, 9, "A", 2)]


def test_coercion_audit(spark):
    df = spark.createDataFrame([
        (1, " 12 ", "2025-02-30 10:00:00"), (1, "RM 5", "2025-01-01"), (1, "  ", None), (1, "1,2", "x"),
    ], "file_id long, total_revenue string, created_at string")
    got = sorted(tuple(r) for r in quality.coercion_audit(df).collect())
    assert got == [(1, "created_at", 2, "2025-02-30 10:00:00"), (1, "total_revenue", 2, "1,2")]


def test_long_chain_is_one_cluster(spark):
    # Made-up contacts forming one chain of 300 IDs: each shares an email with the next.
    rows = [(f"K{i:04d}", f"k{i}@x.test", None) for i in range(300)]
    rows += [(f"K{i:04d}", f"k{i + 1}@x.test", None) for i in range(299)]
    df = spark.createDataFrame(rows, "customer_id string, customer_email string, customer_mobile string")
    got = {(r.cluster_id, r.cluster_size) for r in identity.customer_identity_clusters(df).collect()}
    assert got == {("K0000", 300)}


def test_repeated_lines_shuffle_no_texts(spark, capsys):
    columns = ("order_number", "vendor", "late_remarks")
    rows = [(1, 2, "A", "", None), (1, 3, "A", None, ""), (1, 4, "A", None, None), (1, 5, 'A","', "", None), (1, 6, "A", '","', None), (1, 7, "A", None, "")]
    found = quality.repeated_order_lines(spark.createDataFrame(rows, "file_id long, source_row int, order_number string, vendor string, late_remarks string"), columns)
    assert [tuple(r) for r in found.collect()] == [(1, 7, 3, "A")]
    capsys.readouterr()
    found.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line or "Join" in line]
    assert steps and not any("late_remarks" in line for line in steps)
