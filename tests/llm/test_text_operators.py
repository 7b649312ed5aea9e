"""Text operators against plain Python versions, on small texts made up here."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (decontaminate, mixing, near_duplicates, personal_data, quality_model, quality_rules, repeated_text, secret_scan,
                           suffix_array, toxicity, url_filter)
from orderlens.llm.text import numbered, with_copies, written

SCHEMA = "doc_id long, text string, source string, size int"  # `size` is an extra column whose name clashes
RNG = random.Random(4)
WORDS = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


LONG = prose(3000)
BASE = prose(200)
NEAR = BASE.split()
NEAR[100] = "changed"
TEXTS = [None, "", " \n ", "one", BASE, BASE, " ".join(NEAR), LONG, LONG[:6000] + prose(50), prose(120), prose(120), "naïve É x " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 == 0 else f"s{i % 3}", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        k = max(1, min(5, len(words)))
        sets[i] = {tuple(words[a:a + k]) for a in range(len(words) - k + 1)} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), smallest[i]) for i in sets}
    assert smallest[6] == 4 and near_duplicates.keep_representatives(docs).columns == docs.columns


def test_one_row_of_each_group_is_kept(spark):
    other, third = prose(50), prose(50)
    rows = [(1, BASE), (2, other), (2, other), (3, BASE), (3, third), (None, BASE), (None, LONG), (None, LONG), (4, ""), (4, ""), (None, None)]
    kept = near_duplicates.keep_representatives(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, BASE), (2, other), (3, third), (None, LONG), (4, ""), (None, None)], key=str)


def test_edited_copies_of_one_text_match_all_pairs(spark):
    """Copies with one to twelve changed words: some link only through others, some with none."""
    rng, rows = random.Random(7), []
    for i in range(160):
        words = BASE.split()
        for k in rng.sample(range(len(words)), 1 + i % 12):
            words[k] = f"new{rng.randrange(900)}"
        rows.append((i, " ".join(words[:len(words) - i % 5 * 8])))
    sets = [{tuple(w[a:a + 5]) for a in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    smallest = list(range(len(sets)))
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(sets))] == smallest
    assert 1 < len(set(smallest)) < len(sets)


def test_signatures_of_linked_sets_meet():
    rng = np.random.default_rng(2)
    for n in (3, 4, 9, 40, 300):
        common = rng.integers(1, 2**63, n, dtype=np.uint64)
        counts = {int(t): int(c) for t, c in zip(common, rng.choice([2, 70, 500, 5000], n), strict=True)}
        for lost in range(near_duplicates.slack(n) + 1):
            part = np.sort(common[lost:])
            if 100 * len(part) >= 75 * n:
                a, b = (near_duplicates.signatures(x, np.array([counts[int(t)] for t in x])) for x in (np.sort(common), part))
                assert np.intersect1d(a, b).size


def check_repeated_text(docs, texts):
    data = [(t or "").encode() for t in texts]
    width = repeated_text.WIDTH
    seen = Counter(d[k:k + width] for d in data for k in range(len(d) - width + 1))
    found = by_id(repeated_text.remove_repeated_text(docs))
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for k in range(len(d) - width + 1):
            if seen[d[k:k + width]] > 1:
                gone[k:k + width] = b"\1" * width
        assert bytes(found[i]["kept"]) == bytes(c for c, g in zip(d, gone, strict=True) if not g)
        assert (found[i]["n_bytes"], found[i]["n_removed"]) == (len(d), sum(gone))


def test_repeated_text_matches_window_counts(docs):
    check_repeated_text(docs, TEXTS)


def test_repeated_text_with_common_anchors(spark, monkeypatch):
    """A passage in many texts, whose surroundings agree for a few bytes or many."""
    monkeypatch.setattr(repeated_text, "CROWD", 2)
    passage, before, after = prose(130), prose(60), prose(60)
    texts = [prose(20) + before[len(before) - RNG.randint(0, 250):] + passage[RNG.choice([0, 0, 90]):] + after[:RNG.randint(0, 250)] + prose(20)
             for _ in range(40)] + ["ab" * 600, "x" + "ab" * 300, passage[:399], passage[:400]]
    check_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), texts)


def test_suffix_ranks_match_sorting():
    for _ in range(100):
        codes = [RNG.randint(1, RNG.choice([1, 2, 30])) for _ in range(RNG.randint(1, 50))] + [0]
        assert list(np.argsort(suffix_array.suffix_ranks(np.array(codes)))) == sorted(range(len(codes)), key=lambda i: codes[i:])


def test_decontamination_finds_windows_and_short_items(spark, docs):
    tests = spark.createDataFrame([(1, " ".join(LONG.upper().split()[50:65])), (2, "One!"), (3, None), (4, "--"), (5, prose(12) + " absent")],
                                  "item_id long, text string")
    found = by_id(decontaminate.contamination(docs, tests))
    assert {i for i, r in found.items() if r["contaminated"]} == {3, 7, 8}
    assert (found[7]["n_hit"], list(found[7]["items"]), found[3]["n_hit"], found[0]["n_words"]) == (15, [1], 1, 0)
    assert by_id(decontaminate.find_hits(docs, tests, max_broadcast=0)) == by_id(decontaminate.find_hits(docs, tests))
    assert decontaminate.remove_contaminated(docs, tests).count() == len(TEXTS) - 3
    cut = by_id(decontaminate.cut_spans(docs, tests))
    assert cut[7]["text"].split() == LONG.split()[:50] + LONG.split()[65:] and cut[4]["text"] == BASE and cut[0]["text"] is None


def test_contaminated_rows_without_an_id(spark):
    tests = spark.createDataFrame([(1, BASE)], "item_id long, text string")
    rows = [(None, BASE), (None, "clean"), (None, None), (3, BASE), (3, "other"), (3, BASE)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    report = decontaminate.contamination(df, tests).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"], r["contaminated"]) for r in report) == [
        (0, 0, 0, False), (0, 1, 0, False), (0, 200, 200, True), (3, 1, 0, False), (3, 200, 200, True), (3, 200, 200, True)]
    assert sorted(map(str, (r["text"] for r in decontaminate.remove_contaminated(df, tests).collect()))) == ["None", "clean", "other"]
    assert decontaminate.find_hits(df, tests, max_broadcast=0).count() == decontaminate.find_hits(df, tests).count() == 2


def test_personal_data_is_checked_and_masked(spark):
    # Addresses and numbers made up for the test; the card and account numbers are published examples.
    text = "é mail a.b@c.example.org, 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111 4111 1111 1111 1112x +1 (555) 010-9999 GB82 WEST 1234 5698 7654 32"
    df = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, n_chars long")
    found = by_id(personal_data.find_personal_data(df))
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]["spans"] if s["kind"] != "card"] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert found[2]["spans"] == [] and found[3]["spans"] == []
    masked = by_id(personal_data.mask_personal_data(df))
    assert "[EMAIL]" in masked[1]["text"] and "a.b@" not in masked[1]["text"] and masked[2]["text"] is None


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in sentences made up for the test.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} Please pay", f"to {british} BIC ABCDEF12", f"{british} 2024 1", f"{german} {british} {german}, A", f"{german}0 {british}X"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(personal_data.find_personal_data(df))
    assert [[texts[i][s["start"]:s["end"]] for s in found[i]["spans"] if s["kind"] == "iban"] for i in range(5)] == [
        [german], [british], [british], [german, british, german], []]
    assert by_id(personal_data.mask_personal_data(df))[1]["text"] == "to [IBAN] BIC ABCDEF12"


def test_ledger_and_ablation(docs):
    ledger = quality_rules.rule_ledger(docs).cache()
    rows = by_id(ledger)
    assert rows[0]["n_words"] == 0 and rows[0]["failed"] & 1 and not rows[4]["failed"]
    assert rows[11]["n_repeat_words"] == rows[11]["n_words"] == 60
    ablation = {r["rule"]: r["rejected"] for r in quality_rules.ablation(ledger, "base").collect()}
    assert ablation == {"few_words": sum(r["n_words"] < 50 for r in rows.values()), "repeated_windows": 1}


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, prose(RNG.randint(1, 60)), ["a", "b", None][min(2, i % 7)], 0) for i in range(700)]
    df = spark.createDataFrame(rows, SCHEMA)
    first, again = (sorted(map(tuple, mixing.mix_sources(df, [5, 2, 1]).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == 700
    taken, target = Counter(), {}
    for _, source, size, _, goal, copies in first:
        assert 0 <= copies <= 3
        taken[source] += size * copies
        target[source] = goal
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)


def test_rows_are_repeated_by_their_own_copies(spark):
    """Rows without an id, and rows that share one, count like any other."""
    rows = [(None if i % 2 else i % 50, f"t{i} " + prose(RNG.randint(1, 60)), "ab"[i % 3 == 0], 0) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    target = {r["source"]: r["target"] for r in mixing.mix_sources(df, [5, 1]).collect()}
    taken, copies = Counter(), Counter()
    for r in mixing.repeat_documents(df, [5, 1]).collect():
        taken[r["source"]] += len(r["text"].split())
        copies[r["source"], r["text"]] += 1
    assert all(abs(taken[s] - target[s]) <= 61 for s in target)
    assert all(max(n) - min(n) <= 1 for n in ([k for (s, _), k in copies.items() if s == source] for source in target))


def test_copies_are_joined_without_moving_texts(spark):
    """Row by row, the numbers of these rows are above the broadcast threshold."""
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    rows = numbered(spark.range(0, 30000, 1, 3).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text")))
    copies = rows.where("doc_id % 7 < 3").select("_row", (F.col("doc_id") % 7).alias("_copies"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    try:
        found = with_copies(rows, copies)
        assert found.columns == ["doc_id", "text", "_row", "_copies"]
        assert {(r["doc_id"], r["_copies"]) for r in found.collect()} == {(i, i % 7) for i in range(30000) if i % 7 in (1, 2)}
        assert "SortMergeJoin" in plan(rows.join(written(copies), "_row"))
        assert "BroadcastHashJoin" in plan(found) and "SortMergeJoin" not in plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_url_rules_and_templates(spark):
    urls = [None, "no scheme", "http://A.Example.org/es/1?x", "https://example.org?q", "http://b.com/de/"]
    urls += [f"http://shop.com/{'de' if i % 2 else 'en'}/{i}" for i in range(100)]
    rules = [url_filter.UrlRule("allow", "org"), url_filter.UrlRule("block", "example.org", "/es/"), url_filter.UrlRule("block", "com", "/de/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(df, rules).collect()}
    assert len(got) == len(urls) and got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[3][:3] == ("example.org", "", None)
    assert got[4][2:] == ("com/de/", "block")


def test_long_paths_have_templates_of_their_own(spark):
    """Thin first segments, blocked and allowed, whose paths differ in length."""
    urls = [f"http://a.com/{lang}{i}/x/y{tail}" for i in range(60) for lang, tail in (("de", ""), ("fr", "/z/w"), ("it", ""), ("it", "/z/w"))]
    rules = [url_filter.UrlRule(v, "a.com", f"/{lang}") for v, lang in (("block", "de"), ("allow", "fr"))]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(df, rules, prior=1.0).collect()}
    assert {(r["template"], r["path"].count("/")) for r in got.values()} == {("/*/x/y", 3), ("/*/x/y/z/w", 5)}
    assert got[0]["purity"] > got[1]["purity"]


def test_secrets_and_character_model():
    # Made-up credentials.
    text = 'api_key: "abc123def456" token=short'.replace("short", "s1") + " AKIA" + "A1" * 8 + " " + "0f" * 12
    assert [(k, text[a:b]) for k, a, b in secret_scan.secret_spans(text, None)] == [
        ("assign", 'api_key: "abc123def456'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert secret_scan.secret_spans(None, None) == []


# Made-up credentials: random strings without a name, and named ones to learn from.
KEYS = ["".join(random.Random(i).choices(secret_scan.ALPHABET[:62], k=24)) for i in range(40)]
NAMED = " ".join(f"token={k}" for k in KEYS)
LETTERS = "qZxKvbWnjRtYpLsD"
ORDINARY = secret_scan.ALPHABET[:62]  # each character has its usual follower


def test_random_strings_of_letters_are_found(spark):
    df = spark.createDataFrame([(1, NAMED + f" {ORDINARY}" * 1000), (2, f"use {LETTERS} or {ORDINARY[:20]}")], "doc_id long, text string")
    spans = by_id(secret_scan.find_secrets(df))[2]["spans"]
    assert [(s["kind"], s["start"], s["end"]) for s in spans] == [("random", 4, 20)]


def test_one_document_with_samples_is_enough(spark):
    key = "x7Qp2LmZ9vTk4RbW8sYd"
    text = F.when(F.col("id") == 5, NAMED).when(F.col("id") == 6, f"use {key}").otherwise(ORDINARY)
    found = secret_scan.find_secrets(spark.range(400_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert [s["kind"] for s in found.where("doc_id = 6").first()["spans"]] == ["random"]


def test_models_learn_planted_words(spark):
    rows = [(i, prose(40) + (" vile scum" if i % 4 == 0 else "") + (" spam offer" * 3 if i % 3 == 0 else ""), "s", 0) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    model = quality_model.fit_quality(df, labels)
    assert np.mean([(model.score(t) >= 0.5) == (i % 3 != 0) for i, t, *_ in rows]) > 0.9 and 0 <= model.score(None) <= 1
    scored = by_id(toxicity.fit_toxicity(df, labels)(df["text"])(df))
    assert np.mean([(scored[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(400)]) > 0.9


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (near_duplicates.near_duplicate_groups(nothing), repeated_text.remove_repeated_text(nothing), secret_scan.find_secrets(nothing),
               decontaminate.contamination(nothing, items), mixing.mix_sources(nothing, [1]), quality_rules.rule_ledger(nothing)):
        assert df.count() == 0


def test_toxicity_of_empty_texts_and_clashing_columns(spark):
    assert toxicity.dense_features(None, frozenset()) == toxicity.dense_features("", frozenset()) == [0.0] * 11
    rows = [(i, prose(30) + (" vile rotten scum you" if i % 3 == 0 else ""), i % 3 == 0) for i in range(300)]  # insults made up for the test
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows], "doc_id long, toxic int")
    wide = docs.selectExpr("*", "'f' as features", "1 as rank", "2 as prediction", "3 as probability", "4 as rawPrediction", "5 as score", "6 as row")
    found = toxicity.fit_toxicity(docs, labels)(F.col("text"))(wide)
    assert set(found.columns) == set(wide.columns)
    rows = by_id(found)
    assert {(r["features"], r["rank"], r["prediction"], r["probability"], r["rawPrediction"], r["row"]) for r in rows.values()} == {("f", 1, 2, 3, 4, 6)}
    assert min(rows[i]["score"] for i in range(0, 300, 3)) > max(rows[i]["score"] for i in [*range(1, 300, 3), 900, 901])
