"""Min-max hashing against all pairs, on texts made up here."""

import random

import numpy as np

from orderlens.llm import minmax

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, marks int, own string"  # two columns whose names clash


def shingle_set(text):
    words = (text or "").encode().lower().split()
    k = max(1, min(4, len(words)))
    return frozenset(tuple(words[a:a + k]) for a in range(len(words) - k + 1)) if words else frozenset()


def edited(words, changes):
    words = list(words)
    for k in RNG.sample(range(len(words)), changes):
        words[k] = f"new{RNG.randrange(500)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    base, long = ([f"w{RNG.randrange(300)}" for _ in range(n)] for n in (150, 30_000))
    texts = [None, "", " \n", "one", "One", "one two", " ".join(base), " ".join(base).upper(), " ".join(long), edited(long, 300)]
    texts += [edited(base[:150 - i % 4 * 9], 1 + i % 9) for i in range(120)] + ["naïve É x " * 40] * 30
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    smallest = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in minmax.min_max_groups(docs).collect()}
    assert found == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}
    assert smallest[9] == 8 and len(set(smallest)) > 20


def test_rows_without_or_with_shared_ids_and_no_rows(spark):
    text, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(7, text), (None, text + " more"), (7, other), (9, other + " more"), (None, "alone here"), (None, None)]
    found = minmax.min_max_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == [
        ("7", 57, "7"), ("7", 57, "7"), ("9", 58, "7"), ("None", 0, "None"), ("None", 1, "None"), ("None", 58, "7")]
    assert minmax.min_max_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_marks_agree_as_often_as_sets_are_similar():
    """Half of the marks' values are smallest and half are largest shingles; both estimate the similarity."""
    rng = np.random.default_rng(3)
    common, a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (8000, 1000, 1000))
    x, y = (np.concatenate([common, part]) for part in (a, b))
    for extreme in (np.min, np.max):
        same = [extreme(x * p) == extreme(y * p) for p in minmax.PERMUTATIONS]
        assert abs(np.mean(same) - 0.8) < 0.15
    assert np.isin(minmax.marks_of(x), minmax.marks_of(y)).sum() >= 5
