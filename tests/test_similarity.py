"""Most similar works against all pairs, worked out in plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyrig.operators import similarity
from tallyrig.plans import text
from tests.conftest import data_dir


def _all_pairs(counts: dict[int, Counter]) -> dict[int, dict[int, float]]:
    holders = Counter(word for words in counts.values() for word in words)
    weights = {w: {t: n * math.log(len(counts) / holders[t]) for t, n in words.items()} for w, words in counts.items()}
    length = {w: math.sqrt(sum(x * x for x in own.values())) for w, own in weights.items()}
    found = defaultdict(dict)
    for a in counts:
        for b in counts:
            if a != b:
                dot = sum(x * weights[b].get(t, 0) for t, x in weights[a].items())
                found[a][b] = round(dot / (length[a] * length[b]), 6) if length[a] and length[b] else 0.0
    return found


def _check(rows, counts):
    pairs = _all_pairs(counts)
    assert sorted(r.work_id for r in rows) == sorted(counts)
    for r in rows:
        best = max(pairs[r.work_id].values())
        assert r.similarity == pytest.approx(best, abs=1.1e-6)
        assert pairs[r.work_id][r.similar_work_id] == pytest.approx(best, abs=1.1e-6)


def _table(spark, counts):
    return spark.createDataFrame([(w, t, n) for w, words in counts.items() for t, n in words.items()], "work_id long, word string, count long")


def test_random_works(spark):
    r = random.Random(8)
    counts = {}
    for work in range(40):
        subject = work % 6
        words = [f"s{subject}_{int(r.paretovariate(1))}" for _ in range(60)] + [f"c{int(r.paretovariate(0.7)) % 300}" for _ in range(200)]
        counts[work * 3 + 5] = Counter(words) + Counter({"everywhere": 4})
    counts[1] = Counter({"everywhere": 9})  # no word sets it apart
    counts[2] = Counter({"everywhere": 1, "alone": 7})  # shares nothing else
    counts[900] = Counter({t: 2 * n for t, n in counts[5].items()})  # the same text twice
    rows = similarity.similar_works(_table(spark, counts)).collect()
    _check(rows, counts)
    found = {r.work_id: (r.similar_work_id, r.similarity) for r in rows}
    assert found[900] == (5, 1.0) and found[5] == (900, 1.0) and found[1] == (2, 0.0) and found[2] == (1, 0.0)


def test_ties_and_few_works(spark):
    same = Counter({"a": 1, "b": 2})
    rows = similarity.similar_works(_table(spark, {7: same, 3: same, 5: same, 9: Counter("xy")})).collect()
    assert {r.work_id: r.similar_work_id for r in rows} == {7: 3, 3: 5, 5: 3, 9: 3}
    assert similarity.similar_works(_table(spark, {7: same})).count() == 0
    assert similarity.similar_works(_table(spark, {7: same}).where("false")).count() == 0


def test_works_of_the_tables(spark):
    counts = defaultdict(Counter)
    for r in text.word_count_by_work(spark, data_dir("sf0.001")).collect():
        counts[r.work_id][r.word] = r["count"]
    _check(text.similar_works(spark, data_dir("sf0.001")).collect(), counts)
