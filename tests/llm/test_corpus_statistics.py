"""Phrase mining, the filter audit and the quality network against brute force and held-out accuracy."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tallyrig.llm import filter_audit, phrases, quality_network

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force_phrases(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in candidates.keys() - inside:
            a, n = f[p], total[lang]
            score, _, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        result |= {(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r, n) in enumerate(sorted(scored)[:best], 1)}
    return result


@pytest.fixture(scope="module")
def texts():
    """Few words with many repeats, odd separators and languages, a copied text and a piece of 30,000 words."""
    r = random.Random(5)
    vocabulary = "a b c d É é word \x00 x y #".split(" ")
    ends = [" ", "  ", "\t", " ", " ", ". ", ",", "\n", "\x0b", "!"]
    rows = [(r.choice(["en", "en", None, "und", "de"]), "".join(r.choice(vocabulary) + r.choice(ends) for _ in range(r.randrange(60)))) for _ in range(300)]
    return rows + [("en", "The  SAME few words again")] * 40 + [("en", None), ("fr", ""), (None, " \t")] + [("en", "go on " * 15_000)]


def test_phrases_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(n, *row, 1) for n, row in enumerate(texts)], "doc_id long, lang string, text string, n int")
    assert {tuple(r) for r in phrases.phrases(docs, least=8, best=50).collect()} == brute_force_phrases(texts, 8, 50)
    assert phrases.phrases(docs.where("false")).count() == 0


def test_phrases_when_pairs_share_bits_and_blocks_are_small(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "BITS", 7)
    monkeypatch.setattr(phrases, "BLOCK", 100)
    monkeypatch.setattr(phrases, "PENDING", 50)
    batches = list(phrases._words(_batches(texts)))
    whole = Counter(w for _, words, _ in batches for w in words if w != phrases.CUT)
    assert sum(whole.values()) == sum(len(re.findall(r"[^\x20\x09.,;:!?\x0A-\x0D]+", t or "")) for _, t in texts)
    assert len(batches) > 50  # long texts are cut, and only where a piece ends


def _batches(rows):
    import pyarrow as pa

    return [pa.RecordBatch.from_arrays([pa.array([lang or "und" for lang, _ in rows]), pa.array([t for _, t in rows])], ["lang", "text"])]


def test_positional_popcount():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, np.uint32)
    for n in (0, 1, 2, 3, 10, 1001):
        assert filter_audit.positional_popcount(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


def brute_force_audit(docs, labels):
    fails, parts = {}, defaultdict(list)
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    for i, source, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {letter for letter, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j < i for j, _, t in docs)}.items() if bad}
        parts[source or ""].append(i)
    rows, sums = [], Counter()
    for part, ids in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = list(ids)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                redundant = sum(f in fails[i] for i in ids) - len(gone)
                left = [i for i in left if f not in fails[i]]
                sums[part, f] += len(gone)
                rows.append((part, order, step, len(left), len(gone), redundant, sum(fails[i] == {f} for i in ids),
                             len(good & set(gone)), len(toxic & set(gone))))
    return {(*r, sums[r[0], r[1][r[2] - 1]]) for r in rows}


def test_filter_audit_equals_brute_force(spark):
    r = random.Random(3)
    made = [" ".join(r.choices(["one", "two", "Three", "é", *map(str, range(r.choice([1, 90])))], k=r.choice([0, 10, 80]))) + r.choice(["", "", " #"]) for _ in range(120)]
    docs = [(n, r.choice(["x", "y", "", None]), r.choice([*made[:60], None])) for n in range(200)]
    labels = [(n, r.choice([0, 1, None]), r.choice([0, 1])) for n in range(0, 260, 2)]
    table = spark.createDataFrame([(*d, "") for d in docs], "doc_id long, source string, text string, failed string")
    marks = spark.createDataFrame(labels + labels[:9] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.survivors(table, marks))
    assert {tuple(x) for x in found.collect()} == brute_force_audit(docs, labels)
    assert filter_audit.interactions(filter_audit.survivors(table.where("false"), marks)).count() == 0


def test_filter_audit_counts_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "s", "t"), (1, "s", "t"), (2, "s", "t"), (None, "s", "t")], "doc_id long, source string, text string")
    left = filter_audit.survivors(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert left.where("subset = 16").first().n == 3  # only document 2 copies a smaller one


def test_strongest_responses_cover_the_whole_text():
    rng = np.random.default_rng(2)
    network = quality_network.Network(rng.normal(size=(8, 256, 3)).astype(np.float32), np.full(3, 0.5, np.float32), np.ones(3, np.float32), 0.0)
    for text in (b"", b"a", b"short text", bytes(rng.integers(32, 127, 3000, np.uint8)), b"xyz " * 40_000):
        padded = (text or b"\0") + bytes(7)
        at = [sum(network.filters[i, padded[p + i]] for i in range(8)) for p in range(min(len(padded) - 7, 3000))]
        bounds = quality_network._bounds(len(text))
        assert bounds[0] == 0 and bounds[-1] == max(len(text), 1) and np.diff(bounds).max() <= quality_network.CHUNK
        if len(text) <= 3000:
            expected = np.mean([np.maximum(np.max(at[a:b], axis=0) + 0.5, 0) for a, b in zip(bounds, bounds[1:])], axis=0)
            assert np.allclose(quality_network.strongest(network, text)[:-1], expected, atol=1e-4)


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(4)
    model = [rng.normal(size=(8, 256, 2)), np.array([0.1, 0.2]), np.array([0.7, -0.4, 0.2]), np.array([0.3])]
    texts = [[b"some words here", b"and more"], [b"x"], [b"\xc3\xa9" * 20]]
    good = np.array([1.0, 0.0, 1.0])

    def loss():
        pooled = np.array([np.mean([np.maximum(np.max([sum(model[0][i, c[p + i]] for i in range(8)) for p in range(len(c) - 7)], axis=0) + model[1], 0)
                                    for c in (c.ljust(max(len(c), 8), b"\0") for c in t)], axis=0) for t in texts])
        pooled = np.column_stack([pooled, [quality_network._shortness(np.mean([len(c) - 7 for c in t])) for t in texts]])
        p = 1 / (1 + np.exp(-(pooled @ model[2] + model[3])))
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    gradients = quality_network._gradients(model, texts, good)
    for array, gradient in zip(model, gradients):
        for place in map(tuple, np.argwhere(np.abs(gradient) > 1e-4)[:5]):
            array[place] += 1e-5
            above = loss()
            array[place] -= 2e-5
            assert abs((above - loss()) / 2e-5 - gradient[place]) < 1e-3
            array[place] += 1e-5


def test_network_tells_good_from_broken_text(spark):
    """Made-up texts: the broken ones are shouted, full of symbols or one word over and over."""
    r = random.Random(6)
    words = "river stone garden window über silver paper morning quiet bridge the of and".split()

    def text(good: bool) -> str:
        plain = r.choices(words, k=r.choice([20, 90, 900]))
        return " ".join(plain) if good else r.choice([" ".join(plain).upper(), "$$ ".join(plain), " ".join(plain[:1] * 60)])

    rows = [(n, text(n % 2 == 1), n % 2) for n in range(600)] + [(600, None, None), (601, "", 0), (3, "twice", 1)]
    docs = spark.createDataFrame([(i, t, "") for i, t, _ in rows], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400], "doc_id long, quality int")
    scores = [(x.doc_id, x.score) for x in quality_network.quality_scores(docs, quality_network.fit(docs, labels, epochs=4)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    assert np.mean([(s > 0.5) == (i % 2 == 1) for i, s in scores if 400 <= i < 600]) > 0.97
    assert quality_network.quality_scores(docs.where("false"), quality_network.fit(docs, labels.where("false"))).count() == 0
