"""Every operator on small rows, odd ones included, against brute force or an exact round trip."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyrig.llm import (
    attention, decontamination, language_id, line_dedup, lm_scoring, packing, quality_rules, secret_scan, simhash, token_counts, toxicity,
)
from tallyrig.llm.automaton import compile_rules
from tallyrig.llm.tokens import read_vocabulary, word_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPACE = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "river stone garden window летo über 42 don't café silver paper morning quiet bridge".split()


def made_up(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choices(WORDS, k=n))


TEXTS = [None, "", "  \n\t ", "One", "a b", made_up(1, 60), made_up(1, 60), made_up(2, 3000), "é́ ., ok... <|endoftext|>\nfin",
         "same line\nsame line\n" * 3, "中文字 " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with odd texts, one repeated row, and columns named like those of the results."""
    rows = [(n, t, "x", n) for n, t in enumerate(TEXTS)] + [(5, TEXTS[5], "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_quality_ledger(docs, empty):
    for r in quality_rules.ledger(docs).collect():
        text = TEXTS[r.doc_id] or ""
        w = SPACE.findall(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if SPACE.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert (r.failed & 1 > 0) == (len(w) < 50)
    assert quality_rules.ledger(empty).count() == 0


def test_ablation_counts_documents_only_one_rule_removes(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failed long")
    rows = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(entries, quality_rules.BASE).collect()}
    assert rows == {"too_few_words": (3, 2), "repeated_windows": (2, 1)}


def test_token_counts_and_ids_equal_the_library(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert all(r.n_tokens == len(ids[r.doc_id]) for r in token_counts.token_counts(docs, VOCABULARY).collect())
    encode = word_ids(read_vocabulary(VOCABULARY))
    assert [np.frombuffer(encode.of((t or "").encode()), "<u4").tolist() for t in TEXTS] == ids
    assert token_counts.token_counts(empty, VOCABULARY).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_other_vocabularies(docs, name):
    path = os.path.join(os.path.dirname(VOCABULARY), name)
    if name.endswith(".model"):
        import sentencepiece
        count = lambda t: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t))
    else:
        from tokenizers import Tokenizer
        count = lambda t: len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    assert all(r.n_tokens == count(TEXTS[r.doc_id] or "") for r in token_counts.token_counts(docs, path).collect())


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), VOCABULARY, window=64, with_ids=True).collect()
    for doc_id, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(bytes(p.ids), "<u4") for p in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_best_fit_takes_the_tightest_window():
    number, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert number.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_automaton_equals_regular_expressions():
    patterns = [r"ab+c", r"[0-9a-f]{6}", r"(?:key|token)\x20*=\x20?[a-z]+"]
    automaton = compile_rules(patterns)
    r = random.Random(3)
    texts = ["".join(r.choices(["ab", "b", "c", "key", "token", " ", "=", "0f", "é", "x" * 300], k=r.randint(0, 40))).encode() for _ in range(500)]
    want = [sum(1 << n for n, p in enumerate(patterns) if re.search(p.encode(), t)) for t in texts]
    assert automaton.hits(texts).tolist() == want


def test_secret_spans_equal_a_search_with_each_pattern(spark):
    r = random.Random(12)
    # made-up credentials, cut and joined at random
    parts = ["password", "=", ":", " ", "\n", "\r\n", '"', "api_KEY", "token", "AKIA", "Z9" * 8, "0af3" * 4, "é", "ghp_", "x1" * 12, "-----BEGIN PRIVATE KEY-----", "\0"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 60))) for _ in range(300)] + ["0a" * 50_000 + "\n" + "é" * 70_000 + " token=" + "k" * 12]
    found = secret_scan.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    order = [rule.kind for rule in secret_scan.RULES]
    for row in found:
        want = [(m.start(), n, m.end()) for n, rule in enumerate(secret_scan.RULES) for m in re.finditer(rule.pattern, texts[row.doc_id])
                if len(m[rule.group]) >= rule.least]
        assert [(s.start, order.index(s.kind), s.end) for s in row.spans] == sorted(want)
    assert sum(len(row.spans) for row in found) > 300


def test_secret_spans(spark, empty):
    # credentials made up for this test
    text = 'é PassWord = "abcdefghijkl" token=short AKIAABCDEFGHIJKLMN and 0123456789abcdef0'
    rows = secret_scan.secret_spans(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in rows}
    assert found == {1: [("assign", 'PassWord = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0")], 2: []}
    assert secret_scan.secret_spans(empty).count() == 0


def test_fingerprints(docs):
    for r in simhash.fingerprints(docs).collect():
        w = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id] or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        assert r.print % 2**64 == sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SINGLE", 40)
    monkeypatch.setattr(simhash, "TILE", 16)
    r = random.Random(5)
    values = {r.getrandbits(64) for _ in range(30)}
    centre = r.getrandbits(64)
    values |= {centre ^ 1 << a ^ 1 << b for a in range(12) for b in range(a)}  # a large group of near copies
    values |= {v ^ 1 << r.randrange(64) for v in list(values)[:40]}
    values = np.array(sorted(values), np.uint64)

    def classes(links):
        root = {int(v): int(v) for v in values}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(v for v in root if find(v) == c) for c in map(find, root)}

    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.near_links(frame).collect()]
    near = [(int(v), int(w)) for v in values for w in values[np.bitwise_count(values ^ v) <= 2]]
    assert classes(links) == classes(near)


def test_near_duplicates_keep_one_document(docs, empty):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == [0, 3, 4, 5, 7, 8, 9, 10]  # 1 and 2 have no words like 0; 6 and the repeated row copy 5
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_repeated_lines(spark, empty):
    long = made_up(7, 60)
    near = long.replace("river", "rover", 1)
    rows = [(1, f"first\n\n{long}"), (2, f"{near}\nfirst\nown line"), (3, None), (4, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as removed_by")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert found == {1: rows[0][1], 2: "own line", 3: None, 4: ""}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def jaccard(a: str, b: str) -> float:
    x, y = ({t[i:i + 8] for i in range(max(len(t) - 7, 1))} for t in (a, b))
    return len(x & y) / len(x | y)


def test_near_copies_inside_a_crowded_template(spark):
    """Notices made up for the test: one template, many subjects, several near copies for each subject."""
    r = random.Random(11)
    letters = lambda n: "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    frame = letters(200)
    subjects = [letters(60) for _ in range(60)]
    groups = [[f"{frame}{s}{letters(4)}" for _ in range(5)] for s in subjects]
    assert jaccard(*groups[0][:2]) > 0.9 and jaccard(groups[0][0], groups[1][0]) < 0.7
    rows = [(n, line) for n, line in enumerate(line for copies in zip(*groups) for line in copies)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {x.doc_id for x in found.where("text != ''").collect()} == set(range(60))


def test_short_lines_that_differ_at_the_start(spark):
    r = random.Random(12)
    pairs = [["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=16))] for _ in range(400)]
    for pair in pairs:
        pair[:] = [f"1{pair[0]}", f"2{pair[0]}"]
    assert all(jaccard(*pair) >= 0.8 for pair in pairs)
    rows = list(enumerate(line for pair in pairs for line in pair))
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("text = ''").count() >= 0.97 * len(pairs)


def test_benchmark_phrases(spark, docs, empty):
    passage = made_up(9, 14)
    bench = spark.createDataFrame([("b", passage), ("short", "zebra Crossing"), ("none", "..."), (None, None)], "item_id string, text string")
    rows = [(1, f"intro {passage.upper()} end"), (2, "a zebra, crossing"), (3, "crossing zebra"), (4, None), (4, None)]
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    size = len(decontamination.words_of(passage.encode()))
    got = sorted((r.doc_id, len(r.hit), tuple(r["items"]), tuple(r.near_items)) for r in found)
    assert got[1:] == [(2, 2, ("short",), ()), (3, 0, (), ("short",)), (4, 0, (), ()), (4, 0, (), ())]
    assert got[0][0] == 1 and got[0][1] <= size
    assert decontamination.contamination(empty, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == docs.count()


def test_toxicity_learns_terms_and_folds_disguises(spark, empty):
    r = random.Random(4)
    clean = [" ".join(r.choices(WORDS, k=40)) for _ in range(120)]
    toxic = [" ".join(r.choices(WORDS, k=40) + ["blorgface"] * 2) for _ in range(40)]  # an insult made up for the test
    frame = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n >= 120)) for n in range(160)], "doc_id long, toxic int")
    lexicon = toxicity.fit(frame, labels)
    probe = spark.createDataFrame([(1, "river Bl0rgfаce stone BLORGFACE garden"), (2, "river stone"), (3, None)], "doc_id long, text string")
    scores = {x.doc_id: x.score for x in toxicity.toxicity_scores(probe, lexicon).collect()}
    assert scores[1] > 0.7 > scores[2] == scores[3]
    assert [x.doc_id for x in toxicity.drop_toxic(probe, lexicon).orderBy("doc_id").collect()] == [2, 3]
    assert toxicity.toxicity_scores(empty, lexicon).count() == 0


def test_a_copied_toxic_text_does_not_hide_rarer_insults(spark):
    r = random.Random(5)
    clean = [" ".join(r.choices(WORDS, k=40)) for _ in range(120)]
    copied = " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(1500))
    toxic = [copied] * 60 + [" ".join(r.choices(WORDS, k=40) + ["blorgface"] * 2) for _ in range(40)]  # an insult made up for the test
    frame = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n >= 120)) for n in range(220)], "doc_id long, toxic int")
    lexicon = toxicity.fit(frame, labels)
    assert [t for t in lexicon.terms if "blorgface".startswith(t)]
    assert not [t for t in lexicon.terms if f" {t}" in f" {copied}"]


def test_exception_phrases_spare_a_match():
    matcher = toxicity.Matcher(["trash"], ["trash can"])
    assert [t for _, t in matcher.matches("the trash can and trash")] == ["trash"]


def test_languages(spark, empty):
    r = random.Random(6)
    parts = {"aa": ["lo", "mi", "ta", "re"], "bb": ["sch", "ung", "ein", "ber"]}  # invented languages
    text = lambda lang: " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(40))
    rows = [(n, text(lang), lang) for n, lang in enumerate(["aa", "bb"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit(frame.where("doc_id < 80"))
    asked = frame.where("doc_id >= 80").unionByName(spark.createDataFrame([(900, None, None), (901, "12 ...", None)], frame.schema))
    found = {x.doc_id: x for x in language_id.predict(asked, models).collect()}
    assert all(found[n].lang_pred == lang for n, _, lang in rows[80:])
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[900].score == 0
    assert language_id.predict(empty, models).count() == 0
    numerals = spark.createDataFrame(list(enumerate(["½", "² ①", "Ⅷ 12", "٣"])), "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict(numerals, models).collect()} == {("und", 0.0)}


def test_languages_without_anything_to_learn_from(spark, docs, empty):
    unlabelled = language_id.fit(empty.withColumn("lang", F.lit("en")))
    assert language_id.predict(empty, unlabelled).count() == 0
    assert {r.lang_pred for r in language_id.predict(docs, unlabelled).collect()} == {"und"}


def test_text_scores(spark, docs, empty):
    found = lm_scoring.text_scores(docs, docs, VOCABULARY).collect()
    words = lambda t: [*SPACE.findall((t or "").lower()), "\n"]
    counts = Counter(w for t in [*TEXTS, TEXTS[5]] for w in words(t))
    total, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in found:
        w = words(TEXTS[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), len(w), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[x] + 0.5) / size) for x in w))
        assert r.score < 0
    assert lm_scoring.text_scores(empty, docs, VOCABULARY).count() == 0


def test_windowed_attention_equals_one_pass_over_each_prefix():
    """Each token's probability from the plain formula, with the context its window gives it."""
    rng = np.random.default_rng(3)
    known, size = np.arange(1, 40), 50
    model = attention.untrained(known, rng.integers(1, 99, 39), rng.random((39, 40)), size)
    ids = np.append(rng.integers(0, size, 79), 1)
    starts = np.array([0, 5])
    found = model.log_probabilities(ids, starts)
    w, step = model.weights, attention.WINDOW - attention.CONTEXT
    for begin, end in [(0, 5), (5, 80)]:
        before = [1, *ids[begin:end - 1]]
        for at in range(end - begin):
            window = max(0, (at - attention.CONTEXT) // step) * step
            x = w["embed"][model.place[before[window:at + 1]]].astype(float)
            near = np.exp(x[-1] @ w["query"] @ (x @ w["key"]).T - 0.2 * np.arange(len(x))[::-1])
            logits = (x[-1] + near @ (x @ w["value"]) / near.sum()) @ w["out"] + w["bias"]
            token = ids[begin + at]
            expected = logits[model.classes[token]] - np.log(np.exp(logits).sum()) + model.share[token]
            assert found[begin + at] == pytest.approx(expected, abs=1e-3)


def test_averaged_trainers_learn_a_pattern(spark, monkeypatch):
    """With several trainers, words that always follow each other become likely after each other."""
    monkeypatch.setattr(lm_scoring, "TRAINER_TOKENS", 2000)
    order = "river stone garden window silver paper morning quiet".split()
    rows = [(n, " ".join(order[(n + k) % 8] for k in range(40))) for n in range(300)]
    model = lm_scoring.fit_attention(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), read_vocabulary(VOCABULARY))
    encode = lambda text: np.append(np.frombuffer(word_ids(read_vocabulary(VOCABULARY)).of(text.encode()), "<u4").astype(np.int64), 1)
    score = lambda text: model.log_probabilities(encode(text), np.array([0])).mean()
    assert score(" ".join(order * 4)) > -0.5
    assert score(" ".join(order[::-1] * 4)) < -3


def test_language_model_learns_from_every_training_text(spark):
    texts = [f"text number {n}" for n in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = read_vocabulary(VOCABULARY)
    ids = [bytes(r.ids) for r in lm_scoring._token_streams(docs, vocabulary).collect()]
    assert sorted(ids) == sorted(word_ids(vocabulary).of(t.encode()) + lm_scoring.END_IDS for t in texts)


def test_words_with_marks_and_accents_have_the_library_ids():
    encode = word_ids(read_vocabulary(VOCABULARY))
    for text in ("été, naïve!! ÿ$$$ ß.", "a' it's. it'' s'", "x<|endoftext|> <|endoftext|>. y|>", "2×. 3÷, é7; É! …, ”.", "$$$ ...", "ö́."):
        expected = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode.of(text.encode()), "<u4").tolist() == expected
    assert "naïve!!".encode() not in encode  # only its parts take up memory


@pytest.mark.parametrize("module, run", [
    (toxicity, lambda docs: toxicity.drop_toxic(docs, toxicity.Lexicon({"blorgface": 9.0}))),
    (simhash, simhash.drop_near_duplicates),
])
def test_text_filters_hold_few_texts_at_once(spark, monkeypatch, module, run):
    name, rows = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    write = module.stored
    monkeypatch.setattr(module, "stored", lambda df, label: rows.update({label: int(spark.conf.get(name))}) or write(df, label))
    before = spark.conf.get(name)
    docs = spark.createDataFrame([(1, "one text"), (2, None), (2, None)], "doc_id long, text string")
    assert {r.doc_id for r in run(docs).collect()} == {1, 2}
    assert min(rows.values()) <= 1000 and spark.conf.get(name) == before


def test_packing_holds_few_texts_at_once(spark, monkeypatch):
    name, rows = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    write = packing.stored
    monkeypatch.setattr(packing, "stored", lambda df, label: rows.append(int(spark.conf.get(name))) or write(df, label))
    before = spark.conf.get(name)
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    assert packing.pack(docs, VOCABULARY).count() == 2
    assert max(rows) <= 1000 and spark.conf.get(name) == before
