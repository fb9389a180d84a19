"""Toxicity scores from a weighted lexicon.

Texts are folded (look-alike letters, digits standing for letters, case), one Aho-Corasick
automaton finds all terms at once, and the weights of the matches are set against the length of
the text. Phrases in which a term is harmless are exceptions. Terms are word beginnings, so one
entry covers all endings of a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import byte_slices, per_text, raw_texts, release_memory
from tallyrig.session import small_batches, stored

# letters of other alphabets that look like Latin ones, and digits and signs used for letters
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "ԁ": "d", "ɡ": "g", "һ": "h", "ո": "n", "м": "m", "т": "t", "к": "k", "в": "b", "н": "h",
    "α": "a", "ο": "o", "ρ": "p", "ι": "i", "ν": "v", "τ": "t", "κ": "k", "ı": "i", "ſ": "s",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
WORDS = re.compile(r"[^\W_]+")
SUBSTITUTED = re.compile(r"[@$0-9]*[^\W\d_][^\W_@$]*[@$0-9][^\s]*|[@$0-9]+[^\W\d_][^\s]*")
FOLD = str.maketrans(LOOKALIKES)
UNDIGIT = str.maketrans(DIGITS)
SLICE = 1 << 20  # bytes of text handled at once; folded texts and their words take many times as much
SHORTEST, LONGEST = 4, 14


def fold(text: str) -> str:
    """Lower case, look-alikes as Latin letters, digits as letters inside words, one space between words."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(FOLD)
    if any(d in text for d in DIGITS):
        text = SUBSTITUTED.sub(lambda m: m[0].translate(UNDIGIT), text)
    return " ".join(WORDS.findall(text))


@dataclass
class Lexicon:
    """Term -> weight, harmless phrases, and the curve from weight and length to a probability."""

    terms: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-3.0, 3.0, -0.3)

    def probability(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        a, b, c = self.curve
        return 1 / (1 + np.exp(-np.clip(a + b * np.log1p(weight) + c * np.log1p(words) * (weight > 0), -30, 30)))


class Matcher:
    """The automaton over the terms and exceptions of a lexicon."""

    def __init__(self, terms, exceptions=()):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term in terms:
            self.automaton.add_word(f" {term}", (len(term) + 1, term))
        for phrase in exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self.automaton.make_automaton()

    def matches(self, folded: str) -> list[tuple[int, str]]:
        """(start, term) of each match that no exception covers; of terms at one place the longest."""
        if not len(self.automaton):
            return []
        found, spared = {}, []
        for end, (size, term) in self.automaton.iter(f" {folded} "):
            start = end - size + 1
            if term is None:
                spared.append((start, end))
            elif len(term) > len(found.get(start, "")):
                found[start] = term
        if spared:
            found = {s: t for s, t in found.items() if not any(a <= s and s + len(t) <= b for a, b in spared)}
        return sorted(found.items())


def _beginnings(text: str) -> set[str]:
    """Beginnings of the words of a folded text, the words themselves included."""
    return {w[:n] for w in set(text.split()) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """``doc_id``, ``toxic`` and ``text`` of about ``per_class`` toxic and three times as many other documents."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(3 * per_class / max(sizes.get(0, 0), 1))
    chosen = known.where(place < share).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def _count_beginnings(batches):
    """The documents of either label that hold each word beginning, per slice."""
    import pyarrow as pa

    for batch in batches:
        for part in byte_slices(batch, "text", SLICE):  # counted slice by slice, so a worker stays small
            clean, toxic = Counter(), Counter()
            for label, text in zip(part.column("toxic").to_pylist(), raw_texts(part.column("text"))):
                (toxic if label == 1 else clean).update(_beginnings(fold(text.decode())))
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([toxic[t] for t in names], pa.int64()), pa.array([clean[t] for t in names], pa.int64())],
                ["term", "toxic", "clean"])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> Lexicon:
    """Learns terms, weights, exceptions and the curve from labelled documents.

    ``per_class`` bounds the sample, not what is scored. A text found several times under one label
    counts once, so its ordinary words do not pass for toxic ones. All word beginnings much more
    frequent in toxic documents are candidates. They are taken one by one, each for the toxic
    documents that no earlier term covers.
    """
    import pyarrow as pa

    sample = labelled_sample(docs, labels, per_class).select("toxic", "text", F.xxhash64("text").alias("copy"))
    sample = stored(sample.dropDuplicates(["toxic", "copy"]).drop("copy"), "toxicity-sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)
    odds = (F.col("toxic") + 0.5) / n_toxic / ((F.col("clean") + 0.5) / n_clean)
    counts = sample.mapInArrow(_count_beginnings, "term string, toxic long, clean long")
    candidates = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(3, n_toxic // 200)) & (odds >= 4))
        .select("term").collect()
    )
    matcher_terms = [r["term"] for r in candidates]

    def hits(batches):
        """Per document: the distinct candidate beginnings and the phrases around them."""
        wanted = set(matcher_terms)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                rows = []
                for text in raw_texts(part.column("text")):
                    words = fold(text.decode()).split()
                    terms, phrases = Counter(), set()
                    for n, w in enumerate(words):
                        held = [w[:k] for k in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:k] in wanted]
                        terms.update(held)
                        if held:
                            phrases |= {w, " ".join(words[max(n - 1, 0):n + 1]), " ".join(words[n:n + 2])}
                    rows.append((list(terms), list(terms.values()), sorted(phrases), len(words)))
                a, b, c, d = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic").cast(pa.int64()), pa.array(a, pa.list_(pa.string())),
                     pa.array(b, pa.list_(pa.int64())), pa.array(c, pa.list_(pa.string())), pa.array(d)],
                    ["toxic", "terms", "counts", "phrases", "words"])

    found = sample.mapInArrow(
        hits, "toxic long, terms array<string>, counts array<long>, phrases array<string>, words long"
    ).collect() if matcher_terms else []
    return _choose(found, n_toxic, n_clean)


def _choose(found: list, n_toxic: int, n_clean: int) -> Lexicon:
    where: dict[str, tuple[set, set]] = {}
    for n, row in enumerate(found):
        for term in row["terms"]:
            where.setdefault(term, (set(), set()))[row["toxic"] == 1].add(n)
    covered: set[int] = set()
    terms: dict[str, float] = {}
    least, common = max(3, n_toxic // 200), max(3, n_toxic // 50)
    while where:
        gain = {t: len(toxic - covered) - 2 * len(clean) * n_toxic / n_clean for t, (clean, toxic) in where.items()}
        best = max(gain, key=lambda t: (gain[t], len(t), t))  # of equal beginnings the most specific
        if gain[best] <= 0:
            break
        clean, toxic = where.pop(best)
        terms[best] = math.log((len(toxic) + 0.5) / n_toxic / ((len(clean) + 0.5) / n_clean))
        covered |= toxic
        # a rare term must bring several documents of its own, a common one any
        where = {t: v for t, v in where.items() if len(v[1] - covered) >= (1 if len(v[1]) >= common else least)}
    phrases = Counter(), Counter()
    chosen = tuple(terms)
    for row in found:
        phrases[row["toxic"] == 1].update(p for p in row["phrases"] if any(w.startswith(chosen) for w in p.split()))
    exceptions = sorted(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p] and p not in terms)
    lexicon = Lexicon(terms, exceptions)
    weight = np.array([sum(terms.get(t, 0) * n for t, n in zip(r["terms"], r["counts"])) for r in found])
    words = np.array([r["words"] for r in found], float)
    label = np.array([r["toxic"] == 1 for r in found], float)
    if 0 < label.sum() < len(label):
        lexicon.curve = _logistic(weight, words, label)
    return lexicon


def _logistic(weight: np.ndarray, words: np.ndarray, label: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, slightly regularised so that separable labels converge."""
    x = np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log1p(words) * (weight > 0)])
    beta = np.zeros(3)
    ridge = np.diag([0.01, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ beta)
        beta += step
        if abs(step).max() < 1e-6:
            break
    return tuple(map(float, beta))


def scorer(lexicon: Lexicon):
    """A function from whole texts (bytes) to ``score`` and ``n_matches``."""

    def columns(texts: list[bytes]) -> dict[str, np.ndarray]:
        matcher = Matcher(lexicon.terms, lexicon.exceptions)
        weight, words, hits = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            folded = fold(text.decode())
            found = matcher.matches(folded)
            weight[n], hits[n] = sum(lexicon.terms[t] for _, t in found), len(found)
            words[n] = folded.count(" ") + 1 if folded else 0
        return {"score": lexicon.probability(weight, words), "n_matches": hits}

    return columns


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``n_matches`` of every document.

    A null or empty text has no match and gets the lowest score. Repeated rows are scored each.
    """
    return per_text(docs, scorer(lexicon), "score double, n_matches long")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns.

    They are written once to the shared scratch folder, as whole rows go to Python and back in small batches.
    """
    import pyarrow as pa

    score = scorer(lexicon)
    place = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            named = batch.rename_columns([str(n) for n in range(batch.num_columns)])
            for part in byte_slices(named, str(place), SLICE):
                rows = part.filter(pa.array(score(raw_texts(part.column(place)))["score"] < threshold))
                yield rows.rename_columns(docs_columns)
        release_memory()

    docs_columns = docs.columns
    with small_batches(docs.sparkSession):
        return stored(docs.mapInArrow(keep, docs.schema), "clean-documents")
