"""Language identification with character language models.

One interpolated Kneser-Ney model per language gives the cross-entropy of a text; the lowest
one per character wins. The n-grams of all languages share sorted hash arrays with one column
of log-probabilities per language, so one binary search answers for every language. Models
see single words between boundary marks, which lets a worker score each distinct word once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import per_text

ORDER = 5
DISCOUNT = 0.75
REMEMBERED_WORDS = 500_000
ASCII_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
PRIME = np.uint64(0x9E3779B97F4A7C15)


def _letters(word: str) -> list[str]:
    """The runs of letters in a word, in lower case; numerals such as ½ or Ⅷ are not letters."""
    word = word.lower()
    return [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all words, each word between two spaces, and the word of every character."""
    text = "".join(f" {w} " for w in words)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), np.repeat(np.arange(len(words)), lengths)


def _hashes(codes: np.ndarray, word: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of ``order`` and the position of their last character."""
    if len(codes) < order:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = np.flatnonzero(word[order - 1:] == word[: len(word) - order + 1])
    value = np.zeros(len(inside), np.uint64)
    for step in range(order):
        value = (value ^ (codes[inside + step] + np.uint64(1))) * PRIME
        value ^= value >> np.uint64(29)
    return value, inside + order - 1


@dataclass
class Models:
    """Sorted n-gram hashes per order with log2-probabilities, and contexts with back-off weights."""

    languages: list[str]
    grams: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Per word: bits under each language, then the number of predicted characters."""
        codes, word = _codes(words)
        first = np.append(True, word[1:] != word[:-1])  # the opening mark is given, not predicted
        scores = np.zeros((len(codes), len(self.languages)), np.float32)
        for order in range(1, ORDER + 1):
            value, end = _hashes(codes, word, order)
            if order > 1:
                context, last = _hashes(codes, word, order - 1)
                at, known = _find(self.contexts[order], context)
                onward = known & (last + 1 < len(codes))
                onward[onward] = word[last[onward] + 1] == word[last[onward]]
                scores[last[onward] + 1] += self.backoff[order][at[onward]]
            at, known = _find(self.grams[order], value)
            if order == 1:
                scores[end] = self.logp[1][-1]  # never seen in any language
            scores[end[known]] = self.logp[order][at[known]]
        scores[first] = 0
        starts = np.flatnonzero(first)
        bits = -np.add.reduceat(scores, starts, axis=0) if len(starts) else scores
        size = np.diff(np.append(starts, len(codes))) - 1
        return np.column_stack([bits, size]).astype(np.float32)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, (table[at] == values) if len(table) else np.zeros(len(values), bool)


def train(counts: pd.DataFrame) -> Models:
    """Models from a table of ``lang``, ``word`` and ``n``, the word's occurrences.

    Interpolated Kneser-Ney: the highest order uses occurrences, every lower one the number of
    different characters seen before an n-gram. An n-gram known to one language gets its full
    interpolated probability under all of them.
    """
    languages = sorted(counts["lang"].unique())
    codes, word = _codes(counts["word"].tolist())
    lang = np.searchsorted(languages, counts["lang"])[word]
    weight = counts["n"].to_numpy(np.float64)[word]
    k = len(languages)
    models = Models(languages, [None], [None], [None, None], [None, None])
    tables = []
    for order in range(1, ORDER + 1):
        value, end = _hashes(codes, word, order)
        grams, first, which = np.unique(value, return_index=True, return_inverse=True)
        n = np.zeros((len(grams), k))
        if order == ORDER:
            np.add.at(n, (which, lang[end]), weight[end])
        else:  # different longer n-grams that end in this one; a word's first characters count as they are
            longer, last = _hashes(codes, word, order + 1)
            gram_at = np.zeros(len(codes), np.int64)
            gram_at[end] = which
            seen = np.unique(np.column_stack([longer, lang[last].astype(np.uint64)]), axis=0, return_index=True)[1]
            np.add.at(n, (gram_at[last[seen]], lang[last[seen]]), 1)
            opening = end[(word[end] != word[end - order]) | (end < order)]
            np.add.at(n, (gram_at[opening], lang[opening]), weight[opening])
        tables.append((grams, end[first], n))
    lower = None
    for order, (grams, end, n) in enumerate(tables, 1):
        if order == 1:
            total = n.sum(0)
            floor = 1.0 / (len(grams) + 1) / 64  # every unseen character shares a small rest
            p = (n + 0.5) / (total + 0.5 * (len(grams) + 1))
            p = np.vstack([p, np.full((1, k), floor)])
        else:
            # contexts: the same characters without the last one
            context = np.zeros(len(grams), np.uint64)
            for step in range(order - 1):
                context = (context ^ (codes[end - order + 1 + step] + np.uint64(1))) * PRIME
                context ^= context >> np.uint64(29)
            contexts, which = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((len(contexts), k)), np.zeros((len(contexts), k))
            np.add.at(total, which, n)
            np.add.at(kinds, which, n > 0)
            rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            below, _ = _find(models.grams[order - 1], _suffix(codes, end, order - 1))
            p = np.maximum(n - DISCOUNT, 0) / np.maximum(total[which], 1) + rest[which] * lower[below]
            models.contexts.append(contexts)
            models.backoff.append(np.log2(rest).astype(np.float32))
        models.grams.append(grams)
        models.logp.append(np.log2(p).astype(np.float32))
        lower = p
    return models


def _suffix(codes: np.ndarray, end: np.ndarray, order: int) -> np.ndarray:
    value = np.zeros(len(end), np.uint64)
    for step in range(order):
        value = (value ^ (codes[end - order + 1 + step] + np.uint64(1))) * PRIME
        value ^= value >> np.uint64(29)
    return value


class WordScores(dict):
    """Raw word -> row of its bits; words new to the worker are scored together."""

    def __init__(self, models: Models):
        super().__init__()
        self.models, self.rows = models, np.zeros((0, len(models.languages) + 1), np.float32)

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Per text: bits under each language and the number of characters they cover."""
        split = [t.translate(ASCII_LETTERS).split() for t in texts]
        new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS and len(self):
            self.clear()
            self.rows = self.rows[:0]
            new = list(dict.fromkeys(w for words in split for w in words))
        if new:
            parts = [_letters(w.decode()) for w in new]
            owner = np.repeat(np.arange(len(new)), [len(p) for p in parts])
            found = np.zeros((len(new), self.rows.shape[1]), np.float32)
            letters = [p for ps in parts for p in ps]
            if letters:
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                found[owner[starts]] = np.add.reduceat(self.models.word_bits(letters), starts, axis=0)
            self.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.vstack([self.rows, found])
        out = np.zeros((len(texts), self.rows.shape[1]))
        for n, words in enumerate(split):
            if words:
                out[n] = self.rows[np.fromiter(map(self.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
        return out


def training_words(labelled: DataFrame, documents_per_language: int, seed: int = 0) -> DataFrame:
    """Word counts per language from about ``documents_per_language`` whole texts of each.

    Documents are chosen by a hash of their id, so a language with more documents gives no more text.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], F.lit(documents_per_language / row["n"])).otherwise(share)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    return known.where(place < share).select("doc_id", "lang", "text")


def fit(labelled: DataFrame, documents_per_language: int = 500) -> Models:
    """Learns the models and their calibration from ``doc_id``, ``text`` and ``lang``.

    The bound on documents per language keeps the models small at any corpus size. A fifth of
    the chosen documents is held back: it sets how sharply a lead in bits counts as certainty,
    and per language the cross-entropy above which a prediction is rejected. Without any
    labelled text that holds a letter, the models know no language. A repeated row counts again.
    """
    chosen = training_words(labelled, documents_per_language)
    fold = F.pmod(F.xxhash64(F.lit("held back"), F.col("doc_id").cast("string")), F.lit(5)) == 0
    words = F.explode(F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ")), " "))
    counts = (
        chosen.where(~fold).select("lang", words.alias("word")).where("word != ''")
        .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).toPandas()
    )
    if counts.empty:
        return Models([], [], [], [], [])
    models = train(counts)
    scorer = per_text(
        chosen.where(fold), lambda texts: {"bits": [list(map(float, r)) for r in WordScores(models).text_bits(texts)]},
        "bits array<double>",
    )
    back = scorer.join(F.broadcast(chosen.where(fold).select("doc_id", "lang")), "doc_id").select("lang", "bits").toPandas()
    return _calibrate(models, back)


def _calibrate(models: Models, back: pd.DataFrame) -> Models:
    models.limits = np.full(len(models.languages), np.inf)
    if len(back):
        bits = np.array(back["bits"].tolist())
        bits = bits[:, :-1] / np.maximum(bits[:, -1:], 1)
        true = np.array([models.languages.index(x) if x in models.languages else -1 for x in back["lang"]])
        bits, true = bits[true >= 0], true[true >= 0]
        losses = {s: -np.log(_certainty(bits, s)[np.arange(len(true)), true] + 1e-9).sum() for s in 2.0 ** np.arange(-2, 7)}
        models.sharpness = float(min(losses, key=losses.get))
        for n in range(len(models.languages)):
            if (true == n).any():
                models.limits[n] = 1.15 * np.quantile(bits[true == n, n], 0.995)
    return models


def _certainty(per_char: np.ndarray, sharpness: float) -> np.ndarray:
    lead = np.exp(-sharpness * (per_char - per_char.min(1, keepdims=True)))
    return lead / lead.sum(1, keepdims=True)


_SCORES: dict[bytes, WordScores] = {}


def predict(docs: DataFrame, models: Models) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``bits_per_char`` and ``accepted``.

    ``lang_pred`` is the language with the lowest cross-entropy per character, the first by name
    on a tie. A null text or one without letters is ``und`` with score 0. ``accepted`` is false
    where even the best model finds the text unlikely: another language, or no language. Models
    that know no language give ``und`` for every text. Repeated rows are predicted each, and an
    empty table gives no rows.
    """
    if not models.languages:
        zero = F.lit(0.0)
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), zero.alias("score"), zero.alias("bits_per_char"), F.lit(False).alias("accepted"))
    import pickle
    import zlib

    packed = zlib.compress(pickle.dumps(models), 1)
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def columns(texts: list[bytes]) -> dict[str, object]:
        key = shared.value[-64:]
        if key not in _SCORES:
            _SCORES.clear()
            _SCORES[key] = WordScores(pickle.loads(zlib.decompress(shared.value)))
        scores = _SCORES[key]
        bits = scores.text_bits(texts)
        size = bits[:, -1]
        per_char = bits[:, :-1] / np.maximum(size[:, None], 1)
        best, rows = per_char.argmin(1), np.arange(len(texts))
        known = size > 0
        certain = _certainty(per_char, scores.models.sharpness)[rows, best]
        names = np.array([*scores.models.languages, "und"], object)
        lowest = per_char[rows, best]
        return {
            "lang_pred": list(names[np.where(known, best, len(names) - 1)]),
            "score": np.where(known, certain, 0.0),
            "bits_per_char": np.where(known, lowest, 0.0),
            "accepted": known & (lowest <= scores.models.limits[best]),
        }

    return per_text(docs, columns, "lang_pred string, score double, bits_per_char double, accepted boolean")
