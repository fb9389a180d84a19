"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph.

An edge of the graph is a run of ``LONGEST`` words and joins the two runs, one word shorter, that it
starts and ends with. Only edges are counted in the texts. A shorter run occurs as often as the
edges that leave it say, plus the pieces of text that end with it, so all counts follow from the
edges by adding up flows. A run whose whole flow passes one edge lies on an unary path and merges
into the longer run.

Two neighbouring words that meet too rarely can't be part of a phrase. Pieces are cut between
them first, which leaves all counts of frequent runs as they are and the graph small. The rare pairs
are recognised by a bitmap of fixed size over hashed pairs; a pair that only shares its bit with
others stays in the graph, where its exact count decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrig.llm.texts import byte_slices, raw_texts
from tallyrig.operators.broadcast import broadcast_if_small
from tallyrig.session import stored

LONGEST = 5
LEAST = 100  # occurrences of a phrase
BITS = 27  # the bitmap holds 2 ** BITS pairs in 16 MB
BLOCK = 4 << 20  # bytes of text handled at once, cut at the next end of a piece
PENDING = 4_000_000  # pairs counted before they leave a task
CUT = b"."  # stands for every character that ends a piece, and is no part of any word
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes(CUT[0] if c in _ENDS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _blocks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        end = text.find(CUT, start + BLOCK) + 1 or len(text)
        yield text[start:end]
        start = end


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], pa.DictionaryArray]]:
    """The words of one language at a time, with ``CUT`` where a piece ends, and their numbers."""
    for batch in batches:
        for part in byte_slices(batch, "text"):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), raw_texts(part.column("text"))):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for block in _blocks(CUT.join(own).translate(_TABLE)):
                    words = [CUT, *block.replace(CUT, b" . ").split(), CUT]
                    yield lang, words, pa.array(words, pa.binary()).dictionary_encode()


def _pairs(words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bit of every pair of neighbours, and whether both are words."""
    names = words.dictionary.to_pylist()
    ids = words.indices.to_numpy()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in names], np.uint64)[ids]
    word = ids != names.index(CUT)
    return ((hashes[:-1] * _SPREAD + hashes[1:]) * _SPREAD >> np.uint64(64 - BITS)).astype(np.int64), word[:-1] & word[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0

    def counted() -> pa.RecordBatch:
        bits, n = np.unique(np.concatenate(pending), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(bits), pa.array(n)], ["bit", "n"])

    for _, _, words in _words(batches):
        bits, real = _pairs(words)
        pending.append(bits[real])
        size += len(pending[-1])
        if size >= PENDING:
            yield counted()
            pending, size = [], 0
    if size:
        yield counted()


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """The bitmap, as 64-bit words: a pair found ``least`` times or more always has its bit set."""
    counts = texts.mapInArrow(_count_pairs, "bit long, n long").groupBy("bit").agg(F.sum("n").alias("n"))
    often = counts.where(F.col("n") >= least).groupBy(F.shiftright("bit", 6).alias("place"))
    found = often.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()  # 2 ** (BITS - 6) rows at most
    bitmap = np.zeros(1 << BITS - 6, np.int64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def runs(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: for every word the run that it begins.

    That is an edge of ``LONGEST`` words, or fewer where a piece ends.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbered in _words(batches):
            bits, real = _pairs(numbered)
            joined = np.append(real & (bitmap.value[bits >> 6] >> (bits & 63) & 1 == 1), False)
            ends = np.flatnonzero(~joined)  # the last word of each run
            starts = np.flatnonzero(joined)
            stops = np.minimum(ends[np.searchsorted(ends, starts)] + 1, starts + LONGEST)
            found = Counter(b" ".join(words[i:j]) for i, j in zip(starts.tolist(), stops.tolist()))
            alone = np.bincount(numbered.indices.to_numpy()[~joined], minlength=len(numbered.dictionary))
            names = numbered.dictionary.to_pylist()
            found.update({names[i]: int(alone[i]) for i in np.flatnonzero(alone) if names[i] != CUT})
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()),
                 pa.array([p.count(b" ") + 1 for p in found], pa.int32()), pa.array(found.values(), pa.int64())],
                ["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase binary, words int, n long")
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))


def _first(n: int) -> str:
    return f"substring_index(phrase, ' ', {n})"


def _rest(n: int) -> str:
    return f"substring(phrase, length({_first(n)}) + 2)"


def frequent_runs(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """All runs of 1 to ``LONGEST`` words found ``least`` times, and the words of each ``lang``.

    ``merged`` marks a run that lies on an unary path: a longer run, found as often, holds it.
    """
    edges = stored(runs(texts, least), "phrase-edges")
    levels, longer = [], None
    for size in range(LONGEST, 0, -1):
        level = edges.where(F.col("words") == size).select("lang", "phrase", "n", F.lit(0).cast("long").alias("heaviest"))
        if longer is not None:  # what flows out of a run over its edges
            level = level.unionByName(longer.select("lang", F.expr(_first(size)).alias("phrase"), "n", F.col("n").alias("heaviest")))
            level = level.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.max("heaviest").alias("heaviest"))
        longer = stored(level, f"runs-of-{size}")
        levels.append(longer.where(F.col("n") >= least).withColumn("words", F.lit(size)))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    into = frequent.where("words > 1").select("lang", F.expr(_rest(1)).alias("phrase"), "n")
    into = into.groupBy("lang", "phrase").agg(F.max("n").alias("arriving"))
    frequent = frequent.join(into, ["lang", "phrase"], "left")
    merged = F.greatest("heaviest", "arriving") >= F.col("n")  # greatest() passes over null
    return (stored(frequent.select("lang", "phrase", "words", "n", merged.alias("merged")), "frequent-runs"),
            longer.groupBy("lang").agg(F.sum("n").alias("n")))


def phrases(docs: DataFrame, least: int = LEAST, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to ``LONGEST`` words and occurs ``a`` times among the ``n`` words of its language.
    Cut in two, its parts occur ``l`` and ``r`` times, and the cut with the lowest score
    ``1000 a n / (l r)`` counts. Phrases that a longer one always surrounds are left out. A null
    text has no words, a null language is ``und``; repeated rows count each, an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent, totals = frequent_runs(texts, least)
    cuts = [f"named_struct('cut', {k}, 'first', {_first(k)}, 'rest', {_rest(k)})" for k in range(1, LONGEST)]
    chosen = frequent.where("words > 1 and not merged").select("lang", "phrase", "words", F.col("n").alias("a"), F.expr(f"inline(array({', '.join(cuts)}))"))
    part = frequent.select("lang", "phrase", "n")
    chosen = chosen.where("cut < words").join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    chosen = chosen.join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    chosen = chosen.join(broadcast_if_small(totals), "lang")
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    score = F.expr("(1000 * wa * wn) div (wl * wr)")
    scored = chosen.select("*", *(wide[c].alias(f"w{c}") for c in wide)).select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "cut", "l", "r").alias("low"))
    scored = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.first("n").alias("n"), F.min("low").alias("low"))
    scored = scored.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share"))
    # each share of a language is ranked first, so that no task sorts all its phrases
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for groups in (("lang", "share"), ("lang",)):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
