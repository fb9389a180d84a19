"""How quality filters interact: what each removes alone, in every order, and at what cost.

Every document becomes a 32-bit truth table of its survival: bit ``s`` says whether it passes all
filters of subset ``s``. Counting each bit over the documents of a part gives the survivors of all
32 subsets at once, and every order of the five filters is answered from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import n_chars, per_text
from tallyrig.operators.broadcast import broadcast_if_small
from tallyrig.session import stored

MIN_WORDS = 50  # A: fewer words fail
MIN_DISTINCT = 65  # B: percent of the words that must differ
MAX_CAPITALS = 5  # C: percent of the characters that may be capital letters
SYMBOLS = b"#$%&*|"  # D: any of these fails
FILTERS = "ABCDE"  # E: a document with a smaller id has the same text
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

SUBSETS = np.arange(1 << len(FILTERS))
ALL = int(SUBSETS[-1])
# the subsets that leave a filter out, as bits of one word
WITHOUT = np.array([sum(1 << int(s) for s in SUBSETS if not s >> n & 1) for n in range(len(FILTERS))], np.uint32)


def failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()  # at ASCII white space
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS * n_chars(text)) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def survival_words(failed: np.ndarray) -> np.ndarray:
    """For each document's failure bits the 32-bit word of the subsets that it survives."""
    words = np.full(len(failed), 0xFFFFFFFF, np.uint32)
    for n, without in enumerate(WITHOUT):
        words[failed >> n & 1 == 1] &= without
    return words


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight and a carry of
    twice the weight, for all 32 positions at once, until at most two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third:]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch, part and subset the surviving documents: all, good ones and toxic ones."""
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").dictionary_encode()
        words = survival_words(batch.column("failed").to_numpy())
        labels = [np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
        order = np.argsort(part.indices, kind="stable")
        groups = np.split(order, np.cumsum(np.bincount(part.indices))[:-1])
        counts = [np.concatenate([positional_popcount(words[g[label[g]]]) for g in groups]) for label in labels]
        names = part.dictionary.take(pa.array(np.repeat(np.arange(len(groups)), len(SUBSETS))))
        yield pa.RecordBatch.from_arrays(
            [names, *map(pa.array, (np.tile(SUBSETS, len(groups)), *counts))], ["part", "subset", "n", "n_good", "n_toxic"])


def survivors(docs: DataFrame, labels: DataFrame, part_column: str = "source") -> DataFrame:
    """``part``, ``subset`` (bits of the filters applied) and the documents left: ``n``, ``n_good``, ``n_toxic``.

    A null part is the empty string, a null text the empty text. Each row of ``docs`` counts, so a
    repeated row is no copy of itself; a row without an id is never taken for a copy. A document is
    good or toxic if any of its labels says so.
    """
    def columns(texts: list[bytes]) -> dict[str, object]:
        return {"failed": np.array([failures(t) for t in texts], np.int32),
                "digest": pa.array([blake2b(t, digest_size=16).digest() for t in texts], pa.binary())}

    keyed = docs.select(F.struct(F.col("doc_id").alias("id"), F.coalesce(part_column, F.lit("")).alias("part")).alias("row"), "text")
    checked = per_text(keyed, columns, "failed int, digest binary", id_column="row")
    checked = stored(checked.select("doc_id.*", "failed", "digest"), "filter-failures")
    copied = checked.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copied = broadcast_if_small(stored(copied.select(F.col("digest").alias("copied"), "first"), "copied-texts"))
    # null-safe equality lets adaptive execution split a text that very many documents share
    checked = checked.join(copied, F.col("digest").eqNullSafe(F.col("copied")), "left")
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    checked = checked.join(broadcast_if_small(marks), F.col("id") == F.col("doc_id"), "left")
    no = F.lit(False)
    copy = F.coalesce(F.col("id") > F.col("first"), no).cast("int") * (1 << FILTERS.index("E"))
    words = checked.select("part", (F.col("failed") + copy).alias("failed"), F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    counted = words.mapInArrow(_survivors, "part string, subset long, n long, n_good long, n_toxic long")
    return counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic")))


def _removed_over_all_orders(number: int, left: Column) -> Column:
    """Documents that a filter removes, summed over all orders: each subset precedes it in so many of them."""
    others = len(FILTERS) - 1
    terms = []
    for s in map(int, SUBSETS):
        if not s >> number & 1:
            orders = factorial(s.bit_count()) * factorial(others - s.bit_count())
            terms.append((left[s]["n"] - left[s | 1 << number]["n"]) * orders)
    return sum(terms[1:], terms[0])


def interactions(left: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the table of ``survivors``.

    ``kept`` documents are left after the step, ``removed`` go in it (``good_lost`` and ``toxic_lost``
    of them), ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail no other
    filter, and ``shapley`` adds up what the filter removes in all orders. No documents, no rows.
    """
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            rows.append(("".join(FILTERS[n] for n in order), step, number, before))
            before |= 1 << number
    steps = F.arrays_zip(*(F.lit(list(c)).alias(name) for c, name in zip(zip(*rows), ("filter_order", "step", "number", "before"))))
    counts = F.array_sort(F.collect_list(F.struct("subset", "n", "n_good", "n_toxic")))
    left = left.groupBy("part").agg(counts.alias("left"))
    shares = F.array(*(_removed_over_all_orders(n, F.col("left")) for n in range(len(FILTERS))))
    every = left.select("part", "left", shares.alias("shares"), F.inline(steps))
    bit = F.expr("shiftleft(1, number)")
    every = every.select(
        "part", "filter_order", "step", F.col("shares")[F.col("number")].alias("shapley"),
        *(F.col("left")[at].alias(name) for name, at in {
            "start": F.lit(0), "alone": bit, "was": F.col("before"), "now": F.col("before") + bit,
            "others": F.lit(ALL) - bit, "end": F.lit(ALL)}.items()))
    removed = F.col("was.n") - F.col("now.n")
    return every.select(
        "part", "filter_order", "step", F.col("now.n").alias("kept"), removed.alias("removed"),
        (F.col("start.n") - F.col("alone.n") - removed).alias("redundant"),
        (F.col("others.n") - F.col("end.n")).alias("unique_fails"),
        (F.col("was.n_good") - F.col("now.n_good")).alias("good_lost"),
        (F.col("was.n_toxic") - F.col("now.n_toxic")).alias("toxic_lost"), "shapley")
