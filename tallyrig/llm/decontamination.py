"""Benchmark passages in training documents, found through a positional inverted index.

Every shard of the index holds the postings of some documents: for each benchmark term the
positions at which it stands. A passage is searched window by window. The list of its rarest
term gives the candidates; the lists of the other terms, shifted by their distance to it, leave
the exact phrases, and lists that only come close leave proximity matches.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import byte_slices, raw_texts, release_memory, without
from tallyrig.session import stored

WINDOW = 10
REACH = 15  # how far from the rarest term the other terms of a proximity match may stand
BLOCK_WORDS = 2_000_000  # benchmark words that one search sends to every task
WORD_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


@dataclass
class Passages:
    """Windows of benchmark items: ``terms`` (padded with -1), their ``size`` and their ``item``."""

    items: list[str]
    vocabulary: dict[bytes, int]
    terms: np.ndarray
    size: np.ndarray
    item: np.ndarray


def passages(rows: list[tuple[str, str]], window: int = WINDOW) -> Passages:
    """All windows of ``window`` words; an item with fewer words is one window, one without words none."""
    vocabulary: dict[bytes, int] = {}
    terms, size, item, items = [], [], [], []
    for name, text in rows:
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text.encode())]
        if ids:
            for start in range(max(len(ids) - window, 0) + 1):
                part = ids[start:start + window]
                terms.append(part + [-1] * (window - len(part)))
                size.append(len(part))
                item.append(len(items))
            items.append(name)
    found = Passages(items, vocabulary, np.array(terms, np.int64).reshape(-1, window), np.array(size, np.int64), np.array(item, np.int64))
    unique = np.unique(np.column_stack([found.item, found.terms]), axis=0, return_index=True)[1]
    found.terms, found.size, found.item = found.terms[unique], found.size[unique], found.item[unique]
    return found


def build_index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The index, one row per shard: documents, their first positions and the sorted postings.

    ``postings`` are 64-bit numbers, the term in the upper half and the position in the lower;
    documents lie further apart than any match reaches.
    """

    def shards(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                sizes, terms = [], []
                for text in raw_texts(part.column("text")):
                    words = words_of(text)
                    sizes.append(len(words))
                    terms.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)))
                firsts = np.cumsum([REACH + WINDOW + 1, *(n + REACH + WINDOW + 1 for n in sizes[:-1])])
                position = np.concatenate([first + np.arange(n) for first, n in zip(firsts, sizes)])
                term = np.concatenate(terms)
                known = term >= 0
                postings = np.sort(term[known] << 32 | position[known])
                steps = np.diff(postings, prepend=0)  # small numbers compress well
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("row").to_pylist()]), pa.array([part.column("doc_id").to_pylist()], pa.list_(part.column("doc_id").type)), pa.array([sizes], pa.list_(pa.int64())),
                     pa.array([firsts], pa.list_(pa.int64())), pa.array([steps.tobytes()])],
                    ["rows", "doc_ids", "sizes", "firsts", "postings"])
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        shards, f"rows array<long>, doc_ids array<{kind}>, sizes array<long>, firsts array<long>, postings binary")


def _postings(value: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(value, np.int64))


def term_counts(index: DataFrame, n_terms: int) -> np.ndarray:
    """How often each term occurs in the corpus."""

    def count(batches):
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for value in batch.column("postings"):
                total += np.bincount(_postings(value.as_py()) >> 32, minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": some, "n": total[some]})

    found = np.zeros(n_terms, np.int64)
    rows = index.select("postings").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    for term, n in rows:
        found[term] = n
    return found


def _search(postings: np.ndarray, wanted: Passages, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, first position, exact) of all matches in one shard.

    ``order`` holds for every window the places of its terms, rarest first.
    """
    rows = np.arange(len(order))
    rarest = wanted.terms[rows, order[:, 0]]
    low, high = np.searchsorted(postings, rarest << 32), np.searchsorted(postings, (rarest + 1) << 32)
    n = high - low
    window = np.repeat(rows, n)
    at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    anchor = postings[at] & 0xFFFFFFFF
    for place in range(1, order.shape[1]):
        if not len(window):
            break
        term = wanted.terms[window, order[window, place]]
        next_one = np.minimum(np.searchsorted(postings, term << 32 | anchor - REACH), len(postings) - 1)
        near = (term < 0) | ((postings[next_one] >= (term << 32 | anchor - REACH)) & (postings[next_one] <= (term << 32 | anchor + REACH)))
        window, anchor = window[near], anchor[near]
    first = anchor - order[window, 0]
    exact = np.ones(len(window), bool)
    for place in range(order.shape[1]):
        term = wanted.terms[window, place]
        key = term << 32 | first + place
        exact &= (term < 0) | (postings[np.minimum(np.searchsorted(postings, key), len(postings) - 1)] == key)
    return window, first, exact


def search(index: DataFrame, wanted: Passages) -> DataFrame:
    """Per document of the index: ``doc_id``, ``n_words``, ``hit`` (positions inside an exact phrase),
    ``items`` with exact phrases and ``near_items``, whose windows' words only stand close together."""
    counts = term_counts(index, len(wanted.vocabulary))
    rarity = np.where(wanted.terms >= 0, counts[wanted.terms], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for rows, doc_ids, sizes, firsts, value in zip(*batch.columns):
                postings = _postings(value.as_py())
                firsts = np.array(firsts.as_py())
                hit, items, near = ([[] for _ in firsts] for _ in range(3))
                if len(postings) and len(order):
                    window, first, exact = _search(postings, wanted, order)
                    doc = np.searchsorted(firsts, first + REACH, side="right") - 1
                    for w, start, d, same in zip(window.tolist(), first.tolist(), doc.tolist(), exact.tolist()):
                        (items if same else near)[d].append(wanted.item[w])
                        if same:
                            hit[d].extend(range(start - firsts[d], start - firsts[d] + wanted.size[w]))
                names = wanted.items
                yield pa.RecordBatch.from_arrays(
                    [rows.values, doc_ids.values, sizes.values, pa.array([sorted(set(h)) for h in hit], pa.list_(pa.int64())),
                     pa.array([[names[i] for i in sorted(set(x))] for x in items], pa.list_(pa.string())),
                     pa.array([[names[i] for i in sorted(set(x) - set(y))] for x, y in zip(near, items)], pa.list_(pa.string()))],
                    ["row", "doc_id", "n_words", "hit", "items", "near_items"])
        release_memory()

    return index.mapInArrow(run, f"row long, doc_id {kind}, n_words long, hit array<long>, items array<string>, near_items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``hit``, ``items`` and ``near_items`` of every document.

    The index is written once to the shared scratch folder. A long benchmark is searched in
    blocks of bounded size, each against all documents. Null or empty texts have no words and no
    matches, items without words match nothing, and repeated rows are reported each.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(size // BLOCK_WORDS) + 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        wanted = passages([(r["item_id"], r["text"]) for r in part.collect()])
        found.append(search(stored(build_index(docs, wanted.vocabulary), "postings"), wanted))
    if blocks == 1:
        return found[0].drop("row")
    every = found[0]
    for other in found[1:]:  # every block numbers the rows of the same scan alike
        every = every.unionByName(other)
    merged = every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hit", "items", "near_items")))
    return merged.drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no exact benchmark phrase, with all their columns."""
    found = contamination(docs, benchmark).where(F.size("hit") > 0).select("doc_id")
    return without(docs, found, found.limit(0))
