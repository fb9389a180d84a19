"""Near-duplicate documents by SimHash fingerprints, compared exactly.

A pair of 64-bit fingerprints that differ in at most ``r`` bits agrees on all but ``r`` of any
set of blocks. Fingerprints are therefore grouped by every choice of blocks that may agree, so
no pair within the radius is missed. Inside a group, tiles of fingerprints sorted by their
number of set bits are compared by exclusive-or and bit counts; tile pairs whose bit counts are
further apart than the radius are skipped.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import per_text, without
from tallyrig.operators.components import component_labels
from tallyrig.session import small_batches, stored

SEED = 42
TILE = 1024
LINKS = 1 << 20
BLOCKS = 5
SINGLE = 8192  # fingerprints of one group that a task compares by itself


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    last = max(len(words) - shingle, 0)
    view = memoryview(joined)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(view[a:b - 1], SEED) for a, b in zip(starts[:last + 1], ends[min(shingle, len(words)) - 1:])], "<u8"
    )
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number."""

    def columns(texts: list[bytes]) -> dict[str, np.ndarray]:
        return {"print": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return per_text(docs, columns, "print long")


def _tile_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one group: enough to connect all that are within ``radius``.

    Every pair of tiles that can hold a link is compared in full. What leaves a group is one
    link per fingerprint, not its pairs.
    """
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    ones = np.bitwise_count(values).astype(np.int64)
    left, right = [], []
    for i in range(0, len(values), TILE):
        a = values[i:i + TILE]
        for j in range(i, len(values), TILE):
            if ones[j] - ones[min(i + TILE, len(values)) - 1] > radius:
                break
            b = values[j:j + TILE]
            near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
            rows, columns = np.nonzero(np.tril(near, -1) if i == j else near)
            left.append(a[rows])
            right.append(b[columns])
            if sum(map(len, left)) > LINKS:  # many copies: keep what connects them
                left, right = ([part] for part in _forest(np.concatenate(left), np.concatenate(right)))
    if not left:
        return values[:0], values[:0]
    return _forest(np.concatenate(left), np.concatenate(right))


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link per fingerprint: each to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits of a chain.

    ``prints`` has a column ``print`` without repeats. Groups above ``SINGLE`` fingerprints are
    dealt out as pairs of parts, so that no task receives a whole large group.
    """
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    masks = [sum(((1 << int(edges[n + 1] - edges[n])) - 1) << int(edges[n]) for n in chosen)
             for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "key"))
    sizes = keys.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grouped = keys.join(sizes, ["choice", "key"])
    parts = F.ceil(F.col("n") / SINGLE).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    dealt = grouped.select(
        "print", "choice", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    ).select(
        "print", F.xxhash64("choice", "key", F.least("own", "other"), F.greatest("own", "other")).alias("tile")
    )

    def compare(batches):
        """Rows arrive sorted by tile; a tile that continues in the next batch waits for its rest."""
        rest_tile, rest = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                tile = np.concatenate([rest_tile, batch.column("tile").to_numpy()])
                value = np.concatenate([rest, batch.column("print").to_numpy()])
                cut = int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            else:
                tile, value, cut = rest_tile, rest, len(rest_tile)
            rest_tile, rest = tile[cut:], value[cut:]
            tile, value = tile[:cut], value[:cut].view(np.uint64)
            starts = np.flatnonzero(np.append(True, tile[1:] != tile[:-1])) if len(tile) else np.empty(0, int)
            a, b = [], []
            sizes = np.diff(np.append(starts, len(tile)))
            twos = starts[sizes == 2]  # most groups are pairs
            near = twos[np.bitwise_count(value[twos] ^ value[twos + 1]) <= radius] if len(twos) else twos
            a.append(value[near])
            b.append(value[near + 1])
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                left, right = _tile_links(value[start:start + size], radius)
                a.append(left)
                b.append(right)
            yield pa.RecordBatch.from_pydict(
                {"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)}
            )

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches):
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id reachable over near fingerprints.

    Texts are compared by their fingerprints alone. Null and empty texts have fingerprint zero
    and are linked like any other; repeated rows stay repeated. The fingerprints are written
    once to the shared checkpoint folder, so no later step reads a text again.
    """
    with small_batches(docs.sparkSession):
        prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    labels = component_labels(near_links(first.select("print"), radius))
    linked = first.join(labels, first["print"] == labels["node"])
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(lowest, "component").select("print", "component_id")
    known = first.join(moved, "print", "left").select("print", F.coalesce("component_id", "first_id").alias("component_id"))
    # read back, both sides of the last join are dealt out anew and a much copied text can be split
    return prints.join(stored(known, "components"), "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near duplicates, with all columns.

    Rows that repeat an id count as one document, of which one row stays; rows without an id stay.
    """
    found = near_duplicates(docs, shingle, radius)
    return without(docs, found.where("doc_id != component_id").select("doc_id"), found.select("doc_id"))
