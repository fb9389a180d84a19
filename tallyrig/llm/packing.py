"""Packing tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import per_text
from tallyrig.llm.tokens import read_vocabulary, word_ids
from tallyrig.session import small_batches, stored

WINDOW = 2048
END = (1).to_bytes(4, "little")
GROUP = 8192  # remainders that are packed together


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree whose nodes count the windows below them."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, number: int) -> None:
        self.windows[capacity].append(number)
        self._change(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Takes out the fullest window that still has room for ``length``: its capacity and number."""
        node = self.leaves + length
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.windows[capacity].pop()

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The window number and offset of every piece, longest pieces first; ties keep their order."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = OpenWindows(window), 0
    for n in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[n])
        found = tree.tightest(length)
        if found is None:
            capacity, place = window, opened
            opened += 1
        else:
            capacity, place = found
        number[n], offset[n] = place, window - capacity
        if capacity > length:
            tree.add(capacity - length, place)
    return number, offset


def cut_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Documents as token ids and an end id, cut into full windows and one remainder each.

    One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked
    for, ``ids`` (little-endian 32-bit integers).
    """
    vocabulary = read_vocabulary(tokenizer_path)
    piece = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids

    def columns(texts: list[bytes]) -> dict[str, object]:
        encode = word_ids(vocabulary)
        found, sizes = [], []
        for text in texts:
            ids = encode.of(text) + END
            sizes.append(len(ids) // 4)
            row = []
            for start in range(0, len(ids), 4 * window):
                part = ids[start:start + 4 * window]
                row.append((start // 4, len(part) // 4, zlib.crc32(part), part)[:len(piece)])
            found.append([dict(zip((name for name, _ in piece), values)) for values in row])
        return {"pieces": pa.array(found, pa.list_(pa.struct(piece))), "doc_tokens": sizes}

    kinds = "start: long, length: long, ids_crc32: long" + ", ids: binary" * with_ids
    cut = per_text(docs, columns, f"pieces array<struct<{kinds}>>, doc_tokens long")
    return cut.select("doc_id", "doc_tokens", F.inline("pieces"))


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` in that sequence.

    Full windows are sequences by themselves. The remainders are dealt into groups of bounded
    size and packed best-fit decreasing, so the padding is that of a few last windows in each
    group. Only lengths are shuffled unless ``with_ids`` asks for the tokens. A null or empty text
    is its end id alone; repeated rows are packed each.
    """
    with small_batches(docs.sparkSession):
        pieces = stored(cut_documents(docs, tokenizer_path, window, with_ids), "pieces")
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())
    full = pieces.where(F.col("length") == window).select(
        *pieces.columns, (2 * F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < window)
    groups = -(-rest.count() // GROUP) or 1
    rest = rest.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))

    columns = full.columns

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row", ignore_index=True)
        number, part["offset"] = best_fit_decreasing(part["length"].to_numpy(), window)
        part["sequence_id"] = 2 * (part["group"] * (1 << 32) + number) + 1
        return part[columns]

    packed = rest.groupBy("group").applyInPandas(place, full.schema)
    return full.unionByName(packed).drop("row")
