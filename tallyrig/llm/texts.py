"""Text columns inside Arrow functions: whole texts as UTF-8 bytes, in slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.operators.broadcast import broadcast_if_small

SLICE_BYTES = 4 << 20
CONTINUATION = bytes(range(0x80, 0xC0))  # every further byte of a UTF-8 character


def byte_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of about ``size`` bytes of text each; a longer text is a slice of its own."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def raw_texts(column: pa.Array) -> list[bytes]:
    """The texts as bytes; null becomes empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def n_chars(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return len(text) if text.isascii() else len(text.translate(None, CONTINUATION))


def release_memory() -> None:
    """Gives memory back that a worker doesn't use while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def per_text(
    docs: DataFrame,
    columns: Callable[[list[bytes]], dict[str, object]],
    schema: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id and the columns that ``columns`` derives from a list of texts.

    Only the id and the text are read, so other columns of ``docs`` may have any name.
    """

    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found = columns(raw_texts(part.column("text")))
                arrays = [v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], ["doc_id", *found])
        release_memory()

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {kind}, {schema}")


def bucket(column: str = "doc_id"):
    """CRC-32 of an id written as text; its remainders deal documents into fixed folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def without(docs: DataFrame, dropped: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, and one row for each id that ``ids`` holds repeatedly.

    Only the lists of ids are shuffled unless they are too long to send to every task; texts stay
    where they are. Rows without an id stay.
    """
    kept = docs.join(broadcast_if_small(dropped.distinct()), "doc_id", "left_anti").select(docs.columns)
    repeated = ids.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if repeated.limit(1).count() == 0:
        return kept
    repeated = broadcast_if_small(repeated)
    single = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
