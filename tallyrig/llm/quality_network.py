"""Text quality by a small convolutional network over bytes.

Learned filters slide over every byte of a text. The text is cut into chunks of about ``CHUNK``
bytes, each with the first bytes of the next, so that every window lies in exactly one chunk. The
strongest response of each filter in each chunk is kept; their means over the chunks, weighted and
added up, give one probability. What is missing from a chunk therefore tells as much as what is there,
so the size of the chunks has a weight too: a short text can't hold much.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import byte_slices, per_text, raw_texts

WIDTH = 8  # bytes that a filter sees
FILTERS = 24
CHUNK = 512
PAD = bytes(WIDTH - 1)  # follows every text, so that its last bytes have windows too
BLOCK = 128  # chunks handled at once


class Network(NamedTuple):
    """``filters[i, b]`` is what byte ``b`` at place ``i`` of a window adds to each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def _bounds(length: int) -> np.ndarray:
    """Where the chunks of a text begin, and its end: chunks of equal size, ``CHUNK`` bytes at most."""
    return np.linspace(0, max(length, 1), max(-(-length // CHUNK), 1) + 1).astype(np.int64)


def _shortness(size: float) -> float:
    """0 for a full chunk, 1 for half of one, and so on."""
    return float(np.log2(CHUNK / max(size, 1)))


def _responses(filters: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Every filter at every window of ``data``, along its last axis."""
    size = data.shape[-1] - WIDTH + 1
    found = filters[0][data[..., :size]]
    for i in range(1, WIDTH):
        found += filters[i][data[..., i:i + size]]
    return found


def strongest(network: Network, text: bytes) -> np.ndarray:
    """The mean over the chunks of each filter's strongest response, never below zero, and their shortness."""
    data = np.frombuffer(text + PAD + (b"" if text else b"\0"), np.uint8)
    bounds = _bounds(len(text))
    total = np.zeros(len(network.bias))
    for k in range(0, len(bounds) - 1, BLOCK):
        part = bounds[k:k + BLOCK + 1]
        found = _responses(network.filters, data[part[0]:part[-1] + WIDTH - 1])
        total += np.maximum(np.maximum.reduceat(found, part[:-1] - part[0]) + network.bias, 0).sum(0, np.float64)
    return np.append(total / (len(bounds) - 1), _shortness(len(text) / (len(bounds) - 1)))


def quality_scores(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row and whole text.

    A null text counts as empty, and an empty one as a single zero byte. An empty table gives no rows.
    """
    def columns(texts: list[bytes]) -> dict[str, np.ndarray]:
        pooled = np.array([strongest(network, t) for t in texts])
        return {"score": 1 / (1 + np.exp(-np.clip(pooled @ network.weights + network.offset, -500, 500)))}

    return per_text(docs, columns, "score double")


def training_chunks(docs: DataFrame, labels: DataFrame, per_class: int, chunks: int) -> tuple[list[tuple[int, list[bytes]]], float]:
    """For about ``per_class`` documents of either label: the label and up to ``chunks`` chunks spread over the text.

    Also the logarithm of how many labels are good for each that is not.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("quality") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1))
    chosen = known.where(place < share).dropDuplicates(["doc_id"])  # bounded by per_class, so it can go to every task

    def cut(batches):
        for batch in batches:
            for part in byte_slices(batch, "text"):
                found = []
                for text in raw_texts(part.column("text")):
                    bounds = _bounds(len(text))
                    picked = np.unique(np.linspace(0, len(bounds) - 2, chunks).astype(int))
                    found.append([(text + PAD)[bounds[k]:bounds[k + 1] + WIDTH - 1] for k in picked])
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(found, pa.list_(pa.binary()))], ["quality", "chunks"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = sample.mapInArrow(cut, "quality int, chunks array<binary>").collect()
    return [(r["quality"], list(map(bytes, r["chunks"]))) for r in rows], float(np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, chunks: int = 4, epochs: int = 6, seed: int = 1) -> Network:
    """Trains the network on labelled documents.

    ``per_class`` and ``chunks`` bound the sample that is learned from, not what is scored. With
    labels of one kind only, or none, every text gets the same score.
    """
    sample, odds = training_chunks(docs, labels, per_class, chunks)
    sample.sort()  # whatever order the tasks end in
    good = np.array([label == 1 for label, _ in sample], np.float32)
    rng = np.random.default_rng(seed)
    model = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
             rng.normal(0, 0.1, FILTERS + 1).astype(np.float32), np.zeros(1, np.float32)]
    if not 0 < good.sum() < len(good):
        return Network(model[0], model[1], np.zeros(FILTERS + 1, np.float32), odds)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(sample))
        for k in range(0, len(order), 32):
            step += 1
            rows = order[k:k + 32]
            for p, g, (m, v) in zip(model, _gradients(model, [sample[i][1] for i in rows], good[rows]), moments):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    drawn = float(np.log(good.sum() / (len(good) - good.sum())))  # the sample holds more bad texts than there are
    return Network(model[0], model[1], model[2], float(model[3][0]) + odds - drawn)


def _gradients(model: list[np.ndarray], texts: list[list[bytes]], good: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy of some documents. Only the strongest window of a filter in a chunk has a part in it."""
    filters, bias, weights, offset = model
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    chunks = [c for t in texts for c in t]
    longest = max(max(map(len, chunks)), WIDTH)
    data = np.frombuffer(b"".join(c.ljust(longest, b"\0") for c in chunks), np.uint8).reshape(len(chunks), longest)
    found = _responses(filters, data)
    windows = np.array([max(len(c) - WIDTH + 1, 1) for c in chunks])
    found[np.arange(found.shape[1]) >= windows[:, None]] = -np.inf
    best = found.argmax(1)
    response = np.take_along_axis(found, best[:, None], 1)[:, 0] + bias
    pooled = np.zeros((len(texts), len(bias)), np.float32)
    np.add.at(pooled, owner, np.maximum(response, 0) / sizes[owner, None])
    short = [_shortness(np.mean([len(c) - WIDTH + 1 for c in t])) for t in texts]
    pooled = np.column_stack([pooled, np.array(short, pooled.dtype)])
    error = (1 / (1 + np.exp(-np.clip(pooled @ weights + offset, -30, 30))) - good) / len(texts)
    back = error[owner, None] * weights[:-1] / sizes[owner, None] * (response > 0)
    towards = np.zeros_like(filters)
    for i in range(WIDTH):
        np.add.at(towards[i], (data[np.arange(len(chunks))[:, None], best + i], np.arange(len(bias))), back)
    return [towards, back.sum(0), error @ pooled, error.sum(keepdims=True)]
