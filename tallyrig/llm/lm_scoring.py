"""How likely texts are under a language model learned from a corpus.

A small causal self-attention model over subword ids gives every word a probability from its
context. That is mixed with the word's smoothed frequency in the whole training corpus, so the
model knows both how words are built and how common each is. The frequencies alone give the baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrig.llm import attention
from tallyrig.llm.texts import byte_slices, per_text, raw_texts
from tallyrig.llm.tokens import read_vocabulary, word_ids
from tallyrig.session import small_batches, stored

END_WORD = b"\n"  # stands for the end of a text; no word holds white space
END_IDS = attention.END.to_bytes(4, "little")
FREQUENT = 5e-6  # share of all tokens from which a word is frequent, so there are 200,000 at most
MIXED = 0.5  # weight of a word's frequency against the attention model
COUNTED_WORDS = 400_000
TRAINER_TOKENS = 2 << 20
STEPS = 1500  # of each trainer, which see every token about 1.5 times
ROUNDS = 5


def _words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_WORD]


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64).view(np.int64)


def word_counts(training: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n``, its occurrences in all training texts with one end for each text."""

    def count(batches):
        counts: Counter[bytes] = Counter()

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(_hashes(counts)), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in byte_slices(batch, "text"):
                for text in raw_texts(part.column("text")):
                    counts.update(_words(text))
                if len(counts) > COUNTED_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    return training.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Frequencies(dict):
    """Word -> its training occurrences if it is frequent, else 0; looked up by hash on first sight."""

    def __init__(self, frequent: dict[int, int]):
        super().__init__()
        self.frequent = {n % (1 << 64): count for n, count in frequent.items()}

    def __missing__(self, word: bytes) -> int:
        if len(self) >= COUNTED_WORDS:
            self.clear()
        found = self[word] = self.frequent.get(xxhash.xxh64_intdigest(word), 0)
        return found


def _token_streams(training: DataFrame, vocabulary: str) -> DataFrame:
    """``ids`` of every training text, each with its end."""

    def columns(texts: list[bytes]) -> dict[str, list[bytes]]:
        return {"ids": [word_ids(vocabulary).of(text) + END_IDS for text in texts]}

    return per_text(training, columns, "ids binary").select("ids")


def _token_pairs(streams: DataFrame) -> DataFrame:
    """``before``, ``id`` and ``n``: how often each token comes right after another, or begins a text."""

    def count(batches):
        for part in (part for batch in batches for part in byte_slices(batch, "ids")):
            ids = np.frombuffer(END_IDS + b"".join(part.column("ids").to_pylist()), "<u4").astype(np.int64)
            pairs, n = np.unique(ids[:-1] << 32 | ids[1:], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["before", "id", "n"])

    return streams.mapInArrow(count, "before long, id long, n long").groupBy("before", "id").agg(F.sum("n").alias("n"))


def fit_attention(training: DataFrame, vocabulary: str) -> attention.Attention:
    """Trains the attention model on all training texts, inside their partitions.

    For every ``TRAINER_TOKENS`` tokens there is one trainer. All begin each round with the same
    weights, which are then averaged. Only counts and weights, whose number the vocabulary
    bounds, reach the driver.
    """
    with small_batches(training.sparkSession):
        streams = stored(_token_streams(training, vocabulary), "token-streams")
    pairs = stored(_token_pairs(streams), "token-pairs")
    totals = pairs.groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas()
    known, n = totals["id"].to_numpy(np.int64), totals["n"].to_numpy(np.int64)
    often = known[np.argsort(-n, kind="stable")[:attention.CLASSES // 2]]
    after = pairs.where(F.col("before").isin(often.tolist())).toPandas()
    follows = np.zeros((len(known), len(often) + 1))
    order = np.argsort(often)
    follows[np.searchsorted(known, after["id"]), order[np.searchsorted(often[order], after["before"])]] = after["n"]
    follows[:, -1] = n - follows.sum(1)
    model = attention.untrained(known, n, follows, max(_size(vocabulary), int(known.max(initial=attention.END)) + 1))

    context = training.sparkSession.sparkContext
    trainers = streams.coalesce(1 + int(n.sum()) // TRAINER_TOKENS).rdd
    for start in range(0, STEPS, STEPS // ROUNDS):
        shared = context.broadcast(model)
        steps = range(start, start + STEPS // ROUNDS)

        def train(rows):
            ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in rows), "<u4")
            learned = attention.learn(shared.value, ids, steps, STEPS)
            return [] if learned is None else [learned]

        learned = trainers.mapPartitions(train).treeAggregate(None, _added, _added)
        if learned is None:
            break
        model = replace(model, weights=learned.mean(model.weights))
    return model


def _added(a: attention.Learned | None, b: attention.Learned | None) -> attention.Learned | None:
    return a + b if a and b else a or b


@lru_cache(maxsize=2)
def _size(vocabulary: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary).get_vocab_size()


def text_scores(docs: DataFrame, training: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every text.

    Tokens are words and one end. ``score`` is the log10 probability of the text; ``base_score``
    adds up log10((c + 0.5) / (N + 0.5 (V + 1))), where c is a token's count in ``training``, N all
    its tokens and V the different ones. Counts cover the whole training corpus: those of frequent
    words, whose number is bounded, travel to every task; all others are joined. A null or empty
    text is its end alone, and repeated rows are scored each.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    size = total + 0.5 * (distinct + 1)
    frequent = dict(map(tuple, counts.where(F.col("n") >= max(FREQUENT * total, 1)).collect()))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, frequent, fit_attention(training, vocabulary)))
    known: dict[str, Frequencies] = {}

    def columns(texts: list[bytes]) -> dict[str, object]:
        vocabulary, frequent, model = shared.value
        ids, counted = word_ids(vocabulary), known.setdefault("words", Frequencies(frequent))
        words = [_words(text) for text in texts]
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        coded = [part for text in texts for part in (*ids.by_word(text), END_IDS)]
        c = np.fromiter((n for w in words for n in map(counted.__getitem__, w)), np.float64, sizes.sum())
        pieces = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        first = np.cumsum(pieces) - pieces
        stream = np.frombuffer(b"".join(coded), "<u4").astype(np.int64)
        logs = np.append(model.log_probabilities(stream, first[starts]), 0) / np.log(10)
        by_word = np.where(pieces > 0, np.add.reduceat(logs, first), 0)  # a word may have no piece of its own
        often = c > 0
        mixed = np.where(often, np.log10(MIXED * (c + 0.5) / size + (1 - MIXED) * 10.0**by_word), 0)
        seldom = np.flatnonzero(~often)
        flat = [w for ws in words for w in ws]
        hashes = _hashes(map(flat.__getitem__, seldom.tolist()))
        rare = pa.StructArray.from_arrays(
            [pa.array(hashes), pa.array(by_word[seldom].astype(np.float32))], ["word", "attention"])
        ends = np.append(0, np.cumsum(np.add.reduceat((~often).astype(np.int32), starts))).astype(np.int32)
        return {
            "n_tokens": sizes, "score": np.add.reduceat(mixed, starts), "n_frequent": np.add.reduceat(often.astype(np.int64), starts),
            "base": np.add.reduceat(np.where(often, np.log10(c + 0.5), 0), starts), "rare": pa.ListArray.from_arrays(ends, rare),
        }

    with small_batches(spark):
        scored = stored(per_text(docs, columns, "n_tokens long, score double, n_frequent long, base double, rare array<struct<word: long, attention: float>>"), "text-scores")
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    n = F.coalesce("n", F.lit(0)) + 0.5
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(n)).alias("more"), F.count("n").alias("n_rare"),
        F.sum(F.log10(MIXED * n / size + (1 - MIXED) * F.pow(F.lit(10.0), F.col("attention")))).alias("more_score"))
    none = F.lit(0.0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", none) - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", none)).alias("score"),
    )
