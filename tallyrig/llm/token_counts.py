"""Token counts of whole texts under a public vocabulary, without keeping any ids."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame

from tallyrig.llm.texts import per_text
from tallyrig.llm.tokens import REMEMBERED_WORDS, pieces, read_vocabulary, splits_at_spaces, spaced_words


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


@lru_cache(maxsize=2)
def _sentencepiece(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _lengths(vocabulary: str) -> dict[bytes, int]:
    """The worker's lengths of words that it has encoded; kept between tasks."""
    return {}


def _by_words(vocabulary: str, texts: list[bytes]) -> list[int]:
    """Encodes the words that are new to the worker as one batch and adds up the lengths of all words."""
    lengths = _lengths(vocabulary)
    words = set().union(*map(spaced_words, texts))
    if len(lengths) + len(words) > REMEMBERED_WORDS:
        lengths.clear()
    new = [word for word in words if word not in lengths]
    encoded = _tokenizer(vocabulary).encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
    lengths.update(zip(new, map(len, encoded)))
    return [sum(map(lengths.__getitem__, spaced_words(text))) for text in texts]


def _by_texts(vocabulary: str, texts: list[bytes]) -> list[int]:
    """Encodes a batch of pieces of similar size and adds up their lengths per text."""
    parts = [(n, piece) for n, text in enumerate(texts) for piece in pieces(text.decode())]
    counts = [0] * len(texts)
    for (n, _), found in zip(parts, _tokenizer(vocabulary).encode_batch_fast([p for _, p in parts], add_special_tokens=False)):
        counts[n] += len(found)
    return counts


def _by_model(model: bytes, texts: list[bytes]) -> list[int]:
    encoded = _sentencepiece(model).encode([t.decode() for t in texts], num_threads=1)
    return [len(ids) for ids in encoded]


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer_path`` names a ``tokenizers`` file (.json) or a ``sentencepiece`` model. Texts
    travel in Arrow batches that are cut to equal bytes; long texts are split only where no
    token can cross. No begin, end or padding tokens are added. A null or empty text has no
    tokens; repeated rows are counted each.
    """
    if tokenizer_path.endswith(".model"):
        with open(tokenizer_path, "rb") as file:
            source, count = file.read(), _by_model
    else:
        source = read_vocabulary(tokenizer_path)
        count = _by_words if splits_at_spaces(source) else _by_texts

    def columns(texts: list[bytes]) -> dict[str, list]:
        found = count(source, texts)
        return {"n_bytes": [len(t) for t in texts], "n_tokens": found, "over_limit": [n > limit for n in found]}

    return per_text(docs, columns, "n_bytes long, n_tokens long, over_limit boolean")
