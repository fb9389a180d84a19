"""Token ids of whole texts from a public vocabulary file.

A vocabulary whose pieces end words (``end_of_word_suffix``) treats every word apart from the
white space around it, so the ids of a text are the ids of its words in order. Each worker
remembers the words it has encoded, which is several times faster than encoding every text.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

REMEMBERED_WORDS = 300_000
MARKS = string.punctuation.encode()
ACCENTED = [chr(n) for n in range(0xDF, 0x100) if n != 0xF7]  # lower-case letters that take two bytes, the first of them C3
LOWER = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")  # letters that need no normalising


def spaced_words(text: bytes) -> list[bytes]:
    """The words of a text as such a vocabulary tells them apart."""
    if b"<|" not in text:  # special strings count as written; everything else is lower-cased anyway
        text = text.lower()
    return text.split()


def _ends_in_letter(word: bytes) -> bool:
    """Whether a word ends in a letter or digit, of ASCII or Latin-1."""
    return word[-1:].isalnum() or (word[-2:-1] == b"\xc3" and word[-1:] not in b"\x97\xb7")


class WordIds(dict):
    """Word -> its token ids as little-endian 32-bit integers, encoded on first sight."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        # the model knows an accented letter by the characters that stand for its bytes
        before = self.tokenizer.pre_tokenizer
        self.shown = {ord(c): "".join(part for part, _ in before.pre_tokenize_str(c)) for c in ACCENTED} if before else {}

    def __missing__(self, word: bytes) -> bytes:
        start = word.rstrip(MARKS)
        if len(start) < len(word) and _ends_in_letter(start) and b"<|" not in word:
            # the marks are tokens of their own; not remembered, as most such words are rare and their parts are known
            return self[start] + self[word[len(start):]]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word.isalpha() and word.islower():  # ASCII letters
            ids = [token.id for token in self.model.tokenize(word.decode())]
        elif self.shown and LOWER.fullmatch(word):
            ids = [token.id for token in self.model.tokenize(word.decode().translate(self.shown))]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        found = self[word] = np.array(ids, "<u4").tobytes()
        return found

    def by_word(self, text: bytes) -> list[bytes]:
        """The ids of each word of a text, four bytes each."""
        return list(map(self.__getitem__, spaced_words(text)))

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text, four bytes each."""
        return b"".join(self.by_word(text))


def splits_at_spaces(vocabulary: str) -> bool:
    """Whether white space always separates tokens and is itself dropped."""
    return bool(json.loads(vocabulary)["model"].get("end_of_word_suffix"))


@lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    """The worker's encoder for the text of a vocabulary file; kept between tasks."""
    return WordIds(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer file, read once where the query is built and sent with the function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pieces(text: str, size: int = 1 << 16) -> Iterator[str]:
    """Cuts a long text where a letter, one space and a letter meet; no pattern joins across that."""
    start = 0
    while len(text) - start > size:
        cut = re.compile(r"(?<=[^\W\d_])(?= [^\W\d_])").search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]
