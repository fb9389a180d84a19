"""Quality rules as a ledger: every rule is evaluated once per document and leaves one bit.

The ledger keeps the measurements and the failure bits, so a policy (a named set of rules) is
applied, changed or compared later without reading a text again. Ablations are aggregations
over the bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrig.llm.texts import CONTINUATION, per_text

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
SHOUTS = b"!?"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper long, n_letters long, n_shouts long"
)

# bit -> condition under which a document fails; counts are exact, so no rule divides by zero
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_upper > n_letters and n_letters > 0",
    "shouting": "5 * n_shouts > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the filter: a document is kept if it passes all of ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("too_few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(RULES))


def _repeated_words(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text, the words inside three-word windows that occur at least twice in that text.

    ``words`` numbers the words of all texts so that no two texts share a number; a window key
    therefore belongs to one text.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        pairs = words[:-1] * (words.max() + 1) + words[1:]
        if words.max() >= 1 << 20:  # renumber so that three numbers still fit 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        keys = pairs[:-1] * (words.max() + 1) + words[2:]
        inside = np.flatnonzero(text[:-2] == text[2:])
        order = inside[np.argsort(keys[inside])]
        same = keys[order][1:] == keys[order][:-1]
        twice = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
        for step in range(3):
            covered[twice + step] = True
    return np.bincount(text[covered], minlength=len(lengths))


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The measurements of each text; words are runs of anything but ASCII white space."""
    rows, numbers, lengths, numbering = [], [], [], count()
    for text in texts:
        words = text.split()
        known = dict(zip(dict.fromkeys(words), numbering))
        numbers += map(known.__getitem__, words)
        lengths.append(len(words))
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        size = len(text)
        rows.append((
            len(words), len(text.translate(None, SPACE + CONTINUATION)), size - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), size - len(text.translate(None, UPPER)),
            size - len(text.translate(None, LETTERS)), size - len(text.translate(None, SHOUTS)),
        ))
    found = np.array(rows, np.int64).reshape(-1, 8).T
    repeated = _repeated_words(np.array(numbers, np.int64), np.array(lengths, np.int64))
    names = [m.split()[0] for m in MEASURES.split(", ")]
    return dict(zip(names, [*found[:4], repeated, *found[4:]]))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed``, one bit per rule.

    A null or empty text has zero words and fails ``too_few_words``. Repeated rows give
    repeated ledger rows; an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << n)).otherwise(0).cast("long") for n, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return per_text(docs, measure, MEASURES).withColumn("failed", total)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """True where none of the policy's rules failed."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that it alone removes.

    One pass over the bits gives all rows; no text or measurement is read.
    """
    mask = F.col("failed").bitwiseAND(F.lit(policy.mask))
    counts = []
    for rule in policy.rules:
        bit = 1 << list(RULES).index(rule)
        counts.append(F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(mask.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
            F.count_if(mask == bit).alias("n_only_this"),
        ))
    return entries.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
