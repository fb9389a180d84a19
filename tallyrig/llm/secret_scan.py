"""Secrets in texts: one automaton finds where any rule matches, exact patterns then give the spans there."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyrig.llm.automaton import Automaton, compile_rules
from tallyrig.llm.texts import CONTINUATION, per_text


def either_case(word: str) -> str:
    """A pattern for an ASCII word in any mix of cases."""
    return "".join(f"[{c.upper()}{c.lower()}]" if c.isalpha() else c for c in word)


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` finds candidates from left to right without overlap; those whose ``group`` is
    shorter than ``least`` are dropped. ``scan`` is what the automaton looks for: it must match
    in every text that holds such a secret, and is ``pattern`` unless a narrower or shorter one
    is known. Counted repetitions multiply the automaton's states, so few rules use them. A secret
    never holds a line break.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    scan: str | None = None


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token")))
RULES = (
    Rule("assign", rf"""({NAMES}|{either_case("api")}_?{either_case("key")})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]"),
    Rule("hex", r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 0, 24, r"gh[opsu]_[A-Za-z0-9]"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20, r"xox[abprs]-[A-Za-z0-9-]"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def compile_scan(rules: tuple[Rule, ...] = RULES) -> Automaton:
    return compile_rules([rule.scan or rule.pattern for rule in rules])


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: every secret of the text as ``kind``, ``start`` and ``end``.

    Offsets count characters, the end exclusive. Spans are ordered by start, then by the order
    of the rules; spans of different kinds may overlap. A null or empty text has none.
    """
    automaton = compile_scan(rules)
    patterns = [re.compile(rule.pattern.encode()) for rule in rules]

    def columns(texts: list[bytes]) -> dict[str, list]:
        spans = [[] for _ in texts]
        for number, start, end, rules_found in _lines(texts, automaton):
            for n, pattern in enumerate(patterns):
                if rules_found >> n & 1:
                    spans[number] += [(m.start(), n, m.end()) for m in pattern.finditer(texts[number], start, end)
                                      if m.end(rules[n].group) - m.start(rules[n].group) >= rules[n].least]
        found = [[{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in _characters(text, sorted(own))]
                 for text, own in zip(texts, spans)]
        return {"spans": pa.array(found, pa.list_(SPAN))}

    return per_text(docs, columns, "spans array<struct<kind: string, start: long, end: long>>")


def _lines(texts: list[bytes], automaton: Automaton) -> Iterator[tuple[int, int, int, int]]:
    """The lines in which matches end: number of the text, start and end of the line, a bit for every rule."""
    number, start, end, rules = -1, 0, 0, 0
    for text, place, found in zip(*(column.tolist() for column in automaton.ends(texts))):
        if text != number or place >= end:
            if rules:
                yield number, start, end, rules
            number, rules = text, 0
            start = texts[text].rfind(b"\n", 0, place) + 1
            end = texts[text].find(b"\n", place)
            end = len(texts[text]) if end < 0 else end
        rules |= found
    if rules:
        yield number, start, end, rules


def _characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Byte offsets as character offsets; secrets are ASCII, so only what precedes them counts."""
    if text.isascii():
        return spans
    out, at, extra = [], 0, 0
    for start, n, end in spans:
        piece = text[at:start]
        extra += len(piece) - len(piece.translate(None, CONTINUATION))
        at = start
        out.append((start - extra, n, end - extra))
    return out
