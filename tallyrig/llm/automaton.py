"""Regular expressions as one deterministic automaton over bytes, run on many texts at once.

The rules are compiled together by subset construction and minimised; the result is a table of
next states. Texts are cut into lanes that advance in step, one table lookup per byte for all
rules. A lane starts as if a text began there; lanes that in truth begin inside a match run
again from the state their predecessor reached, so the cuts do not change the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 256
BYTES = frozenset(range(256))


def _parse(pattern: str):
    """A tree of ("set", bytes), ("cat", parts), ("alt", parts) and ("repeat", part, least, most).

    Knows literals, ``\\`` escapes, ``[...]``, ``(...)``, ``|``, ``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``.
    """
    at = 0

    def character() -> int:
        nonlocal at
        at += 1
        if pattern[at - 1] != "\\":
            return ord(pattern[at - 1])
        at += 1
        if pattern[at - 1] == "x":
            at += 2
            return int(pattern[at - 2:at], 16)
        return {"n": 10, "t": 9, "r": 13}.get(pattern[at - 1], ord(pattern[at - 1]))

    def one_of() -> frozenset[int]:
        nonlocal at
        negated = pattern[at] == "^"
        at += negated
        found: set[int] = set()
        while pattern[at] != "]":
            first = last = character()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                last = character()
            found |= set(range(first, last + 1))
        at += 1
        return BYTES - found if negated else frozenset(found)

    def alternatives():
        nonlocal at
        branches = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                branches.append([])
                continue
            if pattern[at] == "(":
                at += 3 if pattern.startswith("(?:", at) else 1
                part = alternatives()
                at += 1
            elif pattern[at] == "[":
                at += 1
                part = ("set", one_of())
            else:
                part = ("set", frozenset([character()]))
            if at < len(pattern) and pattern[at] in "?*+{":
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(pattern[at], (None, None))
                if least is None:
                    low, comma, high = pattern[at + 1:pattern.index("}", at)].partition(",")
                    least, most = int(low), int(high) if high else None if comma else int(low)
                    at = pattern.index("}", at)
                at += 1
                part = ("repeat", part, least, most)
            branches[-1].append(part)
        return ("alt", [("cat", b) for b in branches])

    return alternatives()


class _Steps:
    """Nondeterministic steps: by a set of bytes to one state, or freely to others."""

    def __init__(self):
        self.by_bytes: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.by_bytes.append(None)
        self.free.append([])
        return len(self.free) - 1

    def add(self, tree, start: int) -> int:
        """Adds the steps of ``tree`` from ``start`` and returns the state behind it."""
        kind = tree[0]
        if kind == "set":
            end = self.state()
            self.by_bytes[start] = (tree[1], end)
            return end
        if kind == "cat":
            for part in tree[1]:
                start = self.add(part, start)
            return start
        if kind == "alt":
            end = self.state()
            for part in tree[1]:
                begin = self.state()
                self.free[start].append(begin)
                self.free[self.add(part, begin)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            begin = self.state()
            self.free[start].append(begin)
            start = self.add(part, begin)
        end = self.state()
        self.free[start].append(end)
        for _ in range(1 if most is None else most - least):
            begin = self.state()
            self.free[start].append(begin)
            start = self.add(part, begin)
            self.free[start].append(end)
            if most is None:
                self.free[start].append(begin)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


@dataclass
class Automaton:
    """``classes[byte]`` numbers bytes that act alike; ``table[state * width + class]`` is the next state
    times ``width``. States from ``first_match`` on end a match of the rules in ``rules[state]`` (bits)."""

    classes: np.ndarray
    table: np.ndarray
    width: int
    first_match: int
    rules: np.ndarray

    def hits(self, texts: list[bytes]) -> np.ndarray:
        """Per text, a bit for every rule that matches somewhere in it."""
        found = np.zeros(len(texts), np.int64)
        text, _, rules = self.ends(texts)
        np.bitwise_or.at(found, text, rules)
        return found

    def ends(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where matches end, in order: the text's number, the place of the last byte, a bit for every rule."""
        joined = b"\0".join(texts) + b"\0"  # a zero byte ends every match
        lanes = -(-len(joined) // LANE)
        codes = np.frombuffer(joined.ljust(lanes * LANE, b"\0"), np.uint8)
        steps = np.ascontiguousarray(self.classes[codes].reshape(lanes, LANE).T)
        start = np.zeros(lanes, np.int32)
        end, top = self._run(steps, start)
        while True:  # lanes whose true first state differs from the assumed one
            wrong = np.flatnonzero(end[:-1] != start[1:]) + 1
            if not len(wrong):
                break
            start[wrong] = end[wrong - 1]
            end[wrong], top[wrong] = self._run(np.ascontiguousarray(steps[:, wrong]), start[wrong])
        matched = np.flatnonzero(top >= self.first_match * self.width)
        places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        state = start[matched]
        for step in range(LANE if len(matched) else 0):
            state = self.table[state + steps[step, matched]]
            rules = self.rules[state // self.width]
            some = np.flatnonzero(rules)
            places.append(matched[some] * LANE + step)
            found.append(rules[some])
        place, rules = np.concatenate(places), np.concatenate(found)
        order = np.argsort(place)
        place = place[order]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        text = np.searchsorted(begins, place, side="right") - 1
        return text, place - begins[text], rules[order]

    def _run(self, steps: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state of each lane after all its bytes, and the highest state on the way."""
        state, top, index = start.copy(), np.zeros_like(start), np.empty(len(start), np.int32)
        for step in steps:
            np.add(state, step, out=index)
            np.take(self.table, index, out=state, mode="clip")
            np.maximum(top, state, out=top)
        return state, top


def compile_rules(patterns: list[str]) -> Automaton:
    """One minimal automaton that finds all ``patterns`` anywhere in a text; rule n has bit n."""
    steps = _Steps()
    begin = steps.state()
    accept = {}
    for n, pattern in enumerate(patterns):
        first = steps.state()
        steps.free[begin].append(first)
        accept[steps.add(_parse(pattern), first)] = 1 << n
    # bytes that no rule tells apart share a class; a zero byte never matches
    marks = [[] for _ in range(256)]
    for n, step in enumerate(steps.by_bytes):
        for byte in (step[0] if step else ()):
            if byte:
                marks[byte].append(n)
    kinds = {}
    classes = np.array([kinds.setdefault(tuple(m), len(kinds)) for m in marks], np.int32)
    examples = [int(np.flatnonzero(classes == c)[0]) for c in range(len(kinds))]
    # subset construction; the first state joins every set, so a match may begin anywhere
    home = steps.closure([begin])
    number, rows = {home: 0}, []
    todo = [home]
    for current in todo:
        row = []
        for byte in examples:
            onward = [steps.by_bytes[s][1] for s in current if steps.by_bytes[s] and byte and byte in steps.by_bytes[s][0]]
            target = steps.closure([begin, *onward])
            if target not in number:
                number[target] = len(number)
                todo.append(target)
            row.append(number[target])
        rows.append(row)
    table = np.array(rows)
    rules = np.array([sum(accept.get(s, 0) for s in states) for states in todo], np.int64)
    # minimisation: split groups of states until equal states have equal successors
    group = np.unique(rules, return_inverse=True)[1]
    while True:
        split = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if split.max() == group.max():
            break
        group = split
    first = np.unique(group, return_index=True)[1]
    order = np.lexsort([first, rules[first] > 0])  # states that end a match come last, the start first
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    small = place[group[table[first[order]]]]
    width = len(kinds)
    ends = rules[first[order]]
    return Automaton(classes, (small * width).astype(np.int32).ravel(), width, int((ends == 0).sum()), ends)
