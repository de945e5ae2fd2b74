"""Regular expressions over bytes, compiled into transition arrays.

Supported are literal characters, ``\\xHH`` and escaped characters, classes, groups, ``|``, ``?``, ``*``,
``+``, ``{n}`` and ``{n,}``. A pattern becomes a state graph, subset construction makes it deterministic,
and states that no continuation can tell apart are merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

ALL = frozenset(range(256))


@dataclass
class Automaton:
    """``moves[state, byte]`` is the next state, state 0 the first; ``found[state]`` the patterns that end there.

    State ``dead``, if there is one, is never left and ends no pattern.
    """

    moves: np.ndarray
    found: list[tuple[int, ...]]
    dead: int

    def longest(self, data: bytes, start: int) -> int:
        """Where the longest match from ``start`` ends, or -1."""
        state, end = 0, start if self.found[0] else -1
        for i in range(start, len(data)):
            state = self.moves[state, data[i]]
            if state == self.dead:
                break
            if self.found[state]:
                end = i + 1
        return end


class _Graph:
    """A state graph that grows while a pattern is read: ``steps[state]`` are (bytes, next state), ``free`` moves without a byte."""

    def __init__(self, fold: bool, backward: bool):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.fold, self.backward = fold, backward

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def chain(self, parts: list, start: int) -> int:
        for part in reversed(parts) if self.backward else parts:
            start = part(start)
        return start

    def one(self, some: frozenset[int]):
        if self.fold:
            some = some | {b ^ 32 for b in some if chr(b).isascii() and chr(b).isalpha()}

        def add(start: int) -> int:
            end = self.state()
            self.steps[start].append((some, end))
            return end
        return add

    def either(self, ways: list[list]):
        def add(start: int) -> int:
            end = self.state()
            for parts in ways:
                first = self.state()
                self.free[start].append(first)
                self.free[self.chain(parts, first)].append(end)
            return end
        return add

    def times(self, part, least: int, more: bool, optional: bool):
        def add(start: int) -> int:
            for _ in range(least):
                start = part(start)
            end = self.state()
            self.free[start].append(end)
            if more or optional:
                first = self.state()
                self.free[start].append(first)
                last = part(first)
                self.free[last].append(end)
                if more:
                    self.free[last].append(first)
            return end
        return add


_TOKEN = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|\[(\^?)((?:\\.|[^\]\\])+)\]|\{(\d+)(,?)\}|([()|?*+])|(.)", re.DOTALL)


def _members(text: str) -> frozenset[int]:
    codes = [int(m[1], 16) if m[1] else ord(m[2] or m[0]) if m[0] != "-" else -1
             for m in re.finditer(r"\\x([0-9A-Fa-f]{2})|\\(.)|.", text, re.DOTALL)]
    out, i = set(), 0
    while i < len(codes):
        if codes[i] >= 0 and i + 2 < len(codes) and codes[i + 1] == -1:
            out |= set(range(codes[i], codes[i + 2] + 1))
            i += 3
        else:
            out.add(codes[i] if codes[i] >= 0 else ord("-"))
            i += 1
    return frozenset(out)


def _read(pattern: str, graph: _Graph) -> list:
    """The pattern's parts, each a function that adds itself to the graph."""
    open_groups, ways = [], [[]]
    for m in _TOKEN.finditer(pattern):
        code, escaped, negated, members, count, and_more, sign, plain = m.groups()
        if sign == "(":
            open_groups.append(ways)
            ways = [[]]
        elif sign == ")":
            group, ways = graph.either(ways), open_groups.pop()
            ways[-1].append(group)
        elif sign == "|":
            ways.append([])
        elif sign or count:
            least = int(count) if count else int(sign == "+")
            more = bool(and_more) or sign in ("*", "+")
            ways[-1].append(graph.times(ways[-1].pop(), least, more, sign == "?"))
        elif members:
            some = _members(members)
            ways[-1].append(graph.one(ALL - some if negated else some))
        else:
            ways[-1].append(graph.one(frozenset({int(code, 16) if code else ord(escaped or plain)})))
    return [graph.either(ways)]


def compile_patterns(patterns: list[tuple[tuple[str, bool], ...]], backward: bool = False, anywhere: bool = False) -> Automaton:
    """One automaton for all patterns; a pattern is a row of pieces, each with whether its letters stand for both cases.

    ``backward`` reads matches from their last byte to their first; ``anywhere`` lets matches begin at every byte.
    """
    graph = _Graph(False, backward)
    root, ends = graph.state(), {}
    for k, pieces in enumerate(patterns):
        parts = []
        for pattern, graph.fold in pieces:
            parts += _read(pattern, graph)
        first = graph.state()
        graph.free[root].append(first)
        ends[graph.chain(parts, first)] = k

    def closed(states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for s in graph.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return frozenset(states)

    # Bytes that all patterns treat alike share a column while the subsets are built.
    sets = list({some for steps in graph.steps for some, _ in steps})
    kinds: dict[tuple, int] = {}
    kind_of = [kinds.setdefault(tuple(b in some for some in sets), len(kinds)) for b in range(256)]
    example = [kind_of.index(k) for k in range(len(kinds))]
    start = closed({root})
    number, order, moves = {start: 0}, [start], []
    for subset in order:
        row = []
        for byte in example:
            to = closed({t for s in subset for some, t in graph.steps[s] if byte in some} | ({root} if anywhere else set()))
            if to not in number:
                number[to] = len(order)
                order.append(to)
            row.append(number[to])
        moves.append(row)
    found = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in order]

    # Merge states: begin with what they find, then split by where each byte leads until nothing splits.
    table = np.array(moves)
    names: dict = {}
    block = np.array([names.setdefault(f, len(names)) for f in found])
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    _, first = np.unique(block, return_index=True)
    rank = np.argsort(np.argsort(first))  # the first state stays first
    small = rank[block]
    kept = np.sort(first)
    merged = small[table[kept]][:, kind_of]
    found = [found[i] for i in kept]
    dead = [s for s in range(len(kept)) if not found[s] and (merged[s] == s).all()]
    return Automaton(merged, found, dead[0] if dead else -1)
