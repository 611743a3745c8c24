"""Secrets in texts, found by one deterministic automaton over all rules.

Each rule is a regular expression in a small syntax. All rules together become
one nondeterministic automaton, subset construction makes it deterministic, and
minimisation shrinks it. Scanning is then one table lookup per byte, however
many rules there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    """A secret's pattern: `head`, then a run of characters of the class `tail`.

    A match takes the whole run; one whose run is shorter than `least` is passed
    over, with its text. Heads know literals, [classes], (groups), |, ? and *;
    with `any_case`, their letters match in either case. `rest`, a pattern that
    also matches nothing, takes what belongs to the secret behind that run.
    """

    kind: str
    head: str
    tail: str
    least: int
    any_case: bool = False
    rest: re.Pattern[bytes] | None = None


# What follows the BEGIN line of a private key. Line ends may be lost, or written as \\n within quotes.
_GAP = rb"(?:[\s\"'+,>#*]|\\[nrt])"
_LINE_END = rb"[ \t\r\"'+,]*(?:\n|\\n"
_END = rb"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-*"
# Header lines, long runs of base64 and lines of nothing else, what is left before the END line or the text's end,
# and the END line. Prose that follows a BEGIN line is no key material, even if an END line comes later.
_KEY_BODY = re.compile(
    rb"(?:\r?\n(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash|MessageID): [^\n]*)*+"
    rb"(?:(?:" + _GAP + rb"++[A-Za-z0-9+/=]{20,}+"
    rb"|" + _LINE_END + rb")" + _GAP + rb"*+[A-Za-z0-9+/=]++(?=" + _LINE_END + rb"|\Z)))++"
    rb"(?:" + _GAP + rb"++[A-Za-z0-9+/=]++(?=" + _GAP + rb"*+(?:\Z|-----END)))?+)?+"
    rb"(?:" + _GAP + rb"*+" + _END + rb")?+"
)

BASE_KINDS = ("assign", "access", "hex")
RULES = (
    # A secret's name, a colon or equals sign, and the value.
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?", "A-Za-z0-9+/_.=-", 8, any_case=True),
    # Cloud access key ids.
    Rule("access", "AKIA", "A-Z0-9", 12),
    Rule("hex", "", "0-9a-f", 32),
    # Formats with fixed beginnings: code-host tokens, chat tokens, cloud API keys, private keys.
    Rule("code_host", "gh[pousr]_", "A-Za-z0-9", 36),
    Rule("chat", "xox[abprs]-", "A-Za-z0-9-", 20),
    Rule("cloud_key", "AIza", "A-Za-z0-9_-", 35),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?", "-", 5, rest=_KEY_BODY),
)

# Runs of a rule without a head begin at every character of the tail class; they are reported from this length on.
_REPORTED = 8


def class_bytes(spec: str) -> set[int]:
    """The bytes of a character class such as `A-Za-z0-9_-`."""
    found, i = set(), 0
    while i < len(spec):
        is_range = i + 2 < len(spec) and spec[i + 1] == "-"
        found |= set(range(ord(spec[i]), ord(spec[i + 2 if is_range else i]) + 1))
        i += 3 if is_range else 1
    return found


class Nfa:
    """A rule's nondeterministic automaton: state 0 starts it, `head_end` is behind the head."""

    def __init__(self, rule: Rule) -> None:
        self.moves: list[tuple[set[int], int] | None] = []
        self.free: list[list[int]] = []
        self.head, self.any_case = rule.head, rule.any_case
        self.head_end = self._alternatives(self._state(), 0)[0]
        self.tail = class_bytes(rule.tail)

    def _state(self) -> int:
        self.moves.append(None)
        self.free.append([])
        return len(self.moves) - 1

    def _alternatives(self, at: int, i: int) -> tuple[int, int]:
        end = self._state()
        while True:
            last, i = self._sequence(at, i)
            self.free[last].append(end)
            if self.head[i:i + 1] != "|":
                return end, i
            i += 1

    def _sequence(self, at: int, i: int) -> tuple[int, int]:
        while i < len(self.head) and self.head[i] not in "|)":
            start = self._state()
            self.free[at].append(start)
            end, i = self._item(start, i)
            at = self._state()
            self.free[end].append(at)
            if self.head[i:i + 1] in ("?", "*") and i < len(self.head):
                self.free[start].append(at)
                if self.head[i] == "*":
                    self.free[end].append(start)
                i += 1
        return at, i

    def _item(self, start: int, i: int) -> tuple[int, int]:
        if self.head[i] == "(":
            end, i = self._alternatives(start, i + 1)
            return end, i + 1
        close = self.head.index("]", i) if self.head[i] == "[" else i
        allowed = class_bytes(self.head[i + 1:close]) if close > i else {ord(self.head[i])}
        if self.any_case:
            allowed = allowed | {ord(chr(b).swapcase()) for b in allowed if chr(b).isalpha()}
        end = self._state()
        self.moves[start] = (allowed, end)
        return end, close + 1

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        moves = (self.moves[s] for s in states)
        return self.closure({m[1] for m in moves if m and byte in m[0]})

    def tail_start(self, data: bytes, start: int, end: int) -> int | None:
        """Where the tail begins in a match from `start`, if there is one."""
        states = self.closure({0})
        for i in range(start, end):
            if self.head_end in states and data[i] in self.tail:
                return i
            states = self.step(states, data[i])
            if not states:
                return None
        return None


# Where one rule stands: the states of its head, or the length of its tail so far.
_Place = frozenset | int


class Automaton:
    """The deterministic automaton of all rules, as one table of transitions."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules, self.parts = rules, [Nfa(r) for r in rules]
        self.begin = [p.closure({0}) for p in self.parts]
        self.first = [{b for s in begin if p.moves[s] for b in p.moves[s][0]} for p, begin in zip(self.parts, self.begin)]
        self.reported = [1 if r.head else min(_REPORTED, r.least) for r in rules]
        symbols = self._symbol_classes()
        self.width = len(symbols) + 1  # the last symbol is the end of the text
        self.classes = bytes(next(c for c, group in enumerate(symbols) if b in group) for b in range(256))
        table, ended = self._subsets([min(group) for group in symbols])
        self._minimise(table, ended)

    def _symbol_classes(self) -> list[set[int]]:
        """Bytes that every rule treats alike share a column of the table."""
        sets = [p.tail for p in self.parts] + [m[0] for p in self.parts for m in p.moves if m]
        groups = defaultdict(set)
        for b in range(256):
            groups[tuple(b in s for s in sets)].add(b)
        return list(groups.values())

    def _next(self, r: int, place: _Place, byte: int | None) -> tuple[_Place, bool]:
        """Where rule r stands after a byte (None: end of text), and whether a match ended before it.

        Once a match has its first tail character, later beginnings are dropped:
        the leftmost match takes its text.
        """
        part, ended = self.parts[r], False
        if isinstance(place, int):
            if byte in part.tail:
                return min(place + 1, self.reported[r]), False
            place, ended = self.begin[r], place >= self.reported[r]
        if byte is None:
            return self.begin[r], ended
        if part.head_end in place and byte in part.tail:
            return 1, ended
        return part.step(place, byte) | self.begin[r], ended

    def _subsets(self, samples: list[int]) -> tuple[list[list[int]], list[tuple[int, ...]]]:
        first = (tuple(self.begin), ())
        number, todo, table = {first: 0}, [first], []
        while len(table) < len(todo):
            places, _ = todo[len(table)]
            row = []
            for byte in [*samples, None]:
                moved = [self._next(r, place, byte) for r, place in enumerate(places)]
                state = (tuple(m[0] for m in moved), tuple(r for r, m in enumerate(moved) if m[1]))
                if state not in number:
                    number[state] = len(todo)
                    todo.append(state)
                row.append(number[state])
            table.append(row)
        return table, [ended for _, ended in todo]

    def _minimise(self, table: list[list[int]], ended: list[tuple[int, ...]]) -> None:
        """Merge states that no text tells apart; states reached by the end of a match come last."""
        group, count = _numbered(ended), 0
        while len(set(group)) > count:
            count = len(set(group))
            group = _numbered([(g, *(group[t] for t in row)) for g, row in zip(group, table)])
        found = {g: s for s, g in reversed(list(enumerate(group)))}
        order = sorted(found, key=lambda g: (bool(ended[found[g]]), g))
        at = {g: place * self.width for place, g in enumerate(order)}
        self.start = at[group[0]]
        self.steps = [at[group[t]] for g in order for t in table[found[g]]]
        self.ended = {at[g]: ended[found[g]] for g in order if ended[found[g]]}
        self.marked = min(self.ended, default=len(self.steps))

    def _match(self, r: int, data: bytes, floor: int, end: int) -> tuple[int, int] | None:
        """Start of the match of rule r that ended at `end`, and where its tail begins."""
        if not self.rules[r].head:
            start = end
            while start > floor and data[start - 1] in self.parts[r].tail:
                start -= 1
            return start, start
        for start in range(floor, end):
            if data[start] not in self.first[r]:
                continue
            tail = self.parts[r].tail_start(data, start, end)
            if tail is not None:
                return start, tail
        return None

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """(kind, start, end) of every secret in code points, by start and then order of the rules."""
        if not text:
            return []
        data = text.encode()
        steps, marked, state = self.steps, self.marked, self.start
        floors, found = [0] * len(self.rules), []
        for i, symbol in enumerate(data.translate(self.classes) + bytes([self.width - 1])):
            state = steps[state + symbol]
            if state >= marked:
                for r in self.ended[state]:
                    start, tail = self._match(r, data, floors[r], i)
                    floors[r] = i
                    if i - tail >= self.rules[r].least:
                        rest = self.rules[r].rest
                        found.append((start, r, rest.match(data, i).end() if rest else i))
        if not data.isascii():
            points = {b: len(data[:b].decode()) for start, _, end in found for b in (start, end)}
            found = [(points[start], r, points[end]) for start, r, end in found]
        return [(self.rules[r].kind, start, end) for start, r, end in sorted(found)]


def _numbered(keys: list) -> list[int]:
    numbers: dict = {}
    return [numbers.setdefault(k, len(numbers)) for k in keys]


@lru_cache(maxsize=2)
def automaton(rules: tuple[Rule, ...]) -> Automaton:
    """One compiled automaton per worker process and set of rules."""
    return Automaton(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (kind, start, end: code points, end exclusive) for every document.

    Matches of one rule do not overlap; those of different rules may. Null and
    empty texts have no spans. Repeated rows and null ids are kept; other
    columns are ignored.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = automaton(rules).scan
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in scan(text.as_py())]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(struct))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def without_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret in `text` replaced by its kind.

    `n_chars`, where present, follows the length of a text that changed. Other columns stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = automaton(rules).scan
        for batch in batches:
            texts = batch["text"].to_pylist()
            changed = {i: without_spans(t, found) for i, t in enumerate(texts) if (found := scan(t))}
            columns = {"text": changed, "n_chars": {i: len(t) for i, t in changed.items()}}
            for name, new in columns.items():
                if (place := batch.schema.get_field_index(name)) >= 0 and new:
                    values = [new.get(i, v) for i, v in enumerate(batch[name].to_pylist())]
                    batch = batch.set_column(place, name, pa.array(values, batch.schema.field(place).type))
            yield batch

    return docs.mapInArrow(run, docs.schema)
