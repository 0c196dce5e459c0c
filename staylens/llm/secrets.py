"""Find credentials: by three patterns, and by formats learnt from what these find.

The learnt formats are probabilistic automata. Credentials of one kind form a
prefix tree over character classes, and states of the tree whose futures do
not differ significantly are merged (the ALERGIA algorithm, Carrasco and
Oncina 1994). A string is reported if an automaton finds it about as likely
as the credentials it was learnt from.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.scan import scan_texts
from staylens.sources.tables import checkpoint_dir

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A credential has this many characters at least.
LEAST_CHARACTERS = 8
#: Strings that the automata judge: of the characters that assigned credentials have, with a digit, and no dot at either end.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{6,}[A-Za-z0-9+/_=-]")
#: A credential mixes letters and digits.
_MIXED = re.compile(r"[A-Za-z][^A-Za-z0-9]*[0-9]|[0-9][^A-Za-z0-9]*[A-Za-z]")
#: Most credentials of a kind that its automaton is learnt from.
LEARN_FROM = 400
#: Chance that states are kept apart although their futures agree.
ALPHA = 0.05
#: A string may be less likely per character than the least likely example, by this much in log terms.
SLACK = 0.05


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of every match of the three patterns."""
    found = [("assign", m.start(), m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_CHARACTERS]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _classes(value: str) -> str:
    """Each character's class: digit, hexadecimal or other letter by case, or the sign itself."""
    kinds = ((str.isdigit, "0"), ("abcdef".__contains__, "a"), ("ABCDEF".__contains__, "A"), (str.islower, "z"), (str.isupper, "Z"))
    return "".join(next((mark for test, mark in kinds if test(c)), c) for c in value)


class Automaton:
    """Counts of strings that pass, end in and leave each state; state 0 begins."""

    def __init__(self, examples: list[str]):
        self.passed: list[int] = [0]
        self.ended: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [defaultdict(int)]
        for example in map(_classes, examples):
            state = 0
            self.passed[0] += 1
            for symbol in example:
                self.uses[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.passed.append(0)
                    self.ended.append(0)
                    self.next.append({})
                    self.uses.append(defaultdict(int))
                state = self.next[state][symbol]
                self.passed[state] += 1
            self.ended[state] += 1
        self._merge_states()
        scores = sorted(self.score(example) for example in examples)
        self.least = scores[len(scores) // 100] - SLACK if scores else math.inf

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Whether two shares differ by more than chance allows (Hoeffding's bound)."""
        return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if self._differ(self.uses[a].get(symbol, 0), n, self.uses[b].get(symbol, 0), m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a state's tree to another state."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.passed[a] += self.passed[b]
            self.ended[a] += self.ended[b]
            for symbol, n in self.uses[b].items():
                self.uses[a][symbol] += n
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            # States that a settled one leads to; all below them is still a tree.
            known = set(settled)
            edge = next(((s, c, t) for s in settled for c, t in self.next[s].items() if t not in known), None)
            if edge is None:
                return
            source, symbol, state = edge
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[source][symbol] = match
                self._fold(match, state)

    def score(self, value: str) -> float:
        """Mean log probability of the string's classes and its end; -inf for a format never seen."""
        state, total = 0, 0.0
        for symbol in _classes(value):
            uses = self.uses[state].get(symbol, 0)
            if not uses:
                return -math.inf
            total += math.log(uses / self.passed[state])
            state = self.next[state][symbol]
        if not self.ended[state]:
            return -math.inf
        return (total + math.log(self.ended[state] / self.passed[state])) / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        return self.score(value) >= self.least


def learn_formats(docs: DataFrame, text_column: str = "text", learn_from: int = LEARN_FROM) -> dict[str, Automaton]:
    """An automaton for each kind, from at most `learn_from` of its distinct credentials, drawn by hash."""

    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        found = [base_spans(text) for text in texts.fill_null("").to_pylist()]
        return {"found": pa.array([[f"{kind}:{value}" for kind, _, _, value in spans] for spans in found], pa.list_(pa.string()))}

    found = scan_texts(docs, [], text_column, measure, "found array<string>")
    # The distinct credentials are read once per kind, the texts once.
    checkpoint_dir(docs.sparkSession)
    found = found.select(F.explode("found").alias("found")).distinct().checkpoint()
    learnt = {}
    for kind in KINDS:
        rows = found.where(F.startswith("found", F.lit(f"{kind}:"))).orderBy(F.xxhash64("found"), "found").limit(learn_from)
        learnt[kind] = Automaton([row.found.partition(":")[2] for row in rows.collect()])
    return learnt


def _likeliest(value: str, formats: dict[str, Automaton]) -> str | None:
    """The kind under which a string is likeliest, of those whose automaton accepts it."""
    accepting = [kind for kind in formats if formats[kind].accepts(value)]
    return max(accepting, key=lambda kind: formats[kind].score(value), default=None)


def find_spans(text: str, formats: dict[str, Automaton]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The spans of the patterns, and those with the strings that match a learnt format elsewhere.

    A string with dots is judged as a whole first, then part by part.
    """
    base = [span[:3] for span in base_spans(text)]
    more = []
    for match in _CANDIDATE.finditer(text):
        left = [match.span()]
        while left:
            start, end = left.pop()
            value = text[start:end]
            if len(value) < LEAST_CHARACTERS or not _MIXED.search(value):
                continue
            known = any(begin < end and start < stop for _, begin, stop in base)
            kind = None if known else _likeliest(value, formats)
            if kind:
                more.append((f"like_{kind}", start, end))
            elif "." in value:
                left += [(start + part.start(), start + part.end()) for part in re.finditer(r"[^.]+", value)]
    return base, sorted(base + more, key=lambda x: (x[1], KINDS.index(x[0]) if x[0] in KINDS else len(KINDS)))


def scan_secrets(docs: DataFrame, formats: dict[str, Automaton], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's credentials, each as kind, start and end in characters, end exclusive.

    Returns (id, base, spans): lists of "kind:start:end" in text order, `base`
    of the patterns alone and `spans` of all. A null or empty text has none.
    """

    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        found = [find_spans(text, formats) for text in texts.fill_null("").to_pylist()]
        written = lambda k: pa.array([[":".join(map(str, span)) for span in x[k]] for x in found], pa.list_(pa.string()))
        return {"base": written(0), "spans": written(1)}

    return scan_texts(docs, [id_column], text_column, measure, "base array<string>, spans array<string>")


def mask_secrets(text: str, formats: dict[str, Automaton], mark: str = "[secret]") -> str:
    """The text with every credential replaced."""
    at, parts = 0, []
    for _, start, end in find_spans(text, formats)[1]:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])

