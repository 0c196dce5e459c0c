"""Recover the turns of a conversation from its plain-text transcript.

Transcripts name speakers in many ways, and not on every line. A hidden Markov
model over lines has one state per role and whether the line begins a turn;
the most likely path (Viterbi) says who speaks, and the turns are then written
in one canonical form.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.scan import scan_texts

ROLES = ("system", "user", "assistant")
#: Names that transcripts give to each role, in lower case.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me", "you"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "agent", "model"),
}
_ROLE_OF = {name: ROLES.index(role) for role, names in NAMES.items() for name in names}
#: A name with a colon, in brackets or between signs, at the start of a line.
_MARKER = re.compile(r"\s*(?:[*#>\[(<|]+\s*)?([A-Za-z]{1,12})\s*(?:[\])>|*]+\s*:?|:|\s-)\s*[*]*\s*")

# States are role + 3 * (line continues a turn). Rows are the state before.
_BEGIN = np.array([[0.0, 0.9, 0.1], [0.01, 0.09, 0.9], [0.01, 0.9, 0.09]])
_START = np.log(np.array([0.2, 0.75, 0.05, 1e-12, 1e-12, 1e-12]))
_CONTINUE = 0.6
#: How likely a turn's first line has no marker, its role's, or another role's.
_FIRST_LINE = {"none": 0.2, "own": 0.78, "other": 0.01}
_LATER_LINE = {"none": 0.985, "marker": 0.005}


def _transitions() -> np.ndarray:
    table = np.full((6, 6), 1e-12)
    for state in range(6):
        table[state, :3] = (1 - _CONTINUE) * _BEGIN[state % 3]
        table[state, 3 + state % 3] = _CONTINUE
    return np.log(np.maximum(table, 1e-12))


_STEP = _transitions()


def _line_scores(line: str, after_blank: bool) -> tuple[np.ndarray, int]:
    """Log likelihood of a line in each state, and the length of its marker."""
    match = _MARKER.match(line)
    role = _ROLE_OF.get(match[1].lower()) if match else None
    if role is None:
        first, later, width = np.full(3, _FIRST_LINE["none"]), _LATER_LINE["none"], 0
    else:
        first, later, width = np.full(3, _FIRST_LINE["other"]), _LATER_LINE["marker"], match.end()
        first[role] = _FIRST_LINE["own"]
    # Turns tend to follow blank lines, and users to ask.
    first = first * (0.8 if after_blank else 0.2)
    asks = np.array([0.05, 0.5, 0.15]) if line.rstrip().endswith("?") else np.array([0.95, 0.5, 0.85])
    return np.log(np.concatenate([first * asks, later * (0.1 if after_blank else 0.9) * asks])), width


def parse_transcript(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn; lines without words separate, and a text without words has no turns."""
    lines, scores, widths, blank = [], [], [], False
    for line in text.split("\n"):
        if line.strip():
            score, width = _line_scores(line, blank)
            lines.append(line)
            scores.append(score)
            widths.append(width)
        blank = not line.strip()
    if not lines:
        return []
    best, came = _START + scores[0], []
    for score in scores[1:]:
        ways = best[:, None] + _STEP
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + score
    path = [int(best.argmax())]
    for before in reversed(came):
        path.append(int(before[path[-1]]))
    turns: list[tuple[str, list[str]]] = []
    for state, line, width in zip(reversed(path), lines, widths, strict=True):
        if state < 3 or not turns:
            turns.append((ROLES[state % 3], [line[width:].strip()]))
        else:
            turns[-1][1].append(line.strip())
    return [(role, "\n".join(part for part in parts if part)) for role, parts in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form: each turn between markers of its own."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def parse_transcripts(transcripts: DataFrame, id_column: str = "conv_id", text_column: str = "text") -> DataFrame:
    """(id, n_turns, roles, rendered) of every transcript.

    `roles` are the speakers in order, `rendered` the canonical text. A null
    text or one without words has no turns and an empty rendering.
    """

    def measure(texts: pa.Array) -> dict[str, pa.Array]:
        turns = [parse_transcript(text) for text in texts.fill_null("").to_pylist()]
        return {
            "n_turns": pa.array(map(len, turns), pa.int32()),
            "roles": pa.array([[role for role, _ in x] for x in turns], pa.list_(pa.string())),
            "rendered": pa.array(map(render, turns), pa.string()),
        }

    return scan_texts(transcripts, [id_column], text_column, measure, "n_turns int, roles array<string>, rendered string")
