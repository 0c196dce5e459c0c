"""Token ids of texts of any length, for the vocabulary files of three tokenizer libraries.

`load(path)` reads a ``.json`` file (tokenizers) or a ``.model`` file
(sentencepiece). A ``.json`` file that holds a plain byte-level BPE is run by
tiktoken, which gives the same ids several times faster.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import Protocol

import numpy as np

#: Texts of more characters than this are encoded in overlapping chunks.
CHUNK_CHARS = 200_000
OVERLAP_CHARS = 500

_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Tokenizer(Protocol):
    def ids(self, text: str) -> np.ndarray:
        """The ids of the whole text, without begin or end ids."""

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and the character position at which each one ends."""


class _ByteLevel:
    """A byte-level BPE whose ids are its merge ranks."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self._encoding = tiktoken.Encoding(
            "byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special
        )
        # Characters a token completes or begins: its bytes that are not continuation bytes.
        self._chars = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, rank in ranks.items():
            self._chars[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
        for token, rank in special.items():
            self._chars[rank] = len(token)

    def ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids(text)
        return ids, np.cumsum(self._chars[ids])


class _Library:
    """Any other file of the tokenizers library."""

    def __init__(self, path: str):
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self._tokenizer.encode(text, add_special_tokens=False)
        ends = np.array([end for _, end in found.offsets], np.int64)
        return np.array(found.ids, np.uint32), ends


class _Pieces:
    """A sentencepiece model."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    def ids_and_ends(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pieces = self._model.encode(text, return_type="proto").pieces
        ids = np.array([piece.id for piece in pieces], np.uint32)
        # The library counts bytes.
        chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return ids, np.append(0, chars)[[piece.end for piece in pieces]]


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(rest)}


def _byte_level(path: str) -> _ByteLevel | None:
    """The file's byte-level BPE, or None if it holds anything that changes the ids."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    model, before = held["model"], held.get("pre_tokenizer") or {}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    vocabulary = model.get("vocab", {})
    added = held.get("added_tokens") or []
    plain = (
        model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and held.get("normalizer") is None
        and before.get("type") == "ByteLevel"
        and not before.get("add_prefix_space")
        and before.get("use_regex", True)
        and all(vocabulary.get(a + b) == 256 + k for k, (a, b) in enumerate(merges))
        and not any(token[k] for token in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    )
    if not plain:
        return None
    of = _byte_characters()
    special = {token["content"]: token["id"] for token in added}
    ranks = {bytes(of[c] for c in token): k for token, k in vocabulary.items() if token not in special}
    return _ByteLevel(ranks, special)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    """The tokenizer in a file, read once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path.endswith(".model"):
        return _Pieces(path)
    return _byte_level(path) or _Library(path)


def _splice(text: str, left: np.ndarray, right: np.ndarray) -> int:
    """The last position at which both encodings end a token and must do so, or 0.

    That is before a single blank between two words: no token of these
    tokenizers begins in one word and ends in the next, so the tokens on
    either side do not depend on what lies beyond the blank.
    """
    for at in np.intersect1d(left, right)[::-1].tolist():
        if 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace():
            return at
    return 0


def encode(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
    """The ids of the whole text, in parts.

    A text longer than `chunk` characters is encoded in chunks that overlap.
    Two chunks are joined where their encodings agree on a boundary that does
    not depend on the text around it. If they do not, the overlap is doubled,
    and once it would span a whole chunk, the chunk is.
    """
    if len(text) <= chunk:
        yield tokenizer.ids(text)
        return
    origin, begin, stop = 0, 0, chunk
    ids, ends = tokenizer.ids_and_ends(text[:stop])
    while stop < len(text):
        width = overlap
        at = 0
        while not at and width < stop - begin:
            after = stop - width
            next_ids, next_ends = tokenizer.ids_and_ends(text[after : after + chunk + width])
            next_ends = next_ends + after
            at = _splice(text, ends[ends > after], next_ends[next_ends < stop])
            width *= 2
        if at:
            yield ids[ends <= at]
            ids, ends = next_ids[next_ends > at], next_ends[next_ends > at]
            origin, begin, stop = after, at, after + chunk + width // 2
        else:
            stop = begin + 2 * (stop - begin)
            ids, ends = tokenizer.ids_and_ends(text[origin:stop])
            ids, ends = ids[ends + origin > begin], ends[ends + origin > begin] + origin
    yield ids
