"""Byte-level BPE by dynamic programming over prefixes.

Merging by rank gives every prefix of a byte string exactly one encoding, and that encoding's
last token decides the rest: cut it off and the shorter prefix's last token comes next. So one
token per prefix describes the encodings of all prefixes. A token can end a prefix if merging it
with the last token of what comes before leaves the two apart. Appending bytes only adds
entries, and after an edit entries are recomputed only until they agree with the old ones.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import utf8

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How far beyond its end the pattern looks to decide on a match.
SPLIT_LOOKAHEAD = 2
CACHED_PIECES = 400_000
CACHED_PAIRS = 1_000_000
# So many texts are in pieces at a time.
TEXTS_AT_ONCE = 100


def _ranges(initial: str) -> str:
    """The characters up to U+FFFF whose Unicode category starts with ``initial``, as ranges of a character class."""
    found = [c for c in range(0x10000) if unicodedata.category(chr(c))[0] == initial]
    starts = [c for c in found if unicodedata.category(chr(c - 1))[0] != initial or not c]
    ends = [c for c in found if unicodedata.category(chr(c + 1))[0] != initial or c == 0xFFFF]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in zip(starts, ends))


@lru_cache(maxsize=1)
def _splitters():
    """Functions that split any text, and faster ones that split a text without characters above U+FFFF or odd spaces."""
    letters, numbers, spaces = _ranges("L"), _ranges("N"), r"\s"
    common = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", f"[^{spaces}{letters}{numbers}]")
    common = common.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]")
    return regex.compile(SPLIT_PATTERN).findall, re.compile(common).findall, re.compile("[\x1c-\x1f\U00010000-\U0010ffff]").search


def split_text(text: str) -> list[str]:
    exact, common, uncommon = _splitters()
    return common(text) if text.isascii() and text.isprintable() or not uncommon(text) else exact(text)


class Vocabulary:
    """Token bytes by id, and the encodings of pieces met so far."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.longest = max(self.lengths.values())
        # Every ending of a token with its id, or -1 where it is no token itself.
        self.endings = {token[i:]: self.ranks.get(token[i:], -1) for token in self.ranks for i in range(len(token))}
        sizes = np.array([self.lengths.get(i, 0) for i in range(max(self.tokens) + 1)])
        table = np.frombuffer(b"".join(self.tokens[i] for i in sorted(self.tokens)), np.uint8)
        self._table = table, np.cumsum(sizes) - sizes, sizes
        self._halves: dict[int, tuple[int, int] | None] = {}
        self.apart = _Pairs(self)
        self.pieces: dict[str, bytes] = {}  # ids of pieces met, as packed 32-bit integers
        self._prefixes = PrefixTokens(self)

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; None for single bytes."""
        if token not in self._halves:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                i = min(range(len(parts) - 1), key=lambda i: (self.ranks.get(parts[i] + parts[i + 1], token), i))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def stays_apart(self, first: int, second: int) -> bool:
        """Whether the two tokens, side by side, are how their joint bytes are encoded.

        Merges happen in the order of their ranks, the left one first among equals. Undoing them
        from the last one on shows which tokens ever met at the seam; a merge of such a pair must
        not have come before the merge that took one of them away.
        """
        left, right, taken_at = first, second, (len(self.ranks), 0)
        while True:
            met = self.ranks.get(self.tokens[left] + self.tokens[right])
            if met is not None and (met, 0.5) < taken_at:
                return False
            if self.halves(left) and (left > right or not self.halves(right)):
                taken_at, left = (left, 0), self.halves(left)[1]
            elif self.halves(right):
                taken_at, right = (right, 1), self.halves(right)[0]
            else:
                return True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        return [ids for i in range(0, len(texts), TEXTS_AT_ONCE) for ids in self.encode_pieces(list(map(split_text, texts[i:i + TEXTS_AT_ONCE])))]

    def encode_pieces(self, split: list[list[str]]) -> list[np.ndarray]:
        self._learn(set().union(*split).difference(self.pieces))
        found = [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32) for pieces in split]
        for cache, most in ((self.pieces, CACHED_PIECES), (self.apart, CACHED_PAIRS)):
            if len(cache) > most:
                cache.clear()
        return found

    def forget(self) -> None:
        """Drop what was learnt from the texts met so far."""
        self.pieces.clear()
        self.apart.clear()
        self._halves.clear()
        self._prefixes = PrefixTokens(self)

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces; in sorted order, each takes over the prefixes it shares with the one before."""
        for data, piece in sorted((piece.encode(), piece) for piece in pieces):
            whole = self.ranks.get(data)
            if whole is None:
                self._prefixes.become(data)
            self.pieces[piece] = array("i", self._prefixes.ids() if whole is None else [whole]).tobytes()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens in a row, gathered from one table of all tokens."""
        table, starts, lengths = self._table
        sizes = lengths[ids]
        shifts = starts[ids] - np.cumsum(sizes) + sizes
        return table[np.arange(sizes.sum()) + np.repeat(shifts, sizes)].tobytes()


class _Pairs(dict):
    """Whether two tokens stay apart side by side, filled on demand."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = apart = self.vocabulary.stays_apart(*pair)
        return apart


class PrefixTokens:
    """The last token of every prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _extend(self, most: int | None = None) -> None:
        """Add the only token that can end each further prefix, given those of all shorter ones."""
        data, last, endings, apart = self.data, self.last, self.vocabulary.endings, self.vocabulary.apart
        begin = 0  # where the last token of the prefix before starts; most often that token grows
        for end in range(len(last) + 1, (most or len(data)) + 1):
            token = endings.get(data[begin:end], -1)
            if token < 0 or begin and not apart[last[begin - 1], token]:
                for begin in range(end - 1, -1, -1):
                    token = endings[data[begin:end]]  # there is always a match before the endings run out
                    if token >= 0 and (not begin or apart[last[begin - 1], token]):
                        break
            last.append(token)

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend()

    def become(self, data: bytes) -> None:
        """Turn to another piece and keep what holds for their common prefix."""
        same = 0
        for old, new in zip(self.data, data):
            if old != new:
                break
            same += 1
        del self.last[same:]
        self.data = data
        self._extend()

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in the place of the bytes from ``start`` to ``stop``."""
        old, tail = self.last[stop:], self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(data)
        self.data += tail
        agreeing = 0
        for i, before in enumerate(old):
            if agreeing == self.vocabulary.longest:  # no later token can reach back to a difference
                self.last += old[i:]
                return
            self._extend(len(self.last) + 1)
            agreeing = agreeing + 1 if self.last[-1] == before else 0

    def ids(self) -> list[int]:
        found, end, last, lengths = [], len(self.last), self.last, self.vocabulary.lengths
        while end:
            token = last[end - 1]
            found.append(token)
            end -= lengths[token]
        found.reverse()
        return found


class EncodedText:
    """A text with its tokens, kept up to date through edits without encoding it anew."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.pieces = vocabulary, split_text(text)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``stop``; only pieces near them are split again."""
        kept, at = 0, 0
        while kept < len(self.pieces) and at + len(self.pieces[kept]) + SPLIT_LOOKAHEAD <= start:
            at += len(self.pieces[kept])
            kept += 1
        kept_after, after = len(self.pieces), sum(map(len, self.pieces)) - stop
        rest = "".join(self.pieces[kept:])
        rest = rest[:start - at] + new + rest[stop - at:]
        ends, left = {}, 0  # old piece boundaries behind the edit, by characters left
        while kept_after > kept and left + len(self.pieces[kept_after - 1]) <= after:
            kept_after -= 1
            left += len(self.pieces[kept_after])
            ends[left] = kept_after
        fresh = []
        for match in regex.finditer(SPLIT_PATTERN, rest):
            if len(rest) - match.start() in ends:
                self.pieces[kept:] = fresh + self.pieces[ends[len(rest) - match.start()]:]
                return
            fresh.append(match.group())
        self.pieces[kept:] = fresh

    def append(self, new: str) -> None:
        length = sum(map(len, self.pieces))
        self.replace(length, length, new)

    def ids(self) -> np.ndarray:
        return self.vocabulary.encode_pieces([self.pieces])[0]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary per Python worker, however many tasks and batches it serves."""
    return Vocabulary(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids (array of int) of each whole text; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = vocabulary(ranks)
        for texts in batches:
            found = known.encode([t.decode(errors="replace") for t in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))
        known.forget()  # workers outlive their tasks, and idle ones would go on holding all this

    # Else the optimiser would encode once for every later use of the ids.
    return docs.withColumn(ids, encoded.asNondeterministic()(utf8(text)))


def decode_ids(docs: DataFrame, ranks: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes (binary) that each array of token ids stands for; null ids give null."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        decode = vocabulary(ranks).decode
        return pa.array([decode(one.values.to_numpy()) if one.is_valid else None for one in lists], pa.binary())

    return docs.withColumn(decoded, joined(ids))
