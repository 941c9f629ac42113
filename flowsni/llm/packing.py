"""Packing tokenised documents into training sequences of one fixed length.

Documents are packed in blocks inside the tasks that read them, so neither texts nor tokens are
shuffled and memory is bounded by a block. For each block a non-negative least-squares fit chooses how
often to repeat each way of filling a sequence with a few whole documents; what rounding leaves over
fills the gaps. The end of a block is cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: A piece of a document: its row in the block, its first token there, its number of tokens.
Piece = tuple[int, int, int]

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=4)
def fillings(total: int, depth: int) -> np.ndarray:
    """Every way to fill ``total`` steps with up to ``depth`` whole numbers: one column per way, its
    rows say how often each number (from 1) occurs."""

    def ways(left: int, most: int, parts: int) -> Iterator[list[int]]:
        if not left:
            yield []
        elif parts:
            for x in range(min(left, most), (left - 1) // parts, -1):
                for rest in ways(left - x, x, parts - 1):
                    yield [x, *rest]

    return np.array([np.bincount(w, minlength=total + 1)[1:] for w in ways(total, total, depth)], float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 300) -> np.ndarray:
    """``x >= 0`` that minimises ``|a @ x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-7 * max(1.0, float(b.sum())):
            break
        active[best] = True
        while True:
            solved = np.zeros_like(x)
            solved[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            negative = active & (solved <= 1e-12)
            if not negative.any():
                x = solved
                break
            step = np.min(x[negative] / np.maximum(x[negative] - solved[negative], 1e-300))
            x = x + min(1.0, float(step)) * (solved - x)
            dropped = active & (x <= 1e-12)
            active &= ~(dropped if dropped.any() else negative)
            x[~active] = 0
    return x


def pack_block(lengths: list[int], size: int = 4096, steps: int = 32, depth: int = 6) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of a block's documents once, without padding: each
    sequence is full, but for the last ones, whose lengths are powers of two."""
    step = size // steps
    sequences: list[list[Piece]] = []
    by_steps: list[list[Piece]] = [[] for _ in range(steps + 1)]
    for i, n in enumerate(lengths):
        full = n // size * size
        sequences += [[(i, at, size)] for at in range(0, full, size)]
        if n > full:
            by_steps[-(-(n - full) // step)].append((i, full, n - full))
    ways = fillings(steps, depth)
    repeats = non_negative_least_squares(ways, np.array([len(x) for x in by_steps[1:]], float))
    opened: list[list[Piece]] = []
    for k in np.argsort(-repeats):
        need = [(s + 1, int(c)) for s, c in enumerate(ways[:, k]) if c]
        for _ in range(round(repeats[k])):
            if any(len(by_steps[s]) < c for s, c in need):
                break
            opened.append([by_steps[s].pop() for s, c in need for _ in range(c)])
    rest = [piece for pieces in by_steps for piece in pieces]
    gap = sum(size - sum(p[2] for p in s) for s in opened)
    left = sum(p[2] for p in rest)
    while opened and left < gap:  # too little is left to fill the gaps: take the last ones apart
        pieces = opened.pop()
        tokens = sum(p[2] for p in pieces)
        rest += pieces
        gap, left = gap - (size - tokens), left + tokens

    def pour(into: list[Piece], room: int) -> None:
        while room:
            i, at, n = rest.pop()
            into.append((i, at, min(n, room)))
            if n > room:
                rest.append((i, at + room, n - room))
            room -= min(n, room)

    for s in opened:
        pour(s, size - sum(p[2] for p in s))
    sequences += opened
    left -= gap
    while left:
        room = size if left >= size else 1 << (left.bit_length() - 1)
        sequences.append([])
        pour(sequences[-1], room)
        left -= room
    return sequences


#: White space by Unicode. ``str.split()`` also splits at the four separators \x1c to \x1f, which are none.
SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
PUNCTUATION = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, for tokenizers that split at white
    space first: the ids of words seen before are looked up."""

    def __init__(self, definition: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        self._encode = tokenizer.encode_batch_fast
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self._ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._most, self._words, self._stems = most_words, {}, {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self._encode(texts, add_special_tokens=False)]

    def _ids_of_plain(self, words: list[str], together: int = 50) -> Iterator[bytes]:
        """The ids of words of letters alone, many at once: in some vocabularies tokens show where a word ends."""
        groups = [words[at : at + together] for at in range(0, len(words), together)]
        for group, ids in zip(groups, self._ids([" ".join(g) for g in groups]), strict=True):
            ends = ((np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1) * 4).tolist()
            if len(ends) == len(group) and ends[-1] == len(ids):
                yield from (ids[i:j] for i, j in zip([0, *ends], ends, strict=False))
            else:
                yield from self._ids(group)

    def _learn(self, words: list[str]) -> None:
        """Punctuation after a letter has tokens of its own, and case is ignored, so the spellings of a
        word share one entry."""
        plain, odd, split = set(), set(), []
        for w in words:
            bare = w.rstrip(PUNCTUATION)
            stem = bare.lower()
            if stem.isalpha() and (stem.isascii() or max(stem) < "ɐ"):
                plain.add(stem)
            elif stem and stem[-1].isalpha() and max(w) < "ɐ" and "<" not in w:  # as in <|endoftext|>
                odd.add(stem)
            else:
                bare = stem = w
                odd.add(w)
            split.append((w, stem, "" if bare is w else w[len(bare) :]))
        stems = self._stems
        new = [w for w in plain if w not in stems]
        stems.update(zip(new, self._ids_of_plain(new), strict=True))
        new = [w for w in odd | {end for *_, end in split} if w not in stems]
        stems.update(zip(new, self._ids(new), strict=True))
        known = self._words
        for w, stem, end in split:
            known[w] = stems[stem] + stems[end] if end else stems[stem]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._words) > self._most:
            self._words, self._stems = {}, {}
        split = [SPACE.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        known = self._words
        if new := [w for w in set().union(*split) if w not in known]:
            self._learn(new)
        look_up = known.__getitem__
        return [b"".join(map(look_up, words)) for words in split]


_LOADED: dict[int, WordTokenizer] = {}


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    size: int = 4096, block_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens, without padding.

    A document is its tokens followed by ``end_id``; a null or empty text is that id alone. Returns
    one row per piece of a document: ``id_col``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian unsigned
    32-bit). Sequences are full, except for those at the end of a block of about ``block_tokens``
    tokens, whose lengths are powers of two. Repeated rows are packed as documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def packed(ids: list, tokens: list[bytes], first: int) -> tuple[pd.DataFrame, int]:
        rows = []
        sequences = pack_block([len(t) // 4 for t in tokens], size)
        for sequence_id, pieces in enumerate(sequences, first):
            offset = 0
            for i, at, n in pieces:
                rows.append((ids[i], at, n, len(tokens[i]) // 4, sequence_id, offset, tokens[i][4 * at : 4 * (at + n)]))
                offset += n
        names = [id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pd.DataFrame(rows, columns=names), first + len(sequences)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(definition.value)
        if key not in _LOADED:
            _LOADED[key] = WordTokenizer(definition.value)
        next_id = TaskContext.get().partitionId() << 32
        ids, tokens, held = [], [], 0
        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"]]
            for at in range(0, len(texts), 500):
                new = [t + end for t in _LOADED[key].encode(texts[at : at + 500])]
                ids += batch["id"].iloc[at : at + 500].tolist()
                tokens += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    out, next_id = packed(ids, tokens, next_id)
                    yield out
                    ids, tokens, held = [], [], 0
        if ids:
            yield packed(ids, tokens, next_id)[0]

    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInPandas(pack, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, {PIECES}")
