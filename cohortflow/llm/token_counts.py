"""Count the tokens of texts by merging whole batches of words at once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .tokenizer_file import load_tokenizer, read_tokenizer

# Words kept in a task's memory; a full cache starts anew.
WORDS_KEPT = 500_000
UNMERGEABLE = np.iinfo(np.int64).max


class MergeTable:
    """Byte-pair merges as sorted arrays: pair, rank and product."""

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        self.vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = max(self.vocab.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if len({a + b for a, b in merges}) != len(merges):
            raise ValueError("a token has several merges; equal pairs can't be merged at once")
        left, right, product = (
            np.array([self.vocab[t] for t in tokens], np.int64)
            for tokens in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])
        )
        pairs = left * self.size + right
        self.rank = np.argsort(pairs)
        self.pairs, self.product = pairs[self.rank], product[self.rank]

    def symbols(self, piece: str) -> list[int]:
        """A pre-token's characters as ids, the last one with the word end."""
        return [*(self.vocab[c] for c in piece[:-1]), self.vocab[piece[-1] + self.suffix]]

    def merged_sizes(self, pieces: list[str]) -> np.ndarray:
        """How many symbols of each pre-token are left after all merges.

        The symbols of all pre-tokens lie in one array.  Every round finds the
        pair of lowest rank in each pre-token and merges all its occurrences
        from the left; pre-tokens without a pair leave the array.
        """
        rows = [self.symbols(p) for p in pieces]
        sizes = np.array([len(r) for r in rows], np.int64)
        symbols = np.fromiter((s for r in rows for s in r), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(rows)), sizes)
        while len(symbols):
            place, rank = self._pairs(symbols, owner)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            sizes[owner[starts]] = lengths
            merge = (rank == best) & (rank != UNMERGEABLE)
            merge &= _every_other(merge)
            symbols = np.where(merge, self.product[place], symbols)
            stay = ~np.r_[False, merge[:-1]] & (best != UNMERGEABLE)
            symbols, owner = symbols[stay], owner[stay]
        return sizes

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol and the next one: place in the table, and rank."""
        pair = symbols * self.size + np.r_[symbols[1:], 0]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[place] == pair) & np.r_[owner[1:] == owner[:-1], False]
        return place, np.where(known, self.rank[place], UNMERGEABLE)


def _every_other(marks: np.ndarray) -> np.ndarray:
    """True at the first, third, ... mark of each run of marks: pairs that
    overlap, as in "aaa", can't both be merged."""
    index = np.arange(len(marks))
    first = np.maximum.accumulate(np.where(marks & ~np.r_[False, marks[:-1]], index, 0))
    return (index - first) % 2 == 0


class WordCounter:
    """Token counts of words between white space, kept for later texts."""

    def __init__(self, content: str):
        self.tokenizer, self.table = load_tokenizer(content), MergeTable(content)
        special = [t["content"] for t in json.loads(content)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) if special else r"(?!)")
        self.counts: dict[bytes, int] = {}

    def _pieces(self, word: bytes) -> tuple[int, list[str]]:
        """The special tokens in a word, and the pre-tokens between them."""
        text = word.decode()
        parts = self.special.split(text)
        normal = (self.tokenizer.normalizer.normalize_str(p) for p in parts if p)
        return len(parts) - 1, [p for n in normal for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(n)]

    def count(self, texts) -> list[int]:
        """Tokens of each text."""
        if len(self.counts) >= WORDS_KEPT:
            self.counts.clear()
        split = [(t or "").encode().split() for t in texts]
        new = list({w for words in split for w in words}.difference(self.counts))
        parts = [self._pieces(w) for w in new]
        pieces = list({p for _, ps in parts for p in ps})
        size = dict(zip(pieces, self.table.merged_sizes(pieces).tolist(), strict=True))
        self.counts.update(zip(new, (n + sum(map(size.__getitem__, ps)) for n, ps in parts), strict=True))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of each whole text, as its tokenizer gives them
    without added special tokens.

    ``tokenizer`` is the path of a tokenizers file with a byte-pair model
    whose words end at white space.  Special strings inside a text count as
    one token.  Null and empty texts have none.
    """
    content = read_tokenizer(tokenizer)

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(content)
        for texts in batches:
            groups = (texts[i : i + 500] for i in range(0, len(texts), 500))
            yield pd.Series([n for group in groups for n in counter.count(group)], dtype="int64")

    return counts(text)
