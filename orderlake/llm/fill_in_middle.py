"""Fill-in-the-middle training texts, cut at word boundaries by a wavelet matrix.

A text is cut into prefix, middle and suffix, and the parts are written in another order with
marks in front of them, so that a model learns to fill the gap. Every byte of a batch of texts
gets a class: does it continue a code point, does it belong to a word, does a word byte follow?
A wavelet matrix over these classes answers how often a class occurs before a place. Such ranks
add up to the number of word ends and of code points, and bisection on them finds the place
after a given number of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTINUES, IN_WORD, WORD_FOLLOWS = 4, 2, 1
WORD_ENDS = (IN_WORD, CONTINUES | IN_WORD)
CONTINUATIONS = (CONTINUES | IN_WORD, CONTINUES | IN_WORD | WORD_FOLLOWS)
# Texts are indexed together up to about this many bytes; a longer one alone.
SLICE_BYTES = 4 << 20
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class MiddleConfig:
    """Of 100 texts, ``rate`` are cut, and of 100 cut ones ``suffix_first`` start with the suffix."""

    seed: int = 42
    rate: int = 50
    suffix_first: int = 80


class WaveletMatrix:
    """Counts of small symbols before any place, for symbols of ``bits`` bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(packed) // 8 + 1, dtype="<u8")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((level, words, before, len(symbols) - int(before[-1])))
            ones = ones.view(bool)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``places``."""
        start, end = np.zeros_like(places), places
        for level, words, before, zeros in self.levels:
            s, e = self._ones(words, before, start), self._ones(words, before, end)
            start, end = (zeros + s, zeros + e) if symbol >> level & 1 else (start - s, end - e)
        return end - start

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class TextIndex:
    """Word ends and code points of several texts, counted from the start of each."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        octets = np.frombuffer(b"".join(texts), dtype=np.uint8)
        in_word = (octets != 32) & ((octets < 9) | (octets > 13))
        follows = np.zeros_like(in_word)
        follows[:-1] = in_word[1:]
        follows[self.ends[sizes > 0] - 1] = False
        classes = ((octets & 0xC0) == 0x80) * np.uint8(CONTINUES) | in_word * np.uint8(IN_WORD) | follows
        self.matrix = WaveletMatrix(classes.astype(np.uint8), 3)
        self.words = self._count(WORD_ENDS, self.ends)
        # White space after the last word is a unit of its own.
        rest = np.zeros(len(texts), dtype=np.int64)
        rest[sizes > 0] = ~in_word[self.ends[sizes > 0] - 1]
        self.units = self.words + rest

    def _count(self, classes: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) - self.matrix.rank(c, self.starts) for c in classes)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place in each text after so many ``units``, in bytes from its start."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self._count(WORD_ENDS, middle) >= units
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return np.where(units > self.words, self.ends, low) - self.starts

    def code_points(self, places: np.ndarray) -> np.ndarray:
        """The number of code points before a place of each text."""
        return places - self._count(CONTINUATIONS, self.starts + places)


def _draws(seed: int, doc_id: object) -> np.ndarray:
    """Four whole numbers of 32 bits, the same for a document on every run."""
    known = "" if pd.isna(doc_id) else str(int(doc_id)) if isinstance(doc_id, (float, np.floating)) else str(doc_id)
    return np.frombuffer(hashlib.sha256(f"{seed}:{known}".encode()).digest()[:16], dtype=">u4").astype(np.int64)


def rearranged(texts: list[str | None], doc_ids: list, config: MiddleConfig) -> pd.DataFrame:
    """The columns of ``RESULT`` for each text."""
    encoded = [(t or "").encode() for t in texts]
    index = TextIndex(encoded)
    draws = np.array([_draws(config.seed, d) for d in doc_ids], dtype=np.int64).reshape(-1, 4)
    cuts = draws[:, :2] % (index.units + 1)[:, None]
    first, second = index.after(cuts.min(axis=1)), index.after(cuts.max(axis=1))
    first_chars, second_chars = index.code_points(first), index.code_points(second)
    forms, outputs = [], []
    for text, a, b, (_, _, cut, order) in zip(encoded, first.tolist(), second.tolist(), draws.tolist()):
        marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
        if not text or marked or cut % 100 >= config.rate:
            forms.append("plain")
            outputs.append(text.decode())
            continue
        prefix, middle, suffix = (part.decode() for part in (text[:a], text[a:b], text[b:]))
        spm = order % 100 < config.suffix_first
        forms.append("spm" if spm else "psm")
        parts = [SUFFIX, suffix, PREFIX, prefix] if spm else [PREFIX, prefix, SUFFIX, suffix]
        outputs.append("".join([*parts, MIDDLE, middle]))
    plain = np.array([f == "plain" for f in forms], dtype=bool)
    return pd.DataFrame({
        "n": index.units,
        "form": forms,
        "prefix_chars": pd.Series(first_chars, dtype="Int64").mask(plain),
        "middle_chars": pd.Series(second_chars - first_chars, dtype="Int64").mask(plain),
        "output": outputs,
    })


def fill_in_middle(docs: DataFrame, config: MiddleConfig | None = None) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars, output for every row of ``docs`` (doc_id, text).

    n counts the words of a text, with trailing white space as one more. ``form`` is plain (the
    text as it is), psm (prefix, suffix, middle) or spm (suffix, prefix, middle); the two lengths
    are in code points, null for plain texts. Null and empty texts and texts that hold one of
    the marks stay plain. The cuts follow from doc_id alone, so repeated rows give the same
    result; rows without one are all cut alike. Other columns are ignored.
    """
    config = config or MiddleConfig()

    @F.pandas_udf(RESULT)
    def middle(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, doc_ids in batches:
            part = texts.str.len().fillna(0).cumsum() // SLICE_BYTES
            slices = [rearranged(t.tolist(), doc_ids[t.index].tolist(), config) for _, t in texts.groupby(part)]
            yield pd.concat(slices, ignore_index=True) if slices else rearranged([], [], config)

    return docs.select("doc_id", middle("text", F.col("doc_id").cast("string")).alias("cut")).select("doc_id", "cut.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, put together from its output and form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )
