"""Quality rules: word statistics and compression bands.

Repetitive text compresses too well, and random or encoded text hardly at all. Each document
is compressed whole and in chunks of fixed size with zstandard. The whole document's ratio
must lie in the band for its length, since longer texts compress better, and at most a share
of its chunks may leave the chunk band, so that a long document can't hide a bad part.

Letters beyond ASCII take two or three bytes, of which the first hardly change within a script
and compress away. The highest ratios therefore rise with the bytes per character. The lowest
ones don't: scripts of many signs, such as Chinese, compress no better than Latin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
# The bytes of a UTF-8 character after its first.
FURTHER = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class CompressionBands:
    """Limits for the ratio of UTF-8 bytes to compressed bytes.

    ``whole`` has (bytes up to, lowest, highest ratio, rise) in order of length. Texts of up to
    512 bytes have no lowest ratio, as the frame's own bytes weigh too much there. The highest
    ratio holds for one byte per character and grows by the share ``rise`` for each further one.
    """

    level: int = 3
    whole: tuple[tuple[float, float, float, float], ...] = (
        (512, 0.0, 2.2, 0.3),
        (2048, 1.3, 2.6, 0.42),
        (8192, 1.4, 3.0, 0.47),
        (float("inf"), 1.45, 3.5, 0.5),
    )
    chunk_bytes: int = 2048
    chunk_low: float = 1.3
    chunk_high: float = 3.0
    chunk_rise: float = 0.42
    odd_chunk_share: float = 0.25


@dataclass(frozen=True)
class WordRules:
    """A document fails below ``min_words``, or if more than this percentage of its words
    stand in a window of three words that the text repeats."""

    min_words: int = 50
    repeat_percent: int = 50


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three consecutive words found at least twice."""
    if len(words) < 4:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    size = int(codes.max()) + 1
    pairs = np.unique(codes[:-1] * size + codes[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * size + codes[2:], return_inverse=True, return_counts=True)
    repeated = count[window] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift : shift + len(repeated)] |= repeated
    return int(inside.sum())


def highest_ratio(raw: bytes, high: float, rise: float) -> float:
    """The highest ratio for a text whose limit is ``high`` at one byte per character."""
    return high * (1 + rise * (len(raw) / max(1, len(raw.translate(None, FURTHER))) - 1))


def odd_chunk_share(raw: bytes, compressor: zstandard.ZstdCompressor, bands: CompressionBands) -> float:
    """The share of chunks outside the chunk band; a rest of under half a chunk joins no chunk."""
    size = bands.chunk_bytes
    chunks = [raw[i : i + size] for i in range(0, len(raw) - size // 2, size)]
    ratios = [(len(c) / len(compressor.compress(c)), highest_ratio(c, bands.chunk_high, bands.chunk_rise)) for c in chunks]
    return sum(not bands.chunk_low <= r <= high for r, high in ratios) / max(1, len(ratios))


def measure(text: str | None, compressor: zstandard.ZstdCompressor, bands: CompressionBands, rules: WordRules) -> tuple:
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = repeated_window_words(words)
    failed = len(words) < rules.min_words or 100 * repeated > rules.repeat_percent * len(words)
    ratio = len(raw) / len(compressor.compress(raw))
    low, high, rise = next(limits for most, *limits in bands.whole if len(raw) <= most)
    odd = odd_chunk_share(raw, compressor, bands)
    kept = not failed and low <= ratio <= highest_ratio(raw, high, rise) and odd <= bands.odd_chunk_share
    word_chars = len(text) - (len(raw) - sum(map(len, words)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated, failed, kept, ratio, odd


FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "odd_chunks")
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, odd_chunks double"
)


def quality_column(text: Column, bands: CompressionBands | None = None, rules: WordRules | None = None) -> Column:
    """A struct of the statistics and verdicts of one text; a null text counts as empty."""
    bands, rules = bands or CompressionBands(), rules or WordRules()

    @F.pandas_udf(SCHEMA)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        for texts in batches:
            yield pd.DataFrame([measure(t, compressor, bands, rules) for t in texts], columns=FIELDS)

    return measured(text)


def quality_report(docs: DataFrame, bands: CompressionBands | None = None, rules: WordRules | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its word statistics, ratios and verdict.

    Words end at ASCII white space. n_dup_lines counts lines with a word that equal an
    earlier line, n_repeat_words the words in repeated windows of three. ``kept`` is false
    where the word rules fail (base_failed) or a ratio leaves its band. Null and empty texts
    have no words and fail. Repeated rows are judged alike; other columns are ignored.
    """
    return docs.select("doc_id", quality_column(F.col("text"), bands, rules).alias("m")).select("doc_id", "m.*")


def keep_good(docs: DataFrame, bands: CompressionBands | None = None, rules: WordRules | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the quality rules keep."""
    return docs.where(quality_column(F.col("text"), bands, rules)["kept"])
