"""Reading printed pages: bitmaps cut into letter cells, each read as the closest letter.

The printer sets every letter in a cell of 7 x 16 dots, lines directly below each other. Where
the grid begins differs from page to page, so the position is taken at which most cells equal
a letter exactly. Stray dots then only have to leave a cell closer to its own letter than to
any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_WIDTH, CELL_HEIGHT = 7, 16
# A printer has some hundred letters; they are sent to every task.
MOST_LETTERS = 10_000
BITMAP = re.compile(rb"P4\s+(?:#[^\n]*\n\s*)*(\d+)\s+(?:#[^\n]*\n\s*)*(\d+)\s")
_HALVES = (np.uint64(1) << (np.uint64(CELL_WIDTH) * np.arange(CELL_HEIGHT // 2 - 1, -1, -1, dtype=np.uint64)))


def _packed(rows: np.ndarray) -> np.ndarray:
    """Cells as two 56-bit numbers each, from the 7-bit numbers of their 16 rows (last axis)."""
    rows = rows.astype(np.uint64)
    half = CELL_HEIGHT // 2
    return np.stack([(rows[..., :half] * _HALVES).sum(-1), (rows[..., half:] * _HALVES).sum(-1)], axis=-1)


def _keys(cells: np.ndarray) -> np.ndarray:
    """One number per cell, to look many up at once."""
    return cells[..., 0] * np.uint64(0x9E3779B97F4A7C15) ^ cells[..., 1]


class Letters:
    """The printer's letters: their characters and, row by row from the top, their dots."""

    def __init__(self, characters: list[str], dots: list[list[int]]):
        self.characters = np.array(characters, dtype=object)
        self.cells = _packed(np.array(dots, dtype=np.uint64).reshape(-1, CELL_HEIGHT))
        self.inked = _keys(self.cells[self.cells.any(axis=1)])

    def closest(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letter of fewest differing dots for each cell, and how many differ."""
        distinct, place = np.unique(cells.reshape(-1, 2), axis=0, return_inverse=True)
        differing = np.bitwise_count(distinct[:, None] ^ self.cells[None]).sum(axis=2)
        best = differing.argmin(axis=1)
        shape, place = cells.shape[:-1], place.reshape(-1)
        return self.characters[best][place].reshape(shape), differing.min(axis=1)[place].reshape(shape)


def bitmap_dots(content: bytes | None) -> np.ndarray | None:
    """The dots of a binary portable bitmap, 1 for ink; None if it isn't a whole one."""
    header = BITMAP.match(content or b"")
    if not header:
        return None
    width, height = int(header[1]), int(header[2])
    row_bytes = -(-width // 8)
    data = np.frombuffer(content, dtype=np.uint8, offset=header.end())
    if not width or len(data) < row_bytes * height:
        return None
    return np.unpackbits(data[: row_bytes * height].reshape(height, row_bytes), axis=1)[:, :width]


def page_cells(dots: np.ndarray, letters: Letters) -> np.ndarray:
    """The page's cells (lines x columns x 2) at the position where most of them are letters."""
    height, width = dots.shape
    dots = np.pad(dots, ((0, 2 * CELL_HEIGHT), (0, 2 * CELL_WIDTH)))
    weights = 1 << np.arange(CELL_WIDTH - 1, -1, -1)
    lines, columns = -(-height // CELL_HEIGHT), -(-width // CELL_WIDTH)
    best, most = None, -1
    for left in range(CELL_WIDTH):
        rows = dots[:, left : left + columns * CELL_WIDTH].reshape(len(dots), columns, CELL_WIDTH) @ weights
        for top in range(CELL_HEIGHT):
            block = rows[top : top + lines * CELL_HEIGHT].reshape(lines, CELL_HEIGHT, columns)
            cells = _packed(block.transpose(0, 2, 1))
            known = np.isin(_keys(cells), letters.inked).sum()
            if known > most:
                best, most = cells, known
    return best


def read_page(content: bytes | None, letters: Letters) -> tuple[str | None, int | None]:
    """The text of a page without its margins, and how many dots differ from the letters read."""
    dots = bitmap_dots(content)
    if dots is None:
        return None, None
    characters, differing = letters.closest(page_cells(dots, letters))
    lines = ["".join(line).rstrip() for line in characters.tolist()]
    margin = min((len(line) - len(line.lstrip()) for line in lines if line), default=0)
    return "\n".join(line[margin:] for line in lines).strip("\n"), int(differing.sum())


def printer_letters(glyphs: DataFrame) -> Letters:
    """Letters from a table of ``character`` and ``dots`` (16 numbers of 7 bits, from the top)."""
    rows = glyphs.select("character", "dots").orderBy("character").limit(MOST_LETTERS + 1).collect()
    if len(rows) > MOST_LETTERS:
        raise ValueError(f"a printer has at most {MOST_LETTERS} letters")
    return Letters([r["character"] for r in rows], [r["dots"] for r in rows])


def read_pages(pages: DataFrame, glyphs: DataFrame) -> DataFrame:
    """``pages`` (content, ...) with the printed ``page_text`` and ``stray_dots`` instead of the bitmap.

    Both are null where the content isn't a whole bitmap.
    """
    letters = printer_letters(glyphs)

    @F.pandas_udf("page_text string, stray_dots int")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for contents in batches:
            found = [read_page(content, letters) for content in contents]
            yield pd.DataFrame({"page_text": [text for text, _ in found], "stray_dots": pd.array([n for _, n in found], dtype="Int32")})

    kept = [c for c in pages.columns if c != "content"]
    return pages.select(*kept, read("content").alias("_read")).select(*kept, "_read.*")
