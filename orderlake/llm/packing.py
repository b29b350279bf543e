"""Packing documents into training sequences by conflict-constrained best fit.

A bin is a sequence of fixed capacity. Open bins are ordered by what is left of them, and
each carries two bitmaps: the sources and the clusters of duplicates it already holds. A
document goes to the tightest bin that has room and shares neither with it; where the
tightest one conflicts, the search moves on to its successor. So no sequence repeats a text
or is filled from a single source.

Documents are dealt evenly by hash into blocks of bounded size, which tasks pack one by one.
Only identifiers and lengths travel, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.simhash_dedup import near_duplicate_groups

# A document longer than a bin is cut into pieces; full ones make bins of their own.
SCHEMA = "bin string, doc_id {id}, piece int, start long, length long"


class OpenBins:
    """Bins in order of residual capacity, with bitmaps of the sources and clusters inside."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.residuals: list[int] = []
        self.bins: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.count = 0

    def place(self, length: int, source: int, cluster: int) -> int:
        """The number of the tightest compatible bin, or of a new one."""
        at = bisect_left(self.residuals, length)
        while at < len(self.residuals):
            residual = self.residuals[at]
            for maps, numbers in self.bins[residual].items():
                if not (maps[0] & source or maps[1] & cluster):
                    number = numbers.pop()
                    if not numbers:
                        del self.bins[residual][maps]
                    if not self.bins[residual]:
                        del self.bins[residual]
                        del self.residuals[at]
                    return self._add(number, residual - length, maps[0] | source, maps[1] | cluster)
            at += 1
        self.count += 1
        return self._add(self.count - 1, self.capacity - length, source, cluster)

    def _add(self, number: int, residual: int, sources: int, clusters: int) -> int:
        if residual:
            if residual not in self.bins:
                insort(self.residuals, residual)
                self.bins[residual] = {}
            self.bins[residual].setdefault((sources, clusters), []).append(number)
        return number


def pack_block(block: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one block, longest documents first: doc_id, piece, start, length and bin number."""
    block = block.sort_values(["length", "doc_id"], ascending=[False, True], kind="stable")
    bits = [1 << code for code in range(len(block))]
    sources, clusters = (pd.factorize(block[c])[0] for c in ("source", "cluster"))
    # Null sources and clusters conflict with nothing; only clusters met twice need a bit.
    repeated = pd.Series(clusters).duplicated(keep=False).to_numpy() & (clusters >= 0)
    dense = pd.factorize(pd.Series(clusters).where(repeated))[0]
    bins, out = OpenBins(capacity), []
    rests = []
    for row, (doc_id, length) in enumerate(zip(block["doc_id"], block["length"])):
        full = length // capacity
        for piece in range(full):
            out.append((doc_id, piece, piece * capacity, capacity, bins.count))
            bins.count += 1
        if length % capacity or not length:
            rests.append((length % capacity, row, doc_id, full))
    for length, row, doc_id, piece in sorted(rests, key=lambda r: (-r[0], r[1])):
        source = bits[sources[row]] if sources[row] >= 0 else 0
        cluster = bits[dense[row]] if dense[row] >= 0 else 0
        out.append((doc_id, piece, piece * capacity, length, bins.place(length, source, cluster)))
    return pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "bin"])


def best_fit_pack(items: DataFrame, capacity: int, block_rows: int = 5000) -> DataFrame:
    """bin, doc_id, piece, start, length for ``items`` (doc_id, length, source, cluster).

    A document longer than ``capacity`` is cut into pieces that follow each other from
    ``start``; every other one is placed whole. Two pieces in a bin never share a source or a
    cluster; null sources and clusters conflict with nothing. Items of length null or 0 take
    no room but are placed too. Repeated rows are placed each. ``block_rows`` bounds what is
    packed at once, not what is packed.
    """
    items = items.select("doc_id", F.coalesce("length", F.lit(0)).cast("long").alias("length"), "source", "cluster")
    blocks = max(1, -(-items.count() // block_rows))
    # Sorted rows make the same blocks again when a lost task is repeated.
    dealt = items.repartition(blocks, F.xxhash64("doc_id", "cluster", "length")).sortWithinPartitions(*items.columns)
    kind = items.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, len(batch), block_rows):
                packed = pack_block(batch.iloc[first : first + block_rows], capacity)
                packed["bin"] = f"{part}-{number}-" + packed["bin"].astype(str)
                number += 1
                yield packed[["bin", "doc_id", "piece", "start", "length"]]

    return dealt.mapInPandas(pack, SCHEMA.format(id=kind))


def text_items(docs: DataFrame) -> DataFrame:
    """doc_id, length in UTF-8 bytes, source and cluster of exact copies for ``docs`` (doc_id, text, source).

    Bytes are the tokens of a byte-level model. Copies are texts that agree but for letter
    case and whatever isn't a letter or digit.
    """
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")
    return docs.select("doc_id", F.octet_length("text").alias("length"), "source", F.xxhash64(plain).alias("cluster"))


def near_copy_items(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Like ``text_items``, but the documents of one SimHash group are one cluster.

    So near copies with a few changed words don't share a sequence either. Texts without words
    are in no cluster. Meant for documents from which near copies have not been removed.
    """
    sized = docs.select("doc_id", "text", "source", F.octet_length("text").alias("length"))
    groups = near_duplicate_groups(sized, shingle_words, max_bits, keep=("length", "source"))
    name = F.coalesce(F.col("component_id").cast("string"), "fingerprint")
    cluster = F.when(F.col("fingerprint") != "0" * 16, F.xxhash64(name))
    return groups.select("doc_id", "length", "source", cluster.alias("cluster"))
