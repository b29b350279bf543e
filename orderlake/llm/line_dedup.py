"""Removal of repeated passages with a distributed suffix array over word ids.

Every document is a sequence of word ids (hashes), and every word starts a suffix, so that a
passage is found wherever it stands, inside lines too. Suffixes are ranked by prefix doubling:
the rank of a suffix's first 2n words combines the ranks of its first n words and of the n
words after them. Ranks are hashes, so all tasks agree on them without exchanging tables, and
two ranks of overlapping parts name a prefix of any length.

Most suffixes are like no other, and those never enter the table. The smallest hash of a few
consecutive words marks the passage that they stand in, and equal passages have equal marks.
Only suffixes whose mark occurs at least twice are kept. Neighbouring suffixes mostly share their
mark. Where such a stretch is the same in every text that has its mark, its first suffix stands
for all of it, with a longer prefix.

Copies of a whole text need no suffixes: all but the first document of each text are set aside
at once, before suffixes are compared.

The suffix table is sorted over the cluster by rank, then by place in the corpus. Neighbours
that share a prefix of the wanted number of words form a longest-common-prefix interval: one
repeated passage. The first suffix of an interval is the passage's earliest place and stays;
the others are later copies. Together these cover every word of a longer common passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans.materialize import stored, stored_for_now

# Words end at ASCII white space.
WORD = re.compile(r"[^ \t\n\r\f\x0B]+")
# Where a passage stands: document, text and first word counted from 0.
PLACE = ["doc_id", "text_hash", "first"]
# Marks are hashes of so many words, or of one word where passages are shorter.
MARK_WORDS = 8
# Places of one mark are dealt into so many shares, which learn apart that it is repeated.
SHARES = 256
# Texts are read together up to about this many bytes.
SLICE_BYTES = 1 << 20
# Words of more bytes are hashed one by one.
LONG_WORD = 64
# Masks for the first 0 to 8 bytes of a number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ b >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(32)


def _slide(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The ``best`` (np.minimum or np.maximum) of every ``width`` consecutive values."""
    count, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values, span = best(values[:-span], values[span:]), 2 * span
    return best(values[:count], values[width - span :][:count])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many words every text has, and the hashes of all their words, taken from the texts' bytes at once."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    size = int(edges[-1] - edges[0])
    # Eight bytes more, so that eight can be read from any place on.
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(content, np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = (data != 32) & (data - np.uint8(9) > 4)
    inside[size:] = False
    starts, ends = inside.copy(), np.zeros_like(inside)
    starts[1:], ends[1:] = inside[1:] > inside[:-1], inside[1:] < inside[:-1]
    # Words also end where their text does.
    starts[edges] = inside[edges]
    inner = edges[edges > 0]
    ends[inner] = inside[inner - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    length = end - start
    eight = np.ndarray(size + 1, "<u8", data, strides=(1,))
    hashes = _mix(eight[start] & FIRST_BYTES[np.minimum(length, 8)], length.astype(np.uint64))
    longer = np.flatnonzero(length > 8)
    for at in range(8, LONG_WORD, 8):
        longer = longer[length[longer] > at]
        more = eight[start[longer] + at] & FIRST_BYTES[np.minimum(length[longer] - at, 8)]
        hashes[longer] = _mix(hashes[longer], more)
    for i in np.flatnonzero(length > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    return np.diff(np.searchsorted(start, edges)), hashes


class Passages:
    """The passages of ``least`` words in several texts, one from each word on that has so many after it.

    Words are numbered over all texts. ``start`` is a passage's first word, ``rank`` names its
    words and ``mark`` is the smallest hash of a few consecutive ones among them. Neighbours in
    one text with one mark are a stretch; ``stretch`` holds the first passage of each.
    """

    def __init__(self, texts: pa.Array, least: int):
        sizes, ranks = _word_hashes(texts)
        self.least = least
        self.text = np.repeat(np.arange(len(sizes)), sizes)
        self.offset = np.cumsum(sizes) - sizes
        self.count = count = max(0, len(ranks) - least + 1)
        self.start = np.flatnonzero(self.text[:count] == self.text[len(ranks) - count :])
        self.hashes, self.inside, span = ranks, least, 1
        if not len(self.start):
            self.rank = self.mark = ranks[:0]
            self.stretch = self.length = self.start
            return
        while 2 * span <= least:
            ranks = _mix(ranks[:-span], ranks[span:])
            span *= 2
            if span == MARK_WORDS:
                self.hashes, self.inside = ranks, least - span + 1
        self.rank = _mix(ranks[:count], ranks[least - span :][:count])[self.start]
        self.mark = _slide(np.minimum, self.hashes, self.inside)[self.start]
        text = self.text[self.start]
        self.stretch = np.flatnonzero(np.concatenate([[True], (self.mark[1:] != self.mark[:-1]) | (text[1:] != text[:-1])]))
        self.length = np.diff(np.append(self.stretch, len(self.start)))

    def keys(self, values: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Numbers that are equal where both the value and the text are."""
        return values ^ (texts.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    def marks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's marks: the mark, in how many places it marks a passage, a name of its first stretch, and the text."""
        if not len(self.start):
            return self.mark, self.start, self.mark, self.start
        # A place marks a passage if the largest mark of all passages around it is its own hash.
        around = np.zeros(self.count + 2 * (self.inside - 1), np.uint64)
        around[self.start + self.inside - 1] = self.mark
        places = np.flatnonzero(_slide(np.maximum, around, self.inside) == self.hashes)
        _, often = np.unique(self.keys(self.hashes[places], self.text[places]), return_counts=True)
        texts = self.text[self.start[self.stretch]]
        _, one = np.unique(self.keys(self.mark[self.stretch], texts), return_index=True)
        first, length = self.stretch[one], self.length[one]
        name = _mix(_mix(self.rank[first], self.rank[first + length - 1]), length.astype(np.uint64))
        return self.mark[first], often, name, texts[one]

    def with_marks(self, marks: pa.ListArray) -> np.ndarray:
        """Which stretches have one of the ``marks`` listed for their text."""
        values = marks.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        texts = np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy(zero_copy_only=False))
        return np.isin(self.keys(self.mark[self.stretch], self.text[self.start[self.stretch]]), self.keys(values, texts))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of bounded size; a longer text makes a part of its own."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _marks(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """Every mark of every document, how often the document has it, and what its first stretch is."""
    marks, often, names, texts = Passages(batch.column("text"), least).marks()
    return pa.RecordBatch.from_arrays(
        [pa.array(marks.view(np.int64)), pa.array(often.astype(np.int64)), pa.array(names.view(np.int64)),
         *(batch.column(c).take(pa.array(texts)) for c in PLACE[:2])],
        names=["mark", "n", "stretch", *PLACE[:2]],
    )


def _suffixes(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """One suffix for each stretch marked by one of ``alike``, all suffixes for those marked by one of ``apart``."""
    found = Passages(batch.column("text"), least)
    alike = found.with_marks(batch.column("alike"))
    whole = found.stretch[alike]
    single = np.flatnonzero(np.repeat(found.with_marks(batch.column("apart")), found.length))
    chosen = np.concatenate([whole, single])
    words = np.concatenate([found.length[alike] + least - 1, np.full(len(single), least)])
    texts = found.text[found.start[chosen]]
    start = found.start[chosen] - found.offset[texts]
    return pa.RecordBatch.from_arrays(
        [pa.array(found.rank[chosen].view(np.int64)), *(batch.column(c).take(pa.array(texts)) for c in PLACE[:2]),
         pa.array(start.astype(np.int32)), pa.array(words.astype(np.int32))],
        names=["rank", *PLACE, "words"],
    )


def _later_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From one sorted part of the suffix table: later copies, the first row and the last rank.

    Whether the first row is a copy depends on the part before, so it is told apart as ``head``.
    """
    part, opening = TaskContext.get().partitionId(), None
    for rows in batches:
        if not len(rows):
            continue
        if opening is None:
            yield rows.head(1).assign(kind="head", part=part)
            opening = rows.head(1)
        rows = pd.concat([opening, rows], ignore_index=True)
        rank = rows["rank"].to_numpy()
        fresh = np.concatenate([[True], rank[1:] != rank[:-1]])
        origin = np.maximum.accumulate(np.where(fresh, np.arange(len(rows)), 0))
        doc, text, first = (rows[c].fillna(-1).to_numpy() for c in PLACE)
        last = first + rows["words"].to_numpy() - 1
        within = (doc == doc[origin]) & (text == text[origin])
        later = ~within | (first != first[origin])
        opening = rows.iloc[[origin[-1]]]
        # Where a text repeats itself without a break, the words of the first copy stay.
        start = np.where(within, np.maximum(first, last[origin] + 1), first).astype(np.int32)
        # Copies need no rank any more, and most have one length: such columns take hardly any room.
        yield rows.assign(rank=0, first=start, words=last - start + 1, kind="copy", part=part)[later]
    if opening is not None:
        yield opening.assign(kind="tail", part=part)


def later_copies(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash: the documents whose whole text one of smaller doc_id (null last) has too."""
    # A second hash keeps texts apart that share the first.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64(F.lit(1), "text").alias("check"))
    texts = stored(texts.where("text IS NOT NULL").distinct().withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))), "text-hashes")
    key = ["text_hash", "check"]
    firsts = texts.groupBy(*key).agg(F.min("doc_id").alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    # The copies of one text are dealt into shares, which learn its first document apart.
    shares = texts.select(*key, "share").distinct().join(firsts, key)
    return texts.join(shares, [*key, "share"]).where(~F.col("doc_id").eqNullSafe(F.col("origin"))).select("doc_id", "text_hash")


def repeated_runs(docs: DataFrame, copies: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, text_hash, first, words: passages of ``docs`` (doc_id, text) that repeat earlier ones.

    Each has ``min_words`` words or more; passages may overlap, and together cover all that is repeated.

    Documents in ``copies`` (see ``later_copies``) are left out.
    """
    source = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    schema = f"rank long, doc_id {id_type}, text_hash long, first int, words int"

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(_slices, batches)):
            yield _marks(part, min_words)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(map(_slices, batches)):
            yield _suffixes(part, min_words)

    marked = source.mapInArrow(marks, f"mark long, n long, stretch long, doc_id {id_type}, text_hash long")
    aside = copies.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    marked = marked.join(aside, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_anti")
    marked = marked.withColumn("share", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SHARES)))
    with stored_for_now(marked, "passage-marks") as marked:
        # Stretches that are equal in all texts, and stand once in each, need one suffix each.
        alike = (F.max("n") == 1) & (F.min("stretch") == F.max("stretch"))
        repeated = marked.groupBy("mark").agg(F.sum("n").alias("n"), alike.alias("alike")).where("n > 1").drop("n")
        shares = marked.select("mark", "share").distinct().join(repeated, "mark")
        wanted = marked.join(shares, ["mark", "share"]).groupBy("doc_id", "text_hash").agg(
            F.collect_set(F.when(F.col("alike"), F.col("mark"))).alias("alike"),
            F.collect_set(F.when(~F.col("alike"), F.col("mark"))).alias("apart"),
        )
        wanted = wanted.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
        table = source.join(wanted, same).select(*source.columns, "alike", "apart").mapInArrow(suffixes, schema)
        order = [F.col("rank"), F.col("doc_id").asc_nulls_last(), F.col("text_hash"), F.col("first")]
        with stored_for_now(table, "line-suffixes") as table:
            # Equal runs of one document stay in one part, so that overlapping ones meet there.
            array = table.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
            found = stored(array.mapInPandas(_later_copies, schema + ", kind string, part int"), "line-copies")
    # Two rows per part of the sorted table.
    edges = found.where("kind <> 'copy'").select("part", "kind", "rank").collect()
    heads = {r["part"]: r["rank"] for r in edges if r["kind"] == "head"}
    tails = {r["part"]: r["rank"] for r in edges if r["kind"] == "tail"}
    parts = sorted(heads)
    continued = [b for a, b in zip(parts, parts[1:]) if tails[a] == heads[b]]
    is_copy = (F.col("kind") == "copy") | ((F.col("kind") == "head") & F.col("part").isin(continued))
    return found.where(is_copy).select(*PLACE, "words")


def _without_words(text: str, first: np.ndarray, last: np.ndarray) -> str:
    spans = [word.span() for word in WORD.finditer(text)]
    depth = np.zeros(len(spans) + 1, dtype=np.int64)
    np.add.at(depth, first, 1)
    np.add.at(depth, last + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False)).tolist()
    left, at = "", 0
    for start, end in zip(edges[::2], edges[1::2]):
        before = text[spans[start - 1][1] : spans[start][0]] if start else ""
        left += text[at : spans[start - 1][1]] if start else ""
        at = spans[end][0] if end < len(spans) else len(text)
        after = text[spans[end - 1][1] : at]
        # What is left of different lines stays on different lines.
        if start and end < len(spans):
            left += after if "\n" in after and "\n" not in before else before
    return left + text[at:]


def _cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """``texts`` without the passages in ``cuts``: each a number, the first word above 32 bits for how many there are."""
    left = lambda text, cut: _without_words(text, cut >> 32, (cut >> 32) + (cut & 0xFFFFFFFF) - 1)
    return pd.Series([None if t is None else left(t, c) for t, c in zip(texts, cuts)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_words: int = 50, least_left: int = 0) -> DataFrame:
    """``docs`` with all its columns; later copies of passages of ``min_words`` or more are cut from ``text``.

    Of a text that loses passages, a rest of fewer than ``least_left`` words goes too: of a copy
    with a changed word, only that word and its neighbours would stay.

    The earliest copy stays: that in the smallest doc_id (null last), then in the first place. It
    also stays whole where the copies of one text overlap, as in a line repeated many times.
    Passages are equal if their words are; white space inside goes with them. A text of nothing
    but later copies becomes empty; null and empty texts stay as they are. Rows that repeat
    both doc_id and text count as one document.
    """
    copies = stored(later_copies(docs), "later-copies")
    runs = repeated_runs(docs, copies, min_words)
    # A set of numbers takes less room and time than one of pairs. A document's runs lie all over the
    # sorted table, so they are brought together before sets are made of them.
    span = F.shiftleft(F.col("first").cast("long"), 32) + F.col("words")
    runs = runs.select("doc_id", "text_hash", span.alias("span")).repartition("doc_id", "text_hash")
    cuts = runs.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("cut"))
    cuts = cuts.unionByName(copies.withColumn("cut", F.lit(None))).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    # As one column, the rows keep their names apart from those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    text = F.col("row.text")
    joined = rows.join(cuts, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left")
    cut = F.pandas_udf(_cut, "string")(F.when(F.col("cut").isNotNull(), text), F.col("cut"))
    words = lambda of: F.regexp_count(of, F.lit(WORD.pattern))
    joined = joined.select("row", "_hash", "cut", cut.alias("_left"))
    left = (
        F.when(F.col("_hash").isNull(), text)
        .when(F.col("cut").isNull(), F.when(words(text) >= min_words, F.lit("")).otherwise(text))
        .when(words(F.col("_left")) < least_left, F.lit(""))
        .otherwise(F.col("_left"))
    )
    return joined.select(*[left.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
