"""Byte-level BPE encoding and decoding with recursive SQL in each partition.

Spark splits texts into the pieces that the tokenizer treats on their own. Each task encodes
the distinct pieces it meets in an in-process DuckDB: a piece is one row per token and
position, every pass joins neighbouring tokens with the merge table and contracts the
leftmost pair of lowest rank, and the recursion ends when no pair can be merged. Ordered
aggregation over the vocabulary turns token ids back into bytes.

All places where a piece repeats its lowest pair are contracted in the same pass, from the
left and without overlap. That equals contracting one at a time, because a token made in
between can only take part in merges of higher rank; long runs of one sign thus need few passes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of the rank files, with white space spelled out as Java needs it.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)

ENCODE_SQL = """
WITH RECURSIVE step(piece, pos, token, open) AS (
    SELECT piece, pos, token, true FROM start
  UNION ALL (
    WITH pairs AS MATERIALIZED (
      SELECT t.piece, t.pos, t.token, m.merged
      FROM (
        SELECT piece, pos, token,
               CASE WHEN lead(piece) OVER () = piece THEN token * 1048576 + lead(token) OVER () END AS pair
        FROM step WHERE open
      ) t LEFT JOIN merges m ON m.pair = t.pair
    ),
    lowest AS (SELECT piece, min(merged) AS merged FROM pairs GROUP BY piece),
    hits AS (
      SELECT p.*, l.merged IS NOT NULL AS open, row_number() OVER () AS line,
             coalesce(p.merged = l.merged, false) AS hit
      FROM pairs p JOIN lowest l ON l.piece = p.piece
    ),
    runs AS (
      SELECT *, line - coalesce(max(CASE WHEN NOT hit THEN line END) OVER (ROWS UNBOUNDED PRECEDING), 0) AS nth
      FROM hits
    )
    SELECT piece, pos, CASE WHEN nth % 2 = 1 THEN merged ELSE token END, open
    FROM (SELECT *, coalesce(lag(nth) OVER (), 0) % 2 = 1 AS taken FROM runs)
    WHERE NOT taken
  )
)
SELECT piece, list(token ORDER BY pos) AS ids FROM step WHERE NOT open GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT i.piece, unhex(string_agg(v.octets, '' ORDER BY i.pos)) AS octets
FROM ids i JOIN vocabulary v ON v.token = i.token GROUP BY i.piece ORDER BY i.piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank from a file of lines "<base64 bytes> <rank>"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceCoder:
    """Encodes and decodes pieces with the merge table and vocabulary of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.connection = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        # The windows without an order of their own read rows as they were inserted, so joins
        # must keep their left side in order: one thread, and no exchange of join sides.
        self.connection.execute("SET preserve_insertion_order = true")
        self.connection.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        pairs, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left * 1048576 + right)
                    merged.append(rank)
        self._table("merges", pair=np.array(pairs, np.int64), merged=np.array(merged, np.int64))
        self._table("vocabulary", token=np.array(list(ranks.values()), np.int64), octets=[t.hex() for t in ranks])
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)

    def _table(self, name: str, **columns) -> None:
        self.connection.register("given", pa.table(columns))
        self.connection.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.connection.unregister("given")

    def _run(self, sql: str, name: str, sizes: np.ndarray, tokens: np.ndarray) -> pa.Table:
        first = np.cumsum(sizes) - sizes
        rows = {"piece": np.repeat(np.arange(len(sizes)), sizes), "pos": np.arange(len(tokens)) - np.repeat(first, sizes)}
        self.connection.register(name, pa.table(rows | {"token": tokens}))
        return self.connection.sql(sql).to_arrow_table()

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """The token ids of each piece; pieces must not be empty."""
        octets = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return self._run(ENCODE_SQL, "start", sizes, self.byte_tokens[octets])["ids"].combine_chunks()

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of token ids; lists must not be empty."""
        sizes = ids.value_lengths().to_numpy().astype(np.int64)
        return self._run(DECODE_SQL, "ids", sizes, ids.flatten().to_numpy())["octets"].to_pylist()


class TextCoder:
    """Encodes texts given as lists of pieces; remembers up to ``remembered`` pieces between batches."""

    def __init__(self, path: str, remembered: int = 500_000, at_once: int = 50_000):
        self.path, self.remembered, self.at_once = path, remembered, at_once
        self.coder = PieceCoder(read_ranks(path))
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > self.remembered:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for first in range(0, len(new), self.at_once):
            part = new[first : first + self.at_once]
            ids = self.coder.encode([p.encode() for p in part])
            packed = ids.flatten().to_numpy().astype(np.int32).tobytes()
            ends = (4 * np.cumsum(ids.value_lengths().to_numpy())).tolist()
            own = (packed[a:b] for a, b in zip([0, *ends], ends))
            self.known.update(zip(part, zip(own, self.coder.decode(ids))))

    def code(self, texts: pa.ListArray) -> tuple[pa.ListArray, pa.BinaryArray]:
        """For each text its token ids, and the bytes that they decode to."""
        texts = pc.fill_null(texts, pa.scalar([], texts.type))
        coded = texts.flatten().dictionary_encode()
        pieces, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int32)
        self._learn(pieces)
        found = [self.known[p] for p in pieces]
        sizes = np.fromiter((len(ids) // 4 for ids, _ in found), np.int64, len(found))
        values = pa.array(np.frombuffer(b"".join(ids for ids, _ in found), np.int32))
        per_piece = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), values)
        tokens = per_piece.take(pa.array(codes)).flatten()
        token_ends = np.concatenate([[0], np.cumsum(sizes[codes])])[ends].astype(np.int32)
        octets = pa.array([octets for _, octets in found], pa.binary()).take(pa.array(codes))
        decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), octets), b"")
        return pa.ListArray.from_arrays(pa.array(token_ends), tokens), decoded


def pieces_column(text: Column) -> Column:
    """The pieces that a text is cut into; together they are the whole text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))


_coders: dict[str, TextCoder] = {}


def _coded_batches(batches: Iterator[pa.RecordBatch], ranks: str, rows: int = 1000) -> Iterator[tuple]:
    """(doc_id, token ids, decoded bytes) arrays; a Python worker keeps its coder for later tasks."""
    path = SparkFiles.get(ranks)
    coder = _coders.get(path) or _coders.setdefault(path, TextCoder(path))
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            yield part.column("doc_id"), *coder.code(part.column("pieces"))


def map_coded(docs: DataFrame, rank_file: str, convert: Callable[[pa.Array, pa.ListArray, pa.Array], list], fields: str) -> DataFrame:
    """doc_id and ``fields`` for each row of ``docs``, made in the task that encodes it.

    ``convert`` takes the doc_id, token ids and decoded bytes of some rows and returns an array per field.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    split = docs.select("doc_id", pieces_column(F.col("text")).alias("pieces"))
    kind, name = split.schema["doc_id"].dataType.simpleString(), os.path.basename(rank_file)
    names = ["doc_id", *(field.split()[0] for field in fields.split(", "))]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded in _coded_batches(batches, name):
            yield pa.RecordBatch.from_arrays([doc_ids, *convert(doc_ids, ids, decoded)], names=names)

    return split.mapInArrow(code, f"doc_id {kind}, {fields}")


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, ids (token ids) and decoded (the bytes they stand for) for ``docs`` (doc_id, text).

    ``rank_file`` lists tokens as "<base64 bytes> <rank>" and must hold all single bytes.
    Special tokens are not recognised. Null and empty texts have no ids and decode to no
    bytes. Repeated rows are encoded each; other columns are ignored.
    """
    return map_coded(docs, rank_file, lambda doc_ids, ids, decoded: [ids, decoded], "ids array<int>, decoded binary")
