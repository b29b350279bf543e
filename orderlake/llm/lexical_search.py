"""Ranked word search for a set of queries over all documents, scoring equal bags once.

A document matters to the queries only by its bag: how often it holds each of their words, and
how long it is. Many documents have equal bags, copies above all. Bags are therefore grouped,
each group is scored once for all queries, and only the groups that reach a query's best
results are opened again, smallest doc_id first.

Scores are whole numbers. With N documents that hold words, L words in all and df documents
holding a word, the word weighs floor(1000 ln((2N + 2) / (2 df + 1))). A document of n words
has the length factor m = 10 + (90 n N) div L, and a word that it holds tf times adds weight x
((10^9 tf) div (1000 tf + 8 m)).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.materialize import stored

# A-Z as a-z; every ASCII character but letters and digits as a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Queries are answered in blocks, so that a task's table of weights (words x queries) is bounded.
BLOCK_QUERIES = 256
BLOCK_WORDS = 50_000
# Words looked up, and numbers summed, at one time in a task.
SLICE = 1 << 20


def words(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters, with A-Z as a-z."""
    return (text or "").encode().translate(FOLD).split()


def query_blocks(items: DataFrame) -> Iterator[dict[object, set[bytes]]]:
    """The distinct words of each query, in blocks of bounded size, one block at a time."""
    block, size = {}, 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        found = set(words(row["text"]))
        if block and (len(block) >= BLOCK_QUERIES or size + len(found) > BLOCK_WORDS):
            yield block
            block, size = {}, 0
        block[row["item_id"]] = block.get(row["item_id"], set()) | found
        size += len(found)
    if block:
        yield block


def _bags(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n, bag: the vocabulary's words in a document as pairs of number and count."""
    numbers = {word: i for i, word in enumerate(vocabulary)}

    def flush(doc_ids: list, found: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(f) for f in found], dtype=np.int64)
        known = np.fromiter(map(numbers.get, chain.from_iterable(found), repeat(-1)), np.int64, int(sizes.sum()))
        places = np.repeat(np.arange(len(found)), sizes)[known >= 0] * len(numbers) + known[known >= 0]
        places, counts = np.unique(places, return_counts=True)
        pairs = np.stack([places % max(len(numbers), 1), counts], axis=1).astype("<i4")
        ends = np.searchsorted(places, np.arange(len(found) + 1) * len(numbers)) if len(numbers) else [0] * (len(found) + 1)
        bags = [pairs[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "n": pa.array(sizes), "bag": pa.array(bags, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, found, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids.append(doc_id)
                found.append(words(text.as_py()))
                size += len(found[-1])
                if size > SLICE:
                    yield flush(doc_ids, found)
                    doc_ids, found, size = [], [], 0
            yield flush(doc_ids, found)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, bag binary")


def _weights(bags: DataFrame, size: int, documents: int) -> np.ndarray:
    """The weight of each word of the vocabulary. Documents are counted per task, then summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, dtype=np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch["bag"].to_pylist()), dtype="<i4")[::2]
            totals += np.bincount(held, minlength=size)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"word": pa.array(used), "df": pa.array(totals[used])})

    holding = np.zeros(size, dtype=np.int64)
    # As many rows as the block has words.
    for row in bags.select("bag").mapInArrow(count, "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).collect():
        holding[row["word"]] = row["df"]
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best classes of each query, those with the smaller first doc_id where scores tie."""
    found = found.sort_values(["query", "score", "first"], ascending=[True, False, True], na_position="last")
    return found[found.groupby("query").cumcount() < k]


def _scored(classes: DataFrame, weights: np.ndarray, k: int) -> DataFrame:
    """query, score, key, first: in every task, the best k of its classes for each query.

    ``weights`` has a row per word and a column per query, 0 where the query lacks the word.
    """
    queries = weights.shape[1]
    step = max(1, 4 * SLICE // max(queries, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame({"query": pd.Series(dtype="int64"), "score": pd.Series(dtype="int64"),
                             "key": pd.Series(dtype="int64"), "first": pd.Series(dtype="Int64")})
        least = np.ones(queries, dtype=np.int64)
        for batch in batches:
            bags = batch["bag"].to_pylist()
            sizes = np.array([len(b) // 8 for b in bags], dtype=np.int64)
            pairs = np.frombuffer(b"".join(bags), dtype="<i4").reshape(-1, 2).astype(np.int64)
            factor = np.repeat(batch["m"].to_numpy(), sizes)
            values = 1_000_000_000 * pairs[:, 1] // (1000 * pairs[:, 1] + 8 * factor)
            ends = np.cumsum(sizes)
            at = 0
            while at < len(bags):
                start = ends[at] - sizes[at]
                to = max(at + 1, int(np.searchsorted(ends, start + step, side="right")))
                part = slice(start, ends[to - 1])
                # Bags hold at least one word, so every sum has terms.
                sums = np.add.reduceat(weights[pairs[part, 0]] * values[part, None], ends[at:to] - sizes[at:to] - start, axis=0)
                row, query = np.nonzero(sums >= least)
                if len(row):
                    hits = pd.DataFrame({
                        "query": query, "score": sums[row, query],
                        "key": batch["key"].to_numpy()[at + row],
                        "first": batch["first"].to_pandas().astype("Int64").to_numpy(dtype=object, na_value=None)[at + row],
                    }).astype({"first": "Int64"})
                    best = _best(pd.concat([best, hits]), k)
                    full = best.groupby("query")["score"].agg(["size", "min"])
                    full = full[full["size"] >= k]
                    least[full.index.to_numpy()] = full["min"].to_numpy()
                at = to
        yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    return classes.select("key", "m", "bag", "first").mapInArrow(score, "query long, score long, key long, first long")


def _search_block(bags: DataFrame, documents: int, total_words: int, block: dict, vocabulary: list[bytes], k: int) -> DataFrame:
    spark: SparkSession = bags.sparkSession
    item_ids = list(block)
    numbers = {word: i for i, word in enumerate(vocabulary)}
    weights = np.zeros((len(vocabulary), len(item_ids)), dtype=np.int64)
    each = _weights(bags, len(vocabulary), documents)
    for column, item_id in enumerate(item_ids):
        held = [numbers[w] for w in block[item_id]]
        weights[held, column] = each[held]

    # Whole numbers of up to 38 digits, since 90 n N outgrows 64 bits on large tables.
    factor = F.expr(f"CAST(10 + (90BD * n * {documents}BD) DIV {max(total_words, 1)}BD AS BIGINT)")
    keyed = bags.where(F.length("bag") > 0).select("doc_id", factor.alias("m"), "bag").withColumn("key", F.xxhash64("m", "bag"))
    # Grouping by the bag itself as well keeps bags apart whose hashes are equal.
    classes = stored(keyed.groupBy("key", "m", "bag").agg(F.min("doc_id").alias("first")), "bag-classes")

    best_first = [F.col("score").desc(), F.col("first").asc_nulls_last()]
    place = F.row_number().over(Window.partitionBy("query").orderBy(*best_first))
    winners = _scored(classes, weights, k).withColumn("place", place).where(F.col("place") <= k).drop("place")
    winners = stored(winners, "best-classes")
    same_class = (F.col("w.key") == F.col("c.key")) & F.col("w.first").eqNullSafe(F.col("c.first"))
    named = winners.select("key", "first").distinct().alias("w").join(classes.alias("c"), same_class).select("c.*")

    # Of a class, its k smallest doc_ids are all that any query can return. There are at most k
    # winning classes for each query of the block, so their keys can be broadcast.
    order = F.row_number().over(Window.partitionBy("key", "m", "bag").orderBy(F.col("doc_id").asc_nulls_last()))
    held = keyed.join(F.broadcast(winners.select("key").distinct()), "key", "left_semi")
    members = held.withColumn("place", order).where(F.col("place") <= k).join(named, ["key", "m", "bag"])
    same_class = (F.col("w.key") == F.col("e.key")) & F.col("w.first").eqNullSafe(F.col("e.first"))
    opened = winners.alias("w").join(members.alias("e"), same_class).select("query", "score", "doc_id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last()))
    ids = spark.createDataFrame([(i, None if v is None else int(v)) for i, v in enumerate(item_ids)], "query long, item_id long")
    ranked = opened.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the k best rows of ``docs`` for each query in ``items``.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. Equal
    scores rank by ascending doc_id, rows without one last. Each row of ``docs`` counts as a
    document of its own, even if it repeats another. Null texts hold no words, and documents
    that share no word with a query are not returned for it. Queries of one item_id are taken
    together. Without documents or queries the result is empty.
    """
    results = []
    for block in query_blocks(items):
        vocabulary = sorted(set().union(*block.values()))
        bags = stored(_bags(docs, vocabulary), "bags")
        documents, total_words = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        results.append(_search_block(bags, documents, total_words, block, vocabulary, k))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
