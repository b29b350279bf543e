"""Quality selection by importance resampling over hashed n-grams.

Two bag-of-n-grams models are counted over the same hashed buckets: one from documents known
to be good, one from the whole raw corpus. A document's log importance weight is the sum of
its n-grams' log probability ratios. Adding Gumbel noise to the weights and taking the k
largest draws k documents without replacement in proportion to their weights.

The k-th largest value is found by counting values in ever narrower ranges, so no task and
no driver ever holds or sorts all of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.materialize import stored

TOKEN = re.compile(rb"[a-z0-9_\x80-\xff]+|[^a-z0-9_\x80-\xff\s]+")
# Weights are compared as whole multiples of this step.
STEP = 2.0**-20


@dataclass(frozen=True)
class SamplingConfig:
    """``target_docs`` bounds the sample of good documents that the target model is counted on."""

    buckets: int = 10_000
    target_docs: int = 20_000
    smoothing: float = 1.0
    seed: int = 7


def ngram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """The bucket of every word, run of punctuation and pair of neighbours in the text."""
    tokens = TOKEN.findall((text or "").encode().lower())
    single = np.fromiter(map(zlib.crc32, tokens), np.uint64, len(tokens))
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
    return (np.concatenate([single, pairs]) % np.uint64(buckets)).astype(np.int64)


def log_ratios(docs: DataFrame, good: DataFrame, config: SamplingConfig) -> np.ndarray:
    """Per bucket, the log of its probability among good documents over that in all ``docs``.

    ``good`` (doc_id) may have any size; at most ``config.target_docs`` of it are used, chosen
    by hash. The counts of all documents are summed per task first, so the shuffle carries one
    row per task and bucket.
    """
    chosen = good.where("doc_id IS NOT NULL").select("doc_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.target_docs)
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, config.buckets), dtype=np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"].notna()):
                found = np.bincount(ngram_buckets(text, config.buckets), minlength=config.buckets)
                totals[0] += found
                if is_good:
                    totals[1] += found
        yield pd.DataFrame({"bucket": np.arange(config.buckets), "raw": totals[0], "target": totals[1]})

    counted = flagged.select("text", "good").mapInPandas(count, "bucket long, raw long, target long")
    # As many rows as there are buckets.
    rows = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect()
    raw, target = np.zeros(config.buckets), np.zeros(config.buckets)
    for r in rows:
        raw[r["bucket"]], target[r["bucket"]] = r["raw"], r["target"]
    if not target.any():
        return np.zeros(config.buckets)
    smooth = config.smoothing
    return np.log((target + smooth) / (target + smooth).sum()) - np.log((raw + smooth) / (raw + smooth).sum())


def log_weight_column(text: Column, ratios: np.ndarray) -> Column:
    """The log weight of each text; null for one without words, which resembles nothing."""

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        buckets = (ngram_buckets(t, len(ratios)) for t in texts)
        return pd.Series([float(ratios[found].sum()) if len(found) else None for found in buckets], dtype="float64")

    return log_weight(text)


def gumbel_column(seed: int) -> Column:
    """Standard Gumbel noise drawn from the row's doc_id and text, the same on every run."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return -F.log(-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)))


def kth_largest(values: DataFrame, column: str, k: int, bins: int = 4096) -> int | None:
    """The k-th largest value of a column of longs, or None if fewer than k rows have one."""
    low, high, total = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if k > total:
        return None
    while low < high:
        width = (high - low) // bins + 1
        within = values.where(F.col(column).between(low, high))
        counts = dict(within.groupBy(F.expr(f"({column} - {low}L) DIV {width}L").alias("bin")).count().collect())
        for part in sorted(counts, reverse=True):
            if k <= counts[part]:
                low, high = low + part * width, min(high, low + (part + 1) * width - 1)
                break
            k -= counts[part]
    return low


def resample(docs: DataFrame, good: DataFrame, share: float, config: SamplingConfig | None = None) -> DataFrame:
    """The chosen ``share`` of the rows of ``docs`` (doc_id, text, ...), with all their columns.

    ``good`` lists the doc_id of documents known to be good. Null texts and texts without words
    take no part and go. The number of rows kept is share x the others, rounded; rows that tie
    with the last one chosen all stay. Repeated rows are drawn together. Without any good
    document all weights are equal.
    """
    scored = _scored(docs, F.struct(*docs.columns), good, config or SamplingConfig())
    keys = stored(scored.select("key"), "sampling-keys")
    return _drawn(scored, keys, share).select("row.*")


def resample_weights(docs: DataFrame, good: DataFrame, share: float, config: SamplingConfig | None = None) -> DataFrame:
    """doc_id and log_weight of the rows that ``resample`` keeps."""
    scored = stored(_scored(docs, F.struct("doc_id"), good, config or SamplingConfig()), "sampling-weights")
    return _drawn(scored, scored, share).select("row.doc_id", "log_weight")


def _scored(docs: DataFrame, row: Column, good: DataFrame, config: SamplingConfig) -> DataFrame:
    """row, log_weight and key, the weight with noise in whole steps, of each row of ``docs``."""
    weight = log_weight_column(F.col("text"), log_ratios(docs, good, config))
    weighed = docs.select(row.alias("row"), weight.alias("log_weight"), gumbel_column(config.seed).alias("noise"))
    return weighed.select("row", "log_weight", F.rint((F.col("log_weight") + F.col("noise")) / STEP).cast("long").alias("key"))


def _drawn(scored: DataFrame, keys: DataFrame, share: float) -> DataFrame:
    """The rows of ``scored`` whose key is among the largest ``share`` of all ``keys``."""
    wanted = round(share * keys.where("key IS NOT NULL").count())
    if wanted == 0:
        return scored.limit(0)
    return scored.where(F.col("key") >= kth_largest(keys, "key", wanted))


def good_share(docs: DataFrame, labels: DataFrame, margin: float = 0.02) -> float:
    """The share of ``docs`` to keep, by the ``labels`` (doc_id, quality) of some of them.

    It is the share of good documents among those judged, plus a margin that protects short
    good documents, whose small weights the noise can outdo. Without labels it is 1.
    """
    judged = labels.where("quality IS NOT NULL").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    share = judged.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    return 1.0 if share is None else min(1.0, share + margin)
