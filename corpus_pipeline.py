"""The training corpus pipeline: from raw documents to packed sequences.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame; all
but the last return the columns of ``docs``. ``run`` writes each stage's result as Parquet
under the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import compression_rules, importance_sampling, line_dedup, packing, simhash_dedup
from orderlake.llm.jobs import SEQUENCE_BYTES
from orderlake.plans.materialize import stored
from orderlake.plans.tables import TableFolder


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the word rules or compress outside their band."""
    return compression_rules.keep_good(docs)


def resample_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the share of documents that the labels call good, by importance weight."""
    labels = TableFolder(spark, folder).read("labels")
    share = importance_sampling.good_share(docs, labels)
    return importance_sampling.resample(docs, labels.where("quality = 1"), share)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of line runs; documents that keep too few words after that go.

    The quality rules have dropped shorter documents already, so only remnants are concerned.
    """
    least = compression_rules.WordRules().min_words
    return line_dedup.drop_repeated_lines(docs, least_left=least).where("text <> ''")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign all documents to training sequences."""
    return packing.best_fit_pack(packing.text_items(docs), SEQUENCE_BYTES)


STAGES = [
    ("quality rules", drop_bad_quality),
    ("quality classifier", resample_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; the packed sequences."""
    docs = TableFolder(spark, folder).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
