"""Jobs over a folder of ``<table>.parquet`` inputs, one per operator.

Each takes (spark, folder), applies its operator to the whole table and returns the result.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    byte_bpe,
    compression_rules,
    fill_in_middle,
    importance_sampling,
    language_id,
    lexical_search,
    license_scan,
    line_dedup,
    packing,
    simhash_dedup,
    toxic_spans,
    vector_search,
    warc_archive,
)
from orderlake.plans.tables import TableFolder

# Bytes per training sequence: 4,096 tokens of about four bytes.
SEQUENCE_BYTES = 16_384


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score.

    A quarter of the documents, chosen by the checksum of their id, is never learned from.
    """
    docs = TableFolder(spark, folder).read("documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated line runs cut out: doc_id, text, chars_cut."""
    docs = TableFolder(spark, folder).read("documents").select("doc_id", "text", F.length("text").alias("before"))
    cut = line_dedup.drop_repeated_lines(docs)
    return cut.select("doc_id", "text", (F.col("before") - F.length("text")).alias("chars_cut"))


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document.

    ``rank_file`` defaults to byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR.
    """
    docs = TableFolder(spark, folder).read("documents")
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digests(doc_ids: pa.Array, ids: pa.ListArray, decoded: pa.Array) -> list[pa.Array]:
        sha256 = lambda values: pa.array([hashlib.sha256(v.as_buffer() or b"").hexdigest() for v in values], pa.string())
        decimal = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.flatten().cast(pa.string())), " ")
        return [ids.value_lengths().cast(pa.int64()), sha256(decimal), sha256(decoded)]

    return byte_bpe.map_coded(docs, rank_file, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every vector whose id is divisible by 50."""
    vectors = vector_search.scaled_vectors(TableFolder(spark, folder).read("embeddings"))
    return vector_search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling selects: doc_id, log_weight, kept (always true)."""
    tables = TableFolder(spark, folder)
    docs, labels = tables.read("documents"), tables.read("labels")
    share = importance_sampling.good_share(docs, labels)
    chosen = importance_sampling.resample_weights(docs, labels.where("quality = 1"), share)
    return chosen.withColumn("kept", F.lit(True))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states; see ``scan_licenses``."""
    return license_scan.scan_licenses(TableFolder(spark, folder).read("documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, compression ratios and the verdict for every document; see ``quality_report``."""
    return compression_rules.quality_report(TableFolder(spark, folder).read("documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by shingles of 3 words and up to 3 bits."""
    return simhash_dedup.near_duplicate_groups(TableFolder(spark, folder).read("documents"), shingle_words=3, max_bits=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place in it of every document; see ``best_fit_pack``.

    No sequence holds two near copies or two documents of one source.
    """
    docs = TableFolder(spark, folder).read("documents")
    return packing.best_fit_pack(packing.near_copy_items(docs), SEQUENCE_BYTES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives: size, digest and kind of its record."""
    records = warc_archive.archive_and_read(TableFolder(spark, folder).read("pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best; see ``rank_documents``."""
    tables = TableFolder(spark, folder)
    return lexical_search.rank_documents(tables.read("documents"), tables.read("benchmark"), k=10)


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training.

    Digests stand for the rearranged text and for the one put together from it again.
    """
    cut = fill_in_middle.fill_in_middle(TableFolder(spark, folder).read("documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    original = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(original).alias("restored_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document: doc_id, held_out, score, predicted, and the offending words.

    A fifth of the documents, chosen by the checksum of their id, is never learned from.
    """
    tables = TableFolder(spark, folder)
    docs = tables.read("documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxic_spans.fit(docs.where(~held_out), tables.read("labels"))
    scored = toxic_spans.toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
