"""Near-duplicate documents by SimHash fingerprints and a positional byte index.

A fingerprint of 64 bits is eight bytes. Two fingerprints that differ in at most three bits
share at least five of them, position by position. The inverted index therefore posts each
distinct fingerprint under groups of four positional bytes, chosen so that any five shared
bytes contain a whole group. Pairs that meet in a posting list are tallied over all eight
positions, kept from five shared bytes on, and verified by their differing bits.

Exact copies share a fingerprint and are collapsed before the index is built, so a text
copied a million times costs one posting. Fingerprints, links and components stay tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.plans.materialize import stored

HASH_SEED = 42
# Documents of one fingerprint are dealt into so many shares, which join their group apart.
SHARES = 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles vote each time.
    A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[span:].tolist())],
        dtype=">u8",
    )
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        votes += np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _posting_groups() -> list[tuple[int, ...]]:
    """The 14 groups of four byte positions whose numbers cancel out under exclusive or.

    They form a Steiner system: for any three positions there is a group that avoids them.
    """
    return [g for g in combinations(range(8), 4) if g[0] ^ g[1] ^ g[2] ^ g[3] == 0]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """a, b: the pairs of distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte groups guarantee a meeting only up to 3 differing bits")
    masks = [_signed(sum(0xFF << 8 * p for p in group)) for group in _posting_groups()]
    postings = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("positions", "octets"),
    )
    left, right = postings.alias("l"), postings.alias("r")
    a, b = F.col("l.fingerprint"), F.col("r.fingerprint")
    differing = a.bitwiseXOR(b)
    shared = sum((differing.bitwiseAND(F.lit(_signed(0xFF << 8 * p))) == 0).cast("int") for p in range(8))
    meet = (F.col("l.positions") == F.col("r.positions")) & (F.col("l.octets") == F.col("r.octets")) & (a < b)
    verified = (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits)
    return left.join(right, meet & verified).select(a.alias("a"), b.alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, keep: tuple[str, ...] = ()
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links of at most ``max_bits`` differing bits
    reach, directly or over other documents. Null and empty texts have fingerprint zero and
    link like any other. Rows without a doc_id belong to their group but never name it; a
    group of such rows alone has a null component_id. Of other columns those named in ``keep``
    follow; small ones should be chosen, since they are shuffled with the fingerprints.
    """
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SHARES)).cast("int").alias("share")
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint"), share, *keep), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    parts = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    # A component is named by its smallest fingerprint, which has no row of its own in parts.
    linked = parts.unionByName(parts.select(F.col("component").alias("fingerprint"), "component").distinct())
    names = linked.join(distinct, "fingerprint").groupBy("component").agg(F.min("lowest").alias("named"))
    linked = linked.join(names, "component").select("fingerprint", "named", F.lit(True).alias("linked"))
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.when(F.col("linked"), F.col("named")).otherwise(F.col("lowest")).alias("component_id")
    )
    shares = prints.select("fingerprint", "share").distinct().join(groups, "fingerprint")
    return prints.join(shares, ["fingerprint", "share"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", *keep
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with all its columns, without the documents near a document of smaller doc_id.

    The document that names its group stays. Rows without a doc_id stay, and so do all rows
    that repeat the doc_id which names a group, if they belong to that group. Where one doc_id
    has several texts, each is judged by its own group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    by_id = groups.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set(F.when(F.col("doc_id") != F.col("component_id"), F.col("fingerprint"))).alias("_copies"),
        F.max(F.col("doc_id") == F.col("component_id")).alias("_names"),
    )
    # As one column, the rows keep their names apart from those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(by_id.where(F.size("_copies") > 0), F.col("row.doc_id") == F.col("_id"), "left")
    # Only an id that both names a group and is a copy in another needs its texts told apart.
    fingerprints = fingerprint_column(F.when(F.col("_names"), F.col("row.text")), shingle_words)
    own = F.lower(F.lpad(F.hex(fingerprints), 16, "0"))
    return joined.where(F.col("_id").isNull() | (F.col("_names") & ~F.array_contains("_copies", own))).select("row.*")
