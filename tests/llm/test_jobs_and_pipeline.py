"""The corpus jobs and the pipeline over whole tables, against plain Python versions."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import jobs, packing, simhash_dedup
from tests.llm.test_text_operators import docs_of, prose

COMMON = "the of and to in is was for on with as by at from that which this were are has had not but they".split()
SYLLABLES = "ba den fir gol hum jas kel lom mar nis pod rik sul tam vor wen".split()


def varied_prose(seed, words):
    """Made-up text that compresses like ordinary prose: common words among many rare ones."""
    pick = random.Random(seed)
    rare = lambda: "".join(pick.choices(SYLLABLES, k=pick.randrange(2, 4)))
    return " ".join(pick.choice(COMMON) if pick.random() < 0.45 else rare() for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_return_the_texts(spark, small_dir, texts):
    rows = jobs.token_digests(spark, small_dir).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: digest(t) for i, t in texts.items()}
    assert all((r.n_tokens > 0) == bool(texts[r.doc_id]) for r in rows)


def test_middle_digests_return_the_texts(spark, small_dir, texts):
    rows = jobs.middle_digests(spark, small_dir).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {i: digest(t) for i, t in texts.items()}
    assert all((r.output_sha256 == r.restored_sha256) == (r.form == "plain") for r in rows)


@pytest.mark.parametrize("job, parts, unseen", [(jobs.languages, 4, 2), (jobs.toxicity_scores, 5, 0)])
def test_held_out_documents_follow_from_their_id(spark, small_dir, texts, job, parts, unseen):
    rows = job(spark, small_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % parts == unseen for i in texts}
    assert all(0 <= r.score <= 1 for r in rows)


def test_nearest_vectors_equal_a_full_comparison(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, dtype=np.float64)).astype(np.int64)
               for r in rows if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    want = set()
    for query in (i for i in vectors if i % 50 == 0):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, small_dir).select("query_id", "rank", "vec_id", "score").collect()} == want


def test_pages_revisit_the_largest_equal_one(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    largest = {}
    for page, payload in sorted(pages.items()):
        largest[payload] = page
    want = {}
    for page, payload in pages.items():
        refers = largest[payload] if len(payload) >= 1000 and largest[payload] != page else None
        want[page] = (len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers is None else "revisit", refers)
    assert {r[0]: tuple(r)[1:5] for r in jobs.archived_pages(spark, small_dir).collect()} == want


def test_near_copies_share_no_sequence(spark):
    # Long texts, so that one changed word leaves the fingerprint within three bits for most copies.
    texts = [prose(i % 12, 1500) + (f" end{i}" if i >= 12 else "") for i in range(60)] + [None, "", " "]
    docs = docs_of(spark, texts).withColumn("source", F.col("doc_id").cast("string"))
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert len({groups[i] for i in range(60)}) < 40
    packed = packing.best_fit_pack(packing.near_copy_items(docs), 100_000).collect()
    assert {p.doc_id for p in packed} == set(range(63))
    held = {}
    for p in packed:
        if (texts[p.doc_id] or "").strip():
            held.setdefault(p.bin, []).append(groups[p.doc_id])
    assert all(len(set(g)) == len(g) for g in held.values()) and max(map(len, held.values())) > 3


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, tmp_path):
    pick = random.Random(5)
    good = [varied_prose(i, pick.randrange(80, 400)) for i in range(60)]
    passage = varied_prose(999, 60)
    rows = [(i, t) for i, t in enumerate(good)]
    rows += [(100 + i, good[i]) for i in range(20)]                                        # exact copies
    rows += [(200 + i, good[i].replace(" ", " changed ", 1)) for i in range(20, 40)]       # near copies
    rows += [(300 + i, f"{varied_prose(400 + i, 90)} {passage} {varied_prose(500 + i, 90)}") for i in range(5)]
    rows += [(400, None), (401, ""), (402, "too short"), (403, "again and " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' AS lang", "concat('site', doc_id % 7) AS source", "length(text) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    # Every labelled document is good, so the draw has none to leave out.
    docs.where("doc_id < 60").selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    stage, kept = docs, {}
    for name, step in corpus_pipeline.STAGES[:4]:
        stage = step(spark, stage, str(tmp_path))
        assert stage.columns == docs.columns, name
        kept[name] = {r.doc_id: r.text for r in stage.collect()}
    first, *_, last = kept.values()
    assert set(first) == {i for i, _ in rows if i < 400}
    assert set(last) == set(range(60)) | set(range(300, 305))
    assert sum(passage in text for text in last.values()) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == set(last)
