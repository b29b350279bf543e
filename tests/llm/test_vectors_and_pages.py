"""Vector search against a full comparison, and archives against their pages. All rows are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from orderlake.llm import vector_search, warc_archive
from orderlake.plans.materialize import scratch_folder


def test_search_equals_a_full_comparison(spark):
    pick = random.Random(1)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(8)]) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(40)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [0.1] * 8)]
    table = vector_search.scaled_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    vectors = {r.vec_id: r.vector for r in table.collect() if r.vec_id is not None}
    assert len(vectors) == len(rows)
    got = vector_search.exact_top_k(table, table.where("vec_id % 10 = 0"), k=5, slot_rows=64, query_rows=16).collect()
    want = set()
    for q in (i for i in vectors if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want


def test_archives_return_every_page(spark):
    rows = [(i, f"http://www.site{i % 3}.example:80/p{i % 7}?q#f", "page %d " % (i % 4) * (300 if i % 2 else 3)) for i in range(60)]
    rows += [(60, None, None), (61, "not a url", ""), (62, "http://é.example/\r\nx: y", "é" * 600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    records = warc_archive.archive_and_read(pages).collect()
    assert sorted(r.page_id for r in records) == list(range(63))
    html = {i: (h or "").encode() for i, _, h in rows}
    for r in records:
        same = [i for i, h in html.items() if h == html[r.page_id]]
        latest = max(same) if len(html[r.page_id]) >= 1000 else r.page_id
        assert r.refers_to == (None if latest == r.page_id else latest)
        assert r.record_type == ("response" if latest == r.page_id else "revisit")
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert r.payload is None if r.refers_to else bytes(r.payload) == html[r.page_id]


def test_index_finds_all_captures_over_many_blocks(spark):
    captures = spark.createDataFrame([(f"k{i % 10:02d}", i, "f", i, 1) for i in range(400)], warc_archive.CAPTURE)
    index = warc_archive.build_index(captures, scratch_folder(spark, "index-test"), block_lines=7)
    for key in range(10):
        assert sorted(c[1] for c in index.find(f"k{key:02d}")) == list(range(key, 400, 10))
    assert list(index.find("k")) == list(index.find("k035")) == list(index.find("z")) == []
