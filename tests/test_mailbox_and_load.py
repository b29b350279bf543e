"""The mailbox run and the warehouse load: completeness, repeats, restarts and late files."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.operators.dealers import identity_clusters
from orderlake.plans import load, mailbox_jobs, warehouse_jobs
from orderlake.plans.tables import TableFolder
from orderlake.sources.documents import decode_with_json, json_document
from orderlake.sources.mailbox import spread_for_decoding
from orderlake.streaming import ingest, jobs


def test_long_chain_of_dealers_is_one_cluster(spark):
    # Made-up dealers: each shares its tax code with the one before and its address with the one after.
    chain = [(f"K{i:03d}", f"name {(i + 1) // 2}", f"T{i // 2}", f"street {(i + 1) // 2}") for i in range(150)]
    apart = [("X1", "a|b", None, "c"), ("X2", "a", None, "b|c"), ("X3", "z", " ", None)]
    rows = spark.createDataFrame(chain + apart, "customer_code string, customer_name string, tax_code string, address string")
    got = {(r.cluster_id, r.size) for r in identity_clusters(rows).collect()}
    assert got == {("K000", 150), ("X1", 1), ("X2", 1), ("X3", 1)}


def test_tasks_grow_in_number_not_in_size(spark):
    lines = warehouse_jobs.by_order(spark.range(3000).select((F.col("id") % 700).alias("order_id")), lines_per_task=100)
    held = lines.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count_distinct("order_id").alias("orders")).collect()
    assert lines.rdd.getNumPartitions() == 30 and max(r.n for r in held) < 300
    assert (sum(r.n for r in held), sum(r.orders for r in held)) == (3000, 700)


@pytest.mark.parametrize("content, pages", [
    (b'{"pages": ["a"], "tables": []}', ["a"]),
    (b'{"pages": ["a"], "tables": []} xyz', None),
    (b'{"pages": ["a"]}, {"pages": ["b"]}', None),
    (b"\xff\x00", None),
    (b"", None),
])
def test_only_a_single_whole_document_is_read(spark, content, pages):
    row = spark.createDataFrame([(bytearray(content),)], "c binary").select(json_document(F.col("c")).alias("d")).first().d
    assert row.pages == pages and (row.doc_error is None) == (pages is not None)


def test_documents_are_parsed_once(spark):
    decoded = decode_with_json(spark.createDataFrame([(bytearray(b'{"pages": ["a", "b"]}'),)], "doc_content binary"))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    row = decoded.first()
    assert (row.pages, row.tables, row.text, row.doc_error) == (["a", "b"], [], "a\nb", None)


def test_emails_of_one_row_group_are_dealt_to_all_cores(spark, tmp_path):
    spark.range(400).selectExpr("concat('/m/', id) source_path", "repeat(sha2(string(id), 512), 20) content").coalesce(1).write.parquet(str(tmp_path / "mail"))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        archived = spark.read.parquet(str(tmp_path / "mail"))
        assert archived.rdd.getNumPartitions() >= 4  # only one of these tasks has rows
        held = spread_for_decoding(archived).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sum(r["count"] for r in held) == 400 and max(r["count"] for r in held) < 100


def test_archive_files_written_together_keep_the_order_of_batches(spark, tmp_path):
    emails = spark.range(90).selectExpr(
        "concat('/m/', id) path", "timestamp_seconds(id * 37 % 90) modificationTime", "1L length", "binary('x') content")
    jobs.archive_in_order(emails, str(tmp_path / "archive"), together=3)
    batches, stream = [], ingest.archived_stream(spark, str(tmp_path / "archive"), files_per_batch=3)
    query = stream.writeStream.foreachBatch(lambda df, _: batches.append([r[0].timestamp() for r in df.select("modificationTime").collect()]))
    query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert sum(map(len, batches)) == 90 and len(batches) > 3
    assert all(max(a) < min(b) for a, b in zip(batches, batches[1:]))
    written = spark.read.parquet(str(tmp_path / "archive")).select("_metadata.file_name").distinct()
    # Files of one write have one job id in their names.
    assert written.select(F.regexp_extract("file_name", r"part-\d+-([0-9a-f-]{36})", 1)).distinct().count() == len(batches)


def test_a_missing_listing_is_empty(spark, tmp_path):
    assert TableFolder(spark, str(tmp_path)).read_listing("sidecar_files").count() == 0


def test_line_checks_cover_every_parsed_line(spark, small_dir):
    lines = mailbox_jobs.parse_order_lines(spark, small_dir).count()
    assert mailbox_jobs.check_line_amounts(spark, small_dir).count() == lines
    assert mailbox_jobs.check_line_signs(spark, small_dir).count() == lines


@pytest.mark.parametrize("stop_after", [None, "customer", "order_line"])
def test_loads_add_every_row_once(spark, small_dir, stop_after):
    processed, cfg = mailbox_jobs.processed_frame(spark, small_dir), mailbox_jobs.run_config(spark, small_dir)
    wh = warehouse_jobs.new_warehouse(spark, small_dir)
    load.load_warehouse(spark, processed, wh, cfg, stop_after=stop_after)
    again = load.load_warehouse(spark, processed, wh, cfg).first()
    if stop_after is None:
        assert again[:5] == (0, 0, 0, 0, 0)
    for table, key in {"customer": "tax_code", "sales_order": "so_number", "order_line": "line_id", "email_log": "message_id"}.items():
        added = wh.additions(spark, table)
        assert added.count() == added.select(key).distinct().count()
    assert wh.additions(spark, "email_log").count() > 0
    added = wh.additions(spark, "sales_order").select("so_number")
    assert {r[0] for r in added.collect()} == {r.so_number for r in warehouse_jobs.skip_loaded_orders(spark, small_dir).collect()}


@pytest.mark.parametrize("files_per_batch", [3, 16])
def test_streamed_statuses_equal_the_batch_run(spark, small_dir, files_per_batch):
    batch = {r.processing_status: r.emails for r in mailbox_jobs.status_summary(spark, small_dir).collect() if r.emails}
    assert dict(jobs.stream_status_counts(spark, small_dir, files_per_batch).collect()) == batch


def test_files_of_any_date_are_streamed(spark, tmp_path):
    mailbox, seen = tmp_path / "mail", []
    mailbox.mkdir()
    for name, age_days in (("new.eml", 0), ("late.eml", 30)):
        (mailbox / name).write_bytes(b"Subject: made up\r\n\r\n")
        when = 1_750_000_000 - 86_400 * age_days
        os.utime(mailbox / name, (when, when))
        stream = ingest.mailbox_stream(spark, str(mailbox), files_per_batch=5)
        query = stream.writeStream.foreachBatch(lambda df, _: seen.extend(r.path[-8:] for r in df.select("path").collect()))
        query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start().awaitTermination()
    assert seen == ["/new.eml", "late.eml"]
