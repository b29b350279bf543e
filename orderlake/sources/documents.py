"""Order document decoding: attachment bytes to page texts and cell tables.

The default decoder reads the JSON rendering of an order document
(``{"pages": [text per page], "tables": [table -> rows -> nullable cells]}``)
inside the JVM with ``from_json``, so documents never go through Python. A real
PDF decoder can be plugged in as a Python callable ``bytes -> (pages, tables)``;
it then runs in Arrow batches through ``mapInArrow``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_DDL = "struct<pages:array<string>,tables:array<array<array<string>>>>"

DocumentDecoder = Callable[[bytes], tuple[list[str], list[list[list[str | None]]]]]


def _listed_json(content: Column) -> Column:
    """The documents that the bytes hold: one if they are sound, else none, several or null."""
    # Inside brackets, anything after the document's end makes the text invalid.
    return F.from_json(F.concat(F.lit("["), content.cast("string"), F.lit("]")), f"array<{DOCUMENT_DDL}>")


def json_document(content: Column, listed: Column | None = None) -> Column:
    """A struct (pages, tables, text, doc_error) decoded from JSON document bytes.

    Bytes that are not UTF-8 JSON with a ``pages`` list give null pages, tables and
    text and a non-null ``doc_error``; a missing ``tables`` key means no tables.
    ``listed`` is what ``_listed_json`` made of the bytes, where a column holds it already.
    """
    listed = _listed_json(content) if listed is None else listed
    parsed = F.when(F.size(listed) == 1, F.get(listed, 0))
    valid = F.coalesce(F.is_valid_utf8(content.cast("string")), F.lit(False)) & parsed.getField("pages").isNotNull()
    pages = F.when(valid, parsed.getField("pages"))
    tables = F.when(valid, F.coalesce(parsed.getField("tables"), F.array().cast("array<array<array<string>>>")))
    error = F.when(
        content.isNotNull() & ~valid,
        F.when(F.coalesce(F.length(content), F.lit(0)) == 0, F.lit("document is empty")).otherwise(
            F.lit("document could not be decoded")
        ),
    )
    return F.struct(
        pages.alias("pages"),
        tables.alias("tables"),
        F.array_join(pages, "\n").alias("text"),
        error.alias("doc_error"),
    )


def decode_with_json(df: DataFrame, content_col: str = "doc_content") -> DataFrame:
    """Add pages, tables, text and doc_error columns decoded from ``content_col``.

    The JSON is parsed into a column of its own first: inside the fields it would be parsed
    anew wherever they mention it.
    """
    doc = json_document(F.col(content_col), F.col("_listed"))
    return df.withColumn("_listed", _listed_json(F.col(content_col))).withColumn("_doc", doc).select(
        *[c for c in df.columns], "_doc.pages", "_doc.tables", "_doc.text", "_doc.doc_error"
    )


_PY_DOC_SCHEMA = pa.schema(
    [
        pa.field("_row", pa.int64()),
        pa.field("pages", pa.list_(pa.string())),
        pa.field("tables", pa.list_(pa.list_(pa.list_(pa.string())))),
        pa.field("doc_error", pa.string()),
    ]
)


def _python_decoder_batches(decoder: DocumentDecoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_row").to_pylist()
            contents = batch.column("_content").to_pylist()
            out = []
            for row_id, content in zip(ids, contents):
                try:
                    pages, tables = decoder(content or b"")
                    out.append({"_row": row_id, "pages": list(pages), "tables": tables, "doc_error": None})
                except ImportError:
                    raise
                except Exception as exc:  # an undecodable document fails only its own row
                    out.append({"_row": row_id, "pages": None, "tables": None,
                                "doc_error": f"{type(exc).__name__}: {exc}"})
            yield pa.RecordBatch.from_pylist(out, schema=_PY_DOC_SCHEMA)

    return run


def decode_with_python(df: DataFrame, decoder: DocumentDecoder, content_col: str = "doc_content") -> DataFrame:
    """Decode documents with a Python callable, in Arrow batches on the executors.

    All columns pass through the Arrow function unchanged, so no join is needed to
    reattach the decoded documents to their rows.
    """
    passthrough = [c for c in df.columns if c != content_col]
    schema = df.select(*passthrough).schema
    out_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    out_ddl += ", pages array<string>, tables array<array<array<string>>>, doc_error string"
    run = _python_decoder_batches(decoder)
    # Ship the batch functions by value, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def with_passthrough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content_idx = batch.schema.get_field_index(content_col)
            keep = [batch.column(i) for i in range(batch.num_columns) if i != content_idx]
            names = [batch.schema.field(i).name for i in range(batch.num_columns) if i != content_idx]
            ids = pa.array(range(batch.num_rows), pa.int64())
            probe = pa.RecordBatch.from_arrays([ids, batch.column(content_idx)], names=["_row", "_content"])
            decoded = next(run(iter([probe])))
            arrays = keep + [decoded.column("pages"), decoded.column("tables"), decoded.column("doc_error")]
            yield pa.RecordBatch.from_arrays(arrays, names=names + ["pages", "tables", "doc_error"])

    decoded = df.mapInArrow(with_passthrough, out_ddl)
    return decoded.withColumn("text", F.array_join("pages", "\n"))


def decode_documents(df: DataFrame, decoder: DocumentDecoder | None = None,
                     content_col: str = "doc_content") -> DataFrame:
    """Decode each row's document bytes; ``decoder=None`` reads the JSON rendering in the JVM."""
    if decoder is None:
        return decode_with_json(df, content_col)
    return decode_with_python(df, decoder, content_col)
