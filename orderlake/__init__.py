"""orderlake: turn mailboxes of emailed purchase orders into warehouse tables with Spark.

The library reads raw ``.eml`` messages (from a folder or from a Parquet table that
holds a file listing with contents), decodes them on the executors, extracts order
headers, lines and dealer details, checks the arithmetic, flags unknown dealers and
products against master data, routes every message to an auditable status, and loads
a Parquet star schema incrementally with a monthly sales fact table.

Everything is a DataFrame operator: only MIME decoding runs in Python (Arrow batches
through ``mapInArrow``); all extraction, validation, routing, joins and aggregates are
built-in Spark expressions planned by Catalyst.
"""

from orderlake.config import PipelineConfig, SellerIdentity

__all__ = ["PipelineConfig", "SellerIdentity"]
