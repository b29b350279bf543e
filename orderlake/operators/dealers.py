"""Dealer identity clusters: records of one business linked by tax code or name and address.

Each record is linked to the smallest code among the records that share a key with it, so
links grow with the records and not with pairs; clusters are the links' connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import strip
from orderlake.operators.components import connected_components


def _normalised(c):
    return F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def memberships(dealers: DataFrame) -> DataFrame:
    """(customer_code, key): one key for the stripped tax code, one for the name with the address."""
    tax = F.nullif(strip(F.col("tax_code")), F.lit(""))
    name, address = _normalised(F.col("customer_name")), _normalised(F.col("address"))
    place = F.when(name.isNotNull() & address.isNotNull(), F.to_json(F.array(name, address)))
    keys = F.array(F.concat(F.lit("tax "), tax), F.concat(F.lit("place "), place))
    return dealers.select("customer_code", F.explode(F.array_compact(keys)).alias("key")).distinct()


def identity_clusters(dealers: DataFrame) -> DataFrame:
    """customer_code, cluster_id (smallest code of its component), size."""
    member = memberships(dealers)
    lowest = member.groupBy("key").agg(F.min("customer_code").alias("b"))
    parts = connected_components(member.join(lowest, "key").select(F.col("customer_code").alias("a"), "b"))
    codes = dealers.select("customer_code").distinct().join(parts.withColumnRenamed("node", "customer_code"), "customer_code", "left")
    codes = codes.select("customer_code", F.coalesce("component", "customer_code").alias("cluster_id"))
    return codes.join(codes.groupBy("cluster_id").agg(F.count("*").alias("size")), "cluster_id").select("customer_code", "cluster_id", "size")
