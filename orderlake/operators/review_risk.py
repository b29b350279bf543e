"""The chance that an email will need review, learned from the log of earlier runs.

Only what is known before the document is opened counts: the sender, the sender's domain,
the weekday and whether an order document is attached.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNS = ["sender", "domain", "weekday", "attached"]


def _signs(emails: DataFrame) -> DataFrame:
    sender = F.lower(F.coalesce("from_address", F.lit("")))
    return emails.select(
        "*",
        sender.alias("sender"),
        F.substring_index(sender, "@", -1).alias("domain"),
        F.coalesce(F.date_format("received_at", "E"), F.lit("")).alias("weekday"),
        F.col("attachment_name").isNotNull().cast("string").alias("attached"),
    )


def fit(log: DataFrame, buckets: int = 1 << 14) -> PipelineModel | None:
    """A model of ``log`` (from_address, received_at, attachment_name, processing_status).

    None if the log is empty, as nothing can be learned then.
    """
    labelled = log.where("processing_status IS NOT NULL").withColumn(
        "label", (F.col("processing_status") == "REVIEW_REQUIRED").cast("double")
    )
    if labelled.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=SIGNS, outputCol="features", numFeatures=buckets)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.001, maxIter=50)]).fit(_signs(labelled))


def score(emails: DataFrame, model: PipelineModel | None) -> DataFrame:
    """source_path, message_id, from_address and review_chance (0 to 1; null without a model)."""
    names = ["source_path", "message_id", "from_address"]
    if model is None:
        return emails.select(*names, F.lit(None).cast("double").alias("review_chance"))
    # With one label in the log, the model knows one class only.
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return model.transform(_signs(emails)).select(*names, chance.alias("review_chance"))
