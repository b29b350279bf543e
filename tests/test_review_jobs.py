"""Jobs for the review queue and the masters. All dealers, products and emails are made up."""

import datetime as dt
import math
from orderlake.operators import review_risk

DEALERS = "customer_code string, customer_name string, tax_code string, address string, province_id int"


def test_a_risky_sender_is_found(spark):
    day = dt.datetime(2026, 1, 5)
    log = [("bad@x.example", day, "o.pdf", "REVIEW_REQUIRED")] * 20 + [("good@y.example", day, "o.pdf", "OK")] * 60 + [(None, None, None, "NO_ATTACHMENT")] * 5
    log = spark.createDataFrame(log, "from_address string, received_at timestamp, attachment_name string, processing_status string")
    new = spark.createDataFrame([("p", "1", "Bad@x.example", day, "n.pdf"), ("q", "2", "good@y.example", day, "n.pdf"), ("r", None, None, None, None)],
                                "source_path string, message_id string, from_address string, received_at timestamp, attachment_name string")
    chance = {r.source_path: r.review_chance for r in review_risk.score(new, review_risk.fit(log)).collect()}
    assert chance["p"] > 0.8 and chance["q"] < 0.2 and chance["r"] < 0.5
    assert review_risk.score(new, review_risk.fit(log.limit(0))).where("review_chance IS NULL").count() == 3
