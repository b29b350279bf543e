"""Run configuration: seller identity, reporting month, tolerances and thresholds.

A single frozen object carries every constant the operators need, so that a job is
fully described by its inputs plus one ``PipelineConfig``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class SellerIdentity:
    """Who the seller is, so that its own header lines are never taken for a dealer.

    ``tax_code`` is skipped when the document's dealer tax code is searched.
    ``name_pattern`` (Java regex) flags a customer name that is really the seller.
    ``short_name`` (upper case) marks the seller's own header line in the document.
    """

    tax_code: str = "9990000001"
    name_pattern: str = r"(?iU)kim\s*lưu|kim\s*luu"
    short_name: str = "KIM LƯU"


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of one mailbox run.

    run_ts: the time stamped on messages whose Date header is missing or unparseable
        (UTC). ``None`` makes the job use the newest file modification time of the
        mailbox listing, so reruns over the same files stay reproducible.
    fact_year, fact_month: the month whose sales facts are refreshed after a load.
    abs_tolerance, rel_tolerance: an amount may differ from its expected value by
        ``max(abs_tolerance, |value| * rel_tolerance)``.
    alert_share: a review flag raises an alert when its share of all emails is
        strictly above this value.
    default_unit: unit of an order line whose unit cell is blank.
    """

    seller: SellerIdentity = field(default_factory=SellerIdentity)
    run_ts: dt.datetime | None = None
    fact_year: int = 2026
    fact_month: int = 3
    abs_tolerance: Decimal = Decimal("10")
    rel_tolerance: Decimal = Decimal("0.00001")
    alert_share: Decimal = Decimal("0.10")
    default_unit: str = "Chiếc"
    new_customer_prefix: str = "KH-NEW-"
