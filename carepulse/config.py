"""Business constants of the risk pipeline, kept in one frozen place.

Every threshold, weight and word list that decides a flag, a score or a tier
lives here so that a caller can override it without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Timestamp used when a job is run without an explicit run time.
DEFAULT_RUN_TS = "2026-06-30 06:00:00"

# Floor of a high-water mark when the table holds no row.
HIGH_WATER_FLOOR = "1900-01-01 00:00:00"


@dataclass(frozen=True)
class RiskConfig:
    """Thresholds, weights and word lists used by cleaning and scoring."""

    # A visit is high cost when billed_amt reaches this amount.
    high_cost_billed: float = 20000.0
    # A transaction is large when amount reaches this amount.
    large_txn_amount: float = 5000.0
    # Merchant watch words: the cleaned flag looks for them as substrings,
    # the dimension flag as the whole lower-cased merchant.
    merchant_watch_words: tuple[str, ...] = ("fraud", "suspect", "unknown")
    # Raw spellings that mean "yes" in the 0/1 flag columns.
    truthy_values: tuple[str, ...] = ("1", "true", "True")
    # Gender codes after title-casing: spelled-out forms map to one letter.
    gender_codes: dict[str, str] = field(
        default_factory=lambda: {
            "M": "M", "Male": "M",
            "F": "F", "Female": "F",
            "O": "O", "Other": "O",
        }
    )
    gender_unknown: str = "U"
    default_member_status: str = "Active"
    default_income_bracket: str = "Unknown"
    # Risk score weights per metric.
    score_weights: dict[str, int] = field(
        default_factory=lambda: {
            "high_cost_visits": 5,
            "emergency_visits": 4,
            "large_txn_count": 3,
            "suspicious_merchant_txn_count": 3,
            "international_txn_count": 2,
        }
    )
    # Risk tiers: HIGH above high_spend or above high_visits; MEDIUM inside
    # [medium_low, medium_high]; LOW otherwise. First match wins.
    high_spend: float = 80000.0
    high_visits: int = 10
    medium_low: float = 10000.0
    medium_high: float = 50000.0


DEFAULT_CONFIG = RiskConfig()


# Session settings for large runs (hundreds of terabytes, hundreds of
# executors). Adaptive execution re-plans joins and partition counts from
# measured sizes, splits skewed partitions (the corporate member) and
# rebalances month-partitioned writes; input splits of 256 MB keep scan
# tasks long enough to amortise their start-up.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}
