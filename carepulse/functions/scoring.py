"""Risk score and risk tier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig


def weighted_score(weights: dict[str, int] | None = None) -> Column:
    """Sum of weight * metric over the weighted columns; NULL metrics count as 0."""
    weights = DEFAULT_CONFIG.score_weights if weights is None else weights
    total = F.lit(0).cast("long")
    for name, w in weights.items():
        total = total + F.coalesce(F.col(name), F.lit(0)).cast("long") * F.lit(w).cast("long")
    return total


def risk_tier(spend: Column | str, visits: Column | str, config: RiskConfig = DEFAULT_CONFIG) -> Column:
    """HIGH, MEDIUM or LOW; first match wins, spend rounded to cents.

    Spend between the medium ceiling and the high floor is LOW, as is NULL
    spend unless the visit count alone is high. NaN spend is above every number.
    """
    spend = F.round(F.col(spend) if isinstance(spend, str) else spend, 2)
    visits = F.col(visits) if isinstance(visits, str) else visits
    high = (spend > F.lit(config.high_spend)) | F.isnan(spend) | (visits > F.lit(config.high_visits))
    medium = (spend >= F.lit(config.medium_low)) & (spend <= F.lit(config.medium_high))
    return F.when(high, F.lit("HIGH")).when(medium, F.lit("MEDIUM")).otherwise(F.lit("LOW"))
