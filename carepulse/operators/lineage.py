"""Where the points of a risk score come from: the rules they follow and the delivered files behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_CONFIG, RiskConfig

# The flag that each component of the score counts.
VISIT_FLAGS = {"high_cost_visits": "is_high_cost", "emergency_visits": "is_emergency"}
TRANSACTION_FLAGS = {"large_txn_count": "is_large_txn", "suspicious_merchant_txn_count": "merchant_flag",
                     "international_txn_count": "is_international"}


def score_lineage(members: DataFrame, visits: DataFrame, txns: DataFrame, config: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flagged rows and points by member, component and ``file_id``.

    A member's points add up to the risk score. Activity of ids that are not in ``members`` is left out.
    """
    counts = []
    for rows, flags in ((visits, VISIT_FLAGS), (txns, TRANSACTION_FLAGS)):
        sums = rows.groupBy("member_id", "file_id").agg(*[F.sum(flag).alias(component) for component, flag in flags.items()])
        counts.append(sums.unpivot(["member_id", "file_id"], list(flags), "component", "flagged_rows"))
    weights = F.create_map(*[F.lit(x) for item in config.score_weights.items() for x in item])
    return (counts[0].unionByName(counts[1]).where("flagged_rows > 0")
            .join(members.select("member_id"), "member_id", "left_semi")
            .select("member_id", "component", "file_id", "flagged_rows",
                    (F.col("flagged_rows") * F.element_at(weights, F.col("component"))).cast("long").alias("points")))
