"""What a month's healthcare will finally cost, judged by how earlier months grew.

Claims arrive months after the service. For every delay, the months that are old
enough show by how much the billed total grew in the month after it. A young month is
expected to grow by the same factors (the chain-ladder method). The claims are reduced
to one row per service month and delay at once; all later steps run on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.storage import written


def _month(date: str) -> Column:
    """Calendar months since the year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def final_claim_costs(claims: DataFrame) -> DataFrame:
    """Per service month: its age, claims and billed total so far, the growth to come and the expected total.

    ``claims`` has ``visit_date``, ``billed_amt`` and ``arrived``, the time of the first delivery.
    Claims without a finite billed amount are left out.
    """
    finite = claims.where(~F.isnan("billed_amt") & (F.abs("billed_amt") < float("inf")))
    delay = F.greatest(F.col("arrival") - F.col("service"), F.lit(0))
    cells = written(finite.select(_month("visit_date").alias("service"), _month("arrived").alias("arrival"), "billed_amt")
                    .groupBy("service", delay.alias("delay"))
                    .agg(F.count(F.lit(1)).alias("claims"), F.sum("billed_amt").alias("billed"), F.max("arrival").alias("arrival")),
                    "claim_months")
    ends = cells.agg(F.coalesce(F.max("arrival"), F.lit(0)).alias("now"), F.coalesce(F.max("delay"), F.lit(0)).alias("longest")).first()
    aged = cells.withColumn("age", F.greatest(F.lit(ends["now"]) - F.col("service"), F.lit(0)))

    # A month shows its growth after delay d if it is older than d. Claims with a delay of up to d + 1 are in the later total.
    last = F.least("age", F.lit(ends["longest"])) - 1
    shown = aged.where(last >= 0).select("delay", "billed", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), last)).alias("d"))
    before = F.sum(F.when(F.col("delay") <= F.col("d"), F.col("billed")))
    growth = shown.groupBy("d").agg(F.when(before != 0, F.sum("billed") / before).alias("growth"))

    months = aged.groupBy("service", "age").agg(F.sum("claims").alias("claims"), F.sum("billed").alias("billed_so_far"))
    to_come = F.when(F.col("age") < ends["longest"], F.sequence("age", F.lit(ends["longest"] - 1)))
    grown = (months.select("*", F.explode_outer(to_come).alias("d")).join(growth, "d", "left")
             .groupBy("service", "age", "claims", "billed_so_far")
             .agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("growth_to_come")))
    return grown.select(F.floor(F.col("service") / 12).cast("int").alias("year"), (F.col("service") % 12 + 1).cast("int").alias("month"),
                        F.col("age").cast("int").alias("age"), "claims", "billed_so_far", "growth_to_come",
                        (F.col("billed_so_far") * F.col("growth_to_come")).alias("expected_billed"))
