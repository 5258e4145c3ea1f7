"""Exact global row positions without funnelling the data through one task.

A window with no partition sorts everything in a single task. Instead the
rows are range-partitioned and sorted within partitions, the result is
checkpointed so both passes below see identical partitions, each partition's
size is counted (one number per partition), and each row's position is its
partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus a 0-based position in the given total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # A reliable checkpoint fixes the partitions and cuts the lineage.
    frozen = ordered.checkpoint(eager=True)
    tagged = frozen.select("*", F.monotonically_increasing_id().alias("_mid"))
    part = F.shiftright(F.col("_mid"), LOCAL_BITS)
    sizes = tagged.groupBy(part.alias("p")).count().collect()
    offsets, run = {}, 0
    for row in sorted(sizes, key=lambda r: r["p"]):
        offsets[row["p"]] = run
        run += row["count"]
    if not offsets:
        return tagged.drop("_mid").select("*", F.lit(None).cast("long").alias(name))
    lookup = F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv])
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    pos = F.element_at(lookup, part) + local
    return tagged.select(*[F.col(c) for c in df.columns], pos.cast("long").alias(name))


def ntile_of_position(position: Column, total: int, buckets: int) -> Column:
    """Bucket 1..buckets of a 0-based position; earlier buckets take the extra rows."""
    base, extra = divmod(total, buckets)
    big = base + 1
    head = extra * big
    if base == 0:
        return (position + 1).cast("int")
    return F.when(position < head, (position / big).cast("long") + 1).otherwise(
        F.lit(extra) + ((position - head) / base).cast("long") + 1).cast("int")
