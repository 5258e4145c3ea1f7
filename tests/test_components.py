"""Connected groups against known answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators.components import connected_components
from carepulse.streaming.jobs import sequence_number


def test_long_chain_is_one_group(spark):
    chain = spark.range(1, 131).select((F.col("id") + 1).alias("src"), F.col("id").alias("dst"))
    other = spark.createDataFrame([(900, 800), (800, 900), (700, 700)], "src long, dst long")
    got = {r["v"]: r["label"] for r in connected_components(chain.unionByName(other)).collect()}
    assert got == {**{i: 1 for i in range(1, 132)}, 800: 800, 900: 800, 700: 700}


def test_stars_loops_and_ids_linked_with_nothing(spark):
    links = [(5, 1), (6, 1), (6, 1), (4, 4), (7, 3), (3, 7), (None, 2), (9, 8), (10, 9)]
    got = {r["v"]: r["label"] for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {1: 1, 5: 1, 6: 1, 4: 4, 3: 3, 7: 3, 2: 2, 8: 8, 9: 8, 10: 8}


def test_no_links_no_groups(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_file_numbers_never_meet_across_batches():
    assert sequence_number(3, 2_000_000) < sequence_number(4, 0)
    assert sequence_number(0, 7) == 7
