"""Distributed helpers checked against brute force on small made-up inputs."""

import random

from pyspark.sql import functions as F

from viewstat.operators.graph import connected_components
from viewstat.operators.ranking import global_rank, top_k_per_group


def test_global_rank_with_ties_across_partitions(spark):
    rng = random.Random(3)
    values = [float(rng.randint(0, 40)) for _ in range(2000)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(7)
    got = {r.id: r.rank for r in global_rank(df, [F.col("v").desc()]).collect()}
    # desc ordering puts nulls last; rank = 1 + rows strictly before
    order = sorted(values, key=lambda v: (v is None, -(v or 0)))
    for i, v in enumerate(values):
        before = sum(1 for w in order if (w is not None and v is None) or (w is not None and v is not None and w > v))
        assert got[i] == before + 1


def test_top_k_per_group_breaks_ties_by_order(spark):
    # made-up rows with a tie inside group a
    rows = [("a", 5.0, "x3"), ("a", 5.0, "x1"), ("a", 7.0, "x9"), ("b", 1.0, "y")]
    df = spark.createDataFrame(rows, "g string, v double, c string")
    out = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("c")], 2).collect()
    assert sorted((r.g, r.rank, r.c) for r in out) == [("a", 1, "x9"), ("a", 2, "x1"), ("b", 1, "y")]


def test_components_on_a_long_chain_and_isolated_nodes(spark):
    n = 60
    # node i shares item i with node i+1: one chain of n nodes
    edges = [(f"n{i:03d}", f"i{i}") for i in range(n)] + [(f"n{i + 1:03d}", f"i{i}") for i in range(n - 1)]
    edges += [("z1", "solo"), ("z2", None)]
    e = spark.createDataFrame(edges, "node string, item string").where(F.col("item").isNotNull())
    nodes = spark.createDataFrame([(x,) for x in {a for a, _ in edges}], "node string")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert {got[f"n{i:03d}"] for i in range(n)} == {"n000"}
    assert got["z1"] == "z1" and got["z2"] == "z2"
    assert len(got) == n + 2
