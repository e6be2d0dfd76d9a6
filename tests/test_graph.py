"""Connected components of small edge lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators.graph import connected_components


def test_components_of_a_chain_with_edges_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    chain = spark.range(1, 40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = chain.union(spark.createDataFrame([(90, 91), (95, 95)], "src long, dst long")).mapInArrow(counted, "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{v: 1 for v in range(1, 41)}, 90: 90, 91: 90}
    assert computed.value == 41
