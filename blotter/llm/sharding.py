"""Deal rows to shards by descending a weighted tree of regions, racks and shards.

At each level every child draws an exponential waiting time from the hash of
the row's key and the child's name, divided by the child's weight, and the
shortest wait wins. A child is therefore chosen in proportion to its weight,
and a changed weight moves rows only into or out of the subtree that holds it.
A shard that opens a new region takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

#: region -> rack -> shard -> weight
Topology = Mapping[int, Mapping[int, Mapping[int, float]]]

#: Buckets into which the rows of a shard are dealt to number them side by side.
SLOT_BUCKETS = 4096
#: Numbers given to a repeated row at a time.
RUN = 100_000


def topology(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2, weights: Sequence[float] = ()) -> Topology:
    """Shards 0 to shards - 1 in racks and regions, filled in order; weight 1 where none is given."""
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        weight = weights[shard] if shard < len(weights) else 1.0
        if weight <= 0:
            raise ValueError(f"shard {shard} has weight {weight}; weights are above 0")
        tree.setdefault(rack // racks_per_region, {}).setdefault(rack, {})[shard] = weight
    return tree


def _wait(key: Column, level: str, name: int, weight: float) -> Column:
    """Exponential waiting time of a child, from 53 bits of the hash of key and child."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11)
    return -F.log((bits.cast("double") + 1) / F.lit(float(2**53 + 1))) / F.lit(float(weight))


def _drawn(key: Column, level: str, children: Mapping[int, tuple[float, Column]]) -> Column:
    """The result column of the child with the shortest wait."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = (F.struct(_wait(key, level, name, weight).alias("wait"), F.lit(name).alias("name"), result.alias("result")) for name, (weight, result) in children.items())
    return F.least(*draws)["result"]


def shard_of(key: Column, tree: Topology) -> Column:
    """The shard of a key, an int. A null key is a key like any other."""
    regions = {}
    for region, racks in tree.items():
        inner = {rack: (sum(shards.values()), _drawn(key, "shard", {s: (w, F.lit(s)) for s, w in shards.items()})) for rack, shards in racks.items()}
        regions[region] = (sum(weight for weight, _ in inner.values()), _drawn(key, "rack", inner))
    return _drawn(key, "region", regions)


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in no stated order.

    Equal rows are counted before they are numbered, and each shard is
    numbered in SLOT_BUCKETS buckets side by side, so neither a large shard nor
    a row repeated many times meets in one task. `order` names the columns to
    keep besides the shard.
    """
    counted = rows.groupBy(shard, *order).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(SLOT_BUCKETS)))
    earlier = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.groupBy(shard, "_bucket").agg(F.sum("_n").alias("_sum")).withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    within = Window.partitionBy(shard, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    placed = placed.join(offsets.drop("_sum"), [shard, "_bucket"])
    first = F.col("_offset") + F.col("_before")
    past = first + F.col("_n") - 1
    runs = placed.select(shard, *order, past.alias("_past"), F.explode(F.sequence(first, past, F.lit(RUN))).alias("_from"))
    return runs.select(shard, *order, F.explode(F.sequence("_from", F.least(F.col("_from") + RUN - 1, "_past"))).alias(slot))


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added.

    The document id alone decides the shard, so copies of a row stay together.
    A null id is one key; a null text has size 1 and the checksum of no bytes.
    Returns doc_id, size, text_crc32, law, shard, slot, grown_shard.
    """
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = docs.withColumn("shard", shard_of(F.col("doc_id"), topology(shards)))
    return with_slots(dealt, "shard", ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), topology(shards + 1)).alias("grown_shard"),
    )
