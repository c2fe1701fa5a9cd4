"""Sharding by a hash tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from the document's id, scaled by the child's
weight, and the smallest draw wins. A child gets documents in proportion to its weight, and a changed weight moves documents
only into or out of that child's subtree. `grown` puts a new shard into a region of its own, so that it takes documents
from all others while nothing moves between them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A region is a list of racks, a rack a mapping from shard numbers to weights.
Tree = list[list[dict[int, float]]]
SHARDS = 24
#: Rows of a shard are numbered in so many parts side by side.
PARTS = 1024


def even_tree(shards: int, per_rack: int = 4, racks: int = 3) -> Tree:
    """Shards 0 to `shards` - 1 of equal weight, `per_rack` to a rack and `racks` to a region."""
    filled = [{s: 1.0 for s in range(r * per_rack, min(shards, (r + 1) * per_rack))} for r in range(ceil(shards / per_rack))]
    return [filled[r:r + racks] for r in range(0, len(filled), racks)]


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, which takes documents only into itself."""
    return [*tree, [{shard: weight}]]


def _chosen(key: str, children: list[tuple[str, float, Column]]) -> Column:
    """The outcome of the child with the smallest draw. A draw is exponential with the child's weight as its rate."""
    if len(children) == 1:
        return children[0][2]
    draws = []
    for name, weight, _ in children:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), F.col(key)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(-F.log(uniform) / F.lit(weight))
    least = F.least(*draws)
    outcome = children[-1][2]
    for draw, (_, _, value) in list(zip(draws, children, strict=True))[-2::-1]:
        outcome = F.when(draw == least, value).otherwise(outcome)
    return outcome


def shard_of(key: str, tree: Tree) -> Column:
    """The shard of a document by the column `key`."""
    regions = []
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            shards = [(f"shard {s}", w, F.lit(s)) for s, w in rack.items()]
            racks.append((f"rack {r}.{k}", sum(rack.values()), _chosen(key, shards)))
        regions.append((f"region {r}", sum(w for _, w, _ in racks), _chosen(key, racks)))
    return _chosen(key, regions)


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of `shards` shards and number the rows of each shard without gaps.

    Takes `doc_id` and `text`; other columns are ignored. Returns per input row: doc_id, size (UTF-8 bytes of the text, plus
    8), text_crc32 (of the UTF-8 bytes; 0 for a null or empty text), law, shard, slot (from 0 in each shard) and
    grown_shard, the shard if there were one more. The law is `key`: the id and the number of shards decide, and one more
    shard takes rows only into itself; from `SHARDS` shards on, `grown_shard` is what a call with one more gives. Equal texts
    with different ids are placed independently. Rows that repeat an id share its shard and have slots of their own; null ids share
    one shard.
    """
    tree = even_tree(min(shards, SHARDS))
    for shard in range(SHARDS, shards):
        tree = grown(tree, shard)
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of("doc_id", tree).alias("shard"), shard_of("doc_id", grown(tree, shards)).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int").alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("place")).alias("slot"), "grown_shard"))
