"""Assigning documents to shards with a weighted hash tree.

The tree has three levels: regions, racks in a region, shards in a rack.  At
each level the child with the best weighted hash draw of the document's key
wins (``-ln(u) / weight``, lowest first), so each child gets documents in
proportion to its weight.  Draws of unchanged children never change: when a
weight grows, documents only move into the subtree that grew, and all others
stay where they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its share of the documents relative to others."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_shards(n: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """``n`` shards of equal weight, racks and regions filled one after the other.

    A shard added to a rack that has one already draws rows into the whole rack, so some of them
    move to its older neighbour.  Where that matters, put the new shard into a region of its own.
    """
    racks = [k // shards_per_rack for k in range(n)]
    return [Shard(k, f"region-{r // racks_per_region}", f"rack-{r}") for k, r in enumerate(racks)]


def _draw(key: Column, child: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(float(weight))


def _choose(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child whose draw is lowest."""
    if len(children) == 1:
        return children[0][2]
    draws = F.array(*[F.struct(_draw(key, name, weight).alias("draw"), F.lit(k).alias("k"))
                      for k, (name, weight, _) in enumerate(children)])
    return F.element_at(F.array(*[value for _, _, value in children]), F.array_min(draws)["k"] + 1)


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard number of ``key``; it depends on the key and the tree alone."""
    used = [s for s in shards if s.weight > 0]
    if not used or any(not math.isfinite(s.weight) for s in shards):
        raise ValueError("shards need finite weights, at least one of them positive")

    def level(members: list[Shard], path: str, rest: list[str]) -> Column:
        if not rest:
            return _choose(key, [(f"{path}/{s.shard}", s.weight, F.lit(s.shard)) for s in members])
        groups: dict[str, list[Shard]] = {}
        for s in members:
            groups.setdefault(getattr(s, rest[0]), []).append(s)
        return _choose(key, [(f"{path}/{name}", sum(s.weight for s in own), level(own, f"{path}/{name}", rest[1:]))
                             for name, own in sorted(groups.items())])

    return level(used, "", ["region", "rack"])


def assign_shards(documents: DataFrame, shards: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """``documents`` with ``shard``, ``slot`` and ``grown_shard`` for every row.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard under the tree ``grown`` (null without one).  All rows with
    one doc_id, null included, go to the same shard.  All other columns stay;
    existing ones with these three names are replaced.

    Slots are numbered in slices of a shard, so that no task orders a whole
    shard: a first pass over the ids alone counts the rows of each slice.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot", "grown_shard")]
    key = F.coalesce(F.col("document.doc_id").cast("string"), F.lit(""))
    placed = documents.select(F.struct(*kept).alias("document")).withColumns({
        "shard": shard_of(key, shards).cast("int"), "slice": F.pmod(F.xxhash64(key, F.lit("slice")), F.lit(SLICES))})
    by_shard = Window.partitionBy("shard").orderBy("slice")
    before = (placed.groupBy("shard", "slice").count()
              .select("shard", "slice", (F.sum("count").over(by_shard) - F.col("count")).alias("before")))
    within = Window.partitionBy("shard", "slice").orderBy("document.doc_id", F.xxhash64("document"))
    moved = shard_of(key, grown).cast("int") if grown else F.lit(None).cast("int")
    return (placed.withColumn("row", F.row_number().over(within)).join(F.broadcast(before), ["shard", "slice"])
            .select("document.*", "shard", (F.col("before") + F.col("row") - 1).alias("slot"), moved.alias("grown_shard")))
