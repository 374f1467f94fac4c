"""A hash tree over the rows of a dataset: one root that stands for all, and a short proof for every row.

Rows are leaves of one tree for each value of a column (a language, say); the
roots of these trees are the leaves of a last one.  Every ``FANOUT``
consecutive nodes have one parent, the SHA-256 of their digests, until one is left.

Each block of consecutive leaves is hashed in one task.  Above the blocks no
task ever holds a level: in each round, groups of ``FANOUT`` blocks that hold
neighbouring subtrees swap the roots of these subtrees, and every block hashes the parent itself.
After the last round each block knows its whole way up, so no proof has to be
handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.llm.storage import stored

FANOUT = 8

# The digests left and right of a node among its parent's children, each side joined to one text.
_SIDES = ("before", "after")
PROOF = T.ArrayType(T.StructType([T.StructField(side, T.StringType()) for side in _SIDES]))
_ARROW_PROOF = pa.list_(pa.struct([(side, pa.string()) for side in _SIDES]))


def row_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``; the true root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Lower-case hex SHA-256 of all digests of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place`` (from 0, by ``order``) and ``count`` within each ``tree``; no task orders a whole tree."""
    # Stored first: finding the ranges reads all rows once more.
    ranged = stored(stored(rows, "rows").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "leaves")
    tree = Window.partitionBy("tree")
    parts = (ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"),
                     F.sum("n").over(tree).alias("count")))
    return ranged.join(parts, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("row") - F.col("first")).drop("part", "row", "first", "before")


def _exchange(nodes: DataFrame) -> DataFrame:
    """Turns each ``node`` into the root of its tree and appends the way there to its ``proof``.

    ``nodes`` has ``tree``, ``count`` (nodes of the tree), ``place``, ``node`` and ``proof``.
    """
    most = nodes.agg(F.max("count")).first()[0] or 0
    span = 1  # nodes below each of the subtrees that are swapped
    while span < most:
        # Node and place of the subtree's root are known to all nodes below it.  Nodes with the same lane swap;
        # the last subtree may have fewer nodes than lanes, so its nodes serve several.
        own = nodes.withColumns({"at": F.expr(f"place div {span}"), "lane": F.col("place") % span})
        own = own.withColumns({"parent": F.expr(f"at div {FANOUT}"),
                               "below": F.least(F.lit(span), F.col("count") - F.col("at") * span)})
        lanes = F.least(F.lit(span), F.col("count") - F.col("parent") * span * FANOUT)
        sent = own.withColumn("to", F.explode(F.sequence("lane", lanes - 1, "below")))
        mine = F.col("to") == F.col("lane")
        swapped = sent.groupBy("tree", "count", "parent", "to").agg(F.array_sort(F.collect_list(F.struct(
            "at", "node", F.when(mine, F.col("place")).alias("place"), F.when(mine, F.col("proof")).alias("proof")))).alias("all"))
        before, after = (F.array_join(F.transform(F.filter("all", side), lambda n: n["node"]), "")
                         for side in (lambda n: n["at"] < F.col("me.at"), lambda n: n["at"] > F.col("me.at")))
        members = swapped.withColumn("me", F.explode("all")).where("me.place is not null")
        grown = F.col("count") > span
        nodes = members.select("tree", "count", "me.place", "me.proof", "me.node", before.alias("before"), after.alias("after")).select(
            "tree", "count", "place",
            F.when(grown, F.sha2(F.concat("before", "node", "after"), 256)).otherwise(F.col("node")).alias("node"),
            F.when(grown, F.concat("proof", F.array(F.struct("before", "after")))).otherwise(F.col("proof")).alias("proof"))
        span *= FANOUT
    return nodes


def _climb(rows: pa.Table, levels: int) -> tuple[str, list[list[str]]]:
    """Root of one block of leaves, and for each level up to it the joined digests of every family."""
    leaves, count, families = rows["leaf"].to_pylist(), rows["count"][0].as_py(), []
    for _ in range(levels):
        if count == 1:
            break
        joined = ["".join(leaves[k:k + FANOUT]) for k in range(0, len(leaves), FANOUT)]
        families.append(joined)
        leaves = [hashlib.sha256(j.encode()).hexdigest() for j in joined]
        count = -(-count // FANOUT)
    return leaves[0], families


def _with_proofs(rows: pa.Table, way: dict, levels: int) -> pa.Table:
    """The leaves of one block with their proofs; ``way`` is the rest of the way from the block to the root."""
    _, families = _climb(rows, levels)
    proofs = []
    for k in range(len(rows)):
        levels = []
        for family in families:
            k, at = divmod(k, FANOUT)
            levels.append({"before": family[k][:64 * at], "after": family[k][64 * at + 64:]})
        proofs.append(levels + way["proof"])
    out = rows.drop_columns(["tree", "block", "place", "count"])
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([way[name]] * len(rows), pa.string()))
    return out.append_column("proof", pa.array(proofs, _ARROW_PROOF))


def add_proofs(leaves: DataFrame, tree: str = "lang", order: str = "doc_id", keep: Sequence[str] = (),
               block_levels: int = 4) -> DataFrame:
    """``leaf, subroot, root, proof`` for every row of ``leaves``, beside its ``order`` column and the columns ``keep``.

    ``leaves`` has a column ``leaf``, see :func:`row_digest`.  Rows with the
    same value of ``tree``, null included, form one tree, ordered by ``order``
    (nulls first), then ``leaf``; the trees' roots follow each other by that
    value, null first, then bytewise.  ``proof`` leads from the leaf to
    ``root`` by way of ``subroot``; it is empty where no other row exists.
    Repeated rows are leaves of their own.  Other columns are ignored, and no
    rows give no rows.  One task hashes ``FANOUT ** block_levels`` leaves at a time.
    """
    size = FANOUT ** block_levels

    def block_root(rows: pa.Table) -> pa.Table:
        root, _ = _climb(rows.sort_by("place"), block_levels)
        return rows.slice(0, 1).select(["tree", "block", "count"]).append_column("node", pa.array([root]))

    def block_proofs(rows: pa.Table, ways: pa.Table) -> pa.Table:
        return _with_proofs(rows.sort_by("place"), ways.to_pylist()[0], block_levels)

    kept = leaves.select(order, *keep).columns
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = leaves.select(*[F.col(c).alias(f"kept_{k}") for k, c in enumerate(kept)], "leaf", key.alias("tree"))
    placed = _numbered(rows, ["kept_0", "leaf"]).withColumn("block", F.expr(f"place div {size}"))
    blocks = placed.select("tree", "block", "count", "place", "leaf").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, block long, count long, node string")
    none = F.array().cast(PROOF)
    roots = stored(_exchange(stored(blocks.select(
        "tree", F.ceil(F.col("count") / size).alias("count"), F.col("block").alias("place"), "node", none.alias("proof")),
        "blocks")), "subroots")
    trees = roots.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    trees = stored(_numbered(trees, ["name"]), "trees")
    top = _exchange(trees.select("tree", "count", "place", "node", none.alias("proof"))).select(
        "place", F.col("node").alias("root"), F.col("proof").alias("rest"))
    top = trees.select("place", F.col("name").alias("tree")).join(top, "place").drop("place")
    ways = roots.join(top, "tree").select("tree", F.col("place").alias("block"), F.col("node").alias("subroot"), "root",
                                          F.concat("proof", "rest").alias("proof"))
    schema = T.StructType([f for f in placed.schema if f.name.startswith("kept_") or f.name == "leaf"])
    schema = schema.add("subroot", "string").add("root", "string").add("proof", PROOF)
    done = placed.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInArrow(block_proofs, schema)
    return done.select(*[F.col(f"kept_{k}").alias(c) for k, c in enumerate(kept)], "leaf", "subroot", "root", "proof")
