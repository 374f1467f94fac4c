"""Near-duplicate documents by word shingles.

1. Each text's set of word shingles gets a SuperMinHash signature: every
   shingle visits the signature's slots in a pseudorandom order of its own and
   offers ``rank + uniform``; a text stops as soon as no later rank can win.
   Because ranks within one shingle differ, slots are less correlated than
   with independent hashes, and estimates vary less.
2. Texts with the same words are folded into one representative.  Signatures
   are cut into bands; representatives that agree in a band belong to one
   candidate cluster (24 bands of 4 slots miss a pair at a similarity of 0.8
   with probability 3e-6, more similar pairs less).
3. Inside a cluster all links are confirmed on the full shingle sets.  Large
   clusters are cut into blocks and each pair of blocks is one group, so no
   task holds more than two blocks.  A group returns at most one link a text.
4. Connected components of the confirmed links are the near-duplicate groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.components import connected_components
from demandlab.llm.storage import stored
from demandlab.llm.words import mix, shingle_set, word_hashes

BANDS, ROWS = 24, 4
SLOTS = 97  # prime, so that every step length visits all slots; the last one is spare
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2048
BROADCAST_NODES = 1_000_000

_U = np.uint64


def superminhash(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures (one row a set) of sets of 64-bit hashes; an empty set keeps the highest value everywhere."""
    signature = np.full((len(sets), SLOTS), np.iinfo(_U).max, _U)
    flat = signature.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, _U)
    start = (mix(items ^ _U(0xA5A5A5A5A5A5A5A5)) % _U(SLOTS)).astype(np.int64)
    stride = (mix(items ^ _U(0x5A5A5A5A5A5A5A5A)) % _U(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        if not len(items):
            break
        value = (mix(items + _U((rank * 0x9E3779B97F4A7C15) & (2**64 - 1))) >> _U(8)) | _U(rank << 56)
        np.minimum.at(flat, owner * SLOTS + (start + rank * stride) % SLOTS, value)
        going = (signature.max(axis=1) >> _U(56)) > _U(rank)
        keep = going[owner]
        items, owner, start, stride = items[keep], owner[keep], start[keep], stride[keep]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=_U), (len(signature), 1))
    for k in range(ROWS):
        keys = mix(keys * _U(0xC2B2AE3D27D4EB4F) + signature[:, k:BANDS * ROWS:ROWS])
    return keys.view(np.int64)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                words, offsets = word_hashes(part.column(1))
                own = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
                sets = [shingle_set(w, size) for w in own]
                keys = band_keys(superminhash(sets))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in own], pa.binary()),
                    pa.array([k if len(s) else [] for k, s in zip(keys, sets)], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "words", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                words, offsets = word_hashes(part.column("text"))
                sets = [shingle_set(words[a:b], size).view(np.int64) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("node", "cluster", "blocks")] + [pa.array(sets, pa.list_(pa.int64()))],
                    ["node", "cluster", "blocks", "shingles"])
    return run


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index it is linked to, directly or through others.

    Links need ``100 * intersection >= percent * union``.  A set can only have
    links if that share of its own items occurs in other sets, so sets below
    it are dropped first, again and again; the rest are compared by products
    of their membership matrix, a slice of items at a time.
    """
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(label, sizes)
    items = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(owner) else owner
    alive = len(sets)
    while True:
        held = np.bincount(items, minlength=1)[items] > 1
        items, owner = items[held], owner[held]
        able = 100 * np.bincount(owner, minlength=len(sets)) >= percent * np.maximum(sizes, 1)
        keep = able[owner]
        items, owner = items[keep], owner[keep]
        if able.sum() == alive:
            break
        alive = able.sum()
    rows = np.flatnonzero(able)
    if len(rows) < 2:
        return label
    place = np.zeros(len(sets), np.int64)
    place[rows] = np.arange(len(rows))
    columns = np.unique(items, return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], place[owner[order]]
    width = max(64, (1 << 22) // len(rows))
    common = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(columns[-1]) + 1, width):
        a, b = np.searchsorted(columns, [low, low + width])
        member = np.zeros((len(rows), min(width, int(columns[-1]) + 1 - low)), np.float32)
        member[owner[a:b], columns[a:b] - low] = 1
        common += member @ member.T
    n = sizes[rows].astype(np.float32)
    linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    own = np.arange(len(rows))
    while True:
        new = np.where(linked, own[None, :], len(rows)).min(axis=1)
        new = np.minimum(new, own)[np.minimum(new, own)]
        if (new == own).all():
            break
        own = new
    label[rows] = rows[own]
    return label


def _confirm(percent: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        nodes = group.column("node").to_numpy()
        order = np.argsort(nodes, kind="stable")
        lists = group.column("shingles").combine_chunks()
        values, at = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        low = similar_groups([values[at[k]:at[k + 1]] for k in order], percent)
        nodes = nodes[order]
        linked = low != np.arange(len(low))
        return pa.table({"node": nodes[linked], "low": nodes[low[linked]]},
                        schema=pa.schema([("node", pa.int64()), ("low", pa.int64())]))
    return run


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have ``100 * intersection >= percent * union``; ``component_id`` is the
    lowest doc_id reachable through links, and that document is ``kept``.
    A text with fewer words is one shingle; one without words (or null) has
    none, is linked with nothing and is kept.  Rows that share a doc_id count
    as one document.  Rows with a null doc_id take no part: their
    component_id is null and they are kept.  Other columns are ignored.
    """
    signed = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sign(shingle_words), "doc_id long, n_shingles long, words binary, bands array<long>"), "signatures")
    texts = stored(signed.where("doc_id is not null and n_shingles > 0").groupBy("words").agg(
        F.min("doc_id").alias("node"), F.min_by(F.struct("n_shingles", "bands"), "doc_id").alias("s")
    ).select("words", "node", "s.*"), "texts")

    buckets = texts.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    clusters = connected_components(buckets.join(shared.select("band", "low"), "band").select("node", "low"))
    members = clusters.select("node", F.col("low").alias("cluster")).union(
        clusters.select(F.col("low").alias("node"), F.col("low").alias("cluster")).distinct())
    sized = members.join(texts.select("node", "n_shingles"), "node")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "cluster"), "clusters")
    if members.count() <= BROADCAST_NODES:
        members = F.broadcast(members)

    pair = F.explode(F.expr("transform(sequence(0, blocks - 1), k -> struct(least(k, own) as p, greatest(k, own) as q))"))
    compared = (documents.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node")
                .mapInArrow(_sets(shingle_words), "node long, cluster long, blocks int, shingles array<long>")
                .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
                .select("node", "shingles", "cluster", pair.alias("pair")).select("node", "shingles", "cluster", "pair.*")
                .groupBy("cluster", "p", "q").applyInArrow(_confirm(percent), "node long, low long"))
    groups = connected_components(compared)

    component = texts.join(groups, "node", "left").select("words", F.coalesce("low", "node").alias("component"))
    return (signed.join(component, "words", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each near-duplicate group, the one with the lowest doc_id."""
    dropped = near_duplicates(documents, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")
