"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, so the
plan is made from at most ``capacity`` counts whatever the size of the corpus:

1. The configuration linear program (cover every length's count with as few
   full sequences as possible) is solved by multiplicative weights.  Each
   length has a price; a knapsack dynamic program finds the sequences worth
   most at these prices; lengths that lag behind get dearer.
2. The solution is rounded to whole sequences, and what they leave is solved
   again.  Best fit packs the last few percent, and lengths that no full
   sequence can hold.

Spark then numbers the pieces of each length and looks their places up.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.mixing import permuted
from demandlab.llm.storage import stored

SLICES = 256
ROUNDS, PASSES = 30, 14
RATE = 0.0003
LEFT_OVER = 0.01

# The split pattern of the byte-level vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Plan = list[tuple[tuple[int, ...], int]]


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer: bytes):
    """A byte-level BPE tokenizer file (JSON) as a tiktoken encoding with the same ids."""
    import tiktoken

    described = json.loads(tokenizer)
    # The file writes bytes as characters: printable ones as themselves, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of_char = {chr(b): b for b in plain}
    of_char |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(of_char[c] for c in token): rank for token, rank in described["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, tokenizer: bytes) -> np.ndarray:
    """The text's ids; strings of special tokens in it count as those tokens."""
    try:
        return byte_level_encoding(tokenizer).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:  # runs of millions of spaces exceed the fast encoder's regex stack
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_str(tokenizer.decode()).encode(text, add_special_tokens=False).ids, "<u4")


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` ids: full ones, but for a shorter first one."""
    first = n % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, n, capacity)]


def ids_checksum(ids: Column) -> Column:
    """CRC-32 of a list of ids, each as four bytes, lowest first."""
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        values, ends = lists.flatten().to_numpy().astype("<u4"), np.cumsum(pc.list_value_length(lists).to_numpy())
        return pa.array([zlib.crc32(own) for own in np.split(values, ends)[:-1]], pa.int64())

    return checksum(ids)


def _tokenise(tokenizer: bytes, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                rows, found = [], []
                for row, (text, ends) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist())):
                    ids = encode(text or "", tokenizer)
                    if ends:
                        ids = np.append(ids, end)
                    elif not len(ids):
                        continue
                    for k, (start, length) in enumerate(piece_bounds(len(ids), capacity)):
                        piece = ids[start:start + length]
                        rows.append(row)
                        found.append((k, start, length, zlib.crc32(piece), piece if with_ids else None))
                number, start, length, crc, own = zip(*found) if found else ([],) * 5
                yield pa.RecordBatch.from_arrays([
                    *[part.column(c).take(pa.array(rows, pa.int64())) for c in (0, 3)], pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                    pa.array(own, pa.list_(pa.int32()))],
                    ["doc_id", "bin", "piece", "start", "length", "ids_crc32", "ids"])
    return run


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit-decreasing packing of ``counts[length]`` pieces, equal sequences handled together."""
    open_by_space: dict[int, Counter] = defaultdict(Counter)
    for length in range(len(counts) - 1, 0, -1):
        left = int(counts[length])
        for space in sorted(s for s in open_by_space if s >= length):
            taken: Counter = Counter()
            for held, n in list(open_by_space[space].items()):
                each = space // length
                whole, rest = min(n, left // each), 0
                if whole < n and left - whole * each:
                    rest = left - whole * each
                for sequences, pieces in ((whole, each), (1, rest)):
                    if sequences and pieces:
                        taken[held] += sequences
                        open_by_space[space - pieces * length][held + (length,) * pieces] += sequences
                        left -= sequences * pieces
                if not left:
                    break
            open_by_space[space] -= taken
            if not left:
                break
        each = capacity // length
        if left // each:
            open_by_space[capacity - each * length][(length,) * each] += left // each
        if left % each:
            open_by_space[capacity - left % each * length][(length,) * (left % each)] += 1
    return [(held, n) for group in open_by_space.values() for held, n in group.items() if n]


def _best_items(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """For every free space the length to put there next, so that what fits is worth most (unbounded knapsack)."""
    best, item = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(int(lengths[0]), capacity + 1):
        n = usable[space]
        worth = best[space - lengths[:n]] + prices[:n]
        k = worth.argmax()
        best[space], item[space] = worth[k], lengths[k]
    return item.tolist()


def solve_program(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """How many times, in fractions, to fill which full sequences, so that they use up nearly all of ``counts``.

    In each round every length asks for the best sequence that holds it, at
    the round's prices.  Lengths that lag behind get dearer by a factor with a
    random part, which keeps the sequences of a round from all using the same few.
    """
    sizes, weight, rng = np.arange(capacity + 1), np.ones(capacity + 1), np.random.default_rng(0)
    room, times = counts.astype(float), defaultdict(float)
    for _ in range(ROUNDS):
        lengths = np.flatnonzero(room > 1e-6 * counts)
        if room @ sizes <= LEFT_OVER * (counts @ sizes):
            break
        weight[lengths] *= np.exp(RATE * room[lengths] / counts[lengths] * rng.random(len(lengths)))
        item, left = _best_items(lengths, lengths * weight[lengths], capacity), room.tolist()
        for length in lengths[::-1].tolist():
            held, space = Counter([length]), capacity - length
            while space and item[space] and left[item[space]] > 0:
                held[item[space]] += 1
                space -= item[space]
            use = min(left[own] / n for own, n in held.items())
            if not space and use > 0:
                times[tuple(sorted(held.elements(), reverse=True))] += use
                for own, n in held.items():
                    left[own] -= n * use
        room = np.array(left)
    return times


def priced_sequences(counts: np.ndarray, capacity: int) -> tuple[Plan, np.ndarray]:
    """Full sequences by the rounded program, and the pieces of each length that they leave."""
    plan: Plan = []
    left, sizes = np.array(counts, np.int64), np.arange(capacity + 1)
    for _ in range(PASSES):
        if left @ sizes <= max(LEFT_OVER * (counts @ sizes), 8 * capacity):
            break
        taken, due = 0, 0.0
        for held, times in solve_program(left, capacity).items():
            due += times  # what rounding takes from one sequence goes to the next
            own = Counter(held)
            whole = min(int(due), *(int(left[length]) // n for length, n in own.items()))
            due -= int(due)
            if whole:
                plan.append((held, whole))
                taken += whole
                for length, n in own.items():
                    left[length] -= n * whole
        if not taken:
            break
    return plan, left


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """How many sequences to fill with which lengths, for ``counts[length]`` pieces of each length."""
    counts = np.array(counts, np.int64)
    plan: Plan = [((capacity,), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    priced, left = priced_sequences(counts, capacity)
    return plan + priced + best_fit(left, capacity)


def plan_part(counts: np.ndarray, capacity: int, plan: Plan, share: float) -> Plan:
    """Packs ``counts``, about a ``share`` of what ``plan`` packs, by the same kinds of sequences as far as they go."""
    left, own = np.array(counts, np.int64), []
    for held, times in plan:
        need = Counter(held)
        fits = min(int(left[length]) // n for length, n in need.items())
        times = fits if held == (capacity,) else min(fits, round(times * share))
        if times:
            own.append((held, times))
            for length, n in need.items():
                left[length] -= n * times
    return own + best_fit(left, capacity)


def _places(plan: Plan, sequence: int = 0) -> list[tuple[int, list[tuple[int, int, int, list[int]]]]]:
    """Per length the runs of places: first piece number, places a sequence, first sequence, offsets.

    Sequences are numbered from ``sequence`` on.
    """
    runs: dict[int, list] = defaultdict(list)
    used: Counter = Counter()
    for held, times in plan:
        offsets: dict[int, list[int]] = defaultdict(list)
        at = 0
        for length in held:
            offsets[length].append(at)
            at += length
        for length, own in offsets.items():
            runs[length].append((used[length], len(own), sequence, own))
            used[length] += len(own) * times
        sequence += times
    return list(runs.items())


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048,
                   end_id: int = 0, with_ids: bool = False, ends: str | None = None, within: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for each piece of each document.

    A document is its text's ids under the byte-level BPE file
    ``tokenizer_path`` (JSON, read by the Spark driver; default
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``), then ``end_id``; a null text
    counts as empty.  Documents longer than ``capacity`` are cut into full
    pieces, of which the first may be shorter; others stay whole.  ``start``
    is the number of the document's ids before the piece.  Pieces fill each
    sequence without gaps from offset 0.  ``with_ids`` adds the ids
    themselves.  Repeated and null doc_ids are packed like any other row.

    Two columns of ``documents`` may steer the packing.  Where the boolean
    ``ends`` is not true, a text goes on elsewhere and gets no ``end_id``.
    A sequence holds texts of one value of ``within`` only, null being a value;
    that column is returned too, its values' sequences follow each other, and
    those of one value come in pseudorandom order.  Its distinct values are few,
    such as output shards: the driver plans each of them.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        tokenizer = f.read()
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    bins = F.lit("") if within is None else F.coalesce(F.concat(F.lit("="), F.col(within).cast("string")), F.lit(""))
    pieces = documents.select("doc_id", "text", F.lit(True) if ends is None else F.col(ends), bins).mapInArrow(
        _tokenise(tokenizer, end_id, capacity, with_ids),
        f"doc_id {kind}, bin string, piece int, start long, length long, ids_crc32 long, ids array<int>")
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "pieces")

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES))
    by_length = Window.partitionBy("bin", "length").orderBy("slice")
    slices = stored(pieces.groupBy("bin", "length", part.alias("slice")).count().select(
        "bin", "length", "slice", (F.sum("count").over(by_length) - F.col("count")).alias("before"), "count"), "slices")
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(capacity + 1, np.int64))
    for name, length, n in slices.groupBy("bin", "length").agg(F.sum("count")).collect():  # ``capacity`` rows a bin at most
        counts[name][length] = n
    places, sequence = [], 0
    total = sum(counts.values(), np.zeros(capacity + 1, np.int64))
    plan = plan_sequences(total, capacity)
    for name in sorted(counts):
        own = plan if len(counts) == 1 else plan_part(counts[name], capacity, plan, counts[name].sum() / total.sum())
        used = sum(times for _, times in own)
        places += [(name, sequence, used, length, runs) for length, runs in _places(own, sequence)]
        sequence += used
    places = spark.createDataFrame(places, "bin string, base long, used long, length long, "
                                           "runs array<struct<first: long, each: long, sequence: long, offsets: array<long>>>")

    in_slice = Window.partitionBy("bin", "length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("slice", part).withColumn("row", F.row_number().over(in_slice) - 1)
                .join(slices.drop("count"), ["bin", "length", "slice"])
                .join(F.broadcast(places), ["bin", "length"])
                .withColumn("number", F.col("before") + F.col("row"))
                .withColumn("run", F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("number")), -1))
                .withColumn("nth", F.col("number") - F.col("run.first"))
                .withColumn("sequence_id", F.col("run.sequence") + F.floor(F.col("nth") / F.col("run.each"))))
    if within is not None:
        numbered = numbered.withColumn("sequence_id", F.col("base") + permuted(
            F.col("sequence_id") - F.col("base"), F.col("used"), F.col("bin")))
    return numbered.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        "sequence_id", F.col("run.offsets")[(F.col("nth") % F.col("run.each")).cast("int")].alias("offset"),
        *(["ids"] if with_ids else []),
        *([] if within is None else [F.expr("if(bin = '', null, substring(bin, 2))").cast(documents.schema[within].dataType).alias(within)]))
