"""Mixing sources to target weights in fixed-length blocks of words, in DataFrame operations only.

Each source's texts are laid end to end and cut into blocks of equal length.
The mix is a set of slots.  A source gets as many slots as its target needs;
every slot draws the output shard it belongs to, so the counts of sources in a
shard are multinomial while each source's total stays exact.  A source's slots
run through a pseudorandom permutation of its block numbers, once for each time
the source is repeated, and slots meet blocks in a join on the block number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.llm.storage import stored

SLICES = 1024
SLOT_CHUNK = 1 << 12
ROUNDS = 24

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(number: Column, n: Column, key: Column) -> Column:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, puts ``number``.

    Each round pairs every number with a mirror image and swaps the pair or
    not by one hash bit of the pair, which works for any ``n``.
    """
    def step(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        swap = F.xxhash64(key, r, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number.cast("long"), step)


def source_targets(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   max_repeats: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size``.

    Sources in code point order, null last, take ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds
    ``max_repeats`` times its source's size; what is cut off goes to the others
    by weight.  That is the level ``l`` with ``sum(min(cap, l * weight))``
    equal to the total, found by walking the sources by ``cap / weight``.
    One row a source is ordered here, never documents.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(rank, F.lit(len(weights)))]
    everything = Window.partitionBy()
    up_to = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    level = ((F.col("total") - F.col("capped") + F.col("cap"))
             / (F.col("all_weight") - F.col("weights") + F.col("weight")))
    return (sources.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("cap") / F.col("weight"))
            .withColumn("total", F.least(F.sum("source_size").over(everything) * F.lit(float(share)),
                                         F.sum("cap").over(everything)))
            .withColumn("all_weight", F.sum("weight").over(everything))
            .withColumn("capped", F.sum("cap").over(up_to)).withColumn("weights", F.sum("weight").over(up_to))
            .withColumn("level", F.max(F.when(level <= F.col("full_at"), level)).over(everything))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level"), F.lit(float("inf"))) * F.col("weight")).alias("target")))


def _slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """``source, block, shard, slot, words``: which block each slot of the mix takes, and how many of its words."""
    size, b = F.col("source_size"), F.lit(block_words)
    wanted = F.round("target").cast("long")
    runs = F.expr("explode(sequence(0L, repeats))")
    epochs = (targets.where("source_size > 0").select("source", size, wanted.alias("wanted"))
              .withColumn("repeats", F.floor((F.col("wanted") - 1) / size))
              .where("wanted > 0").select("source", "source_size", "wanted", runs.alias("epoch"))
              .withColumn("wanted", F.least(size, F.col("wanted") - F.col("epoch") * size))
              .withColumn("last", F.floor((F.col("wanted") - 1) / b)).withColumn("whole", F.floor(size / b)))
    chunks = epochs.withColumn("chunk", F.explode(F.expr(f"sequence(0L, last div {SLOT_CHUNK})")))
    partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(partitions, "source", "epoch", "chunk").withColumn("k", F.explode(F.expr(
        f"sequence(chunk * {SLOT_CHUNK}, least(last, (chunk + 1) * {SLOT_CHUNK} - 1))")))
    key = F.struct("source", "epoch", F.lit(seed))
    # A source's last block may be short; it keeps its number, so that all slots before it are full.
    block = F.when(F.col("k") < F.col("whole"), permuted(F.col("k"), F.greatest("whole", F.lit(1)), key)).otherwise(F.col("k"))
    return slots.select("source", block.alias("block"),
                        F.pmod(F.xxhash64(key, "k", F.lit("shard")), F.lit(shards)).cast("int").alias("shard"),
                        (F.col("epoch") * (F.floor((size - 1) / b) + 1) + F.col("k")).alias("slot"),
                        F.least(b, F.col("wanted") - F.col("k") * b).alias("words"))


def _words(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))


def mix_sources(documents: DataFrame, targets: DataFrame, block_words: int = 1024, shards: int = 64,
                seed: int = 0, sizes: DataFrame | None = None) -> DataFrame:
    """The mix: one row for each stretch of words of a document that a slot takes.

    ``documents`` has ``doc_id, source, size`` (words of the text) and any
    other columns, which are kept; ``targets`` is from :func:`source_targets`.
    Adds ``shard, slot`` (unique within its source), ``first_word`` (from 0)
    and ``n_words``; a column ``text`` is cut down to those words.  A document
    without words gives no row.  Repeated rows count as separate documents; a
    null source is a source of its own.  The same input gives the same mix.
    ``sizes`` may give ``doc_id, source, size`` of the same rows from a
    narrow table, which spares counting the words of the texts once more.
    """
    kept = [c for c in documents.columns if c not in ("shard", "slot", "first_word", "n_words", "text")]
    has_text = "text" in documents.columns
    rows = documents.select(F.struct(*kept).alias("document"), "source", "size", "doc_id",
                                              *(["text"] if has_text else []))

    def sliced(df: DataFrame) -> DataFrame:
        # A struct is never null, so join and window have the same keys and the texts are shuffled once for both.
        return df.withColumns({"group": F.struct("source"), "slice": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES))})

    by_source = Window.partitionBy("group").orderBy("slice")
    before = (sliced(documents if sizes is None else sizes).groupBy("group", "slice").agg(F.sum("size").alias("words"))
              .select("group", "slice", (F.sum("words").over(by_source) - F.col("words")).alias("before")))
    within = Window.partitionBy("group", "slice").orderBy("doc_id", "size")
    start = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    # Empty texts are left out last: a filter before the window would count the words of every text twice.
    placed = sliced(rows).join(before, ["group", "slice"]).withColumn("start", start).where("size > 0")

    def pieces(text: Column | None) -> Column:
        def piece(block: Column) -> Column:
            first = F.greatest(F.col("start"), block * block_words)
            n = F.least(F.col("start") + F.col("size"), (block + 1) * block_words) - first
            found = {"block": block, "first_word": first - F.col("start"), "n_words": n}
            if text is not None:
                found["text"] = F.array_join(F.slice(text, (first - F.col("start") + 1).cast("int"), n.cast("int")), "")
            return F.struct(*[c.alias(name) for name, c in found.items()])
        return F.transform(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"), piece)

    # The one-element array names the list of words, so that a long text is split once and not for each block.
    split = F.array(_words(F.col("text"))) if has_text else None
    listed = F.flatten(F.transform(split, pieces)) if has_text else pieces(None)
    placed = placed.select("document", "source", "start", F.explode(listed).alias("piece")).select(
        "document", "source", "piece.*", F.greatest(F.lit(0), F.col("start") - F.col("piece.block") * block_words).alias("at"))

    # Slots grow with the corpus, whatever their estimated size: they must not be broadcast.
    slots = _slots(targets, block_words, shards, seed).hint("merge")
    n_words = F.least(F.col("p.n_words"), F.col("s.words") - F.col("at"))
    mixed = (placed.alias("p").join(slots.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
                                    & (F.col("p.block") == F.col("s.block"))).where(n_words > 0))
    text = F.when(n_words == F.col("p.n_words"), F.col("text")).otherwise(
        F.array_join(F.slice(_words(F.col("text")), F.lit(1), n_words.cast("int")), ""))
    return mixed.select("document.*", "shard", "slot", "first_word", n_words.alias("n_words"),
                        *([text.alias("text")] if has_text else []))


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """The mix as texts: the columns of ``documents``, one row for each stretch of words taken from a document.

    Two more columns say what becomes of a row: ``mix_shard`` is the output
    shard that drew it, and ``ends_document`` is true where the stretch reaches
    the end of its document.  If a document has ``n_chars``, it is counted anew.
    """
    own = [c for c in documents.columns if c not in ("mix_shard", "ends_document")]
    sized = documents.select(*own).withColumn("size", word_count(F.col("text"))).withColumn("mix_size", F.col("size"))
    sizes = stored(sized.select("doc_id", "source", "size"), "sizes")
    mixed = mix_sources(sized, stored(source_targets(sizes), "targets"), sizes=sizes, **options)
    mixed = mixed.withColumns({"mix_shard": F.col("shard"),
                               "ends_document": F.col("first_word") + F.col("n_words") == F.col("mix_size")})
    if "n_chars" in own:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*own, "mix_shard", "ends_document")
