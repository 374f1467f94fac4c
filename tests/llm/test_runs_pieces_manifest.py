"""Periodic runs, pieces with their bytes, and hash-tree proofs, against brute force, the library and tampered rows."""

import hashlib
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from demandlab.llm import manifest, periodic_runs, pieces, queries

DOCS = "doc_id long, text string, lang string, runs string, ids string, root string, place string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts with loops; a very long one; null, empty, blank and repeated rows; columns with clashing names."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.randrange(80))) for _ in range(40)]
    texts += [" ".join(["x y", *["buy now\tfriend"] * 9, "z"]), " a\n\tb ", None, "", " \r\n", "é漢 😀\x00  b", "ab" * 3000,
              " ".join(f"w{k % 700}" for k in range(30_000)), " ".join(["same"] * 20_000)]
    rows = [(k, t, [None, "", "de", "en", "en"][k % 5], "r", "i", "o", "p") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[40], (None, texts[40], "en", "r", "i", "o", "p")], DOCS).repartition(3)


def brute_runs(words, least):
    """All stretches with their smallest period, lag by lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start - q, i), q)
                start = None
    return sorted((a, b - a, q) for (a, b), q in found.items())


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(least):
    rng = random.Random(least)

    def nested(depth=0):
        kind = rng.randrange(4)
        if kind == 0 or depth > 4:
            return [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 6))]
        if kind == 1:
            return nested(depth + 1) + nested(depth + 1)
        part = nested(depth + 1)[:60]
        return part * rng.randint(2, 5) + part[:rng.randint(0, len(part))]

    for _ in range(150):
        words = (nested() + nested() + nested())[:400]
        assert periodic_runs.periodic_runs(words, least) == brute_runs(words, least)


def test_collapsed_texts(corpus):
    rows = periodic_runs.collapse_runs(corpus, keep=["doc_id", "text"]).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        words = (r["text"] or "").encode().split()
        runs = [tuple(x) for x in r["runs"]]
        if len(words) < 2000:
            assert runs == brute_runs(words, 12)
        dropped = {i for a, length, q in runs for i in range(a + q, a + length)}
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[40]["collapsed"] == by_id[None]["collapsed"] == "x y buy now friend z"
    assert [tuple(x) for x in by_id[47]["runs"]] == [(0, 30_000, 700)]
    assert by_id[48]["collapsed"] == "same"


def test_pieces_and_their_bytes(corpus):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces._model(None))
    for r in pieces.decode_pieces(pieces.encode_pieces(corpus, keep=["doc_id", "text"])).collect():
        text = r["text"] or ""
        found = library.encode(text, return_type="proto").pieces
        assert r["ids"] == library.encode(text) and r["decoded"] == library.decode(r["ids"])
        assert not r["starts"] or (r["starts"][0], r["ends"][-1]) == (0, len(text.encode()))
        assert r["starts"][1:] == r["ends"][:-1]
        if text.isascii():
            assert list(zip(r["starts"], r["ends"])) == [(p.begin, p.end) for p in found]


@pytest.mark.parametrize("options", [{}, {"add_dummy_prefix": True}])
def test_normalisation_through_a_character_map(options):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", **options)
    own = pieces.Normaliser(library.serialized_model_proto())
    for text in ["", " ", "　", "Ａｂｃ　ｶﾞ ﬁ ①  ½ ​ x é ", "plain  text ", "\r\n a\tb", "漢字é😀", "x" * 300]:
        expected, places = library.normalize(text, with_offsets=True)
        normal, at = own(text.encode())
        assert normal.decode() == expected
        assert [len(text.encode()[:at[len(expected[:k].encode())]].decode()) for k in range(len(expected) + 1)] == list(places)


def test_digests_of_pieces(spark, sf_small):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces._model(None))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = queries.piece_round_trip(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]])
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def brute_tree(nodes):
    """Root, and for each leaf the digests left and right of its ancestors."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, p in zip(ways, places):
            first = p - p % 8
            way.append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + 8])))
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], ways


@pytest.mark.parametrize("rows, block_levels", [(1, 4), (9, 1), (700, 1), (700, 2), (700, 4)])
def test_proofs_equal_one_tree_built_at_once(spark, rows, block_levels):
    data = [(None if k == 5 else k, None if k % 7 == 0 else "en" if k % 3 else f"l{k % 100}", f"t{k}") for k in range(rows)]
    leaves = spark.createDataFrame(data, "doc_id long, lang string, text string").repartition(3).select(
        "*", manifest.row_digest(F.col("doc_id"), F.col("text")).alias("leaf"), F.lit("x").alias("tree"), F.lit(1).alias("root"))
    got = manifest.add_proofs(leaves, keep=["lang", "text"], block_levels=block_levels).select(
        "*", manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("folded"),
        manifest.fold_proof(F.sha2("leaf", 256), F.col("proof")).alias("forged")).collect()

    def leaf(i, text):
        return sha("".join("-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)))

    trees = {}
    for i, lang, text in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(lang, []).append((text, leaf(i, text)))
    names = sorted(trees, key=lambda n: (n is not None, n or ""))
    built = {n: brute_tree([digest for _, digest in trees[n]]) for n in names}
    root, tops = brute_tree([built[n][0] for n in names])
    expected = {text: (built[n][0], root, way + top) for n, top in zip(names, tops)
                for (text, _), way in zip(trees[n], built[n][1])}
    assert {r["text"]: (r["subroot"], r["root"], [tuple(x) for x in r["proof"]]) for r in got} == expected
    assert len(got) == rows and all(r["folded"] == root and r["forged"] != root for r in got)


def test_proofs_of_repeated_and_no_rows(spark, corpus):
    leaves = corpus.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    got = manifest.add_proofs(leaves).select("root", manifest.fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == corpus.count() and len({r["root"] for r in got}) == 1 and all(r["root"] == r["folded"] for r in got)
    assert manifest.add_proofs(leaves.limit(0)).count() == 0
    assert periodic_runs.collapse_runs(corpus.limit(0)).count() == 0
    assert pieces.decode_pieces(pieces.encode_pieces(corpus.limit(0))).count() == 0
