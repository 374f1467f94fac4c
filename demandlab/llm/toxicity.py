"""Scoring texts for toxicity with weak supervision.

1. Voters: built-in lexicons and phrases, and word stems that turn up in
   labelled toxic texts far more often than chance allows.
2. A generative label model estimates by expectation maximisation how often
   each voter fires on toxic and on clean texts, with the given labels as one
   more, fallible voter.  Voters that fire together count less, by the sum of
   their correlations.
3. A linear classifier over the voters learns the model's posterior labels and
   scores every whole text.

Fitting takes a bounded sample of labelled rows; scoring reads every row.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.storage import stored

SAMPLE_ROWS = 20_000
STEMS = 4_000
VOTERS = 400
STEM_CHARS = range(4, 9)

# Common insults and phrases; each line is a lexicon.
LEXICONS = (
    "idiot moron imbecile cretin fool dumbass dimwit halfwit",
    "stupid dumb brainless clueless braindead",
    "trash garbage scum filth vermin parasite",
    "loser clown freak creep weirdo",
    "pathetic worthless useless disgusting repulsive vile",
    "bitch bastard asshole slut whore fuck fucking shit dickhead",
)
PHRASES = ("kill yourself", "shut up", "go to hell", "hate you", "drop dead")

_WORD = re.compile(r"[^\W\d_]+")


def often(n: int, words: int) -> bool:
    """Whether ``n`` words with one stem are too many for chance in a text of so many words."""
    return n >= 3 and 1000 * n >= words


class WordVotes(dict):
    """For each word the voters that it fires at once, and those that need several such words.

    Voters are whole words, stems that end in ``*``, and often repeated stems
    that end in ``**``.  Up to a million words are remembered.
    """

    def __init__(self, voters: dict[str, int]):
        self.voters = voters

    def __missing__(self, word: str) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
        stems = [word[:k] for k in STEM_CHARS if k < len(word)]
        once = {self.voters[s] for s in (word, *(s + "*" for s in stems)) if s in self.voters}
        several = {self.voters[s + "**"] for s in stems if s + "**" in self.voters}
        if len(self) > 1_000_000:
            self.clear()
        self[word] = found = (tuple(once), tuple(several)) if once or several else None
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Voters by the word, stem (ending in ``*`` or ``**``) or phrase that fires them, and the classifier over them."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.array([self.bias + sum(self.weights[v] for v in fired)
                                          for fired in votes(texts, self.voters)], float)))


def votes(texts: Iterator[str | None], voters: dict[str, int]) -> Iterator[list[int]]:
    """The voters that fire on each text."""
    by_word = WordVotes(voters)
    phrases = [(p, k) for p, k in voters.items() if " " in p]
    for text in texts:
        text = (text or "").lower()
        fired = {k for p, k in phrases if p in text}
        words = Counter(_WORD.findall(text))
        repeated: Counter = Counter()
        for word, n in words.items():
            if found := by_word[word]:
                fired.update(found[0])
                for k in found[1]:
                    repeated[k] += n
        if repeated:
            fired.update(k for k, n in repeated.items() if often(n, words.total()))
        yield sorted(fired)


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of the partition hold each word and each stem, once or often."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = Counter(_WORD.findall((text or "").lower()))
            stems: Counter = Counter()
            for w, n in words.items():
                for k in STEM_CHARS:
                    if k < len(w):
                        stems[w[:k]] += n
            for s in (*words, *(s + "*" for s in stems), *(s + "**" for s, n in stems.items() if often(n, words.total()))):
                counts.setdefault(s, [0, 0])[toxic] += 1
        clean, toxic = zip(*counts.values()) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
                                         ["stem", "clean", "toxic"])


def telling_stems(sample: DataFrame) -> list[str]:
    """Stems whose share of toxic texts chance can't explain, at a 5% risk for all stems together.

    A stem is left out if a shorter one marks toxic texts as purely.
    """
    totals = sample.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not totals[0] or not totals[1]:
        return []
    base = totals[1] / (totals[0] + totals[1])
    counts = stored(sample.select("text", "toxic").mapInArrow(_stems, "stem string, clean long, toxic long")
                    .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stems")
    n, share = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    gain = n * (share * F.ln(share / base) + F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - base))).otherwise(0.0))
    rows = (counts.where((F.col("toxic") > 1) & (share > base)).withColumn("gain", gain)
            .where(F.col("gain") > np.log(20.0 * max(1, counts.count()))).orderBy(F.desc("gain"), "stem").limit(STEMS).collect())
    pure = {r["stem"]: r["toxic"] / (r["clean"] + r["toxic"]) for r in rows}

    def covered(stem: str) -> bool:
        word = stem.rstrip("*")
        stars = stem[len(word):] or "*"
        return any(pure.get(word[:k] + stars, 0) >= pure[stem] - 0.02 for k in STEM_CHARS if k < len(word))

    return [r["stem"] for r in rows if not covered(r["stem"])][:VOTERS]


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of being toxic for each row of a votes matrix, given fallible labels.

    A voter that doesn't fire abstains; a label always votes, one way or the other.
    """
    seen = fired.astype(float)
    toxic = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        share, right = toxic.mean(), [(w @ labels + 0.5) / (w.sum() + 1) for w in (toxic, 1 - toxic)]
        rates = [(w @ seen + 0.5) / (w.sum() + 1) for w in (toxic, 1 - toxic)]
        # What voters have in common within the two classes is counted once.
        rest = seen - (toxic[:, None] * rates[0] + (1 - toxic)[:, None] * rates[1])
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(correlation, 1)
        votes_for = np.log(rates[0] / rates[1]) / np.where(correlation > 0.1, correlation, 0).sum(axis=1)
        given = np.where(labels == 1, np.log(right[0] / right[1]), np.log((1 - right[0]) / (1 - right[1])))
        new = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + given + seen @ votes_for, -30, 30)))
        done, toxic = np.abs(new - toxic).max() < 1e-4, new
        if done:
            break
    return toxic


def fit_classifier(fired: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton steps."""
    x = np.column_stack([fired, np.ones(len(fired))]).astype(float)
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), x.T @ (target - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fits the model on at most ``sample_rows`` rows of ``labels`` (``doc_id, toxic``) and their texts.

    Rows with a null id or label are left out.  Without labels of both kinds
    only the built-in lexicons and phrases vote, with fixed weights.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "labelled")
    voters = {word: k for k, line in enumerate(LEXICONS) for word in line.split()}
    voters |= {phrase: len(LEXICONS) + k for k, phrase in enumerate(PHRASES)}
    fixed = n = len(LEXICONS) + len(PHRASES)
    for stem in telling_stems(sample):
        if stem not in voters:
            voters[stem] = n
            n += 1

    def fire(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(
                list(votes(batch.column("text").to_pylist(), voters)), pa.list_(pa.int32()))], ["toxic", "fired"])

    rows = sample.select("toxic", "text").mapInArrow(fire, "toxic int, fired array<int>").collect()  # bounded by sample_rows
    known = np.array([r["toxic"] for r in rows])
    if len(set(known)) < 2:
        return ToxicityModel(voters, np.full(fixed, 3.0), -2.0)
    fired = np.zeros((len(rows), n), np.float32)
    for k, r in enumerate(rows):
        fired[k, r["fired"]] = 1
    weights, bias = fit_classifier(fired, label_model(fired, known))
    return ToxicityModel(voters, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on).

    Only the text counts; a null text is scored as empty.  All other columns
    stay; columns named ``score`` or ``predicted`` are replaced.
    """
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts), dtype=float)

    return (documents.withColumn("score", F.pandas_udf(run, "double")(F.coalesce("text", F.lit(""))))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` without those that the model predicts to be toxic."""
    return score_toxicity(documents, model).where("predicted = 0").select(*documents.columns)
