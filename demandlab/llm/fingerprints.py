"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into phrases of a few characters, those
phrases into phrases of phrases, and so on.  Where a cut falls depends only on
the characters right around it, so equal passages get the same inner phrases
wherever they stand.  A fingerprint keeps, for each of 64 hash slots, the
lowest of the names of all phrases from the second level up; the share of equal
slots estimates how many phrases two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.words import mix

SLOTS = 64
CHUNK_CHARS = 1 << 18
MAX_LEVELS = 24
EMPTY = "----"

_U = np.uint64
_WEIGHTS = mix(np.arange(1, 65, dtype=_U)) | _U(1)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each label becomes the position and value of its lowest bit that differs from the left neighbour's.

    Neighbours that differ still differ afterwards, and 64-bit labels shrink to 7, then 4, then 3 bits.
    """
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    differs = labels ^ left
    place = np.bitwise_count((differs & (~differs + labels.dtype.type(1))) - labels.dtype.type(1))
    bit = (labels >> place.astype(labels.dtype)) & labels.dtype.type(1)
    return (2 * place + bit.astype(np.uint8)).astype(np.uint8)


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of phrases over the concatenated sequences that begin at ``first``; returns the same pair for the phrases."""
    starts = np.empty(len(names), bool)
    starts[1:] = names[1:] != names[:-1]
    starts[first] = True
    at = np.flatnonzero(starts)  # repeats of one name become a single name with its count
    repeats = np.diff(np.append(at, len(names)))
    names = names[at]
    many = repeats > 1
    names[many] = mix(names[many] + repeats[many].astype(_U) * _U(0x9E3779B97F4A7C15))
    first = np.searchsorted(at, first)

    labels = _toss(_toss(_toss(names, first), first), first)
    cut = np.zeros(len(names), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    cut[first] = True
    cuts = np.flatnonzero(cut)
    inside = np.arange(len(names)) - np.repeat(cuts, np.diff(np.append(cuts, len(names))))
    return mix(np.add.reduceat(names * _WEIGHTS[inside & 63], cuts)), np.searchsorted(cuts, first)


def sketch(texts: list[str]) -> np.ndarray:
    """For each text the lowest phrase name of each slot; the highest number where a slot has none."""
    out = np.full((len(texts), SLOTS), np.iinfo(_U).max, _U)
    rows = np.flatnonzero([len(t) > 0 for t in texts])
    if not len(rows):
        return out
    lengths = np.array([len(texts[r]) for r in rows])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    names, first = mix(codes.astype(_U) + _U(1)), np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for level in range(1, MAX_LEVELS):
        names, first = parse_level(names, first)
        if level > 1:
            owner = np.repeat(rows, np.diff(np.append(first, len(names))))
            np.minimum.at(out.reshape(-1), owner * SLOTS + (names % _U(SLOTS)).astype(np.int64), names // _U(SLOTS))
            if len(names) == len(first):
                break
    return out


def _fingerprints(texts: pd.Series) -> pd.Series:
    texts, out, at = ["" if t is None else t for t in texts], [], 0
    while at < len(texts):
        end, chars = at, 0
        while end < len(texts) and (end == at or chars + len(texts[end]) <= CHUNK_CHARS):
            chars += len(texts[end])
            end += 1
        found = sketch(texts[at:end])
        empty = found == np.iinfo(_U).max
        digits = (found & _U(0xFFFF)).astype(">u2").tobytes().hex()
        for k, row in enumerate(empty):
            own = digits[k * 4 * SLOTS:(k + 1) * 4 * SLOTS]
            out.append(own if not row.any() else "".join(
                EMPTY if e else own[4 * j:4 * j + 4] for j, e in enumerate(row)))
        at = end
    return pd.Series(out, dtype="str")


def add_fingerprint(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``texts`` with the fingerprint of column ``text`` (256 characters) in column ``name``.

    Equal texts have equal fingerprints.  A null text counts as empty; an
    empty text's fingerprint has only empty slots.  All other columns stay.
    """
    return texts.withColumn(name, F.pandas_udf(_fingerprints, "string")(F.col(text)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases of two fingerprints, from 0 to 1; two empty texts are alike."""
    def slots(c: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda k: F.substring(c, k * 4 + 1, F.lit(4)))
    pairs = F.filter(F.zip_with(slots(a), slots(b), lambda x, y: F.struct(x.alias("x"), y.alias("y"))),
                     lambda p: (p["x"] != EMPTY) | (p["y"] != EMPTY))
    same = F.size(F.filter(pairs, lambda p: p["x"] == p["y"]))
    return F.when(F.size(pairs) == 0, 1.0).otherwise(same / F.size(pairs))
