"""Finding and collapsing stretches of a text that repeat themselves over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal)
that holds its period at least twice and that no neighbouring word extends.
Boilerplate loops, stuck generators and pasted tables show up as runs.

The words are read once from left to right.  Every earlier occurrence of a
word lies on a diagonal, its lag; a diagonal grows while word after word
matches, and when it ends with enough matches it yields a run at once.  Only
diagonals that can still yield one are kept: a run of period ``q`` matches
``q`` words in a row at least, so an occurrence counts only if the words before
it match too, the more of them the longer the lag.  Inside a run that is
already known, lags that could only repeat it are passed over.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_RUN = ("start", "length", "period")
_RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in _RUN]))
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in _RUN]))
_PART_BYTES = 4 << 20


def _longer(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the word sequences that reach ``step`` words further back; -1 where a sequence occurs only once.

    ``names[i]`` names the sequence that ends at word ``i``: equal names, equal words.
    """
    ends = np.flatnonzero(names[step:] >= 0) + step
    ends = ends[names[ends - step] >= 0]
    out = np.full(len(names), -1, np.int64)
    if len(ends):
        _, name, count = np.unique(names[ends - step] * (names.max() + 1) + names[ends],
                                   return_inverse=True, return_counts=True)
        again = count[name] > 1
        out[ends[again]] = name[again]
    return out


def _diagonals(words: list[int], names: np.ndarray, known: int, lags: range,
               newest: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Lag, first and last word of every stretch of words that equal the words one lag earlier.

    ``names`` names the last ``known`` words; shorter stretches are not reported.
    Earlier occurrences after ``newest[i]`` are not looked at for word ``i``.
    """
    ends = np.flatnonzero(names >= 0)
    ends = ends[np.argsort(names[ends], kind="stable")]
    group = np.searchsorted(names[ends], names[ends])
    place = np.arange(len(ends))
    before = ends[np.maximum(place - 1, 0)]
    live = np.flatnonzero((place > group) & (ends - before < lags.stop) & (newest[ends] > ends - lags.stop))
    live = live[np.argsort(ends[live])]
    occurrences = ends.tolist()
    active: dict[int, int] = {}
    last = -1
    for i, k, first, limit in zip(ends[live].tolist(), live.tolist(), group[live].tolist(), newest[ends[live]].tolist()):
        if i != last + 1:
            yield from ((lag, start, last) for lag, start in active.items())
            active = {}
        going = {}
        for k in range(bisect_right(occurrences, min(i - lags.start, limit), first, k) - 1, first - 1, -1):
            lag = i - occurrences[k]
            if lag >= lags.stop:
                break
            start = active.pop(lag, -1)
            if start < 0:
                start = i - known + 1
                while start > lag and words[start - 1] == words[start - 1 - lag]:
                    start -= 1
            going[lag] = start
        yield from ((lag, start, last) for lag, start in active.items())
        active, last = going, i
    yield from ((lag, start, last) for lag, start in active.items())


def periodic_runs(words: Sequence[bytes], min_words: int = 12) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_words`` words, by start, then period.

    The period is the smallest one of the stretch.
    """
    n = len(words)
    min_words = max(min_words, 2)
    if n < min_words:
        return []
    names = pa.array(words, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    coded, numbers = names, []
    runs: dict[tuple[int, int], int] = {}
    newest = np.arange(n)
    known, shortest, needed = 1, 1, (min_words + 1) // 2
    while needed <= n // 2:
        while known < needed:
            step = min(known, needed - known)
            names = _longer(names, step)
            known += step
        if names.max() < 0:
            break
        numbers = numbers or coded.tolist()
        found = []
        for lag, first, last in _diagonals(numbers, names, known, range(shortest, 2 * needed), newest):
            if last - first + 1 >= max(lag, min_words - lag) and (first - lag, last) not in runs:
                found.append((lag, first - lag, last))
        for lag, start, end in sorted(found):
            if runs.setdefault((start, end), lag) == lag:
                # Deeper inside this run longer lags only repeat it, or stop before they make a run.
                np.minimum(newest[start:end + 1], start + lag - 2, out=newest[start:end + 1])
        shortest = needed = 2 * needed
    return sorted((start, end - start + 1, lag) for (start, end), lag in runs.items())


def collapse_words(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, each run reduced to its first period."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _parts(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of a batch of about ``_PART_BYTES`` of text, at least one row each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if batch.num_rows else []
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + _PART_BYTES, "right")))
        yield batch.slice(at, stop - at), texts.slice(at, stop - at)
        at = stop


def collapse_runs(documents: DataFrame, keep: Sequence[str] = ("doc_id",), min_words: int = 12) -> DataFrame:
    """The columns ``keep`` of every row of ``documents``, its ``runs`` and its ``collapsed`` text.

    ``runs`` holds ``start`` (a word's number, from 0), ``length`` and
    ``period`` of each run of at least ``min_words`` words, by start, then
    period.  In ``collapsed`` every run is cut to its first period and the
    words left are joined by single spaces.  Words are what white space of
    ASCII separates.  A null, empty or blank text has no runs and an empty
    ``collapsed``.  Rows with null or repeated ids are treated like any other;
    columns outside ``keep`` are ignored.  Each text is handled whole, alone.
    """
    kept = documents.select(*keep).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _parts(batch, batch.column(len(keep)).fill_null("")):
                found, collapsed = [], []
                for text in texts.cast(pa.large_binary()).to_pylist():
                    words = text.split()
                    runs = periodic_runs(words, min_words)
                    found.append([dict(zip(_RUN, r)) for r in runs])
                    collapsed.append(collapse_words(words, runs))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(found, _ARROW_RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    [*keep, "runs", "collapsed"])

    schema = kept.add("runs", _RUNS).add("collapsed", "string")
    return documents.select(*keep, "text").mapInArrow(run, schema)
