"""Encoding texts into the pieces of a sentencepiece model, each with the bytes of the text it stands for, and back.

A text is first normalised: at every position the longest entry of the model's
compiled character map gives way to its replacement, spaces become ``▁`` and
one is put in front.  The source position of every normalised byte is kept, so
that a piece, a stretch of normalised bytes, leads back to a stretch of the text.

Pieces never reach from one word into the next, so a batch's distinct words are
segmented once and the documents' pieces are gathered from them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from demandlab.llm.words import text_buffer

REMEMBERED = 500_000
PART_BYTES = 1 << 20

_SPACE = "▁"
_WORD = re.compile("▁*[^▁]+|▁+")
_BAD_CHARACTER = "�".encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a serialised protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """A compiled character map: a double-array trie of byte strings, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        # A unit holds the label in bits 0-7 and 31, "an entry ends here" in bit 8, and the way to its children.
        units, found = self.units, None
        node = 0
        unit = units[0]
        node ^= (unit >> 10) << ((unit & 0x200) >> 6)
        for k in range(at, len(text)):
            node ^= text[k]
            unit = units[node]
            if unit & 0x800000FF != text[k]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit & 0x100:
                found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class Normaliser:
    """The normalisation a model asks for, with the source position of every byte."""

    def __init__(self, model: bytes):
        # Fields of the model: 3 is its normaliser, in which 2 is the character map and 3 to 5 are switches.
        spec = {2: b"", 3: 1, 4: 1, 5: 1}
        for number, value in _fields(model):
            if number == 3:
                spec |= dict(_fields(value))
        self.map = CharacterMap(spec[2]) if spec[2] else None
        self.space_in_front, self.trim, self.mark_spaces = bool(spec[3]), bool(spec[4]), bool(spec[5])

    def _mapped(self, text: bytes) -> Iterator[tuple[bytes, int]]:
        """The text character by character, or entry by entry: what it becomes, and how many bytes it takes."""
        at = 0
        while at < len(text):
            entry = self.map.longest(text, at) if self.map else None
            if entry is None:
                size = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
                entry = size, text[at:at + size]
            yield entry[1], entry[0]
            at += entry[0]

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the place in ``text`` it comes from."""
        space = _SPACE.encode() if self.mark_spaces else b" "
        if not text:
            return b"", np.zeros(1, np.int64)
        if self.map is None and not self.trim:
            source = np.frombuffer(text, np.uint8)
            widths = 1 + (len(space) - 1) * (source == 32).astype(np.int8)
            front = space if self.space_in_front else b""
            places = np.repeat(np.arange(len(text) + 1, dtype=np.int32), np.append(widths, 1))
            places = np.concatenate([np.zeros(len(front), np.int32), places])
            return front + text.replace(b" ", space), places
        out: list[bytes] = []
        places: list[int] = []
        at, after_space, started = 0, self.trim, False
        for new, size in self._mapped(text):
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not started and self.space_in_front:
                    out.append(space)
                    places += [at] * len(space)
                started = True
                for byte in new:
                    one = space if byte == 32 else bytes([byte])
                    out.append(one)
                    places += [at] * len(one)
                after_space = self.trim and new.endswith(b" ")
            at += size
        joined, end = b"".join(out), len(text) if started else 0
        while self.trim and joined.endswith(space):
            joined = joined[:-len(space)]
            end = places[len(joined)]
        return joined, np.array([*places[:len(joined)], end], np.int64)


class Encoder:
    """Piece ids and lengths of normalised words, remembered up to a fixed number of words."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.normalise = Normaliser(model)
        # The same model with a normaliser that changes nothing: no map, no space in front, no trimming.
        plain = b"\x12\x00\x18\x00\x20\x00\x28\x01"
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(plain)]) + plain)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        self.piece_widths = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.by_word = self.normalise.mark_spaces and not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self.unknown = self.processor.unk_id()
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.widths, self.ends = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int32), np.zeros(2, np.int64)

    def _widths(self, word: str, ids: list[int]) -> list[int]:
        """Bytes of ``word`` behind each of its pieces; an unknown piece takes what it finds."""
        if self.unknown not in ids:
            return self.piece_widths[ids].tolist()
        return [len(p.encode()) if i == self.unknown else int(self.piece_widths[i])
                for i, p in zip(ids, self.processor.encode(word, out_type=str))]

    def _codes(self, words: list[str]) -> np.ndarray:
        """Where each word is remembered; -1 if it isn't."""
        return np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))

    def learn(self, new: list[str]) -> None:
        """Segments words that are not remembered yet."""
        known = self.processor.encode(new, num_threads=1)
        ids = np.array([i for own in known for i in own], np.int32)
        widths = self.piece_widths[ids]
        if (ids == self.unknown).any():
            widths = [w for word, own in zip(new, known) for w in self._widths(word, own)]
        ends = self.ends[len(self.codes)] + np.cumsum([len(own) for own in known], dtype=np.int64)
        while ends[-1] > len(self.ids):
            self.ids, self.widths = np.resize(self.ids, 2 * len(self.ids)), np.resize(self.widths, 2 * len(self.ids))
        while len(self.codes) + len(new) >= len(self.ends):
            self.ends = np.resize(self.ends, 2 * len(self.ends))
        self.ids[ends[-1] - len(ids):ends[-1]] = ids
        self.widths[ends[-1] - len(ids):ends[-1]] = widths
        self.ends[len(self.codes) + 1:len(self.codes) + len(new) + 1] = ends
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first and end bytes of the pieces of all texts in a row, and the place where each text's pieces end."""
        words: list[str] = []
        word_ends, sources = [], []
        for text in texts:
            normal, places = self.normalise(text)
            words += _WORD.findall(normal.decode()) if self.by_word else [normal.decode()] if normal else []
            word_ends.append(len(words))
            sources.append(places)
        codes = self._codes(words)
        unseen = np.flatnonzero(codes < 0)
        if len(self.codes) + len(unseen) > REMEMBERED:
            self.forget()
            unseen = np.arange(len(words))
        if len(unseen):
            new = [words[k] for k in unseen]
            self.learn(list(dict.fromkeys(new)))
            codes[unseen] = self._codes(new)
        first, count = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        piece_ends = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat(first - piece_ends[:-1], count) + np.arange(piece_ends[-1])
        text_ends = piece_ends[np.array(word_ends, np.int64)] if texts else np.zeros(0, np.int64)
        # A text's normalised bytes begin where the last one's end; its places have one entry more, for its own end.
        stops = np.concatenate([[0], np.cumsum(self.widths[at], dtype=np.int64)])
        owner = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
        places = np.concatenate(sources) if sources else np.zeros(0, np.int64)
        return self.ids[at], places[stops[:-1] + owner], places[stops[1:] + owner], text_ends


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=2)
def _decoder(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _parts(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose ``sizes`` add up to about ``most``, at least one row each."""
    ends, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, stop - at)
        at = stop


def encode_pieces(documents: DataFrame, keep: Sequence[str] = ("doc_id",), model_path: str | None = None) -> DataFrame:
    """The columns ``keep`` of every row of ``documents``, and its pieces in order: ``ids``, ``starts`` and ``ends``.

    ``ids`` equal those of the sentencepiece library without begin and end
    ids.  Piece ``k`` stands for the UTF-8 bytes of the text from ``starts[k]``
    to before ``ends[k]``; a space put in front of the text stands for none.
    ``model_path`` is a model file the Spark driver can read (default
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``); its bytes travel with the
    tasks.  A null text counts as empty and has no pieces.  Rows with null or
    repeated ids are encoded like any other; columns outside ``keep`` are ignored.
    """
    model = _model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            sizes = pc.binary_length(batch.column(len(keep)).fill_null("")).to_numpy(zero_copy_only=False)
            for part in _parts(batch, sizes, PART_BYTES):
                texts = part.column(len(keep)).fill_null("").cast(pa.large_binary()).to_pylist()
                ids, starts, ends, stops = encoder.encode(texts)
                offsets = pa.array(np.concatenate([[0], stops]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], *[pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32()))
                                                  for x in (ids, starts, ends)]], [*keep, "ids", "starts", "ends"])

    schema = documents.select(*keep).schema
    for name in ("ids", "starts", "ends"):
        schema = schema.add(name, T.ArrayType(T.IntegerType()))
    return documents.select(*keep, "text").mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the text that its ``ids`` give back (null ids: empty)."""
    model = _model(model_path)
    at, names = encoded.columns.index("ids"), [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(model)
        for batch in batches:
            sizes = pc.list_value_length(batch.column(at)).fill_null(0).to_numpy(zero_copy_only=False)
            for part in _parts(batch, sizes, PART_BYTES):
                ids, own = part.column(at), pc.list_value_length(part.column(at)).fill_null(0)
                stops = np.cumsum(own.to_numpy(zero_copy_only=False))[:-1]
                texts = [decoder.decode(piece) for piece in np.split(ids.flatten().to_numpy(), stops)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names)

    return encoded.mapInArrow(run, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
