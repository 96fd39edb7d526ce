"""Packing documents into training sequences of several lengths.

Each task packs the documents it reads, a pool at a time, so nothing is shuffled.
A document is its token ids and an end id.  Whole windows are cut off long
documents; what is left goes to the tier of the smallest window that holds it.
From the longest tier down, each document opens a window of its tier, whose gap is
filled from shorter documents: first the longest that fit whole, then a cut one.
So every window is full.  What remains at the end of a task goes into ever shorter
windows, each a power of two, and needs no padding either.

Windows of one length are dealt to step groups of equal token counts, so that the
steps of a training run do equal work.

Defined cases: null text is empty and packs as its end id; rows are packed one by
one, so repeated rows or ids stay apart only by their sequences; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from hostalerts.llm.bpe import byte_alphabet
from hostalerts.llm.memory import Memory
from hostalerts.shipping import ship_package

SHORTEST_TIER = 256
POOL_TOKENS = 4_000_000
#: Texts of these characters need no Unicode normalising: ASCII, the Latin letters that
#: lower to one of themselves, and common punctuation.
PLAIN = re.compile("[ \\n\\t!-~¡¿«»–—‘’“”„…À-ÖØ-öø-įı-ſ]*")
#: The vocabulary's split rule (lower case, white space dropped) on such texts.
LETTER = "a-zß-öø-ſ"
PLAIN_SPLIT = re.compile(rf"[{LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\s{LETTER}0-9]+")
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window long, step_group long"


class WordEncoder:
    """Ids of a text as little-endian bytes.  Plain texts are split here, and only their
    distinct pieces go to the merges.  The split rule never joins across a blank, so the
    words of other texts are encoded one by one, those that are not plain by the library.
    Pieces and words are remembered."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.written = {b: c for c, b in byte_alphabet().items()}
        self.piece = Memory(self._piece)
        self.word = Memory(self._word)

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.written)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _plain(self, text: str) -> bytes | None:
        if PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join(map(self.piece.__getitem__, PLAIN_SPLIT.findall(text.lower())))
        return None

    def _word(self, word: str) -> bytes:
        found = self._plain(word)
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes() if found is None else found

    def encode(self, text: str) -> bytes:
        found = self._plain(text)
        return b"".join(map(self.word.__getitem__, text.split(" "))) if found is None else found


@lru_cache(2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def fill_windows(lengths: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Cut and group documents of these lengths: lists of (document, start, length)
    that add up to ``window`` or to a smaller power of two."""
    tiers = [window]
    while tiers[-1] > SHORTEST_TIER:
        tiers.append(tiers[-1] // 2)
    left: list[tuple[int, int, int]] = []  # what is left of documents: length, document, start
    for doc, length in enumerate(lengths):
        whole = length - length % window
        for start in range(0, whole, window):
            yield [(doc, start, window)]
        if length > whole:
            left.append((length - whole, doc, whole))
    left.sort()
    total = sum(length for length, _, _ in left)
    while left:
        longest = left[-1][0]
        size = next(t for t in reversed(tiers) if t >= longest)
        while size > total:
            size //= 2
        room, pieces = size, []
        while room:
            at = bisect_right(left, (room, len(lengths), 0)) - 1
            length, doc, start = left.pop(max(at, 0))
            taken = min(room, length)
            pieces.append((doc, start, taken))
            room -= taken
            if length > taken:
                insort(left, (length - taken, doc, start + taken))
        total -= size
        yield pieces


def pack(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    window: int = 4096,
    step_windows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: the document, where the piece starts in it and lies in its
    sequence, the sequence's length (``window``) and step group, and, if asked for,
    the ids themselves."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    slim = docs.select(id_col, text_col)
    schema = f"`{id_col}` {slim.schema[0].dataType.simpleString()}, {PIECE}" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        task = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        made: dict[int, int] = {}
        ids: list[bytes] = []
        keys: list = []
        sequences = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            rows: list[tuple] = []
            coded: list[np.ndarray] = []
            for pieces in fill_windows([len(x) // 4 for x in ids], window):
                size = sum(length for _, _, length in pieces)
                group = made.get(size, 0) * size // (step_windows * window)
                made[size] = made.get(size, 0) + 1
                offset = 0
                for doc, start, length in pieces:
                    part = memoryview(ids[doc])[4 * start : 4 * (start + length)]
                    rows.append(
                        (keys[doc], start, length, zlib.crc32(part), len(ids[doc]) // 4, task + sequences, offset, size, task + group)
                    )
                    if with_ids:
                        coded.append(np.frombuffer(part, "<i4"))
                    offset += length
                sequences += 1
            if rows:
                columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[1:]]
                columns.insert(0, pa.array([r[0] for r in rows], key_type))
                names = [id_col, *(c.split()[0] for c in PIECE.split(", "))]
                if with_ids:
                    ends = np.cumsum([0, *map(len, coded)], dtype="int32")
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

        held = 0
        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= POOL_TOKENS:
                    yield from packed()
                    held = 0
                    keys.clear()
                    ids.clear()
        yield from packed()

    ship_package(docs.sparkSession)
    return slim.mapInArrow(run, schema)
