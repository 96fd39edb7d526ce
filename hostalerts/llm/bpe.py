"""Byte-level BPE encoding and decoding as streaming transducers.

Merges are local: bytes far to the right cannot change the first tokens of a
piece.  How far is far follows from the merge list alone.  A byte can reach left
only through a chain of ever later merges, each taking as its right half a token
that begins with the left half of the one before; ``sufficient_lookahead`` adds up
the longest such chain.  So the encoder reads a piece window by window, emits every
token that ends at least that many bytes before the window's end, and goes on from
there.  It holds one window, however long the piece.  Texts are read in blocks cut
where the split rule always cuts: before a blank that a visible character follows.

The decoder feeds token bytes to an incremental UTF-8 reader, which holds back the
bytes of an unfinished character.

The vocabulary is read where the session runs and travels with the tasks, so
executors need no file of their own.

Defined cases: null text gives no tokens, and null ids an empty text; the
vocabulary's special tokens inside a text become their ids; bytes that are no
UTF-8 decode to U+FFFD; repeated rows, clashing names and empty tables need no care,
since each row keeps its columns and gains one.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from hostalerts.llm.memory import Memory
from hostalerts.shipping import ship_package

#: How byte-level BPE splits text before merging, with the library's white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(r"\s", r"\p{White_Space}").replace(
    r"\S", r"\P{White_Space}"
)
#: The same for ASCII text, where the standard library's faster engine can follow it.
ASCII_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
CUT = re.compile(r" (?=[^\s\x00-\x20])")
BLOCK_CHARS = 1 << 16
NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes to the right that decide whether a token boundary is final."""
    reach: dict[bytes, int] = {}
    farthest = 0
    for left, right in reversed(merges):
        steps = len(left) + reach.get(left, 0)
        farthest = max(farthest, steps)
        for end in range(1, len(right) + 1):
            if steps > reach.get(right[:end], 0):
                reach[right[:end]] = steps
    return farthest + max((len(a + b) for a, b in merges), default=0)


class ByteBpe:
    """One vocabulary, ready to encode and decode."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte_of = byte_alphabet()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        raw = {t: bytes(map(byte_of.__getitem__, t)) for t in vocab if t not in self.special}
        self.bytes_of = {vocab[t]: b for t, b in raw.items()} | {i: t.encode() for t, i in self.special.items()}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        # A pair of tokens is one number, which is found faster than a tuple.
        self.base = max(self.bytes_of) + 1
        self.rules = {vocab[a] * self.base + vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.first = [vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        self.byte_ranks = [[self.rules.get(a * self.base + b, NEVER) for b in self.first] for a in self.first]
        self.lookahead = sufficient_lookahead([(raw[a], raw[b]) for a, b in pairs])
        self.window = 2 * self.lookahead
        self.split = regex.compile(SPLIT).findall
        self.split_ascii = re.compile(ASCII_SPLIT, re.ASCII).findall
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.piece = Memory(self.piece_ids)
        self.chunk = Memory(self.chunk_ids)

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece, earliest rule first, leftmost first."""
        first, merged, base, rule, byte_ranks = self.first, self.merged, self.base, self.rules.get, self.byte_ranks
        ids = [first[b] for b in piece]
        ranks = [byte_ranks[a][b] for a, b in zip(piece, piece[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            ids[at] = joined = merged[best]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rule(ids[at - 1] * base + joined, NEVER)
            if at < len(ranks):
                ranks[at] = rule(joined * base + ids[at + 1], NEVER)
        return ids

    def stream_piece(self, piece: bytes) -> Iterator[int]:
        """Tokens of a piece of any length, each emitted once it is final."""
        at = 0
        while at < len(piece):
            end = at + self.window
            final = len(piece) if end >= len(piece) else end - self.lookahead
            for token in self.merge(piece[at:end]):
                size = len(self.bytes_of[token])
                if at + size > final:
                    break
                at += size
                yield token

    def piece_ids(self, piece: str) -> bytes:
        raw = piece.encode()
        return array("i", self.merge(raw) if len(raw) <= self.window else self.stream_piece(raw)).tobytes()

    def chunk_ids(self, chunk: str) -> bytes:
        """The ids of what stands between two cuts, with the blank before it."""
        split = self.split_ascii if chunk.isascii() else self.split
        pieces = split(" " + chunk)
        if len(pieces) == 1:
            return self.piece_ids(pieces[0])
        return b"".join(map(self.piece.__getitem__, pieces))

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids (4 bytes each) in runs, as soon as they are final."""
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                yield array("i", [self.special[part]]).tobytes()
                continue
            at, opening = 0, True
            while at < len(part):
                cut = CUT.search(part, at + BLOCK_CHARS) if len(part) - at > BLOCK_CHARS else None
                end = cut.start() if cut else len(part)
                chunks = CUT.split(part[at:end])
                if opening:
                    yield b"".join(map(self.piece.__getitem__, self.split(chunks.pop(0))))
                yield b"".join(map(self.chunk.__getitem__, chunks))
                at, opening = end + 1, False

    def decode(self, ids: list[int]) -> Iterator[str]:
        """Text in runs; an unfinished character waits for its other bytes."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), BLOCK_CHARS):
            yield reader.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + BLOCK_CHARS])))
        yield reader.decode(b"", final=True)


@lru_cache(2)
def _model(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def _with_column(docs: DataFrame, name: str, kind, rows) -> DataFrame:
    """``docs`` with the Arrow column that ``rows`` makes of each batch."""
    schema = StructType(docs.drop(name).schema.fields).add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n != name]
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [c.slice(at, 1000) for _, c in kept] + [rows(part)], [n for n, _ in kept] + [name]
                )

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with each text's token ids."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def rows(batch: pa.RecordBatch) -> pa.Array:
        model = _model(vocabulary)
        coded = [b"".join(model.encode(text.as_py() or "")) for text in batch.column(text_col)]
        ends = list(accumulate((len(c) // 4 for c in coded), initial=0))
        ids = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(coded))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return _with_column(docs, ids_col, ArrayType(IntegerType()), rows)


def decode(tokens: DataFrame, vocabulary_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``tokens`` with the text that each row's ids stand for."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def rows(batch: pa.RecordBatch) -> pa.Array:
        model = _model(vocabulary)
        lists = batch.column(ids_col)
        ends, ids = lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False)
        texts = ["".join(model.decode(ids[a:b].tolist())) for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string())

    return _with_column(tokens, text_col, StringType(), rows)
