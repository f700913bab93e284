"""Token ids in files that give any single token without decoding a block.

An id is cut into bytes, lowest first.  Level 1 holds the lowest byte of every
id and a bit that says whether more follow; level 2 holds the next byte of
those that go on, and so on.  The number of set bits before each 512th token is
kept, so the place of an id's next byte is one lookup and a short count.

Files are Parquet, one row for a run of documents in ascending order of doc_id.
Parts follow each other in that order too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, count
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm.common import text_chunks, whole_texts

END_ID = 0
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
_RANK_BITS = 512
_KNOWN_PIECES = 1_000_000
#: Pieces that are encoded as one text.
_RUN = 32
#: A space may open a new piece unless white space stands on both of its sides.
_UNSPLIT = re.compile(r" (?=\s|\Z)")
_SPLIT = re.compile(r"(?<!\s) | (?=\S)")
#: A piece without a space, white space at its ends or a special token. With a space before each, such pieces in a row are encoded as if alone.
_PLAIN = re.compile(r"[^\s<](?:[^ <]*[^\s<])?").fullmatch
_LEVEL = pa.struct([("bytes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_TYPES = {"part": pa.int32(), "start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.binary(), "counts": pa.binary(), "levels": pa.list_(_LEVEL)}
_SCHEMA = "part int, start long, n_tokens long, doc_ids binary, counts binary, levels array<struct<bytes: binary, more: binary, ranks: binary>>"


class _Numbers(dict):
    """Numbers texts in the order in which they are first looked up, and lists the new ones."""

    def __init__(self, numbers: Iterator[int]):
        self.numbers, self.new = numbers, []

    def __missing__(self, text: str) -> int:
        self.new.append(text)
        number = self[text] = next(self.numbers)
        return number


class PieceEncoder:
    """Encodes texts by way of the ids of their pieces, which it remembers.

    Byte-level vocabularies never merge across a space that follows a
    non-space, so a text's ids are those of its pieces in turn.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        names = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(names.values()) + 1, bool)
        self._after_space[[i for name, i in names.items() if name.startswith(_SPACE)]] = True
        self.forget()

    def forget(self) -> None:
        """Drop all pieces."""
        numbers = count()
        # A text's first piece has no space before it, so these are numbered apart from the others.
        self._first, self._later = _Numbers(numbers), _Numbers(numbers)
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in turn, and how many each has."""
        found = [x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts

    def _learn(self) -> None:
        """Keep the ids of all pieces that were numbered since the last call."""
        plain, other = [], [("", x) for x in self._first.new]
        for piece in self._later.new:
            plain.append(piece) if _PLAIN(piece) else other.append((" ", piece))
        ids, _ = self._encode([" " + " ".join(plain[i:i + _RUN]) for i in range(0, len(plain), _RUN)])
        # Only the first id of a plain piece begins with its space.
        starts = np.flatnonzero(self._after_space[ids])
        if len(starts) != len(plain):
            raise ValueError("the tokenizer doesn't split texts at spaces as byte-level vocabularies do")
        more, counts = self._encode([before + x for before, x in other])
        lengths = np.concatenate([np.diff(starts, append=len(ids)), counts])
        known = [(self._later if before else self._first)[x] for before, x in other]
        numbers = np.array([*map(self._later.__getitem__, plain), *known], np.int64)
        size = len(self._starts) + len(numbers)
        self._starts, self._lengths = np.resize(self._starts, size), np.resize(self._lengths, size)
        self._starts[numbers] = len(self._ids) + np.cumsum(lengths) - lengths
        self._lengths[numbers] = lengths
        self._ids = np.concatenate([self._ids, ids, more])
        self._first.new, self._later.new = [], []

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and the number of ids of each text."""
        if len(self._starts) > _KNOWN_PIECES:
            self.forget()
        first, later, counts = [], [], []
        for text in texts:
            parts = _SPLIT.split(text) if _UNSPLIT.search(text) else text.split(" ")
            first.append(parts[0])
            later += parts[1:]
            counts.append(len(parts))
        which = np.insert(np.fromiter(map(self._later.__getitem__, later), np.int64, len(later)),
                          np.cumsum([0, *counts])[:-1] - np.arange(len(texts)), [self._first[x] for x in first])
        self._learn()
        lengths = self._lengths[which]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[which] - ends + lengths, lengths)
        bounds = np.append(0, ends)[np.cumsum([0, *counts])]
        return self._ids[at], np.diff(bounds)


_encoder = cache(PieceEncoder)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of ids."""
    levels = []
    while len(ids) or not levels:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        ranks = np.cumsum(np.add.reduceat(more, np.arange(0, len(ids), _RANK_BITS), dtype=np.uint32)) if len(ids) else []
        levels.append({"bytes": (ids & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": np.array([0, *ranks], "<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of packed levels."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["bytes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << 8
        ids = low
    return ids


def token_in(levels: list[dict[str, bytes]], i: int) -> int:
    """The ``i``-th id of packed levels; reads one byte of each level that it has."""
    token, shift = 0, 0
    for level in levels:
        token |= level["bytes"][i] << shift
        if not level["more"][i // 8] >> i % 8 & 1:
            break
        block = i // _RANK_BITS
        bits = int.from_bytes(level["more"][block * _RANK_BITS // 8:i // 8 + 1], "little") & ((1 << i % _RANK_BITS) - 1)
        i = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + bits.bit_count()
        shift += 8
    return token


def _packed(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, part, start = _encoder(path), TaskContext.get().partitionId(), 0
    for doc_ids, raw in text_chunks(batches):
        ids, counts = encode([x.decode("utf-8", "surrogatepass") for x in raw])
        ids, counts = np.insert(ids, np.cumsum(counts), END_ID), counts + 1
        row = [part, start, len(ids), np.array(doc_ids, "<i8").tobytes(), counts.astype("<u4").tobytes(), pack(ids)]
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _TYPES.values())], list(_TYPES))
        start += len(ids)
    # The worker lives on for other tasks, which need the memory.
    encode.forget()


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode whole texts with the tokenizer file, each with id 0 at its end, and write them to ``path``.

    Null and empty texts are the end id alone.  Rows that repeat a doc_id are
    written one after another.  Columns other than doc_id and text are ignored.
    """
    ordered = whole_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _packed(tokenizer, batches), _SCHEMA).write.option("compression", "zstd").parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files, ``start`` counted from the first token of all.

    There is one total for each part, that is for each partition written; so few rows are broadcast.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    before = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            stored = batch.slice(row, 1).to_pylist()[0]
            ids = unpack(stored["levels"]).astype("<u4").tobytes()
            ends = np.cumsum(np.frombuffer(stored["counts"], "<u4").astype(np.int64))
            starts = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(stored["doc_ids"], "<i8")), pa.array(stored["start"] + starts),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (little-endian 32-bit) from the files."""
    return _stored(spark, path).mapInArrow(_documents, "doc_id long, start long, ids binary")


def token_at(spark: SparkSession, path: str, position: int) -> int | None:
    """The token at a position of the whole corpus, or null beyond its ends."""
    row = _stored(spark, path).where((F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)).first()
    return token_in(row["levels"], position - row["start"]) if row else None
