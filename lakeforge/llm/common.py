"""Helpers shared by the operators: work tables, word splitting and 64-bit mixing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import work_dir

#: Odd constants of the splitmix64 finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of text that are hashed at once; a longer text is hashed on its own.
CHUNK_BYTES = 2_000_000
#: A shorter text counts as this many bytes, so that a chunk has a bounded number of texts.
LEAST_BYTES = 500
_STEP = 0x9E3779B97F4A7C15
#: Kind of each byte: 0 white space, 1 anything else.
WORDS = 1 - np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c")).astype(np.int8)


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """doc_ids and UTF-8 texts in lists of about ``CHUNK_BYTES``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            text = text.as_py() or b""
            if texts and size + max(len(text), LEAST_BYTES) > CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += max(len(text), LEAST_BYTES)
    if texts:
        yield ids, texts


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (_STEP, pow(_STEP, -1, 2**64)))


def hashed_words(texts: list[bytes], kinds: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in turn, and how many words each text has.

    A word is a maximal run of bytes of one kind other than 0; by default, of
    anything but ASCII white space.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kind = kinds[data]
    edges = np.flatnonzero(np.diff(kind, prepend=np.int8(0)))
    runs = kind[edges] > 0
    starts, ends = edges[runs], edges[np.append(False, runs[:-1])] if len(runs) else edges
    up, down = _powers(1 << max(21, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    bounds = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts]))
    return hashes, np.diff(bounds, prepend=0)


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, whatever other columns ``docs`` has; null text becomes empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))
