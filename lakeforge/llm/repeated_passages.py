"""Removal of passages that stand more than once in the corpus.

Every word that lies in a repeated window (by default 35 consecutive words) is
removed, all places of the window included.  What counts as repeated is judged
on the texts as they come.

The windows are the edges of a de Bruijn graph whose nodes are the sequences one
word shorter; texts are walks through it.  Successive windows that share their
least sequence of 8 words (their anchor) form a path, which is compacted to one
row with its place.  Joins and groupings then work on paths instead of words:

1. Equal paths fall together.  All windows of a path with two places are repeated.
2. A path with one place can still share windows with another path on the same
   anchor, where texts part or meet.  Only such forks are cut into windows
   again, read from the text at the place of the path, and compared one by one.
3. The places of all repeated windows go back to their texts.

Words are runs of anything but ASCII white space.  A null or empty text has no
words, and a text shorter than a window loses none.  Texts that are equal lose
everything if they have a window.  Rows that are equal in doc_id and text count
as separate texts, each returned.  Other columns are ignored, and an empty table
gives an empty result.  Sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import hashed_words, materialize, mix, text_chunks, whole_texts

#: Words in an anchor.
ANCHOR = 8
_STEP = 0x9E3779B97F4A7C15
#: An anchor's rank: the upper half of its hash, then its place, so that the first of equal ones is least.
_RANK, _PLACE = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (the words that are left, joined by one blank) of every document."""
    texts = whole_texts(docs)
    texts = texts.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), "text")
    spans = repeated_spans(texts.select("doc", "text"), window)
    per_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return texts.join(per_doc, "doc", "left").mapInArrow(
        lambda batches: _cleaned(batches), "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Places of the repeated windows: doc, start (first word) and size (in words); spans may overlap."""
    by_doc = texts.select(F.col("doc").alias("doc_id"), "text")
    paths = materialize(by_doc.mapInArrow(lambda batches: _paths(batches, window), "anchor long, path long, doc long, start int, windows int"), "paths")
    distinct = materialize(paths.groupBy("anchor", "path").agg(
        F.count("*").alias("places"), F.min(F.struct("doc", "start", "windows")).alias("first")), "distinct_paths")

    repeated = distinct.where("places > 1").select("anchor", "path")
    whole = paths.join(repeated, ["anchor", "path"], "left_semi").select("doc", "start", (F.col("windows") + window - 1).alias("size"))

    forks = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.max(F.col("places") == 1).alias("open")).where("n > 1 AND open").select("anchor")
    forked = distinct.join(forks, "anchor", "left_semi").select("first.*", (F.col("places") == 1).alias("open"))
    at_doc = forked.groupBy("doc").agg(F.collect_list(F.struct("start", "windows", "open")).alias("paths"))
    single = materialize(by_doc.join(at_doc, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "paths")
                         .mapInArrow(lambda batches: _windows(batches, window), "hash long, doc long, start int, open boolean"), "windows")
    # Equal rows give the same place again, which is not a second one.
    place = F.xxhash64("doc", "start")
    shared = single.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("other"), F.max("open").alias("open")).where("one != other AND open").select("hash")
    part = single.where("open").join(shared, "hash", "left_semi").select("doc", "start", F.lit(window).alias("size"))
    return whole.unionByName(part)


class Hashes:
    """Hashes of word sequences in a chunk of texts, each found in constant time from sums over the words."""

    def __init__(self, texts: list[bytes]):
        self.words, self.counts = hashed_words(texts)
        size = len(self.words) + 1
        self.down = np.cumprod(np.full(size, pow(_STEP, -1, 2**64), np.uint64))
        up = np.cumprod(np.full(size, _STEP, np.uint64))
        self.sums = np.zeros(size, np.uint64)
        np.cumsum(self.words * up[:-1], out=self.sums[1:])
        self.ends = np.cumsum(self.counts)

    def at(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, size: int) -> np.ndarray:
        """Hash of each sequence of ``size`` words."""
        return self.at(slice(0, len(self.sums) - size), slice(size, None))


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All windows of the texts, as paths of successive ones with the same anchor."""
    for ids, texts in text_chunks(batches):
        hashes = Hashes(texts)
        if len(hashes.words) < window:
            continue
        anchors = hashes.every(min(ANCHOR, window))
        least, reach = (anchors & _RANK) | np.arange(len(anchors), dtype=np.uint64), 1
        while reach < (wanted := max(window - ANCHOR, 0) + 1):
            step = min(reach, wanted - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        doc = np.repeat(np.arange(len(ids)), hashes.counts)
        inside = np.flatnonzero(doc[:len(least)] == doc[window - 1:])
        place = (least[inside] & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        if not len(first):
            continue
        starts, place = inside[first], place[first]
        sizes = np.diff(first, append=len(inside))
        # A path is known by its words, its number of windows and where its anchor stands.
        path = mix(hashes.at(starts, starts + sizes + window - 1) + (sizes * window + place - starts).astype(np.uint64))
        doc = doc[starts]
        yield pa.RecordBatch.from_pydict({
            "anchor": anchors[place].view(np.int64), "path": path.view(np.int64), "doc": np.array(ids, np.int64)[doc],
            "start": (starts - (hashes.ends - hashes.counts)[doc]).astype(np.int32), "windows": sizes.astype(np.int32)})


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The single windows of the given paths."""
    for batch in batches:
        at = 0
        for ids, texts in text_chunks(iter([batch])):
            paths = batch["paths"].slice(at, len(ids))
            at += len(ids)
            hashes = Hashes(texts)
            doc = np.repeat(np.arange(len(ids)), pa.compute.list_value_length(paths).to_numpy())
            flat = paths.flatten()
            start, windows, opened = (flat.field(x).to_numpy(zero_copy_only=False) for x in ("start", "windows", "open"))
            step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            start, doc = np.repeat(start, windows) + step, np.repeat(doc, windows)
            word = start + (hashes.ends - hashes.counts)[doc]
            yield pa.RecordBatch.from_pydict({
                "hash": hashes.at(word, word + window).view(np.int64), "doc": np.array(ids, np.int64)[doc],
                "start": start.astype(np.int32), "open": np.repeat(opened, windows)})


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its spans."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"]):
            words = text.as_py().split()
            gone = np.zeros(len(words) + 1, np.int64)
            if spans.is_valid:
                start, size = (spans.values.field(x).to_numpy() for x in ("start", "size"))
                np.add.at(gone, start, 1)
                np.add.at(gone, start + size, -1)
            gone = np.cumsum(gone)[:-1] > 0
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_text"])
