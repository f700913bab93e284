"""Benchmark passages in documents, also with small edits.

An edit changes at most q of a passage's substrings of q characters (q-grams).
So a text that holds a passage of g different q-grams with at most k edits
shares g - k * q of them, each at its first place in the passage, and these lie
on neighbouring diagonals (place in the text minus place in the passage).  Shared
q-grams are counted in overlapping bands of diagonals; only bands that reach
the bound are aligned, within the band, to count the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import mix, text_chunks, whole_texts

Q = 8
#: Edits allowed, as a share of the passage's characters.
EDIT_SHARE = 0.1
#: Characters of passages that are looked for in one pass over the documents.
BLOCK_CHARS = 5_000_000
#: A longer passage is looked for in pieces of at least this size.
PIECE_CHARS = 1_000
#: Bands that are aligned at once.
_ALIGNED = 20_000
_FILTER_BITS = 20


def _plain(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def _codes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points, and a hash of the q-gram at each of them."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    grams, step = points.astype(np.uint64), 1
    while step < Q:
        grams = grams[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 2**64)) + grams[step:]
        step *= 2
    return points, mix(grams)


def _pieces(text: str) -> list[str]:
    """The text, or equal pieces of a long one; none if it is shorter than a q-gram."""
    n = max(1, len(text) // PIECE_CHARS)
    return [text[len(text) * i // n:len(text) * (i + 1) // n] for i in range(n)] if len(text) >= Q else []


class Passages:
    """A block of passages with the places of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(i, piece) for i, text in items for piece in dict.fromkeys(_pieces(_plain(text)))]
        self.ids = np.array([i for i, _ in items], np.int64)
        self.lengths = np.array([len(x) for _, x in items], np.int64)
        self.points = [_codes(x)[0] for _, x in items]
        grams, places = zip(*(np.unique(_codes(x)[1], return_index=True) for _, x in items)) if items else ((), ())
        self.different = np.array([len(g) for g in grams], np.int64)
        # A repetitive passage has few different q-grams, and so may have fewer edits.
        self.edits = np.minimum((self.lengths * EDIT_SHARE).astype(np.int64), (self.different - 1) // Q)
        codes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(codes, kind="stable")
        self.item = np.repeat(np.arange(len(items)), self.different)[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.codes >> np.uint64(64 - _FILTER_BITS)] = True

    def bands(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(passage, first diagonal, width) of bands that share enough q-grams."""
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        which = np.minimum(np.searchsorted(self.codes, grams[at]), len(self.codes) - 1)
        true = self.codes[which] == grams[at]
        at, which = at[true], which[true]
        each = self.count[which]
        entry = np.arange(each.sum()) + np.repeat(self.first[which] - np.cumsum(each) + each, each)
        item = self.item[entry]
        half = self.edits + 1
        # Diagonals may be negative at the start of the first text.
        offset = int(self.lengths.max())
        band = (np.repeat(at, each) - self.place[entry] + offset) // half[item]
        keys, shared = np.unique(np.concatenate([(item << 40) | (band + 1), (item << 40) | band]), return_counts=True)
        item, band = keys >> 40, (keys & ((1 << 40) - 1)) - 1
        enough = shared >= self.different[item] - self.edits[item] * Q
        item, band = item[enough], band[enough]
        return item, band * half[item] - offset, 2 * half[item]

    def align(self, points: np.ndarray, item: np.ndarray, diagonal: np.ndarray, width: np.ndarray,
              low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits of each passage within its band, and where it then ends.

        Only characters from ``low`` up to ``high`` can match, those of one text.
        """
        most, longest = int(width.max()), int(self.lengths[item].max())
        patterns = np.zeros((len(item), longest), np.uint32)
        for row, i in enumerate(item):
            patterns[row, :self.lengths[i]] = self.points[i]
        lane = np.arange(most)
        outside = lane >= width[:, None]
        cost = np.where(outside, 1 << 20, 0)
        best, end = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
        for p in range(longest):
            at = diagonal[:, None] + lane + p
            there = (at >= low[:, None]) & (at < high[:, None])
            differs = (points[np.where(there, at, 0)] != patterns[:, p, None]) | ~there
            skipped = np.pad(cost[:, 1:], ((0, 0), (0, 1)), constant_values=1 << 20) + 1
            cost = np.minimum(cost + differs, skipped)
            cost = np.minimum.accumulate(cost - lane, axis=1) + lane
            cost[outside] = 1 << 20
            last = self.lengths[item] == p + 1
            if last.any():
                cheapest = cost[last].argmin(axis=1)
                best[last], end[last] = cost[last, cheapest], diagonal[last] + cheapest + p
        return best, end


def _matched(block, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passages: Passages = block.value
    for ids, raw in text_chunks(batches):
        texts = [_plain(x.decode("utf-8", "surrogatepass").replace("\0", " ")) for x in raw]
        points, grams = _codes("\0".join(texts) + "\0" * Q)
        item, diagonal, width = passages.bands(grams)
        if not len(item):
            continue
        # A band that touches several texts is aligned with each of them alone.
        starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
        first, last = (np.clip(np.searchsorted(starts, x, side="right") - 1, 0, len(texts) - 1) for x in (diagonal, diagonal + width + passages.lengths[item]))
        band = np.repeat(np.arange(len(item)), last - first + 1)
        text = np.arange(len(band)) - np.searchsorted(band, band) + first[band]
        item, diagonal, width, low, high = item[band], diagonal[band], width[band], starts[text], starts[text + 1] - 1
        parts = [slice(i, i + _ALIGNED) for i in range(0, len(item), _ALIGNED)]
        edits, end = (np.concatenate(x) for x in zip(*(passages.align(points, item[p], diagonal[p], width[p], low[p], high[p]) for p in parts)))
        near, end = edits <= passages.edits[item], np.minimum(end, high - 1)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, cost, last in zip(text[near].tolist(), item[near].tolist(), edits[near].tolist(), end[near].tolist()):
            i = int(passages.ids[i])
            best[t, i] = min(best.get((t, i), (cost, last)), (cost, last))
        rows = [(ids[t], i, cost, int(last - starts[t] + 1)) for (t, i), (cost, last) in best.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "edits", "end"])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, end) for each benchmark passage that a document holds.

    A passage counts with edits up to a tenth of its characters, fewer if it is
    very repetitive.  Of one over 2,000 characters, a piece of 1,000 or more is
    enough.  Letter case and
    the kind of white space don't matter.  ``end`` is where its best occurrence
    ends, in characters of the text with white space collapsed.  Passages under
    eight characters are not looked for.  Null and empty texts hold none;
    repeated rows give repeated matches.

    The benchmark goes to the executors in blocks of bounded size, each with a
    pass over the documents.
    """
    spark, texts = docs.sparkSession, whole_texts(docs)
    found = []
    for items in _blocks(benchmark):
        passages = Passages(items)
        if len(passages.ids):
            block = spark.sparkContext.broadcast(passages)
            found.append(texts.mapInArrow(lambda batches, block=block: _matched(block, batches), "doc_id long, item_id long, edits long, end long"))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], "doc_id long, item_id long, edits long, end long")
