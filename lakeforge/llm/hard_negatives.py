"""Hard negatives: vectors of another label that score nearly as high as a positive.

An anchor's positives are the vectors of its label with the highest inner
products.  Its negatives for one positive have another label and a score within
a window below the positive's score.

Vectors are dealt over blocks of bounded size, and each block is searched
through an inverted multi-index.  Two codebooks, one for each half of the
dimensions, split a block into cells.  No vector of a cell can score above the
sum of two half scores: each is the anchor's product with a centroid plus its
length times the centroid's radius.  A heap visits the cells by falling sum
(the multi-sequence order), and the search ends once no unseen cell can change
the result, so the result is exact.  Blocks are searched apart and their best
rows merged, first for the positives, then for the windows that they open.

Rows with a null label, a null vector, or a null, NaN or infinite component take
no part.  Shorter vectors count as filled up with zeros.  Of rows with the same
vec_id, the one with the least label and vector counts.  Equal scores are
ordered by vec_id.  Other columns are ignored; an empty table gives an empty
result.  Scores are exact up to 2**53.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import materialize

#: Most vectors, and most anchors, that one task holds (on average; they are dealt by hash).
BLOCK = 8192
#: Vectors per cell on average, and vectors scored at once.
CELL, BATCH = 128, 1024


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The first ``negatives`` rows in each window of every anchor and positive.

    ``vectors`` has vec_id, label and embedding.  Components count as
    floor(``scale`` * x), and ``window`` gives the negatives' scores in percent of
    the positive's.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    kept = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", fine)).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double")).alias("vector"), is_anchor.alias("is_anchor"))
    rows = kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows = materialize(rows, "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, anchor_blocks = max(1, math.ceil(n / BLOCK)), max(1, math.ceil(n_anchors / BLOCK))
    anchors = rows.where("is_anchor")

    def search(anchors: DataFrame, find, schema: str) -> DataFrame:
        """Every block of anchors against every block of vectors."""
        deal = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        sides = (rows.drop("is_anchor").withColumn("block", deal(blocks)).withColumn("anchor_block", every(anchor_blocks)),
                 anchors.drop("is_anchor").withColumn("anchor", F.lit(True)).withColumn("anchor_block", deal(anchor_blocks)).withColumn("block", every(blocks)))
        return sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("block", "anchor_block").applyInArrow(find, schema)

    def best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = search(anchors, lambda t: _positives(t, positives), "anchor_id long, vec_id long, score long")
    near = best(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.col("vec_id")).alias("positive_ids"), F.collect_list(F.col("score")).alias("positive_scores"))
    near = materialize(near, "positives")
    hard = search(anchors.join(near, "vec_id"), lambda t: _negatives(t, negatives, *window),
                  "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return best(hard, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


class MultiIndex:
    """Vectors sorted into cells, one for each pair of half-space centroids."""

    def __init__(self, vectors: np.ndarray):
        size = max(1, round(math.sqrt(len(vectors) / CELL)))
        self.middle = vectors.shape[1] // 2
        self.books, codes = [], []
        for half in self.halves(vectors):
            centres, code = _cluster(half, size)
            radius = np.zeros(len(centres))
            np.maximum.at(radius, code, np.linalg.norm(half - centres[code], axis=1))
            self.books.append((centres, radius))
            codes.append(code)
        cells = codes[0] * len(self.books[1][0]) + codes[1]
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.order], np.arange(len(self.books[0][0]) * len(self.books[1][0]) + 1))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[..., :self.middle], x[..., self.middle:]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """All rows in batches of whole cells, each with a bound that no row from there on exceeds."""
        bounds = [centres @ half + radius * np.linalg.norm(half) for half, (centres, radius) in zip(self.halves(anchor), self.books)]
        first, second = (np.argsort(-b) for b in bounds)
        a, b = bounds[0][first].tolist(), bounds[1][second].tolist()
        first, second, width = first.tolist(), second.tolist(), len(b)
        heap, seen = [(-a[0] - b[0], 0, 0)], {(0, 0)}
        cells, size, top = [], 0, None
        while heap:
            bound, i, j = heapq.heappop(heap)
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(a) and y < width and (x, y) not in seen:
                    seen.add((x, y))
                    heapq.heappush(heap, (-a[x] - b[y], x, y))
            cell = first[i] * width + second[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                # Rounding must not make a bound too low.
                top = -bound + 1e-9 * abs(bound) + 1e-6 if top is None else top
                cells.append(self.order[start:end])
                size += end - start
            if size >= BATCH or cells and not heap:
                yield top, np.concatenate(cells)
                cells, size, top = [], 0, None


def _cluster(points: np.ndarray, count: int, turns: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """k-means from evenly spaced points; centroids and each point's number."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    for turn in range(turns):
        code = np.argmax(points @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        if turn < turns - 1:
            sizes = np.bincount(code, minlength=count)
            sums = np.zeros_like(centres)
            np.add.at(sums, code, points)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres, code


def _block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[dict]]:
    """Ids, labels and vectors of a block in order of id, and its anchors with their vectors filled up to the same length."""
    is_anchor = table["anchor"].is_valid()
    rows, anchors = table.filter(pa.compute.invert(is_anchor)).sort_by("vec_id"), table.filter(is_anchor)
    width = max([pa.compute.max(pa.compute.list_value_length(table["vector"])).as_py() or 0, 2])

    def matrix(part: pa.Table) -> np.ndarray:
        out = np.zeros((part.num_rows, width))
        sizes = pa.compute.list_value_length(part["vector"]).to_numpy()
        out[np.arange(width) < sizes[:, None]] = pa.compute.list_flatten(part["vector"]).to_numpy()
        return out

    found = anchors.drop_columns(["vector"]).to_pylist()
    for anchor, vector in zip(found, matrix(anchors)):
        anchor["vector"] = vector
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows), found


def _positives(table: pa.Table, count: int) -> pa.Table:
    """The block's best rows of each anchor's label."""
    ids, labels, vectors, anchors = _block(table)
    out = []
    index = MultiIndex(vectors) if len(ids) else None
    for anchor in anchors if index else []:
        best: list[tuple[float, int]] = []
        for bound, rows in index.visit(anchor["vector"]):
            if len(best) == count and bound < -best[-1][0]:
                break
            rows = rows[(labels[rows] == anchor["label"]) & (ids[rows] != anchor["vec_id"])]
            best = heapq.nsmallest(count, best + list(zip((-(vectors[rows] @ anchor["vector"])).tolist(), ids[rows].tolist())))
        out += [(anchor["vec_id"], vec_id, int(-score)) for score, vec_id in best]
    return _table(out, ["anchor_id", "vec_id", "score"])


def _negatives(table: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """The block's best rows in the window of each anchor and positive."""
    ids, labels, vectors, anchors = _block(table)
    out = []
    index = MultiIndex(vectors) if len(ids) else None
    for anchor in anchors if index else []:
        open_windows = {x: [] for x in zip(anchor["positive_ids"], anchor["positive_scores"]) if low * x[1] <= high * x[1]}
        done = {}
        for bound, rows in index.visit(anchor["vector"]):
            for positive in list(open_windows):
                best = open_windows[positive]
                if 100 * bound < low * positive[1] or len(best) == count and bound < -best[-1][0]:
                    done[positive] = open_windows.pop(positive)
            if not open_windows:
                break
            rows = rows[labels[rows] != anchor["label"]]
            scores = vectors[rows] @ anchor["vector"]
            for positive, best in open_windows.items():
                least = max(low * positive[1] / 100, -best[-1][0] if len(best) == count else -math.inf)
                fits = np.flatnonzero((scores >= least - 1) & (100 * scores >= low * positive[1]) & (100 * scores <= high * positive[1]))
                open_windows[positive] = heapq.nsmallest(count, best + list(zip((-scores[fits]).tolist(), ids[rows[fits]].tolist())))
        for (positive_id, positive_score), best in (done | open_windows).items():
            out += [(anchor["vec_id"], positive_id, positive_score, vec_id, int(-score)) for score, vec_id in best]
    return _table(out, ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})
