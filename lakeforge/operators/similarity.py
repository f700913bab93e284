"""Item-to-item similarity over co-ratings, summed block by block.

A co-rating is a pair of one user's rating rows for two items (item1 <
item2), repeats included.  Instead of shipping every raw pair, ratings are
first reduced per (user, item) to the row count ``c``, the rating sum ``s``
and the sum of squares ``q``; every pair-sum over co-ratings is a product
of these (e.g. Σxy = s₁·s₂, Σx² = q₁·c₂, n = c₁·c₂).

Items are dealt into blocks.  Each two blocks meet in tasks of their own, one
for each share of the users, which add up the pairs in arrays as they form them.
So no pair of one user's ratings becomes a row: what is shuffled grows with the
ratings and the distinct item pairs.  Each metric only carries the sums it
needs.  All sums are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items of a block, on average.  A task holds one cell a sum for each pair of two blocks.
BLOCK = 1400
#: Ratings that a task gets, on average.
TASK_RATINGS = 2_000_000
#: Pairs of ratings that a task forms at once.
PAIRS_AT_ONCE = 100_000

#: Each pair sum as the product of two per-(user, item) aggregates.
SUMS = {"n": ("c1", "c2"), "sx": ("s1", "c2"), "sy": ("s2", "c1"), "sxy": ("s1", "s2"),
        "sxx": ("q1", "c2"), "syy": ("q2", "c1")}
#: What a sum becomes when the two items change places; the others stay.
MIRRORED = {"sx": "sy", "sy": "sx", "sxx": "syy", "syy": "sxx"}
METRIC_SUMS = {
    "cosine": ["n", "sxy", "sxx", "syy"],
    "weighted": ["n", "sxy", "sxx", "syy"],
    "pearson": ["n", "sx", "sy", "sxy", "sxx", "syy"],
    "jaccard": ["n", "sx", "sy", "sxy"],
}


def per_user_item(ratings: DataFrame, user: str = "userID", item: str = "movieID",
                  rating: str = "rating", min_rating: int | None = None,
                  offset: int = 0) -> DataFrame:
    """Reduce rating rows to (user, item, c, s, q) with ``x = rating - offset``."""
    r = ratings.select(F.col(user).alias("user"), F.col(item).alias("item"),
                       (F.col(rating) - F.lit(offset)).cast("bigint").alias("x"),
                       F.col(rating).alias("_r"))
    r = r.filter(F.col("user").isNotNull() & F.col("item").isNotNull() & F.col("x").isNotNull())
    if min_rating is not None:
        r = r.filter(F.col("_r") >= min_rating)
    return r.groupBy("user", "item").agg(F.count(F.lit(1)).alias("c"), F.sum("x").alias("s"),
                                         F.sum(F.col("x") * F.col("x")).alias("q"))


def _matches(users1: np.ndarray, users2: np.ndarray, same: bool, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of every two ratings of one user, some at a time; both sides are sorted by user.

    If both sides are the ``same`` ratings, each two come once, the earlier first.
    The ratings of the first side are taken in the given order.
    """
    start = np.arange(1, len(users1) + 1) if same else np.searchsorted(users2, users1, "left")
    count = (np.searchsorted(users2, users1, "right") - start)[order]
    start, ends = start[order], np.cumsum(count)
    low = 0
    while low < len(order):
        done = ends[low] - count[low]
        high = max(low + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        n = count[low:high]
        shift = start[low:high] - (ends[low:high] - n - done)
        yield np.repeat(order[low:high], n), np.arange(n.sum()) + np.repeat(shift, n)
        low = high


def _block_sums(sums: list[str]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Adds up the co-ratings between the items of two blocks."""
    def add_up(key: tuple[pa.Scalar, ...], ratings: pa.Table) -> pa.Table:
        ratings = ratings.sort_by([("user", "ascending"), ("item", "ascending")])
        own, same = ratings["own"].to_numpy(), key[0] == key[1]
        sides = []
        for n, block in enumerate(key[:2], 1):
            side = ratings.filter(pa.array(own == block.as_py()))
            items = side["item"].combine_chunks().dictionary_encode()
            values = {f"{c}{n}": side[c].to_numpy() for c in "csq"}
            sides.append((side["user"].to_numpy(), items.indices.to_numpy(), items.dictionary, values))
        (users1, cells1, items1, values1), (users2, cells2, items2, values2) = sides
        totals = {k: np.zeros(len(items1) * len(items2), np.int64) for k in sums}
        # Item by item, so that the cells added to lie close together.
        for first, second in _matches(users1, users2, same, np.argsort(cells1, kind="stable")):
            cells = cells1[first].astype(np.int64) * len(items2) + cells2[second]
            taken = {k: v[first] for k, v in values1.items()} | {k: v[second] for k, v in values2.items()}
            for k, total in totals.items():
                np.add.at(total, cells, taken[SUMS[k][0]] * taken[SUMS[k][1]])
        found = np.flatnonzero(totals["n"])
        ends = [items1.take(pa.array(found // max(len(items2), 1))), items2.take(pa.array(found % max(len(items2), 1)))]
        return pa.table([*ends, *[totals[k][found] for k in sums]], ["item1", "item2", *sums])
    return add_up


def co_rating_sums(per_item: DataFrame, only_item: int | None = None, sums: list[str] | None = None,
                   blocks: int = 1, shares: int = 1) -> DataFrame:
    """Per item pair: the requested sums among n, Σx, Σy, Σxy, Σx², Σy²; n is always among them.

    ``only_item`` restricts the pairs to those containing that item
    (filtered before pairing, so only its raters are paired).  Items are
    dealt into ``blocks`` and users into ``shares``.
    """
    sums = list(dict.fromkeys(["n", *(sums or SUMS)]))
    carried = list(dict.fromkeys([*sums, *[MIRRORED[k] for k in sums if k in MIRRORED]]))
    if only_item is not None:
        raters = per_item.filter(F.col("item") == only_item).select("user")
        per_item = per_item.join(raters, "user", "left_semi")
    dealt = per_item.withColumns({"own": F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"),
                                  "share": F.pmod(F.xxhash64("user"), F.lit(shares)).cast("int")})
    # A rating is only wanted where its user has rated something of the other block.
    met = dealt.join(dealt.select("user", F.col("own").alias("other")).distinct(), "user")
    groups = met.groupBy(F.least("own", "other").alias("block1"), F.greatest("own", "other").alias("block2"), "share")
    kind = per_item.schema["item"].dataType.simpleString()
    pairs = groups.applyInArrow(_block_sums(carried), f"item1 {kind}, item2 {kind}, {', '.join(f'{k} BIGINT' for k in carried)}")
    if only_item is not None:
        pairs = pairs.filter((F.col("item1") == only_item) | (F.col("item2") == only_item))
    ordered = F.col("item1") < F.col("item2")
    pairs = pairs.select(F.least("item1", "item2").alias("item1"), F.greatest("item1", "item2").alias("item2"),
                         *[F.when(ordered, F.col(k)).otherwise(F.col(MIRRORED.get(k, k))).alias(k) for k in sums])
    return pairs.groupBy("item1", "item2").agg(*[F.sum(k).alias(k) for k in sums])


def cosine(sums: DataFrame) -> Column:
    """Σxy / (√Σx² · √Σy²); 0 on a zero denominator."""
    denom = F.sqrt(F.col("sxx").cast("double")) * F.sqrt(F.col("syy").cast("double"))
    return F.when(denom != 0, F.col("sxy") / denom).otherwise(F.lit(0.0))


def pearson(sums: DataFrame) -> Column:
    """Pearson from the pair sums, in exact decimals; NULL on zero variance."""
    n = F.col("n").cast("decimal(38,0)")
    num = n * F.col("sxy") - F.col("sx").cast("decimal(38,0)") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx").cast("decimal(38,0)") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy").cast("decimal(38,0)") * F.col("sy")
    denom = F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double"))
    return F.when((vx != 0) & (vy != 0), num.cast("double") / denom)


def jaccard(sums: DataFrame) -> Column:
    """Weighted Jaccard on ratings scaled to 0-1 by (r - 1) / 4.

    With a = r - 1 (0..4): Σx'y' / Σ(x' + y' - x'y') = Σab / Σ(4a + 4b - ab).
    """
    num = F.col("sxy")
    den = F.lit(4) * F.col("sx") + F.lit(4) * F.col("sy") - F.col("sxy")
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def item_similarity(ratings: DataFrame, metric: str = "cosine", min_rating: int | None = None,
                    user: str = "userID", item: str = "movieID",
                    rating: str = "rating", only_item: int | None = None,
                    block: int = BLOCK) -> DataFrame:
    """(movie1, movie2, score, pairs) for every co-rated pair.

    metric: ``cosine`` (0 on a zero denominator), ``pearson`` (NULL on zero
    variance), ``jaccard`` (ratings scaled to 0-1) or ``weighted`` (cosine
    times pairs / 10).
    """
    offset = 1 if metric == "jaccard" else 0
    per = per_user_item(ratings, user, item, rating, min_rating, offset)
    rows, items = ratings.agg(F.count(F.lit(1)), F.approx_count_distinct(item)).first()
    blocks = math.ceil(items / block) or 1
    # A rating goes to as many tasks as there are blocks, and two blocks meet in each.
    shares = math.ceil(2 * rows / (blocks + 1) / TASK_RATINGS) or 1
    sums = co_rating_sums(per, only_item, METRIC_SUMS[metric], blocks, shares)
    score = {"cosine": cosine, "pearson": pearson, "jaccard": jaccard,
             "weighted": lambda s: cosine(s) * F.col("n") / F.lit(10.0)}[metric](sums)
    return sums.select(F.col("item1").alias("movie1"), F.col("item2").alias("movie2"),
                       score.cast("double").alias("score"), F.col("n").alias("pairs"))


def similar_items(sims: DataFrame, item: int, min_score: float, min_support: int,
                  k: int = 10) -> DataFrame:
    """Best ``k`` neighbours of ``item`` above strict score and support thresholds."""
    from lakeforge.operators.ordering import top_k
    cand = sims.filter(((F.col("movie1") == item) | (F.col("movie2") == item))
                       & (F.col("score") > min_score) & (F.col("pairs") > min_support))
    cand = cand.select(F.when(F.col("movie1") == item, F.col("movie2")).otherwise(F.col("movie1"))
                       .alias("neighbor"), "score", "pairs")
    return top_k(cand, [F.col("score").desc(), F.col("neighbor").asc()], k, rank_name="rank") \
        .select(F.col("rank").cast("int").alias("rank"), "neighbor", "score", "pairs")


def boost_same_category(sims: DataFrame, categories: DataFrame, factor: float = 1.1,
                        item: str = "item", category: str = "category") -> DataFrame:
    """Scale a pair's score by ``factor`` when both items share a category.

    ``categories`` has one row per (item, category); an item may have many.
    """
    def of(n: int) -> DataFrame:
        return categories.groupBy(F.col(item).alias(f"movie{n}")).agg(F.collect_set(category).alias(f"_c{n}"))

    # One row an item, so that the join keeps one row a pair.
    out = sims.join(of(1), "movie1", "left").join(of(2), "movie2", "left")
    boosted = F.when(F.arrays_overlap("_c1", "_c2"), F.col("score") * factor).otherwise(F.col("score"))
    return out.withColumn("score", boosted).select(*sims.columns)
