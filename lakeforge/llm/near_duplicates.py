"""Near-duplicate classes by weighted-Jaccard signatures of word shingles.

A document is the bag (multiset) of its five-word shingles.  Its signature is
drawn by Poisson processes over (time, weight): every shingle has one process
per weight interval (0,1], (1,2], (2,4], ..., and a point counts only when the
shingle's weight reaches the point's.  The first point in each slot is the
slot's value, so two documents agree in a slot with the probability of their
weighted Jaccard similarity.  Because points arrive in time order, only those
before a common limit are drawn: the work per document is about
``slots * log(slots)``, whatever its length.

Bands of slots propose pairs and the bags themselves decide.  A bucket doesn't
emit all its pairs: each member is first held against one member drawn as the
bucket's leader.  Members still in different classes are then paired directly,
but only if their sketches call them similar and the parities of their bags don't
rule it out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import GOLDEN, hashed_words, materialize, mix, text_chunks, whole_texts

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two bags of similarity 0.8 share at least one band with probability 0.9995.
BANDS, BAND_SLOTS = 32, 7
#: Two bits of every slot make a sketch.  Bags of similarity 0.8 differ in 45 of
#: its 448 bits on average, and in more than this with probability 0.001.
SKETCH_WORDS, MOST_DIFFERENT = BANDS * BAND_SLOTS // 32, 69
#: A bag's parities tell for each of so many parts of all values whether it holds an
#: odd number of them.  Two bags differ in at least as many values as parities.
PARITY_WORDS = 16
_INTERVAL = 0xD1342543DE82EF95
#: Bits of a shingle's hash; the rest of the 64 number the texts hashed together.
_HASH_BITS = np.uint64(44)


def shingle_bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number, the shingle's hash, how often it occurs.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, counts = hashed_words(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    first = np.arange(len(words))
    first = first[(first + SHINGLE_WORDS <= ends) | (first == ends - np.repeat(counts, counts))]
    shingles = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = first + i < ends[first]
        shingles = shingles * GOLDEN + np.where(inside, words[np.minimum(first + i, len(words) - 1)], np.uint64(i))
    keys = np.sort((text[first].astype(np.uint64) << _HASH_BITS) | (mix(shingles) >> (np.uint64(64) - _HASH_BITS)))
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    weights = np.diff(starts, append=len(keys))
    keys = keys[starts]
    return (keys >> _HASH_BITS).astype(np.int64), keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), weights


def signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, slots: int) -> np.ndarray:
    """A row of ``slots`` values for each text; ``text`` numbers them from 0 without gaps.

    Two bags share a value with the probability of their weighted Jaccard similarity.
    """
    n = int(text[-1]) + 1 if len(text) else 0
    first, marks = np.full(n * slots, np.inf), np.zeros(n * slots, np.uint64)
    limits = (log(slots) + 3) / np.bincount(text, weights, n)
    left = np.ones(n, bool)
    while left.any():
        low, width, interval = 0, 1, 1
        while (reach := left[text] & (weights > low)).any():
            seeds, weight, owner = mix(shingles[reach] + np.uint64(interval * _INTERVAL % 2**64)), weights[reach], text[reach]
            limit, time, point = limits[owner] * (slots * width), np.zeros(len(seeds)), 0
            while len(seeds):
                # Few processes left: draw many points of each at once.
                steps = np.arange(point + 1, point + 2 + 8192 // len(seeds)).astype(np.uint64) * GOLDEN
                point += len(steps)
                draws = mix(seeds[:, None] + steps)
                times = np.cumsum(-np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53), axis=1) + time[:, None]
                row, column = np.nonzero(times <= limit[:, None])
                mark, at, holder, needed = mix(draws[row, column] ^ GOLDEN), times[row, column] / width, owner[row], weight[row]
                on = times[:, -1] <= limit
                seeds, weight, owner, limit, time = seeds[on], weight[on], owner[on], limit[on], times[on, -1]
                slot = holder * slots + (mark % np.uint64(slots)).astype(np.int64)
                counts = at < first[slot]
                if width > 1:
                    counts &= low + 1 + ((mark >> np.uint64(40)) * np.uint64(width) >> np.uint64(24)).astype(np.int64) <= needed
                slot, at, mark = slot[counts], at[counts], mark[counts]
                np.minimum.at(first, slot, at)
                best = first[slot] == at
                marks[slot[best]] = mark[best]
            low, width, interval = low + width, low + width, interval + 1
        left = np.isinf(first.reshape(n, slots)).any(axis=1)
        limits = limits * 2
    return marks.reshape(n, slots)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_chunks(batches):
        text, shingles, weights = shingle_bags(texts)
        there, text = np.unique(text, return_inverse=True)
        if not len(there):
            continue
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        both = mix(shingles + weights.astype(np.uint64) * GOLDEN)
        digests = [np.add.reduceat(mix(both ^ np.uint64(i)), starts).view(np.int64) for i in range(2)]
        bands = signatures(text, shingles, weights, BANDS * BAND_SLOTS).reshape(len(there), BANDS, BAND_SLOTS)
        bits = np.stack([bands.reshape(len(there), -1) >> np.uint64(20 + i) & np.uint64(1) for i in range(2)], axis=2)
        sketches = np.packbits(bits.reshape(len(there), -1).astype(bool), axis=1).view(np.int64)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(there), 1))
        for i in range(BAND_SLOTS):
            keys = mix(keys * GOLDEN + bands[:, :, i])
        # The bag as 32-bit values: a repeated shingle gives one for each occurrence.
        nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        every = (mix(np.repeat(shingles, weights) + nth.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype("<u4")
        sizes = np.add.reduceat(weights, starts)
        parities = np.zeros((len(there), PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(parities, (np.repeat(np.arange(len(there)), sizes), every // 64 % PARITY_WORDS),
                          np.uint64(1) << (every % 64).astype(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(ids)[there]), *map(pa.array, digests),
             *(pa.ListArray.from_arrays(np.arange(len(there) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in (keys.view(np.int64), sketches, parities.view(np.int64))),
             pa.array([x.tobytes() for x in np.split(every, np.cumsum(sizes)[:-1])], pa.binary())],
            ["doc_id", "digest", "digest_2", "bands", "sketch", "parities", "bag"])


def _similarity(a: bytes, b: bytes) -> float:
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [_similarity(a.as_py(), b.as_py()) >= SIMILARITY for a, b in zip(batch["bag_a"], batch["bag_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _different_bits(name: str, words: int) -> Column:
    """In how many bits the array ``name`` of x differs from that of y."""
    return sum(F.bit_count(F.get(f"x.{name}", F.lit(i)).bitwiseXOR(F.get(f"y.{name}", F.lit(i)))) for i in range(words))


def similar_pairs(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) whose bags overlap enough, by exact count."""
    sides = (pairs.join(bags.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a")), "a")
             .join(bags.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b")), "b"))
    return sides.select("a", "b", "bag_a", "bag_b").mapInArrow(_confirmed, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); the root is its component's smallest node.

    Each pass ties a node and all its neighbours to the smallest of them, which
    about halves every path, until only stars are left.
    """
    links = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        tied = (both.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                .union(smallest.select("a", "root")).where("a != b").distinct())
        tied = materialize(tied, "links")
        same = [x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for x in (links, tied)]
        if same[0] == same[1]:
            roots = tied.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(tied.select("b", "b").distinct())
        links = tied


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id among its near copies, for every document.

    Two documents of weighted Jaccard similarity 0.8 or more over five-word
    shingles are in one class, and so are documents joined by a chain of such
    pairs.  A text of one to four words is one shingle.  Documents without
    words (null, empty, white space) are each a class of their own.  Repeated
    rows of one doc_id give repeated result rows.
    """
    prints = materialize(whole_texts(docs).mapInArrow(
        _fingerprints, "doc_id long, digest long, digest_2 long, bands array<long>, sketch array<long>, parities array<long>, bag binary"), "fingerprints")
    copies = materialize(prints.groupBy("digest", "digest_2").agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")), "copies")
    buckets = copies.select(F.explode("bands").alias("bucket"), F.col("first").alias("member"))
    leaders = materialize(
        buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.min(F.struct(
            F.xxhash64("bucket", "member"), "member")).alias("drawn"))
        .where("size > 1").select("bucket", "size", F.col("drawn.member").alias("leader")), "leaders")
    shared = materialize(buckets.join(leaders, "bucket"), "shared")
    bags = prints.select("doc_id", "bag").dropDuplicates(["doc_id"])

    led = shared.where("member != leader").select(
        F.least("member", "leader").alias("a"), F.greatest("member", "leader").alias("b")).distinct()
    links = materialize(similar_pairs(led, bags), "links")
    roots = connected(links)

    # Buckets of two are settled by their leader.  In the others, pair what is still apart.
    open_rows = (shared.where("size > 2").join(roots, F.col("member") == F.col("node"), "left")
                 .select("bucket", "member", F.coalesce("root", "member").alias("root")))
    mixed = open_rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    open_rows = materialize(open_rows.join(mixed.select("bucket"), "bucket"), "open")
    sketches = prints.select(F.col("doc_id").alias("member"), "sketch", "parities", (F.octet_length("bag") / 4).alias("size"))
    open_rows = open_rows.join(materialize(sketches.join(open_rows.select("member").distinct(), "member")
                                           .dropDuplicates(["member"]), "sketches"), "member")
    x, y = open_rows.alias("x"), open_rows.alias("y")
    alike = _different_bits("sketch", SKETCH_WORDS) <= MOST_DIFFERENT
    # Bags of sizes m and n with c in common differ in m + n - 2c values, and their similarity is c / (m + n - c).
    can_overlap = _different_bits("parities", PARITY_WORDS) * (1 + SIMILARITY) <= (F.col("x.size") + F.col("y.size")) * (1 - SIMILARITY) + 1e-6
    apart = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") < F.col("y.root")) & alike & can_overlap)
             .select(F.least("x.member", "y.member").alias("a"), F.greatest("x.member", "y.member").alias("b"))
             .distinct().join(led, ["a", "b"], "left_anti"))
    roots = connected(links.union(similar_pairs(apart, bags)))

    classes = (copies.select("digest", "digest_2", "first").join(roots, F.col("first") == F.col("node"), "left")
               .select("digest", "digest_2", F.coalesce("root", "first").alias("class_id")))
    known = prints.select("doc_id", "digest", "digest_2").join(classes, ["digest", "digest_2"]).select("doc_id", "class_id").distinct()
    return docs.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class: the one whose doc_id names it."""
    dropped = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
