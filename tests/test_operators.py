"""Operator semantics on small rows built here (odd rows included)."""

import itertools
import math
import random
from collections import deque
from datetime import date, datetime

from pyspark.sql import functions as F

from helpers import rows_of
from lakeforge.operators import changes, graph, relational
from lakeforge.operators.geometry import convex_hulls, monotone_chain
from lakeforge.operators.primes import filter_primes
from lakeforge.operators.similarity import item_similarity


def test_snake_name_is_idempotent():
    assert relational.snake_name("raceId") == "race_Id"
    assert relational.snake_name("circuitId") == "circuit_Id"
    assert relational.snake_name(relational.snake_name("CustomerID")) == "Customer_ID"
    assert relational.snake_name("name") == "name"


def test_dedupe_keeps_greatest_and_handles_repeats(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (1, 7, "b"), (2, None, "c"), (None, 1, "d")],
                               "k INT, v INT, s STRING")
    out = rows_of(relational.dedupe(df, ["k"], [F.col("v")]))
    assert out == sorted([(1, 7, "b"), (2, None, "c"), (None, 1, "d")], key=repr)


def test_upsert_null_keys_never_match(spark):
    t = spark.createDataFrame([(1, "old"), (None, "t-null")], "k INT, v STRING")
    s = spark.createDataFrame([(1, "new"), (3, "ins"), (None, "s-null")], "k INT, v STRING")
    out = rows_of(changes.upsert(t, s, ["k"]))
    assert out == sorted([(1, "new"), (3, "ins"), (None, "t-null"), (None, "s-null")], key=repr)
    out_ns = rows_of(changes.upsert(t, s, ["k"], null_safe=True))
    assert out_ns == sorted([(1, "new"), (3, "ins"), (None, "s-null")], key=repr)


def test_merge_sets_created_and_updated(spark):
    now1, now2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    day1 = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, v STRING")
    day2 = spark.createDataFrame([(2, "B"), (3, "C")], "id INT, v STRING")
    t = changes.merge(None, day1, ["id"], {"v": "v"}, {"id": "id", "v": "v"}, F.lit(now1))
    t = changes.merge(t, day2, ["id"], {"v": "v"}, {"id": "id", "v": "v"}, F.lit(now2))
    assert rows_of(t) == [(1, "a", now1, None), (2, "B", now1, now2), (3, "C", now2, None)]


def test_delete_where_keeps_null_predicate(spark):
    df = spark.createDataFrame([(1, 12), (2, None), (3, 4)], "id INT, pos INT")
    assert rows_of(changes.delete_where(df, F.col("pos") > 10)) == [(2, None), (3, 4)]


def test_history_as_of_and_expire(spark):
    h = spark.createDataFrame([
        (1, 0, "insert", "a"), (2, 0, "insert", "b"), (1, 1, "update", "a2"),
        (2, 2, "delete", "b"), (3, 2, "insert", "c")], "k INT, version INT, op STRING, v STRING")
    for v in range(3):
        full = rows_of(changes.as_of(h, ["k"], v, ["v"]))
        kept = rows_of(changes.as_of(changes.expire_history(h, ["k"], 1), ["k"], v, ["v"]))
        if v >= 1:
            assert full == kept
    assert rows_of(changes.as_of(h, ["k"], 2, ["v"])) == [(1, "a2"), (3, "c")]


def test_three_day_merge(spark):
    from lakeforge.plans.history import three_day_merge
    # Made-up drivers for the test.
    rows = [(i, (f"fn{i}", f"sn{i}" if i != 3 else "ßtraße"), date(1990, 1, i)) for i in range(1, 21)]
    drivers = spark.createDataFrame(rows, "driverId BIGINT, name STRUCT<forename STRING, surname STRING>, dob DATE")
    t = ["2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"]
    out = {r["driver_id"]: r for r in three_day_merge(spark, drivers, t).collect()}
    assert len(out) == 20
    assert out[3]["surname"] == "SSTRASSE" and out[1]["updated_date"] == datetime(2024, 1, 3)
    assert out[7]["created_date"] == datetime(2024, 1, 1) and out[7]["updated_date"] == datetime(2024, 1, 2)
    assert out[12]["created_date"] == datetime(2024, 1, 2) and out[12]["updated_date"] is None
    assert out[18]["created_date"] == datetime(2024, 1, 3) and out[18]["forename"] == "FN18"


def _inside_or_on(hull, p):
    n = len(hull)
    for i in range(n):
        a, b = hull[i], hull[(i + 1) % n]
        if (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) < 0:
            return False
    return True


def test_monotone_chain_against_brute_force():
    rnd = random.Random(7)
    for _ in range(200):
        pts = [(rnd.randint(0, 6), rnd.randint(0, 6)) for _ in range(rnd.randint(1, 12))]
        hull = monotone_chain(pts)
        distinct = sorted(set(pts))
        assert hull[0] == distinct[0]
        if len(distinct) <= 2:
            assert hull == distinct
            continue
        if len(hull) >= 3:
            assert all(_inside_or_on(hull, p) for p in distinct)
            for i in range(len(hull)):
                a, b, c = hull[i - 1], hull[i], hull[(i + 1) % len(hull)]
                assert (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]) > 0
        else:
            xs = [p for p in distinct]
            assert hull == [xs[0], xs[-1]]


def test_convex_hulls_two_level(spark):
    pts = [(1, x, y) for x in range(5) for y in range(5)] + [(2, 3, 3), (3, 0, 0), (3, 1, 1), (3, 2, 2)]
    df = spark.createDataFrame(pts, "g BIGINT, x INT, y INT")
    out = {r["group_key"]: [(p["x"], p["y"]) for p in r["hull"]] for r in convex_hulls(df, buckets=3).collect()}
    assert out[1] == [(0, 0), (4, 0), (4, 4), (0, 4)]
    assert out[2] == [(3, 3)]
    assert out[3] == [(0, 0), (2, 2)]


def test_primes_against_sieve(spark):
    vals = [None, -7, 0, 1, 2, 3, 4, 5, 9, 25, 49, 97, 100, 7919, 7921]
    df = spark.createDataFrame([(v,) for v in vals], "n BIGINT")
    got = sorted(r[0] for r in filter_primes(df, "n").collect())
    want = sorted(v for v in vals if v is not None and v >= 2 and all(v % d for d in range(2, math.isqrt(v) + 1)))
    assert got == want


def test_large_primes_without_a_sieve(spark):
    # Both factors of the first product are near 10**7, and 3215031751 fools the bases 2, 3, 5 and 7.
    large = {10_000_019 * 10_000_079: False, 999_999_999_999_989: True, 3_215_031_751: False, 2**61 - 1: True, 2**63 - 1: False, 2**63 - 25: True}
    df = spark.createDataFrame([(n,) for n in [*large, *range(5000)]], "n BIGINT")
    want = [n for n in range(2, 5000) if all(n % d for d in range(2, math.isqrt(n) + 1))] + [n for n, prime in large.items() if prime]
    assert sorted(r[0] for r in filter_primes(df, "n").collect()) == sorted(want)


def test_search_through_groups_equals_a_search_of_pairs(spark):
    rnd = random.Random(8)
    members = [(g, rnd.randrange(60)) for g in range(45) for _ in range(rnd.randrange(1, 4))] + [(99, 500), (None, 1), (1, None)]
    near = {}
    for (g, a), (h, b) in itertools.product(members, members):
        if g == h and g is not None and None not in (a, b) and a != b:
            near.setdefault(a, set()).add(b)
    source = min(near)
    hops, level = {source: 0}, {source}
    while level:
        level = {b for a in level for b in near[a]} - set(hops)
        hops |= {b: max(hops.values()) + 1 for b in level}
    steps = graph.through_groups(spark.createDataFrame(members, "g BIGINT, v BIGINT"), "g", "v")
    assert {r["vertex"]: r["hops"] for r in graph.bfs(spark, steps, source, 50).collect()} == hops
    for target in [max(hops, key=hops.get), next(b for b in hops if hops[b] == 1), next(b for b in hops if hops[b] == 3)]:
        row = graph.separation(spark, steps, source, target, 50).first()
        assert (row["hops"], row["hits"]) == (hops[target], sum(hops[b] == hops[target] - 1 for b in near[target]))
    assert graph.separation(spark, steps, source, 500).first()["hops"] is None
    edges = graph.co_membership_edges(spark.createDataFrame(members, "g BIGINT, v BIGINT"), "g", "v", block=2)
    assert {tuple(r) for r in edges.collect()} == {(a, b) for a in near for b in near[a]}
    assert {tuple(r) for r in graph.degrees(edges, distinct_edges=True).collect()} == {(a, len(near[a])) for a in near}


def test_bfs_against_queue(spark):
    rnd = random.Random(3)
    edges = {(rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(60)}
    edges = {e for e in edges if e[0] != e[1]}
    sym = edges | {(b, a) for a, b in edges}
    df = spark.createDataFrame(sorted(sym), "src BIGINT, dst BIGINT")
    src = min(a for a, _ in sym)
    dist = {src: 0}
    q = deque([src])
    while q:
        v = q.popleft()
        for a, b in sym:
            if a == v and b not in dist and dist[v] < 3:
                dist[b] = dist[v] + 1
                q.append(b)
    got = {r["vertex"]: r["hops"] for r in graph.bfs(spark, graph.along_edges(df), src, 3).collect()}
    assert got == dist
    far = max(dist, key=dist.get)
    sep = graph.separation(spark, graph.along_edges(df), src, far, 3).first()
    assert sep["hops"] == dist[far]
    assert graph.separation(spark, graph.along_edges(df), src, src, 3).first()["hops"] == 0
    assert graph.separation(spark, graph.along_edges(df), src, 999, 3).first()["hops"] is None


def most_rows(step) -> int:
    """Most rows that a step of an executed plan gave."""
    kind = step.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return most_rows(step.executedPlan())
    below = [step.plan()] if kind.endswith("QueryStageExec") else [step.children().apply(i) for i in range(step.children().size())]
    given = step.metrics().get("numOutputRows")
    return max([given.get().value() if given.isDefined() else 0, *map(most_rows, below)])


def test_similarity_forms_no_row_for_each_pair_of_ratings(spark):
    # Made-up ratings: 40 users rated the same 50 movies, so 49,000 pairs of ratings are of 1,225 pairs of movies.
    df = spark.range(2000).selectExpr("id DIV 50 AS userID", "id % 50 AS movieID", "CAST(id % 5 + 1 AS INT) AS rating")
    sims = item_similarity(df, "cosine")
    assert [r["pairs"] for r in sims.collect()] == [40] * 1225
    assert most_rows(sims._jdf.queryExecution().executedPlan()) < 10_000


def test_similarity_against_brute_force(spark):
    rnd = random.Random(11)
    # Made-up ratings; repeats of (user, movie) included on purpose.
    rows = [(rnd.randint(1, 6), rnd.randint(1, 8), rnd.randint(1, 5), 0) for _ in range(60)]
    df = spark.createDataFrame(rows, "userID BIGINT, movieID BIGINT, rating INT, timestamp BIGINT")
    pairs = {}
    for (u1, m1, r1, _), (u2, m2, r2, _) in itertools.product(rows, rows):
        if u1 == u2 and m1 < m2:
            pairs.setdefault((m1, m2), []).append((r1, r2))
    for metric, block in (("cosine", 3), ("pearson", 1), ("jaccard", 100), ("weighted", 5)):
        got = {(r["movie1"], r["movie2"]): (r["score"], r["pairs"])
               for r in item_similarity(df, metric, block=block).collect()}
        assert set(got) == set(pairs)
        for k, xy in pairs.items():
            n = len(xy)
            if metric == "jaccard":
                xy = [((x - 1) / 4, (y - 1) / 4) for x, y in xy]
                den = sum(x + y - x * y for x, y in xy)
                want = sum(x * y for x, y in xy) / den if den else 0.0
            elif metric == "pearson":
                sx, sy = sum(x for x, _ in xy), sum(y for _, y in xy)
                vx = n * sum(x * x for x, _ in xy) - sx * sx
                vy = n * sum(y * y for _, y in xy) - sy * sy
                want = (n * sum(x * y for x, y in xy) - sx * sy) / math.sqrt(vx * vy) if vx and vy else None
            else:
                den = math.sqrt(sum(x * x for x, _ in xy)) * math.sqrt(sum(y * y for _, y in xy))
                want = sum(x * y for x, y in xy) / den if den else 0.0
                if metric == "weighted":
                    want = want * n / 10
            score, cnt = got[k]
            assert cnt == n
            assert (score is None and want is None) or math.isclose(score, want, rel_tol=1e-9)


def test_convex_hulls_match_direct_computation_across_small_batches(spark, sf0001):
    from lakeforge.plans import warehouse
    li = spark.read.parquet(f"{sf0001}/lineitem.parquet").collect()
    groups = {}
    for r in li:
        if None in (r["l_suppkey"], r["l_partkey"], r["l_quantity"]):
            continue
        groups.setdefault(r["l_suppkey"], []).append((int(r["l_quantity"]), r["l_partkey"] % 1000))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["group_key"]: [(p["x"], p["y"]) for p in r["hull"]]
               for r in warehouse.convex_hulls_job(spark, sf0001).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {g: monotone_chain(pts) for g, pts in groups.items()}


def test_tracked_merge_falls_back_beyond_the_bound(spark, monkeypatch):
    from lakeforge.session import work_dir
    monkeypatch.setattr(changes, "MAX_PRUNED_PARTITIONS", 2)
    path = work_dir(spark, "t-bound")
    known = set()
    first = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")], "k BIGINT, p BIGINT, v STRING")
    assert changes.merge_into_known(spark, first, path, ["k", "p"], "p", known, count=True) == 3
    assert changes.UNTRACKED in known
    second = spark.createDataFrame([(2, 20, "B"), (4, 40, "d")], "k BIGINT, p BIGINT, v STRING")
    assert changes.merge_into_known(spark, second, path, ["k", "p"], "p", known, count=True) == 1
    got = rows_of(changes.read_table(spark, path, first.schema))
    assert got == [(1, 10, "a"), (2, 20, "B"), (3, 30, "c"), (4, 40, "d")]
