"""Property tests: merges against a dictionary model."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.operators import changes

keys = st.one_of(st.none(), st.integers(0, 6))
rows = st.lists(st.tuples(keys, st.integers(0, 99)), max_size=8)


@settings(max_examples=12, deadline=None)
@given(target=rows, source=rows)
def test_upsert_matches_dictionary_model(spark, target, source):
    # The source holds one row per key, as upsert requires.
    src = list({k: (k, v) for k, v in source}.values())
    t = spark.createDataFrame(target, "k INT, v INT")
    s = spark.createDataFrame(src, "k INT, v INT")
    got = [tuple(r) for r in changes.upsert(t, s, ["k"]).collect()]
    src_keys = {k for k, _ in src if k is not None}
    want = [r for r in target if r[0] is None or r[0] not in src_keys] + src
    assert sorted(got, key=repr) == sorted(want, key=repr)


@settings(max_examples=12, deadline=None)
@given(target=rows, source=rows)
def test_merge_matches_dictionary_model(spark, target, source):
    tgt = list({k: (k, v) for k, v in target if k is not None}.values())
    src = list({k: (k, v) for k, v in source if k is not None}.values())
    now = F.lit("2024-01-01 00:00:00").cast("timestamp")
    t0 = changes.merge(None, spark.createDataFrame(tgt, "k INT, v INT"), ["k"], {"v": "v"},
                       {"k": "k", "v": "v"}, now)
    out = changes.merge(t0, spark.createDataFrame(src, "k INT, v INT"), ["k"], {"v": "v"},
                        {"k": "k", "v": "v"}, now)
    got = {r["k"]: (r["v"], r["updated_date"] is not None) for r in out.collect()}
    model = {k: (v, False) for k, v in tgt}
    for k, v in src:
        model[k] = (v, k in model)
    assert got == model
