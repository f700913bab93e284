"""All stages over a small folder of tables."""

import corpus_pipeline
from lakeforge.sources.tables import table


def test_stages_take_effect_and_keep_columns(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        docs = spark.createDataFrame(out.toArrow())
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    last = corpus_pipeline.run(spark, sf0001)
    assert last.count() == counts[4]
