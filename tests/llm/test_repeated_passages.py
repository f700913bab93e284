"""Removal of repeated passages against a count of all windows."""

import random
import re
from collections import Counter

import pytest

from lakeforge.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, start string, size string, spans string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def plain(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for i, w in enumerate(words):
        gone = {j for s in range(len(w) - window + 1) if counts[tuple(w[s:s + window])] > 1 for j in range(s, s + window)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("window", [35, 9, 3])
def test_equals_a_count_of_all_windows(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["a", "b", "ünï", "😀", " ", "x."]) + str(rng.randrange(40))
    source = [word() for _ in range(600)]
    texts = [None, "", " \n\t ", "one", "same " * 20_000, "a b " * 50, "a b\n" * 50]
    for _ in range(80):
        # Pieces of one source, some changed inside, between other words.
        parts = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(560)
            piece = source[start:start + rng.randrange(80)]
            if piece and rng.random() < 0.4:
                piece[rng.randrange(len(piece))] = "changed"
            parts += piece + [word() for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += texts[-3:]
    rows = remove_repeated_passages(documents(spark, texts).repartition(5), window).collect()
    assert sorted(map(tuple, rows)) == plain(texts, window)


def test_empty_table_and_equal_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    text = " ".join(map(str, range(50)))
    twice = documents(spark, [text]).union(documents(spark, [text]))
    assert [tuple(r) for r in remove_repeated_passages(twice).collect()] == [(0, 50, 50, "")] * 2
    assert remove_repeated_passages(documents(spark, [text])).first()["n_removed"] == 0
