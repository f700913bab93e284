"""Quality verdicts from rules that vote, weighed by how reliable they prove to be.

Each rule votes good, bad or abstains.  No labels are needed: expectation
maximisation over the counts of vote patterns in the whole corpus estimates
how often each rule is right, and a document's posterior probability of being
good follows from its votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import GOLDEN, hashed_words, materialize, mix, text_chunks, whole_texts

SYMBOLS, SPACES = "#*$%&|<>", " \t\n\r\x0b\x0c"
MIN_WORDS = 50
#: measure: (good up to, bad from); the rule abstains between the two.
RULES = {
    "symbols_per_word": (0.05, 0.3),
    "repeated_words": (0.2, 0.5),
    "repeated_lines": (0.2, 0.5),
    "word_length_off": (3.0, 6.0),
    "shouting": (0.3, 0.7),
    "exclamations_per_word": (0.1, 0.4),
    "digits": (0.1, 0.3),
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GOOD_FROM = 0.5
#: A rule calls at most this share of the good documents bad.  Without that, a
#: kind of junk that only one rule sees would pass for good.
MAX_FALSE_ALARMS = 0.01
#: Votes (bad, none, good) expected of a rule in bad and in good documents, and
#: how much that counts against the corpus: as this share of its documents.
_IN_BAD, _IN_GOOD, TRUST = np.array([0.5, 0.2, 0.3]), np.array([0.01, 0.09, 0.9]), 0.01


def _repeats(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the words in three-word windows that occur twice or more."""
    n, text = len(counts), np.repeat(np.arange(len(counts)), counts)
    salt = mix(text.astype(np.uint64) * GOLDEN)
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        whole = np.flatnonzero(text[2:] == text[:-2])
        keys = mix((words[whole] * GOLDEN + words[whole + 1]) * GOLDEN + words[whole + 2] + salt[whole])
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        again = whole[order[np.append(same, False) | np.insert(same, 0, False)]] if len(keys) else whole
        for i in range(3):
            covered[again + i] = True
    return np.bincount(text[covered], minlength=n)


def _repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines)), len(lines)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, raw in text_chunks(batches):
        texts = [x.decode("utf-8", "surrogatepass") for x in raw]
        hashes, n_words = hashed_words(raw)
        repeats = _repeats(hashes, n_words)
        chars = np.array([len(x) - sum(map(x.count, SPACES)) for x in texts], np.int64)
        symbols = np.array([sum(map(x.count, SYMBOLS)) for x in texts], np.int64)
        dup_lines, lines = np.array([_repeated_lines(x) for x in texts], np.int64).T
        words, some = np.maximum(n_words, 1), np.maximum(chars, 1)
        capitals, digits = (np.array([len(x) - len(x.translate(None, drop)) for x in raw]) for drop in (ascii_uppercase.encode(), b"0123456789"))
        measures = {
            "symbols_per_word": symbols / words, "repeated_words": repeats / words, "repeated_lines": dup_lines / np.maximum(lines, 1),
            "word_length_off": np.abs(chars / words - 6), "shouting": capitals / some,
            "exclamations_per_word": np.array([x.count(b"!") for x in raw]) / words, "digits": digits / some,
        }
        votes = [(m <= RULES[k][0]).astype(int) - (m >= RULES[k][1]) for k, m in measures.items()]
        pattern = sum((v + 1) * 3**i for i, v in enumerate(votes))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, n_words, chars, symbols, dup_lines, repeats, pattern)],
                                         ["doc_id", *_COUNTS, "pattern"])


def rule_weights(patterns: np.ndarray, counts: np.ndarray, passes: int = 50) -> tuple[float, np.ndarray]:
    """Share of good documents, and the probability of each rule's votes (bad, none, good) in bad and good ones.

    ``patterns`` has a row of votes for each distinct pattern, ``counts`` how many
    documents show it.  At first a document is likely good if no rule calls it bad.
    """
    good = np.where((patterns < 0).any(axis=1), 0.2, 0.95)
    shown = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(passes):
        prior = ((good * counts).sum() + 1) / (counts.sum() + 2)
        chance = np.stack([(shown * (side * counts)[:, None, None]).sum(axis=0) + TRUST * counts.sum() * expected
                           for side, expected in ((1 - good, _IN_BAD), (good, _IN_GOOD))])
        chance /= chance.sum(axis=2, keepdims=True)
        chance[1, :, 0] = np.minimum(chance[1, :, 0], MAX_FALSE_ALARMS)
        good = posterior(patterns, prior, chance)
    return prior, chance


def posterior(patterns: np.ndarray, prior: float, chance: np.ndarray) -> np.ndarray:
    """Probability that a document with these votes is good."""
    ratio = np.log(chance[1] / chance[0])
    # A rule may not count against the side it votes for.
    ratio[:, 0], ratio[:, 1], ratio[:, 2] = np.minimum(ratio[:, 0], 0), 0, np.maximum(ratio[:, 2], 0)
    odds = np.log(prior / (1 - prior)) + sum(ratio[i, patterns[:, i] + 1] for i in range(patterns.shape[1]))
    return 1 / (1 + np.exp(-odds))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``quality`` (posterior, 0 to 1) and ``kept`` for every row of ``docs``.

    A document fails outright with fewer than 50 words, or when more than half
    of its words lie in repeated three-word windows; the others are kept from a
    posterior of 0.5.  Rules are judged on the documents that don't fail outright.  Null and empty texts have no words and fail.  Other
    columns are ignored; repeated rows are judged alike.

    The vote patterns that reach the driver number at most three to the power
    of the rules, whatever the size of the corpus.
    """
    measured = materialize(whole_texts(docs).mapInArrow(
        _measured, ", ".join(f"{c} long" for c in ("doc_id", *_COUNTS, "pattern"))), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    measured = measured.withColumn("base_failed", failed)
    seen = measured.where("NOT base_failed").groupBy("pattern").count().toPandas()
    patterns = np.stack([seen["pattern"].to_numpy(int) // 3**i % 3 - 1 for i in range(len(RULES))], axis=1)
    quality = posterior(patterns, *rule_weights(patterns, seen["count"].to_numpy(float)))
    known = docs.sparkSession.createDataFrame(
        [(int(p), float(q)) for p, q in zip(seen["pattern"], quality)], "pattern long, quality double")
    return (measured.join(known, "pattern", "left")
            .withColumn("quality", F.coalesce("quality", F.lit(0.0)))
            .select("doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & (F.col("quality") >= GOOD_FROM)).alias("kept"), "quality"))
