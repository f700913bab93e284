"""Document operators against plain Python versions, on random and odd texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from lakeforge.llm import jobs, license_scan
from lakeforge.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# All names, numbers and addresses below are made up for the tests.
PARTS = ["a.b@c-d.org", "x@y", "@", "1.2.3.4", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1",
         "visa ", "host", "\U0001f600", "é", " ", "  ", "\n", "\n\n", "\t", "12", ".", "-", "#", "*$", "<b>", "same words here again", "line\nline\n",
         "GNU General Public License", "apache  license", "CC-BY", "cc by sa 4.0", "MIT\nLicense", "licenses", " "]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS) + rng.choice(["", " ", "\n"]) for _ in range(rng.choice([1, 4, 15, 60, 400]))) for _ in range(250)]
    return [None, "", " ", *made, made[0], "card 4111111111111111 é " * 1500]


@pytest.fixture(scope="module")
def folder(spark, texts):
    path = work_dir(spark, "test-documents")
    rows = [(i, text, [None, "b", "a", "é"][i % 4]) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING").write.parquet(f"{path}/documents.parquet")
    return path


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, folder, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    for row in jobs.personal_data_job(spark, folder).collect():
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, (pattern, holds)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, texts[row["doc_id"]] or "") if holds(m[0]))
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), texts[row["doc_id"]][:200]
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[3] == k for s in spans) for k in kinds]


def test_quality_counts(spark, folder, texts):
    for row in jobs.quality_rules_job(spark, folder).collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(i, i + 3)}
        lines = text.split("\n")
        copies = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        got = [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")]
        assert got == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed]
        assert not (failed and row["kept"])


def test_targets_of_a_mix(spark, folder, texts):
    rows = jobs.source_mix_job(spark, folder).collect()
    sources = ["a", "b", "é", None]
    sizes = {s: 0 for s in sources}
    for i, text in enumerate(texts):
        sizes[[None, "b", "a", "é"][i % 4]] += len(WORD.findall(text or ""))
    targets, free, left = {}, dict(zip(sources, [3, 1, 2, 3])), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = [s for s in free if share[s] > 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in above} if above else share
        left -= sum(2 * sizes[s] for s in above)
        free = {s: w for s, w in free.items() if above and s not in above}
    taken = Counter()
    for row in rows:
        source = [None, "b", "a", "é"][row["doc_id"] % 4]
        taken[source] += row["taken"]
        assert row["size"] == len(WORD.findall(texts[row["doc_id"]] or "")) and row["taken"] <= 2 * row["size"]
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(targets[source])
    longest = max(row["size"] for row in rows)
    assert all(abs(taken[s] - targets[s]) <= longest for s in sources)


def test_license_phrases(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row in jobs.license_scan_job(spark, folder).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(places), min(starts), max(starts))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_a_license_text_may_have_much_between_its_sentences():
    opening, end = "redistribution and use in source and binary forms", "used to endorse or promote products derived from this software"
    found = license_scan.detect(f" {opening} {'word ' * 1000}{end} {opening} with or without modification are permitted ")
    assert [label for _, _, label, _ in found] == ["bsd-3-clause", "bsd"]
    assert license_scan.detect(f" {end} {opening} ") == []


def test_detections_inside_others_are_left_out():
    rng = random.Random(6)
    pieces = ["mit license", "gnu general public license", "version 3", "licensed under the", "gpl v3", "apache license", "2 0", "bsd", "3 clause", "and"]
    for _ in range(200):
        words = f" {' '.join(rng.choices(pieces, k=12))} "
        plain = []
        every, _ = license_scan.rules()
        for label, sentences, _, score in every:
            for start, end in license_scan._in_order(sentences, words):
                if not any(a <= start and end <= b for a, b, *_ in plain):
                    plain.append((start, end, label, score))
        assert license_scan.detect(words) == sorted(plain)
