"""Each operator against a plain version of itself, on small rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeforge.llm import decontamination, jobs, license_scan, mixing, near_duplicates, quality_classifier, quality_rules, secret_scan, token_files, url_filter
from lakeforge.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, score string"
# All personal data and credentials here are made up for the tests.
ODD = [None, "", " \n\t ", "x", "word " * 30_000, "ünï çødé 😀 " * 9, "a b c d e"]


def documents(spark, texts, sources=("s1", "s0", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def saved(spark, frame, name, folder):
    frame.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


EMPTY_SAFE = {
    "personal_data": lambda d: jobs.find_personal_data(d), "quality_rules": quality_rules.judge_quality,
    "source_mix": lambda d: mixing.mix_sources(d, [3.0, 1.0]), "near_duplicates": near_duplicates.near_duplicate_classes,
    "licenses": license_scan.scan_licenses, "secrets": secret_scan.find_secrets,
    "classifier": lambda d: quality_classifier.classify_quality(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "passages": lambda d: decontamination.find_passages(d, d.where("length(text) < 1000").select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", EMPTY_SAFE)
def test_empty_tables_and_repeated_odd_rows(spark, name):
    assert EMPTY_SAFE[name](documents(spark, [])).count() == 0
    odd = documents(spark, ODD)
    out = EMPTY_SAFE[name](odd.union(odd)).collect()
    if name != "passages":
        assert Counter(r["doc_id"] for r in out) == {i: 2 for i in range(len(ODD))}


def test_personal_data_spans(spark, tmp_dir):
    text = "é mail: jo.x@ab.example.com_b@c.org ip 10.0.0.255 or 1.2.3.999, card 4111 1111 1111 1111, 4111111111111112 call +49 (30) 123-4567-8. IBAN DE89 3704 0044 0532 0130 00"
    saved(spark, documents(spark, [text, None]), "documents", tmp_dir)
    first, empty = sorted(jobs.personal_data_job(spark, tmp_dir).collect(), key=lambda r: r["doc_id"])
    assert (first["n_email"], first["n_ip"], first["n_card"], first["n_phone"]) == (2, 1, 1, 1)
    at = lambda kind, part: f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
    base = [at("email", "jo.x@ab.example.com"), at("email", "_b@c.org"), at("ip", "10.0.0.255"), at("card", "4111 1111 1111 1111"), at("phone", "+49 (30) 123-4567-8")]
    assert first["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert set(base) | {at("iban", "DE89 3704 0044 0532 0130 00")} == set(first["spans"].split(","))
    assert empty["spans"] == "" and empty["base_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("text, ibans", [
    ("IBAN AT61 1904 3002 3457 3201 BIC ABCDEFGH", ["AT61 1904 3002 3457 3201"]),
    ("BE68539007547034 BANK", ["BE68539007547034"]),
    ("AT61 1904 3002 3457 3201 DE89 3704 0044 0532 0130 00 EUR", ["AT61 1904 3002 3457 3201", "DE89 3704 0044 0532 0130 00"]),
    ("NO93 8601 1117 947, AT61 1904 3002 3457 3202 BIC", ["NO93 8601 1117 947"])])
def test_an_iban_ends_where_its_country_says(spark, text, ibans):
    spans = jobs.find_personal_data(documents(spark, [text])).first()["spans"]
    assert [text[x["start"]:x["end"]] for x in spans if x["kind"] == "iban"] == ibans


def test_secrets_are_those_of_a_plain_scan():
    texts = ['API_KEY: "abcdefghijkl" token=short AKIA' + "A1" * 8, "0123456789abcdef0 ghp_" + "a" * 36, "paſsword=abcdefghijklmnop", prose(1)]
    possible = secret_scan.candidates([t.encode() for t in texts])
    for kind, (pattern, group, least) in secret_scan.RULES.items():
        hits = {i for i, t in enumerate(texts) if re.search(pattern, t)}
        assert hits <= set(possible[kind].tolist())
    assert 3 not in possible["assign"] and possible["hex"].tolist() == [0, 1, 2, 3]


def test_logins_in_urls_may_be_long():
    # The login is made up for the test.
    text = f"see https://{'user' * 20}:{'a1B2' * 21}@host/x"
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    spans = next(secret_scan._scanned(iter([batch])))["spans"].to_pylist()[0]
    assert [(x["kind"], x["start"], x["end"]) for x in spans if x["kind"] == "url_login"] == [("url_login", 4, text.index("host"))]


def test_licenses_and_their_places(spark):
    texts = ["Licensed under the\nApache License, Version 2.0. See the MIT License", "SPDX-License-Identifier: GPL-3.0", "cc bypass"]
    a, b, c = sorted(license_scan.scan_licenses(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert (a["n_base"], a["first_word"], a["last_word"], a["base_labels"]) == (2, 3, 10, "apache,mit")
    assert a["labels"] == "apache,apache-2.0,mit"
    assert (b["labels"], b["score"], b["n_base"]) == ("gpl-3.0", 1.0, 0) and c["labels"] == ""


PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
              "files (the \"Software\"), to deal {} the Software without restriction, including the rights to use, copy and sell copies, and "
              "to permit persons to whom the Software is furnished to do so")
REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following "
                  "conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form "
                  "must reproduce it in the documentation and/or other materials provided with the distribution. ")
ENDORSE = "Neither the name of X nor the names of its contributors may be used to endorse or promote products derived from this software. "


@pytest.mark.parametrize("text, labels", [
    ("CC BY-SA 4.0", {"cc-by", "cc-by-sa-4.0"}), ("лицензия MS-PL", {"ms-pl"}),
    (PERMISSION.format("in") + ", subject to the following conditions:", {"mit"}), (PERMISSION.format("in") + ". THE SOFTWARE IS PROVIDED", {"mit-0"}),
    (PERMISSION.format("with"), {"ncsa"}),
    (REDISTRIBUTION + "THIS SOFTWARE IS PROVIDED BY X", {"bsd-2-clause"}), (REDISTRIBUTION + ENDORSE + "THIS SOFTWARE IS PROVIDED BY X", {"bsd-3-clause"}),
    (REDISTRIBUTION + "3. All advertising materials mentioning features or use of this software must say so. " + ENDORSE, {"bsd-4-clause"}),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3", {"gpl", "gpl-3.0"}),
    ("This is free and unencumbered software released into the public domain.", {"unlicense"})])
def test_licenses_are_known_by_their_own_text(text, labels):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    assert next(license_scan._scanned(iter([batch])))["labels"].to_pylist() == [",".join(sorted(labels))]


def test_quality_counts_and_verdicts(spark):
    junk = [" ".join(w + "***" for w in prose(i).split()) for i in range(10)]
    texts = ["a b c a b c\n\nx y\nx y\n" + prose(0), *map(prose, range(1, 60)), *junk, "same words again " * 40]
    rows = sorted(quality_rules.judge_quality(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert (rows[0]["n_words"], rows[0]["n_dup_lines"], rows[0]["n_repeat_words"]) == (130, 1, 6)
    assert all(r["kept"] for r in rows[:60]) and not any(r["kept"] for r in rows[60:])
    assert rows[60]["n_symbols"] == 360 and rows[70]["base_failed"]


def test_mix_meets_targets_and_repeats(spark):
    docs = documents(spark, [prose(i, 5 + i % 40) for i in range(300)], ["a"] * 8 + ["b", None])
    rows = mixing.mix_sources(docs, [3.0, 1.0, 2.0]).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7), [3.0, 1.0, 2.0]).collect())
    total, by_source = sum(r["size"] for r in rows), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        s = by_source.setdefault(r["source"], [0, 0, r["target"], r["source_size"]])
        s[0], s[1] = s[0] + r["taken"], s[1] + r["size"]
    assert all(abs(taken - target) <= 0.5 and size == source_size for taken, size, target, source_size in by_source.values())
    # The small sources are capped at twice their size and "a" gets the rest.
    assert by_source["b"][2] == 2 * by_source["b"][1] and by_source[None][2] == 2 * by_source[None][1]
    assert sum(s[2] for s in by_source.values()) == pytest.approx(1.5 * total)


def test_signatures_estimate_weighted_jaccard():
    rng, off = np.random.default_rng(0), []
    for _ in range(20):
        keys = np.arange(300, dtype=np.uint64) * np.uint64(7919)
        a = rng.integers(0, 6, 300)
        b = np.where(rng.random(300) < 0.7, a, rng.integers(0, 6, 300))
        x, y = (near_duplicates.signatures(np.zeros((w > 0).sum(), int), keys[w > 0], w[w > 0], 1024)[0] for w in (a, b))
        off.append((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(off)) < 0.01 and np.std(off) < 0.03


def test_near_duplicate_classes_are_the_components_of_all_similar_pairs(spark):
    rng, texts = random.Random(5), []
    for base in range(12):
        words = prose(base, 150).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    bags = [Counter(zip(*(t.split()[i:] for i in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = sum((bags[i] & bags[j]).values())
            if both >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - both):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == dict(enumerate(root))
    assert near_duplicates.without_near_duplicates(documents(spark, texts)).count() == len(set(root))


def test_bags_differ_in_no_fewer_values_than_parities():
    rng = random.Random(3)
    words = prose(1, 400).split()
    texts = [" ".join(w if rng.random() > share else "new" + str(rng.random()) for w in words * (1 + i % 2))
             for i, share in enumerate([0, 0, 0.01, 0.02, 0.05, 0.2, 1])]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    rows = [r for out in near_duplicates._fingerprints(iter([batch])) for r in out.to_pylist()]
    for x in rows:
        for y in rows:
            values = set(np.frombuffer(x["bag"], "<u4").tolist()) ^ set(np.frombuffer(y["bag"], "<u4").tolist())
            parities = sum(((a ^ b) & (2**64 - 1)).bit_count() for a, b in zip(x["parities"], y["parities"]))
            assert parities <= len(values) and (parities > 0) == (len(values) > 0)


def test_token_files_give_back_all_ids(spark, monkeypatch):
    texts = [*ODD, "a  b \n c   \n", "x\n y", " lead", "trail ", "tab\t\tx  ", prose(3), "<|endoftext|> it's", " \0abc", "word \0abc", "\0abc abc"]
    path, plain = work_dir(spark, "t-tokens"), Tokenizer.from_file(jobs.tokenizer_file())
    token_files.write_tokens(documents(spark, texts).repartition(3), path, jobs.tokenizer_file())
    rows, at, every = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["doc_id"]), 0, []
    for row, text in zip(rows, texts, strict=True):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == want and row["start"] == at
        every, at = every + want, at + len(want)
    for i in (0, len(every) // 2, len(every) - 1):
        assert token_files.token_at(spark, path, i) == every[i]
    assert token_files.token_at(spark, path, len(every)) is None


def test_any_packed_token_is_found_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2**31], 3000).astype(np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_in(levels, i) for i in range(3000)] == ids.tolist()


def test_passages_are_found_with_edits_and_only_there(spark):
    items = [prose(100 + i, 30) for i in range(5)]
    edited = list(items[1])
    for i in range(10, len(edited), len(edited) // 8):
        edited[i] = "#"
    texts = [f"{prose(1)} {items[0].upper()} {prose(2)}", "".join(edited), prose(3), items[2][:60], None, items[3].replace(" ", "\n ")]
    bench = spark.createDataFrame(list(enumerate([*items, None, ""])), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontamination.find_passages(documents(spark, texts), bench).collect()}
    assert found == {(0, 0, 0), (1, 1, edited.count("#")), (5, 3, 0)}


def test_a_passage_split_over_two_documents_is_in_neither(spark):
    item = prose(7, 40)
    half = len(item) // 2
    texts = [prose(1) + " " + item[:half], item[half:] + " " + prose(2), "", "x", item[:-8], item[8:]]
    bench = spark.createDataFrame([(1, item), (2, prose(8, 20)), (3, prose(9, 25))], "item_id long, text string")
    texts += [prose(8, 20), prose(9, 25)]
    together = decontamination.find_passages(documents(spark, texts).coalesce(1), bench).collect()
    assert sorted((r["doc_id"], r["edits"]) for r in together) == [*((i, len(item) - len(texts[i].strip())) for i in (4, 5)), (6, 0), (7, 0)]
    apart = decontamination.find_passages(documents(spark, texts).repartition(6), bench).collect()
    assert sorted(apart) == sorted(together)


def test_classifier_on_held_out_documents(spark):
    texts = [prose(i) if i % 2 else " ".join(w + "!!" for w in prose(i).upper().split()) for i in range(300)]
    docs = documents(spark, texts)
    out = quality_classifier.classify_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))).collect()
    held = [r for r in out if r["held_out"]]
    assert held and np.mean([r["predicted"] == r["doc_id"] % 2 for r in held]) > 0.95


def test_url_rules_and_mined_rules(spark):
    urls = ["http://a.ads.net/x", "http://Ads.NET", "x://sub.example.net/en/1?q", "no scheme", None, "http://shop.example.com/promo/9"]
    urls += [f"http://casino.h{i}.net/promo/{i}" for i in range(50)] + [f"http://h{i}.org/fr/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_filter.filter_urls(pages, jobs.URL_RULES).collect(), key=lambda r: r["page_id"])
    assert [(r["host"], r["path"], r["rule"]) for r in rows[:5]] == [
        ("a.ads.net", "/x", "net/"), ("ads.net", "", None), ("sub.example.net", "/en/1", "example.net/en/"), ("", "", None), ("", "", None)]
    assert rows[2]["verdict"] == "allow" and rows[5]["verdict"] == "block" and rows[3]["verdict"] == "allow"
    assert url_filter.filter_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_listed_rules_teach_nothing_about_other_urls(spark):
    urls = ["http://shop.example.com/sale/1", "http://a.big-casino.example.com/en/1", "http://lucky-win.example.com/en/1", "http://casino.example.net/en/1"]
    urls += [f"http://h{i}.net/sale/{i}" for i in range(50)] + [f"http://casino-win.h{i}.org/{i}" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    assert [verdicts[i] for i in range(5)] == ["allow", "block", "block", "allow", "block"]
