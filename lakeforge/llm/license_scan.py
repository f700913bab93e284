"""License mentions in texts, by ordered signature rules.

A text is reduced to its lower-case words, so line breaks and punctuation don't
matter.  A rule is a regular expression over those words with a keyword that
must occur first, if it has any; one pass of a keyword automaton picks the rules to try.  Of
two detections, the one of the earlier rule stands and suppresses those inside
its interval.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeforge.llm.common import text_chunks, whole_texts

#: Phrases that always give their label, wherever their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: label | names, as patterns over lower-case words.  Those that hold others come first.
LICENSES = """
agpl-3.0 | gnu affero general public license(?: version| v)? ?3(?: 0)? / agpl ?v?3(?: 0)?
agpl | gnu affero general public license / agpl
lgpl-3.0 | gnu lesser general public license(?: version| v)? ?3(?: 0)? / lgpl ?v?3(?: 0)?
lgpl-2.1 | gnu lesser general public license(?: version| v)? ?2 1 / lgpl ?v?2 1
lgpl-2.0 | gnu library general public license(?: version| v)? ?2(?: 0)? / lgpl ?v?2 0
lgpl | gnu (?:lesser|library) general public license / lgpl
gpl-3.0 | gnu general public license(?: version| v)? ?3(?: 0)? / gpl ?v?3(?: 0)?
gpl-2.0 | gnu general public license(?: version| v)? ?2(?: 0)? / gpl ?v?2(?: 0)?
gpl-1.0 | gnu general public license(?: version| v)? ?1(?: 0)? / gpl ?v?1(?: 0)?
gpl | gnu gpl / general public license
gfdl-1.3 | gnu free documentation license(?: version| v)? ?1 3 / gfdl ?v?1 3
gfdl-1.2 | gnu free documentation license(?: version| v)? ?1 2 / gfdl ?v?1 2
gfdl | gnu free documentation license / gfdl
apache-2.0 | apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?
apache-1.1 | apache(?: software)?(?: license)?(?: version| v)? ?1 1
apache-1.0 | apache(?: software)?(?: license)?(?: version| v)? ?1 0
cc-by-nc-nd-4.0 | cc by nc nd 4 0 / creative commons attribution noncommercial noderivatives 4 0
cc-by-nc-nd-3.0 | cc by nc nd 3 0 / creative commons attribution noncommercial noderivs 3 0
cc-by-nc-nd | cc by nc nd / creative commons attribution noncommercial noderiv(?:ative)?s
cc-by-nc-sa-4.0 | cc by nc sa 4 0 / creative commons attribution noncommercial sharealike 4 0
cc-by-nc-sa-3.0 | cc by nc sa 3 0 / creative commons attribution noncommercial sharealike 3 0
cc-by-nc-sa | cc by nc sa / creative commons attribution noncommercial sharealike
cc-by-nc-4.0 | cc by nc 4 0 / creative commons attribution noncommercial 4 0
cc-by-nc-3.0 | cc by nc 3 0 / creative commons attribution noncommercial 3 0
cc-by-nc | cc by nc / creative commons attribution noncommercial
cc-by-nd-4.0 | cc by nd 4 0 / creative commons attribution noderivatives 4 0
cc-by-nd-3.0 | cc by nd 3 0 / creative commons attribution noderivs 3 0
cc-by-nd | cc by nd / creative commons attribution noderiv(?:ative)?s
cc-by-sa-4.0 | cc by sa 4 0 / creative commons attribution sharealike 4 0
cc-by-sa-3.0 | cc by sa 3 0 / creative commons attribution sharealike 3 0
cc-by-sa-2.0 | cc by sa 2 0 / creative commons attribution sharealike 2 0
cc-by-sa | cc by sa / creative commons attribution sharealike
cc-by-4.0 | cc by 4 0 / creative commons attribution 4 0
cc-by-3.0 | cc by 3 0 / creative commons attribution 3 0
cc-by-2.0 | cc by 2 0 / creative commons attribution 2 0
cc0-1.0 | cc0(?: 1 0)? / creative commons zero
bsd-4-clause | bsd 4 clause / four clause bsd / original bsd
bsd-3-clause | bsd 3 clause / (?:three|3) clause bsd / (?:new|modified|revised) bsd
bsd-2-clause | bsd 2 clause / (?:two|2) clause bsd / (?:simplified|freebsd) bsd
0bsd | 0bsd / zero clause bsd
bsd | bsd style / berkeley software distribution bsd
mit-0 | mit 0 / mit no attribution
mpl-2.0 | mozilla public license(?: version| v)? ?2(?: 0)? / mpl ?v?2(?: 0)?
mpl-1.1 | mozilla public license(?: version| v)? ?1 1 / mpl ?v?1 1
mpl | mozilla public license
epl-2.0 | eclipse public license(?: version| v)? ?2(?: 0)? / epl ?v?2(?: 0)?
epl-1.0 | eclipse public license(?: version| v)? ?1(?: 0)? / epl ?v?1(?: 0)?
edl-1.0 | eclipse distribution license(?: version| v)? ?1(?: 0)?
cddl-1.1 | common development and distribution license(?: version| v)? ?1 1 / cddl ?v?1 1
cddl-1.0 | common development and distribution license(?: version| v)? ?1 0 / cddl ?v?1(?: 0)?
cpl-1.0 | common public license(?: version| v)? ?1(?: 0)?
eupl-1.2 | european union public licen[cs]e(?: version| v)? ?1 2 / eupl ?v?1 2
eupl-1.1 | european union public licen[cs]e(?: version| v)? ?1 1 / eupl ?v?1 1
artistic-2.0 | artistic license(?: version| v)? ?2(?: 0)?
artistic-1.0 | artistic license(?: version| v)? ?1(?: 0)?
bsl-1.0 | boost software license(?: version| v)? ?1(?: 0)?
busl-1.1 | business source license(?: version| v)? ?1 1 / busl ?1 1
isc | isc license / internet systems consortium license
zlib | zlib license / zlib libpng license
libpng | libpng license / png reference library license
unlicense | the unlicense / unlicense org
wtfpl | wtfpl / do what the fuck you want to public license
ofl-1.1 | sil open font license(?: version| v)? ?1 1 / ofl ?v?1 1
odbl-1.0 | open (?:data commons )?database license / odbl ?v?1(?: 0)?
odc-by-1.0 | open data commons attribution license / odc by(?: 1 0)?
pddl-1.0 | public domain dedication and license / pddl ?v?1(?: 0)?
psf-2.0 | python software foundation license / psf license
php-3.01 | php license(?: version| v)? ?3 01
postgresql | postgresql licen[cs]e
openssl | openssl license
ruby | ruby license
vim | vim license
tcl | tcl tk license / tcl license
x11 | x11 license / mit x11
ncsa | university of illinois ncsa open source license / ncsa license
ms-pl | microsoft public license / ms pl
ms-rl | microsoft reciprocal license / ms rl
osl-3.0 | open software license(?: version| v)? ?3(?: 0)? / osl ?3(?: 0)?
afl-3.0 | academic free license(?: version| v)? ?3(?: 0)? / afl ?3(?: 0)?
ecl-2.0 | educational community license(?: version| v)? ?2(?: 0)? / ecl ?2(?: 0)?
upl-1.0 | universal permissive license(?: version| v)? ?1(?: 0)?
cecill-2.1 | cecill(?: free software license agreement)?(?: version| v)? ?2 1
cecill-b | cecill b
bluoak-1.0.0 | blue oak model license(?: 1 0 0)?
sspl-1.0 | server side public license / sspl ?v?1(?: 0)?
elastic-2.0 | elastic license(?: version| v)? ?2(?: 0)?
openrail-m | openrail m / bigscience (?:open)?rail(?: m)?
llama-2 | llama 2 community license
public-domain | (?:released|dedicated|placed) (?:in|to|into) the public domain / is in the public domain
all-rights-reserved | all rights reserved
proprietary | proprietary and confidential
"""
#: label | sentences of the license's own text, as patterns over lower-case words; "..." stands for any words.
#: Texts that open alike are told apart by what follows, the longest first.
TEXTS = """
apache-1.1 | redistribution and use in source and binary forms ... the end user documentation included with the redistribution ... used to endorse or promote products derived from this software
bsd-4-clause | redistribution and use in source and binary forms ... all advertising materials mentioning features or use of this software ... used to endorse or promote products derived from this software
bsd-3-clause | redistribution and use in source and binary forms ... used to endorse or promote products derived from this software
bsd-2-clause | redistribution and use in source and binary forms ... materials provided with the distribution this software is provided
bsd | redistribution and use in source and binary forms with or without modification are permitted
x11 | permission is hereby granted free of charge to any person obtaining a copy of this software ... shall be included in all copies ... except as contained in this notice
ncsa | permission is hereby granted free of charge to any person obtaining a copy of this software ... to deal with the software without restriction
mit-0 | permission is hereby granted free of charge to any person obtaining a copy of this software ... is furnished to do so the software is provided
mit | permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0 | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
ofl-1.1 | permission is hereby granted free of charge to any person obtaining a copy of the font software
isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
zlib | the origin of this software must not be misrepresented you must not claim that you wrote the original software
unlicense | this is free and unencumbered software released into the public domain
apache-2.0 | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
mpl-2.0 | each contributor hereby grants you a world wide royalty free non exclusive license(?: a)? under intellectual property rights other than patent or trademark
agpl-3.0 | gnu affero general public license as published by the free software foundation(?: either)? version 3 / gnu affero general public license is a free copyleft license
lgpl-3.0 | gnu lesser general public license as published by the free software foundation(?: either)? version 3 / gnu lesser general public license incorporates the terms and conditions of version 3
lgpl-2.1 | gnu lesser general public license as published by the free software foundation(?: either)? version 2 1 / this license the lesser general public license applies to some specially designated software
lgpl-2.0 | gnu library general public license as published by the free software foundation(?: either)? version 2 / this license the library general public license applies to some specially designated
gpl-3.0 | gnu general public license as published by the free software foundation(?: either)? version 3 / gnu general public license is a free copyleft license
gpl-2.0 | gnu general public license as published by the free software foundation(?: either)? version 2 / gnu general public license is intended to guarantee your freedom to share and change free software
artistic-1.0 | the copyright holder maintains some semblance of artistic control over the development of the package
cc0-1.0 | affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders
"""
_TEXT_SCORE = 1.0
#: How a license may be mentioned, best evidence first: pattern around the name, score.
FORMS = (
    ("spdx license identifier {}", 1.0),
    ("(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 0.95),
    ("{} licen[cs]e", 0.8),
    ("{}", 0.5),
)
_WORDS = bytes(c if chr(c).isdigit() and c < 128 or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def _keywords(pattern: str) -> frozenset[str]:
    """Plain parts of three characters or more that every match holds: what stands outside groups and sets."""
    return frozenset(re.findall(r"[a-z0-9]{3,}(?!\?)", re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\]", " ", pattern)))


@cache
def rules() -> tuple[list[tuple[str, list[re.Pattern], frozenset[str], float]], ahocorasick.Automaton]:
    """(label, sentences, keywords, score) in order of priority, own texts first, then by form of mention and as listed; the keywords' automaton."""
    every = [(label, [re.compile(f" {part}(?= )") for part in pattern.split(" ... ")], _keywords(pattern), score)
             for listed, forms in ((TEXTS, (("{}", _TEXT_SCORE),)), (LICENSES, FORMS)) for form, score in forms
             for label, names in (line.split(" | ") for line in listed.strip().splitlines())
             for name in names.split(" / ") for pattern in [form.format(name)]]
    automaton = ahocorasick.Automaton()
    for word in frozenset().union(*(words for _, _, words, _ in every)):
        automaton.add_word(word, word)
    automaton.make_automaton()
    return every, automaton


def _in_order(sentences: list[re.Pattern], words: str) -> list[tuple[int, int]]:
    """Where the sentences follow each other, however far apart: from the last place of each that the next one follows."""
    spans = [m.span() for m in sentences[0].finditer(words)]
    for sentence in sentences[1:]:
        longer, used, i = [], 0, 0
        for m in sentence.finditer(words):
            while i < len(spans) and spans[i][1] <= m.start():
                i += 1
            if i > used:
                longer.append((spans[i - 1][0], m.end()))
                used = i
        spans = longer
    return spans


def detect(words: str) -> list[tuple[int, int, str, float]]:
    """(start, end, label, score) of mentions in lower-case words, each with a space on both sides."""
    every, automaton = rules()
    there = {word for _, word in automaton.iter(words)}
    found: list[tuple[int, int, str, float]] = []
    # Detections that lie in no other one; their starts and ends both ascend.
    starts: list[int] = []
    ends: list[int] = []
    for label, sentences, keywords, score in every:
        if keywords <= there:
            for start, end in _in_order(sentences, words):
                i = bisect_right(starts, start)
                if not i or ends[i - 1] < end:
                    found.append((start, end, label, score))
                    inside = slice(bisect_left(starts, start), bisect_right(ends, end))
                    starts[inside], ends[inside] = [start], [end]
    return sorted(found)


def _word_places(phrase: str, words: str) -> Iterator[int]:
    """Number of the word at which each occurrence of a phrase starts."""
    place, last = 0, 1
    for m in re.finditer(f"(?<= )(?={phrase} )", words):
        place, last = place + words.count(" ", last, m.start()), m.start()
        yield place


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_chunks(batches):
        rows = []
        for doc_id, text in zip(ids, texts):
            split = text.translate(_WORDS).split()
            words = f" {b' '.join(split).decode('latin-1')} "
            places = [(i, label) for phrase, label in PHRASES.items() if phrase in words for i in _word_places(phrase, words)]
            found, base = detect(words), {label for _, label in places}
            at = [i for i, _ in places] or [None]
            score = max([s for *_, s in found] + [0.8] * bool(places), default=0.0)
            rows.append((doc_id, len(split), len(places), min(at), max(at), ",".join(sorted(base)),
                         ",".join(sorted(base | {label for _, _, label, _ in found})), score))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES.values())], list(_TYPES))


_TYPES = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
          "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses that each document mentions, one result row per row of ``docs``.

    ``n_base`` counts places of the fixed phrases, ``first_word`` and
    ``last_word`` are the first and last of them (null without any).
    ``base_labels`` are their labels, ``labels`` those of all rules too, both
    distinct, sorted and comma-joined.  ``score`` is that of the best evidence,
    0 without any.  Null and empty texts mention nothing.
    """
    return whole_texts(docs).mapInArrow(_scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                        "base_labels string, labels string, score double")
