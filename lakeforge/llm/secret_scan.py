"""Secrets in texts, by regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over the three-character
strings that any match must hold.  Texts are indexed in blocks: for every
trigram that some rule needs, the set of texts that hold it.  Intersecting and
uniting these postings leaves the texts in which a rule can match at all, and
only those are searched.  Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from re import _constants as c, _parser

from lakeforge.llm.common import text_chunks, whole_texts

#: kind: (pattern, group that must have a minimum length, that length).  In
#: order of precedence among spans that start together.
RULES = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----", 0, 0),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    "github_fine": (r"github_pat_[A-Za-z0-9_]{22,}", 0, 0),
    "gitlab": (r"glpat-[A-Za-z0-9_-]{20,}", 0, 0),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0),
    "slack_hook": (r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}", 0, 0),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0, 0),
    "stripe": (r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", 0, 0),
    "sendgrid": (r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}", 0, 0),
    "npm": (r"npm_[A-Za-z0-9]{36}", 0, 0),
    "pypi": (r"pypi-[A-Za-z0-9_-]{50,}", 0, 0),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    "url_login": (r"[a-z][a-z0-9+]{2,10}://[^\s/:@]++:[^\s/:@]{3,}+@", 0, 0),
}
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a match of ``pattern`` must hold, in lower case: an AND of ORs of sets of trigrams.

    Walks the parsed expression and follows the strings that a stretch of it
    can produce.  Where these end or grow too many, each must show its
    trigrams, and a new stretch begins.
    """
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        needs = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in needs:
            clauses.append(needs)

    def expand(items) -> list[set[str] | None]:
        """The strings of each item in turn; None where they aren't a small set."""
        out: list[set[str] | None] = []
        for op, arg in items:
            if op is c.LITERAL:
                out.append({chr(arg).lower()})
            elif op is c.IN and all(o is c.LITERAL for o, _ in arg):
                out.append({chr(a).lower() for _, a in arg})
            elif op is c.SUBPATTERN:
                out += expand(arg[-1])
            elif op is c.BRANCH:
                branches = [expand(b) for b in arg[1]]
                whole = all(x is not None for b in branches for x in b)
                out.append({"".join(s) for b in branches for s in product(*b)} if whole else None)
            elif op in (c.MAX_REPEAT, c.MIN_REPEAT) and arg[1] == 1 and None not in (inner := expand(arg[2])):
                out.append({"".join(s) for s in product(*inner)} | {""})
            else:
                out.append(None)
        return out

    strings = {""}
    for part in [*expand(_parser.parse(pattern)), None]:
        if part is None or len(strings) * len(part) > _MOST_STRINGS:
            close(strings)
            strings = part or {""}
        else:
            strings = {a + b for a, b in product(strings, part)}
    return clauses


@cache
def _compiled() -> tuple[list, np.ndarray]:
    """Rules as (kind, pattern, group, least, query over trigram numbers), and the number of each trigram code."""
    queries = {kind: trigram_query(p) for kind, (p, _, _) in RULES.items()}
    trigrams = sorted({t for q in queries.values() for clause in q for strings in clause for t in strings})
    number = {t: i for i, t in enumerate(trigrams, 1)}
    table = np.zeros(1 << 24, np.int16)
    for t, i in number.items():
        table[int.from_bytes(t.encode("latin-1"))] = i
    return [(kind, re.compile(p), group, least, [[[number[t] for t in strings] for strings in clause] for clause in queries[kind]])
            for kind, (p, group, least) in RULES.items()], table


def candidates(texts: list[bytes]) -> dict[str, np.ndarray]:
    """For each kind, the numbers of the texts in which its rule can match."""
    rules, table = _compiled()
    data = np.frombuffer(b"".join(x.lower() + b"\n\n\n" for x in texts), np.uint8)
    codes = (data[:-2].astype(np.int32) << 16) | (data[1:-1].astype(np.int32) << 8) | data[2:]
    which = table[codes]
    at = np.flatnonzero(which)
    owner = np.searchsorted(np.cumsum([len(x) + 3 for x in texts]), at, side="right")
    postings = np.zeros((int(table.max()) + 1, len(texts)), bool)
    postings[which[at], owner] = True
    out = {}
    for kind, _, _, _, query in rules:
        holds = np.ones(len(texts), bool)
        for clause in query:
            holds &= np.logical_or.reduce([postings[strings].all(axis=0) for strings in clause])
        out[kind] = np.flatnonzero(holds)
    return out


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules, _ = _compiled()
    span = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string())])
    for ids, raw in text_chunks(batches):
        texts: dict[int, str] = {}
        spans: list[list[dict]] = [[] for _ in ids]
        possible = candidates(raw)
        for rank, (kind, pattern, group, least, _) in enumerate(rules):
            for i in possible[kind].tolist():
                text = texts.get(i) or texts.setdefault(i, raw[i].decode("utf-8", "surrogatepass"))
                spans[i] += [{"start": m.start(), "rank": rank, "end": m.end(), "kind": kind}
                             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
        for found in spans:
            found.sort(key=lambda x: (x["start"], x["rank"]))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, rank, end, kind) for every row of ``docs``.

    Spans are in code points, end exclusive, ordered by start and then kind.
    Matches of one kind don't overlap; a match that is too short is dropped
    whole.  Null and empty texts have none; repeated rows give repeated results.
    """
    return whole_texts(docs).mapInArrow(_scanned, "doc_id long, spans array<struct<start: long, rank: int, end: long, kind: string>>")
