"""Personal data in texts, found with native column expressions only.

Patterns propose spans, checks on the digits (value ranges, Luhn, mod 97)
confirm them, and words just before a span raise its score.  Spark's regular
expression functions return no positions, so a text is split by the pattern:
the lengths of the pieces between matches and of the matches give them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import whole_texts

_WORD = "A-Za-z0-9._%+-"
#: Length of an IBAN without spaces: countries.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    """As many characters as the countries' numbers have, in groups of four, so that a word after them stays outside."""
    fours, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + rf"\x20?[A-Z0-9]{{{rest}}}" * (rest > 0)


#: kind: pattern.  Possessive repeats and the look-behinds only save retries
#: inside a run that can't match; they find the same leftmost matches.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_WORD}]))[{_WORD}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_iban(*x) for x in IBAN_LENGTHS.items())})(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
}
#: A text without such a part can't hold the kind; cheaper than its pattern.
_NEEDS = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
#: Words that make a kind likelier when they stand in the 40 characters before it.
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
    "ssn": "ssn|social security|tax",
}
_BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
#: A kind that no checksum confirms needs a context word to count.
MIN_SCORE = 0.5
_CONTEXT_BONUS, _CONTEXT_CHARS = 0.3, 40
#: Characters in a piece of text, and matches in a run.  Work on a match touches one or two of these, not the whole text.
_PIECE_CHARS, _RUN = 1024, 128


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """The digits, every second from the right doubled and reduced, sum to a multiple of ten."""
    digits = F.reverse(_digits(text))
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2))
    return F.aggregate(each, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _mod_97(text: Column) -> Column:
    """The number with its first four characters moved to the end and letters as 10 to 35 leaves 1 modulo 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    code = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(c.cast("int")))
    return F.aggregate(code, F.lit(0), lambda rest, x: (rest * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


def _confirmed(kind: str, text: Column) -> Column:
    digits = F.length(_digits(text))
    if kind == "ip":
        return text.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9]|)(?:\.|$)){4}$")
    if kind == "card":
        return F.when(digits.between(12, 19), _luhn(text)).otherwise(False)
    if kind == "phone":
        return digits.between(9, 15)
    return _mod_97(text) if kind == "iban" else F.lit(True)


def _spans(kind: str, rank: int) -> Column:
    """Confirmed spans of one kind: start, rank, end (code points, end exclusive), kind, score."""
    found, starts = F.col(f"found_{kind}"), F.col(f"starts_{kind}")

    def span(match: Column, i: Column) -> Column:
        start = F.get(starts, i)
        piece = F.floor(start / _PIECE_CHARS).cast("int")
        around = F.concat(F.coalesce(F.get("pieces", piece - 1), F.lit("")), F.coalesce(F.get("pieces", piece), F.lit("")))
        before = start - F.greatest(piece - 1, F.lit(0)) * _PIECE_CHARS
        near = F.lower(F.substring(around, F.greatest(F.lit(1), before + 1 - _CONTEXT_CHARS), F.least(before, F.lit(_CONTEXT_CHARS))))
        score = F.when(near.rlike(CONTEXT[kind]), min(1.0, _BASE_SCORE[kind] + _CONTEXT_BONUS)).otherwise(_BASE_SCORE[kind])
        return F.when(_confirmed(kind, match), F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
            F.lit(kind).alias("kind"), score.alias("score")))

    return F.filter(F.transform(found, span), lambda x: x.isNotNull() & (x["score"] >= MIN_SCORE))


def _running(numbers: Column, first: Column) -> Column:
    """``first``, and the sum of it and the numbers up to each one but the last."""
    empty = F.struct(first.alias("sum"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(numbers, empty, lambda done, x: F.struct(
        (done["sum"] + x).alias("sum"), F.array_append(done["sums"], done["sum"]).alias("sums")), lambda done: done["sums"])


def _starts(found: Column, gaps: Column) -> Column:
    """Where each match starts, from the lengths of the matches and of the gaps before them.

    Appending copies an array, so sums are taken within runs of matches and over the runs.
    """
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: gap + F.length(match))
    runs = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(_RUN)), lambda i: F.slice(steps, i, F.lit(_RUN)))
    totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda a, x: a + x))
    sums = F.flatten(F.zip_with(runs, _running(totals, F.lit(0)), _running))
    return F.when(F.size(found) > 0, F.zip_with(sums, F.slice(gaps, F.lit(1), F.size(found)), lambda a, gap: a + gap))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, ordered by start and kind, for every row of ``docs``.

    A span is (start, rank, end, kind, score) in code points.  Matches of one
    kind don't overlap; those of two kinds may.  A match that fails its check
    is dropped whole.  Null and empty texts have no spans.  Other columns of
    ``docs`` are ignored, and repeated rows give repeated results.
    """
    out = whole_texts(docs)
    none = F.array().cast("array<string>")
    out = out.withColumns({f"found_{k}": F.when(F.contains("text", F.lit(_NEEDS.get(k, ""))), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
                           for k, p in PATTERNS.items()})
    out = out.withColumns({f"gaps_{k}": F.when(F.size(f"found_{k}") > 0, F.transform(F.split("text", p, -1), F.length))
                           for k, p in PATTERNS.items()})

    out = out.withColumns({f"starts_{k}": _starts(F.col(f"found_{k}"), F.col(f"gaps_{k}")) for k in PATTERNS})
    any_found = reduce(Column.__or__, [F.size(f"found_{k}") > 0 for k in PATTERNS])
    out = out.withColumn("pieces", F.when(any_found, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PIECE_CHARS}}}"), F.lit(0))))
    return out.select("doc_id", F.array_sort(F.concat(*[_spans(k, i) for i, k in enumerate(PATTERNS)])).alias("spans"))
