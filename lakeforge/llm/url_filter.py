"""URL verdicts by listed rules, by bad words in hosts, and by association rules mined from URLs.

A URL is a set of tokens (words of its host and path, keys of its query).  Hosts
that hold a word of a seed list label their URLs.  FP-growth finds combinations
of other tokens that go with such a label; those with enough confidence and
support among all URLs, and no simpler rule at least as sure, are kept.
An inverted index from token to rules finds those whose tokens a URL holds.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import materialize

MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
#: Words of hosts that no text should come from: adult, gambling, pills, advertising and tracking, spam and malware.
BAD_WORDS = """
adult escort hentai porn porno sex xxx
bet bets betting casino gambling jackpot lottery poker roulette slots
cialis pill pills viagra
ads adserver adservice doubleclick popunder tracker tracking
malware phishing spam spyware warez
""".split()
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)"


def host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of path: verdict) that fits ``host`` and ``path``, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        here = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(slash + start))
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def _tokens(url: Column) -> Column:
    """Distinct tokens, marked with the part that they come from."""
    query = F.regexp_extract(url, _PARTS, 3)
    parts = {"host": F.split("host", "[^\\p{L}\\p{N}]+"), "path": F.split(F.lower("path"), "[^\\p{L}\\p{N}]+"),
             "query": F.regexp_extract_all(query, F.lit(r"[?&]([^=&#]+)"), F.lit(1))}

    def marked(part: str) -> Column:
        return F.transform(F.filter(parts[part], lambda w: (w != "") & ~w.rlike("^[0-9]+$")), lambda w: F.concat(F.lit(f"{part}:"), w))

    return F.coalesce(F.array_distinct(F.concat(*map(marked, parts))), F.array().cast("array<string>"))


def mine_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) mined from ``tokens`` and ``verdict`` of URLs.

    A URL without a verdict speaks against every rule that fits it.
    A rule is dropped if a part of its tokens gives the same verdict at least as surely.
    """
    label = F.concat(F.lit("verdict:"), "verdict")
    items = urls.select(F.when(label.isNull(), F.col("tokens")).otherwise(F.array_append("tokens", label)).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    found = materialize(mined.where(F.startswith(F.element_at("consequent", 1), F.lit("verdict:")))
                        .select(F.array_sort("antecedent").alias("tokens"), F.substring(F.element_at("consequent", 1), 9, 99).alias("verdict"), "confidence", "support"), "rules")
    general, special = found.alias("g"), found.alias("s")
    simpler = ((F.col("g.verdict") == F.col("s.verdict")) & (F.size("g.tokens") < F.size("s.tokens"))
               & (F.size(F.array_except("g.tokens", "s.tokens")) == 0) & (F.col("g.confidence") >= F.col("s.confidence")))
    return special.join(general, simpler, "left_anti")


def filter_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    A listed rule decides the URLs that it fits.  Of the others, those with a bad
    word in their host are blocked, and so are those that a mined rule fits; the
    rest get ``default``.  Rules are mined from all URLs, with the bad words as
    labels and not as tokens, so they say nothing of the listed rules.  A null
    URL, or one without ``://``, has an empty host and path and the default verdict.
    """
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None)
    urls = pages.select("page_id", "url").withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    urls = materialize(urls.withColumn("rule", listed_rule(rules)).select("page_id", "host", "path", "rule", _tokens(F.col("url")).alias("tokens")), "urls")
    bad_tokens = F.array(*[F.lit(f"host:{w}") for w in BAD_WORDS])
    bad = F.arrays_overlap("tokens", bad_tokens)
    seen = urls.select(F.array_except("tokens", bad_tokens).alias("tokens"), F.when(bad, "block").alias("verdict"))
    mined = materialize(mine_rules(seen).withColumn("rule_id", F.xxhash64("tokens", "verdict")), "rules")

    index = mined.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("needed"), "verdict", "confidence", "support")
    open_sets = urls.where(F.col("rule").isNull() & ~bad).select("tokens").distinct().withColumn("set_id", F.xxhash64("tokens"))
    fired = (open_sets.select("set_id", F.explode("tokens").alias("token")).join(index, "token")
             .groupBy("set_id", "rule_id").agg(F.count("*").alias("held"), F.first("needed").alias("needed"),
                                              F.first(F.struct("confidence", "support", "needed", "verdict")).alias("rule"))
             .where("held = needed").groupBy("set_id").agg(F.max("rule").alias("best")))
    out = urls.join(fired, (F.xxhash64("tokens") == F.col("set_id")) & F.col("rule").isNull(), "left")
    verdict = F.coalesce(verdicts[F.col("rule")], F.when(bad, "block"), F.col("best.verdict"), F.lit(default))
    return out.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
