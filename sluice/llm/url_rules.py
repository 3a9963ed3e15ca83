"""URL filter: pattern rules, filed under their rarest literal token.

A rule is a regular expression with the words that every matching URL must hold.  Each rule is filed under the one of
its words that the fewest URLs have; the words of a URL fetch the rules filed under them, and only those expressions
run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

END_OF_HOST = "\x01"  # stands between the host and the path that a pattern sees
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCKED_WORDS = ["adult", "ads", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx"]


@dataclass(frozen=True)
class Rule:
    """``weight``: of the rules that match, the heaviest decides; of equals, the first by name."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    weight: int


def words_of(text: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(re.findall("[a-z0-9]+", text.lower())))


def site_rule(site: str, verdict: str) -> Rule:
    """A host with all its subdomains and the start of a path, as in ``example.org/en/``; longer ones weigh more."""
    host, _, path = site.partition("/")
    return Rule(site, verdict, rf"(^|\.){re.escape(host)}{END_OF_HOST}{re.escape('/' + path)}", words_of(site), 1000 + len(site))


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A word between dots or hyphens of the host."""
    return Rule(word, verdict, rf"^([^{END_OF_HOST}]*[.-])?{re.escape(word)}[.{END_OF_HOST}-]", words_of(word), len(word))


def parts(url: str = "url") -> dict:
    """Host and path of a URL: what stands between ``://`` and the next slash, question mark or hash, and then up to
    the query or fragment.  Both are empty without ``://`` and for a null; A to Z of the host are lower-cased."""
    rest = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return {"host": F.translate(host, upper, lower), "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)}


def judge(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to the pages; a URL that no rule matches is allowed and has a null rule."""
    session = pages.sparkSession
    table = session.createDataFrame([(r.name, r.verdict, r.pattern, list(r.words), r.weight) for r in rules],
                                    "rule string, verdict string, pattern string, words array<string>, weight int")
    urls = pages.select(F.col(f"`{url}`").alias("_url")).filter("_url is not null").distinct().withColumns(parts("_url"))
    tokens = urls.select("_url", F.concat("host", F.lit(END_OF_HOST), "path").alias("subject"),
                         F.explode(F.array_distinct(F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+"))).alias("word"))
    by_word = table.select("rule", "verdict", "pattern", "weight", F.explode("words").alias("word"))
    seen = tokens.join(F.broadcast(by_word.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("urls"))
    index = by_word.join(seen, "word", "left").groupBy("rule", "verdict", "pattern", "weight").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)), "word"))["word"].alias("word"))
    found = tokens.join(F.broadcast(index), "word").filter(F.expr("subject rlike pattern")).groupBy("_url").agg(
        F.min(F.struct(-F.col("weight"), "rule", "verdict")).alias("_best"))
    made = ["host", "path", "rule", "verdict"]
    return pages.join(found, F.col(f"`{url}`") == F.col("_url"), "left").select(
        *(F.col(f"`{c}`") for c in pages.columns if c not in made), *(c.alias(n) for n, c in parts(url).items()),
        F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by site rules, and by blocked words in its host where no site rule fits."""
    rules = [site_rule(*x) for x in SITES.items()] + [word_rule(w) for w in BLOCKED_WORDS]
    judged = judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", F.when(F.col("rule").contains("/"), F.col("rule")).alias("rule"), "verdict",
                         F.when(~F.col("rule").contains("/"), F.col("rule")).alias("blocked_word"))
