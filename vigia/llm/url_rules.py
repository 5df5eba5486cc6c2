"""Judges URLs by many pattern rules, of which each URL meets only a few.

Every rule names the literal tokens that a URL must hold for its pattern to fit. The rule is filed
under the one that is rarest among the URLs at hand; the tokens of a URL fetch the rules filed under
them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is searched for in host and path together. Of the rules that fit, the highest ``rank`` decides."""

    name: str
    verdict: str
    pattern: str
    rank: int
    site: bool = False

    def tokens(self) -> list[str]:
        """The literal tokens that any fitting URL holds, read off the name of the rule."""
        return re.findall("[a-z0-9]+", self.name.lower())


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all of its subdomains and the paths that start with the given one, like ``example.com/en/``."""
    host, _, path = site.partition("/")
    return Rule(site, verdict, f"^([^/]*\\.)?{re.escape(host)}\\x00{re.escape('/' + path)}", 1000 + len(site), True)


#: Patterns for pages that no site rule covers: hosts that serve advertisements or count visits, and pages without prose.
PATTERNS = [
    Rule("ads track", "block", r"^([^\x00]*\.)?ads-track\.", 9),
    Rule("doubleclick", "block", r"^([^\x00]*\.)?doubleclick\.", 8),
    Rule("login", "block", r"\x00(/.*)?/login(/|$)", 7),
    Rule("signup", "block", r"\x00(/.*)?/signup(/|$)", 6),
    Rule("cart", "block", r"\x00(/.*)?/cart(/|$)", 5),
    Rule("wp admin", "block", r"\x00(/.*)?/wp-admin(/|$)", 4),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, A-Z in lower case, and the path; empty without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the name of the site rule that decided, or null) and ``verdict``.

    A URL that no rule fits, also a null or empty one, is allowed. Columns of ``pages`` with these
    names are replaced. Equal URLs are judged once.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    named = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    urls = named.select("host", "path").distinct()
    subject = F.concat("host", F.lit("\0"), "path")
    tokens = F.array_distinct(F.regexp_extract_all(F.translate(subject, UPPER, LOWER), F.lit("[a-z0-9]+"), F.lit(0)))
    token = urls.select("host", "path", F.explode(tokens).alias("token"))
    listed = spark.createDataFrame([(r.name, r.verdict, r.pattern, r.rank, r.site, r.tokens()) for r in rules], "name string, verdict string, pattern string, rank int, site boolean, tokens array<string>")
    wanted = listed.select("name", F.explode("tokens").alias("token"))
    counts = token.join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").count()  # the rules are a list of the caller's
    rarest = wanted.join(counts, "token", "left").groupBy("name").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("t")).select("name", "t.token")
    index = listed.drop("tokens").join(rarest, "name")
    fits = token.join(F.broadcast(index), "token").where(F.rlike(subject, F.col("pattern")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct("rank", "name", "verdict", "site")).alias("best"))
    return named.join(best, ["host", "path"], "left").select(*named.columns, F.when(F.col("best.site"), F.col("best.name")).alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
