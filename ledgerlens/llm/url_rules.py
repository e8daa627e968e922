"""Allowing and blocking pages by URL, with rules indexed by their rarest word.

A URL is matched against a handful of rules instead of all of them: each rule is filed under
one of the words that any URL it matches must contain, the one that fewest URLs have. The
words of a URL fetch its candidate rules, and only their patterns run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile("[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``name`` is a host and a path: it covers the host with all its subdomains, where the
    URL's path starts with the rule's."""

    name: str
    verdict: str

    @property
    def pattern(self) -> str:
        """Matches host and path of a covered URL, written one after the other."""
        host, slash, path = self.name.partition("/")
        return rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path) if slash else '(?:/|$)'}"

    @property
    def words(self) -> list[str]:
        """Words that every covered URL holds whole. A path can go on after the rule ends, so
        a word that the rule breaks off at isn't one."""
        host, _, path = self.name.partition("/")
        return _WORD.findall(host) + _WORD.findall(re.sub("[A-Za-z0-9]+$", "", path).lower())


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds host (after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case) and path (from there up to ``?``, ``#`` or the end). Both are empty for null and for
    a url without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumn("host", F.translate(part(1), upper, lower)).withColumn("path", part(2))


def word_counts(pages: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many URLs hold each word of the rules; as many rows as the rules have words."""
    wanted = sorted({w for rule in rules for w in rule.words})
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("([a-z0-9]+)")))
    counted = pages.select(F.explode(F.array_intersect(words, F.lit(wanted))).alias("word")).groupBy("word").count()
    return {w: 0 for w in wanted} | {r["word"]: r["count"] for r in counted.collect()} if wanted else {}


def judge(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Adds host, path, rule (the longest rule that covers the page, or null) and verdict
    (that rule's, or ``default``).

    The rule list is held by every worker. A null or broken url has an empty host, which no
    rule covers. Columns of those names are replaced; repeated rows are judged alike."""
    parted = with_host_and_path(pages, url)
    counts = word_counts(parted, rules)
    filed = defaultdict(list)
    for rule in rules:
        # A rule without a word (a host in another script, say) is tried on every URL.
        filed[min(rule.words, key=lambda w: (counts[w], w), default="")].append((len(rule.name), rule.name, rule.pattern))

    def longest(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        index = {w: [(n, name, re.compile(p)) for n, name, p in own] for w, own in filed.items()}
        for hosts, paths in parts:
            found = []
            for host, path in zip(hosts, paths, strict=True):
                words = {"", *_WORD.findall((host + path).lower())} & index.keys()
                fits = [(n, name) for w in words for n, name, pattern in index[w] if pattern.match(host + path)]
                found.append(max(fits)[1] if fits else None)
            yield pd.Series(found, dtype="object")

    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, rule.verdict)])
    return parted.withColumn("rule", F.pandas_udf(longest, "string")("host", "path")).withColumn(
        "verdict", F.coalesce(F.try_element_at(verdicts, F.col("rule")), F.lit(default))
    )
