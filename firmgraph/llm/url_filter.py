"""Allow or block URLs by many pattern rules at the price of a few.

Every rule is filed under the one of its literal words that is rarest among the URLs. A URL's
own words fetch the rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import corpus_table

ALLOW, BLOCK = "allow", "block"
WORD = re.compile(r"[a-z0-9]+")

#: Rules by host and path. A rule holds for its host, all subdomains and all paths below its own.
SITE_RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))
#: Parts of host names, between dots and hyphens, that mark junk sites; they decide where no site rule fits.
JUNK_HOSTS = ("ads", "adserver", "adult", "bets", "betting", "casino", "gambling", "payday", "pills", "porn", "poker",
              "replica", "spam", "torrent", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path; every URL that it fits has all ``words``."""

    name: str | None
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int  # of several rules that fit, the highest rank decides


def site_rule(site: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/``; longer ones outrank shorter ones, of equals ``block`` wins."""
    whole = site if not site[-1].isalnum() else re.sub(r"[^/.]*$", "", site)  # a path may go on after its last word
    return Rule(site, verdict, r"^(?:[^/]*\.)?" + re.escape(site), tuple(WORD.findall(whole)),
                2 * len(site) + (verdict == BLOCK))


def junk_host_rule(words: str) -> Rule:
    """Blocks hosts with this part; the part may hold hyphens itself."""
    return Rule(None, BLOCK, rf"^(?:[^/]*[.\-])?{re.escape(words)}(?=[.\-/]|$)", tuple(WORD.findall(words)), 0)


DEFAULT_RULES = (*(site_rule(s, v) for s, v in SITE_RULES), *map(junk_host_rule, JUNK_HOSTS))


def split_url(url: str | None) -> tuple[str, str]:
    """(host, path): what follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased,
    and from there up to ``?`` or ``#``. Both are empty without ``://``."""
    rest = re.split(r"[?#]", (url or "").partition("://")[2], maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


class RuleIndex:
    """Rules by their rarest literal word. Rules without one are tried on every URL."""

    def __init__(self, rules: Iterable[Rule], uses: dict[str, int]):
        self.by_word: dict[str | None, list[tuple[re.Pattern, Rule]]] = {}
        for rule in rules:
            rarest = min(rule.words, key=lambda w: (uses.get(w, 0), w), default=None)
            self.by_word.setdefault(rarest, []).append((re.compile(rule.pattern), rule))

    def decide(self, host: str, path: str) -> tuple[str | None, str]:
        """(rule name, verdict); URLs that no rule fits are allowed."""
        target = host + path
        found = [rule for word in {None, *WORD.findall(target)} for pattern, rule in self.by_word.get(word, ())
                 if pattern.search(target)]
        best = max(found, key=lambda r: r.rank, default=None)
        return (best.name, best.verdict) if best else (None, ALLOW)


def word_uses(urls: DataFrame, words: set[str], url_col: str = "url") -> dict[str, int]:
    """How often each of the rules' words occurs in the URLs."""
    found = urls.select(F.explode(F.split(F.lower(url_col), "[^a-z0-9]+")).alias("word")) \
        .filter(F.col("word").isin(sorted(words))).groupBy("word").count()
    return {r["word"]: r["count"] for r in found.collect()}


def judge_urls(urls: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES, *, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) of every URL.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Repeated
    rows stay; other columns are not read.
    """
    rules = list(rules)
    index = RuleIndex(rules, word_uses(urls, {w for r in rules for w in r.words}, url_col))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [split_url(u) for u in batch["url"]]
            yield pd.DataFrame([(i, *p, *index.decide(*p)) for i, p in zip(batch["id"], parts)],
                               columns=["id", "host", "path", "rule", "verdict"]).astype({"id": batch["id"].dtype})

    rows = urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    schema = f"id {urls.schema[id_col].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the default rules."""
    return judge_urls(corpus_table(spark, folder, "pages"))
