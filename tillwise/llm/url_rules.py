"""URL filters that run a rule's regular expression only where its rarest word occurs.

A filter list can hold many thousand rules, and testing each URL against each of them is
hopeless. Every rule names words that a matching URL must contain. The corpus tells how
often each of these words occurs in URLs, and a rule is filed under its rarest one. A URL
then fetches only the rules filed under its own words, usually none, and runs only those.

The rule list comes from the caller, so the index is as small as that list. It is sent to
the workers whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host + path. ``words`` must all occur there as whole words.

    Of several matching rules the one with the highest ``rank`` decides. ``name`` is reported.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and the start of a path, such as ``net/`` or ``a.org/x/``.

    Longer rules outrank shorter ones.
    """
    host, slash, path = site.partition("/")
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    words = re.findall(WORD, host) + re.findall(r"(?<=/)[A-Za-z0-9]+(?=/)", slash + path)
    return Rule(site, pattern, tuple(words), verdict, 1000 + len(site))


def word_rule(word: str) -> Rule:
    """Blocks URLs whose host or path holds ``word`` (parts joined by hyphens) as whole words."""
    pattern = rf"(?i)(?<![A-Za-z0-9]){re.escape(word)}(?![A-Za-z0-9])"
    return Rule(word, pattern, tuple(re.findall(WORD, word)), "block", 0)


SITE_RULES = [
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
]
# Names of gambling, adult and drug-selling sites, and pages without prose of their own.
WORD_RULES = [
    word_rule(w)
    for w in (
        "adult", "bets", "casino", "cheap-pills", "free-bets", "payday-loans", "poker", "porn", "viagra", "xxx",
        "cart", "checkout", "login", "signin", "signup",
    )
]


def split_url(url):
    """Host (A-Z in lower case) and path of a URL column; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def word_counts(urls: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """In how many URLs (column ``place``) each word of the rules occurs."""
    words = sorted({w.lower() for r in rules for w in r.words})
    found = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("place"), F.lit(f"({WORD})")))).alias("word"))
    counts = found.filter(F.col("word").isin(words)).groupBy("word").count()
    return {r["word"]: r["count"] for r in counts.collect()}


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` and ``verdict`` come from the matching rule with the highest rank. URLs that no
    rule matches are allowed, and so are null URLs and those without ``://``, whose host and
    path are empty. Host and path are compared as they are, query and fragment never.
    """
    rules = SITE_RULES + WORD_RULES if rules is None else rules
    host, path = split_url(F.col("url"))
    places = pages.select("page_id", host.alias("host"), path.alias("path")).na.fill("", ["host", "path"])
    counts = word_counts(places.select(F.concat("host", "path").alias("place")), rules)
    index: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        rarest = min((w.lower() for w in rule.words), key=lambda w: (counts.get(w, 0), w), default="")
        index[rarest].append(rule)
    filed = [(w, [(r.rank, r.name, r.pattern, r.verdict) for r in found]) for w, found in index.items()]
    shared = pages.sparkSession.sparkContext.broadcast(filed)

    @F.pandas_udf("rule string, verdict string")
    def judge(places: pd.Series) -> pd.DataFrame:
        by_word = {w: [(rank, name, re.compile(p), v) for rank, name, p, v in found] for w, found in shared.value}
        word = re.compile(WORD)
        verdicts = []
        for place in places:
            hits = [
                (rank, name, verdict)
                for w in {"", *word.findall(place.lower())}
                for rank, name, pattern, verdict in by_word.get(w, ())
                if pattern.search(place)
            ]
            verdicts.append(max(hits)[1:] if hits else (None, "allow"))
        return pd.DataFrame(verdicts, columns=["rule", "verdict"])

    judged = places.withColumn("j", judge(F.concat("host", "path")))
    return judged.select("page_id", "host", "path", "j.rule", "j.verdict")
