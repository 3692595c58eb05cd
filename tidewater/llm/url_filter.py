"""URL filter with an index of rules by their rarest literal token.

A rule is a regular expression over a URL's host and path, with the literal
tokens that every match contains.  The rule is filed under the token that
the fewest URLs have, so frequent words such as ``com`` fetch few rules.  A
URL's tokens look up candidate rules, and only those are run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package
from tidewater.sources.tables import read_table

TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_RULES = 200_000


class UrlRule(NamedTuple):
    """`pattern` must match from the start of lower-case host + path.
    `tokens`: lower-case tokens that every match has.  Of several rules that
    match, the one with the highest rank decides, then the first name."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains, and paths that begin with `path`.
    Longer rules outrank shorter ones and all word rules."""
    whole = re.findall(TOKEN, host) + re.findall(TOKEN + r"(?=[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])", path.lower())
    return UrlRule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}(?=/|$){re.escape(path)}", tuple(whole),
                   len(host + path))


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule for URLs that have `word` as a token of host or path."""
    edge = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    return UrlRule(word, verdict, rf"(?is)(?:.*{edge})?{re.escape(word)}(?:{edge}|$)", (word,))


SITE_RULES = (
    site_rule("net", "/", "block"),
    site_rule("example.net", "/en/", "allow"),
    site_rule("example.com", "/de/", "block"),
    site_rule("org", "/fr/", "allow"),
)
# Words of gambling, adult and malware sites.
WORD_RULES = tuple(word_rule(word, "block") for word in (
    "adult", "betting", "casino", "crack", "escort", "gambling", "jackpot", "keygen", "poker", "porn", "slots",
    "torrent", "viagra", "warez", "xxx"))


def _place(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ://."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def _judge(urls: pa.Array, index: dict[str, list[UrlRule]], default: str) -> pa.Array:
    compiled = {rule: re.compile(rule.pattern) for rules in index.values() for rule in rules}
    rows = []
    for url in urls.to_pylist():
        host, path = _place(url)
        place = host + path
        best = None
        for token in {"", *re.findall(TOKEN, place.lower())}:
            for rule in index.get(token, ()):
                if (best is None or (-rule.rank, rule.name) < (-best.rank, best.name)) and compiled[rule].match(place):
                    best = rule
        rows.append({"host": host, "path": path, "rule": best and best.name, "rank": best and best.rank,
                     "verdict": best.verdict if best else default})
    return pa.array(rows, pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()),
                                     ("rank", pa.int32()), ("verdict", pa.string())]))


def index_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> dict[str, list[UrlRule]]:
    """File each rule under its token that the fewest URLs of `pages` have;
    a rule without tokens is filed under the empty token and tried always."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    found = F.array_intersect(F.regexp_extract_all(F.lower("url"), F.lit(f"({TOKEN})"), 1), F.lit(wanted))
    counts = dict(pages.select(F.explode(found).alias("token")).groupBy("token").count().collect()) if wanted else {}
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append(rule)
    return index


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + WORD_RULES,
                default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (name of the deciding rule, or null),
    ``rank`` (its rank) and ``verdict`` (the rule's, or `default`).

    pages: any columns, among them ``url``; input columns with the new names
    are replaced.  The rules travel to every task, so they are bounded by
    MAX_RULES.  The pages are never shuffled.

    Defined cases: a null URL, or one without ``://``, has an empty host and
    path and gets the default.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit into every task")
    ship_package(pages.sparkSession)
    index = pages.sparkSession.sparkContext.broadcast(index_rules(pages, rules))
    judge = F.arrow_udf(lambda urls: _judge(urls, index.value, default),
                        "struct<host: string, path: string, rule: string, rank: int, verdict: string>")
    names = ("host", "path", "rule", "rank", "verdict")
    judged = pages.drop(*names).withColumn("_judged", judge(F.col("url").cast("string")))
    return judged.withColumns({n: F.col("_judged")[n] for n in names}).drop("_judged")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every URL of the pages table; ``rule`` names site rules."""
    judged = filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", F.when(F.col("rank") > 0, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("rank") == 0, F.col("rule")).alias("word"))
