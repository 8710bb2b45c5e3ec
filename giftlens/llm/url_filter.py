"""Judging pages by their address alone.

Rules for hosts and paths come first. An address looks up its own host and the
domains above it, so a long list of rules costs no more than a short one. Other
addresses are searched for the terms of a weighted vocabulary in one pass, whatever
its size. A strict term is enough to reject an address, soft ones only together.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.staging import fresh_name, read

#: Host (with all its subdomains), start of the path, verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

REJECT_WEIGHT = 2
#: Terms that are enough on their own.
STRICT = ("porn", "porno", "xxx", "hentai", "camgirls", "viagra", "cialis", "spam-farm", "link-farm", "cheap-pills", "warez")
#: Terms that other addresses have too; different ones must come together.
SOFT = ("adult", "bet", "betting", "bonus", "casino", "cheap", "escort", "jackpot", "loan", "loans", "nude", "payday",
        "pharmacy", "pills", "poker", "replica", "sex", "sexy", "slots", "spam", "torrent")
VOCABULARY = {**dict.fromkeys(SOFT, 1), **dict.fromkeys(STRICT, REJECT_WEIGHT)}

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty where it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), *_LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _hits(vocabulary: dict[str, int]):
    @F.arrow_udf("terms array<string>, weight int")
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in vocabulary:
            automaton.add_word(term.lower(), term)
        automaton.make_automaton()
        for urls in batches:
            terms, weights = [], []
            for url in urls:
                text, found = (url.as_py() or "").lower(), set()
                for last, term in automaton.iter(text):
                    around = text[max(0, last - len(term)) : last - len(term) + 1] + text[last + 1 : last + 2]
                    if not any(c.isalnum() for c in around):
                        found.add(term)
                terms.append(sorted(found))
                weights.append(sum(map(vocabulary.__getitem__, found)))
            yield pa.StructArray.from_arrays([pa.array(terms, pa.list_(pa.string())), pa.array(weights, pa.int32())], ["terms", "weight"])

    return hits


def longest_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits an address, and its verdict, from ``rules`` by host; both None if none fits."""
    best, verdict, dot = None, None, True
    while dot:
        for start, decision in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > len(best)):
                best, verdict = host + start, decision
        _, dot, host = host.partition(".")
    return best, verdict


def _ruling(rules):
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, start, decision in rules:
        by_host.setdefault(host, []).append((start, decision))

    @F.arrow_udf("rule string, verdict string")
    def ruling(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            found = [longest_rule(by_host, host, path) for host, path in zip(hosts.to_pylist(), paths.to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    return ruling


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, vocabulary: dict[str, int] | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``terms``, ``weight`` and ``verdict`` (columns of these names are replaced).

    A rule fits its host and all subdomains where the path starts with the
    rule's; the longest one decides. Without a rule an address is blocked when its
    distinct ``terms`` weigh ``REJECT_WEIGHT`` or more. A term counts only where
    neither letter nor digit touches it. Null addresses are allowed.
    """
    host, path = url_parts(F.col(url))
    hits, ruling = fresh_name(pages, "hits"), fresh_name(pages, "ruling")
    out = pages.withColumn(hits, _hits(VOCABULARY if vocabulary is None else vocabulary)(F.col(url)))
    out = out.withColumns({"host": host, "path": path}).withColumn(ruling, _ruling(rules)(F.col("host"), F.col("path")))
    by_terms = F.when(F.col(hits)["weight"] >= REJECT_WEIGHT, "block").otherwise("allow")
    return out.withColumns({
        "rule": F.col(ruling)["rule"], "terms": F.col(hits)["terms"], "weight": F.col(hits)["weight"],
        "verdict": F.coalesce(F.col(ruling)["verdict"], by_terms)}).drop(hits, ruling)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    judged = judge_urls(read(spark, data_dir, "pages", "page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "terms", "weight")
