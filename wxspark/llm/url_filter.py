"""Allow and block lists over hosts and paths, matched by a trie."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """``verdict`` for ``host``, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text from the end of the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    The last segment of a rule's path may be the beginning of a longer one
    (``/en/1`` fits ``/en/148``), so it is kept as a prefix at its parent.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.root: dict = {"labels": {}, "paths": None}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node["labels"].setdefault(label, {"labels": {}, "paths": None})
            if node["paths"] is None:
                node["paths"] = {"segments": {}, "prefixes": {}}
            at = node["paths"]
            *whole, prefix = rule.path.split("/")
            for segment in whole:
                at = at["segments"].setdefault(segment, {"segments": {}, "prefixes": {}})
            at["prefixes"][prefix] = rule

    def match(self, host: str, path: str) -> tuple[int, int, str, str] | None:
        """Labels and path characters of the longest rule that fits, its text and its verdict.

        A longer host goes before a longer path.
        """
        labels, node, found = host.split("."), self.root, [(0, self.root["paths"])]
        for depth, label in enumerate(reversed(labels), 1):
            node = node["labels"].get(label)
            if node is None:
                break
            found.append((depth, node["paths"]))
        segments = path.split("/")
        for depth, at in reversed(found):
            best = None
            for segment in segments:
                if at is None:
                    break
                fits = [p for p in at["prefixes"] if segment.startswith(p)]
                if fits:
                    best = at["prefixes"][max(fits, key=len)]
                at = at["segments"].get(segment)
            if best:
                return depth, len(best.path), best.host + best.path, best.verdict
        return None


def filter_urls(
    rows: DataFrame, url: str, rules: Iterable[UrlRule], default: str = "allow", rules_per_trie: int = 200_000
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest rule that fits decides; without one, ``rule`` is null and
    ``verdict`` is ``default``. Each task receives one trie of at most
    ``rules_per_trie`` rules at a time. A longer list is split into several, and
    the longest of their matches wins. A null url has an empty host and path.
    Input columns with the names of added ones are replaced.
    """
    parsed = rows.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
    rest, matches = iter(rules), []
    while block := list(islice(rest, rules_per_trie)):
        matches.append(_matcher(RuleTrie(block))("_host", "_path"))
    if not matches:
        matches = [F.lit(None).cast(MATCH)]
    parsed = parsed.withColumn("_match", matches[0] if len(matches) == 1 else F.greatest(*matches))
    added = {
        "host": F.col("_host"),
        "path": F.col("_path"),
        "rule": F.col("_match.rule"),
        "verdict": F.coalesce("_match.verdict", F.lit(default)),
    }
    return parsed.withColumns(added).drop("_host", "_path", "_match")


MATCH = "struct<labels: int, characters: int, rule: string, verdict: string>"


def _matcher(trie: RuleTrie):
    @F.pandas_udf(MATCH)
    def matched(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.match(host, path) or (None, None, None, None) for host, path in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["labels", "characters", "rule", "verdict"]).astype({"labels": "Int32", "characters": "Int32"})

    return matched
