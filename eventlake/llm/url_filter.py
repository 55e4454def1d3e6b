"""Allow and block lists for urls: the most specific rule decides.

Rules are held in a trie over reversed host labels (``net`` before ``example``) whose nodes lead
on to path segments.  Each url walks the trie once, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules that one trie may hold; a trie of this size takes a few hundred MB on each worker.
MOST_RULES = 500_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MATCH_TYPE = "rule string, verdict string"

Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """Lower-cased host: between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


class UrlTrie:
    """Rules ``(verdict, host, path)``; a path such as ``/en/`` fits every path that starts with it.

    A rule fits its host and all subdomains.  Of several fitting rules the one with more host
    labels wins, then the one with the longer path; of two entries for the same host and path,
    the later one.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.root: dict = {}
        for verdict, host, path in rules:
            if not host or not path.startswith("/"):
                raise ValueError(f"a rule needs a host and a path that starts with '/': {host!r}, {path!r}")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(("host", label), {})
            *whole, last = path[1:].split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            node.setdefault("starts", {})[last] = (host.lower() + path, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding rule as ``(host + path, verdict)``, or None."""
        if not path.startswith("/"):
            return None
        segments = path[1:].split("/")
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            found = self._longest_path(node, segments) or found
        return found

    @staticmethod
    def _longest_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            starts = node.get("starts")
            if starts:
                fitting = [start for start in starts if segment.startswith(start)]
                if fitting:
                    found = starts[max(fitting, key=len)]
            node = node.get(("path", segment))
            if node is None:
                break
        return found


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``verdict`` is the deciding rule's, or ``otherwise`` where no rule fits (``rule`` is null then).
    Null urls and urls without ``://`` have an empty host and path.  Columns of ``pages`` with one
    of the four names are replaced.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; at most {MOST_RULES} fit")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf(MATCH_TYPE)
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        match = trie.value.match
        for hosts, paths in parts:
            found = [match(h, p) or (None, otherwise) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    source = F.col(url)
    decided = decide(url_host(source), url_path(source))
    added = {"host": url_host(source), "path": url_path(source), "rule": decided["rule"], "verdict": decided["verdict"]}
    return pages.withColumns(added)
