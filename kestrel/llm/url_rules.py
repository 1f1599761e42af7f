"""Allow and block URLs by host and path rules.

Rules are held in a trie: reversed host labels first (``com``, ``example``,
``www``), then path segments.  One walk along a URL's own labels and segments
finds every rule that fits it, and the most specific one decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.sharing import received, share

ALLOW, BLOCK = "allow", "block"

_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark, 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER_TO_LOWER), slash + path


class RuleTrie:
    """Rules such as ``example.com/en/``, looked up by host and path.

    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path.  The rule with the longest host wins, then the one with
    the longest path; a rule that is both allowed and blocked blocks.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {"next": {}, "paths": None}
        for verdict, rule in sorted(rules):  # allow before block, so block stays
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {verdict!r}")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_UPPER_TO_LOWER).split(".")):
                node = node["next"].setdefault(label, {"next": {}, "paths": None})
            if node["paths"] is None:
                node["paths"] = {"next": {}, "ends": {}}
            node = node["paths"]
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node["next"].setdefault(segment, {"next": {}, "ends": {}})
            # The last segment may go on in the URL: "/en" fits "/english".
            node["ends"][last] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding ``(rule, verdict)``, or None when no rule fits."""
        node, by_host = self.root, []
        for label in reversed(host.split(".")):
            node = node["next"].get(label)
            if node is None:
                break
            if node["paths"] is not None:
                by_host.append(node["paths"])
        segments = path.split("/")
        for node in reversed(by_host):
            best = None
            for segment in segments:
                fits = [end for end in node["ends"] if segment.startswith(end)]
                if fits:
                    best = node["ends"][max(fits, key=len)]
                node = node["next"].get(segment)
                if node is None:
                    break
            if best is not None:
                return best
        return None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW,
               key: str | Column = "page_id", url: str | Column = "url") -> DataFrame:
    """Judge every URL: ``key, host, path, rule, verdict``.

    ``rules`` are ``(allow | block, rule)`` pairs held by the caller, so the
    trie sent to the tasks is no larger than that list.  URLs that no rule
    fits get ``default`` and a null rule.  A null URL, or one without
    ``://``, has an empty host and path.  Repeated rows are judged alike,
    other columns of ``pages`` are ignored, and an empty table gives an
    empty result.
    """
    spark = pages.sparkSession
    trie = share(spark, RuleTrie(rules))
    rows = pages.select(_column(key).alias("key"), _column(url).alias("url"))
    name = pages.select(_column(key)).columns[0]
    fields = [("host", pa.string()), ("path", pa.string()), ("rule", pa.string()), ("verdict", pa.string())]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = received(trie).find
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            found = [find(host, path) or (None, default) for host, path in parts]
            columns = [*zip(*parts), *zip(*found)] if parts else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, fields))],
                ["key", *(n for n, _ in fields)],
            )

    kind = rows.schema["key"].dataType.simpleString()
    judged = rows.mapInArrow(judge, f"key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("key", name)


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
