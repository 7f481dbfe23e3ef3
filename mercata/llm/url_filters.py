"""Judge addresses by lists of rules, of which only few are tried on each address.

A rule is a host and path such as ``example.com/en/``: it fits that host and all
its subdomains where the path starts with the rule's path. ``*`` stands for any
characters. Each rule is filed under the literal word in it that is rarest among
the addresses; an address looks up its own words and tries only the rules found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[A-Za-z0-9]+")
_ADDRESS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    verdict: str  # allow or block
    pattern: str  # host/path, with * for any characters


#: Spam, gambling, pharmacy, advertising and adult hosts, for addresses that no list rule fits.
HOST_PATTERNS = [
    Rule("block", "casino-*"), Rule("block", "free-bets*"), Rule("block", "cheap-pills*"),
    Rule("block", "spam-*"), Rule("block", "ads-track*"), Rule("block", "adult-*"),
]


def _regex(pattern: str) -> re.Pattern:
    return re.compile(r"(?s)(?:[^/]*\.)?" + ".*".join(map(re.escape, pattern.split("*"))))


def _literals(pattern: str) -> list[str]:
    """Words of ``pattern`` that any fitting address has as whole words."""
    spans = [m.span() for m in _WORD.finditer(pattern)]
    return [pattern[a:b] for a, b in spans if b < len(pattern) and pattern[b] != "*" and (a == 0 or pattern[a - 1] != "*")]


def word_counts(urls: DataFrame, url: str, words: Sequence[str]) -> dict[str, int]:
    """How many addresses hold each of ``words``; at most one number for each word reaches the driver.

    The words are an argument, so every task can have them all: common words are counted where they are read.
    """
    wanted = urls.sparkSession.createDataFrame([(w,) for w in sorted(set(words))], "word string")
    found = urls.select(F.explode(F.array_distinct(F.split(F.col(url), "[^A-Za-z0-9]+"))).alias("word"))
    return {r["word"]: r["n"] for r in found.join(F.broadcast(wanted), "word").groupBy("word").agg(F.count("*").alias("n")).collect()}


def judge(pages: DataFrame, rules: Sequence[Rule], patterns: Sequence[Rule] = tuple(HOST_PATTERNS),
          id_col: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of each row of ``pages``.

    The longest fitting rule of ``rules`` decides and is named in ``rule``; of two
    as long, the first listed. Otherwise the longest fitting one of ``patterns``
    decides, then ``default``, and ``rule`` is null. The host is lower-cased
    (A to Z). A null address, or one without ``://``, has an empty host and path,
    which no rule fits. Repeated rows are judged each. The rules are arguments,
    so what the tasks receive does not grow with the pages.
    """
    listed = [*((r, True) for r in rules), *((r, False) for r in patterns)]
    counts = word_counts(pages, url, [w for r, _ in listed for w in _literals(r.pattern)] or [""])
    filed: dict[str, list] = defaultdict(list)
    for order, (rule, named) in enumerate(listed):
        rank = (named, len(rule.pattern), -order)
        word = min(_literals(rule.pattern), key=lambda w: (counts.get(w, 0), w), default="")
        filed[word].append((rank, rule.pattern if named else None, rule.verdict, _regex(rule.pattern)))
    index = dict(filed)

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def verdicts(urls: pa.Array) -> pa.Array:
        out = []
        for address in urls.to_pylist():
            parts = _ADDRESS.match(address or "")
            host, path = (parts[1].translate(_UPPER), parts[2]) if parts else ("", "")
            whole = host + path
            fitting = [r for w in {"", *_WORD.findall(whole)} for r in index.get(w, ()) if host and r[3].match(whole)]
            _, rule, verdict, _ = max(fitting, key=lambda r: r[0], default=(0, None, default, None))
            out.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
        return pa.array(out, pa.struct([(n, pa.string()) for n in ("host", "path", "rule", "verdict")]))

    return pages.select(F.col(id_col), verdicts(F.col(url)).alias("v")).select(id_col, "v.*")
