"""Block and allow rules for urls, found by their rarest token.

A rule is a host in small letters and the beginning of a path, such as ``example.net/en/``; it fits
that host and its subdomains.  ``*`` stands for any characters of the host or of the path.  Each rule lies in an index under the one of its
literal tokens that the fewest urls have.  The tokens of a url fetch the rules that can fit it, and
only their regular expressions run, so the number of rules hardly matters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.session import ship_library

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates the tokens of a host and a path.
_TOKEN = re.compile(r"[^./?#&=_\-]+")
#: Tokens of a rule that are whole tokens in every url it fits: the last one of a path may go on there.
_WHOLE = re.compile(r"(?<![^./?#&=_\-])[^./?#&=_\-*]+(?=[./?#&=_\-])")


class Rule(NamedTuple):
    text: str
    verdict: str

    @property
    def tokens(self) -> set[str]:
        return set(_WHOLE.findall(self.text if "/" in self.text else self.text + "/"))

    @property
    def pattern(self) -> re.Pattern:
        host, slash, path = self.text.partition("/")
        host, path = "[^/]*".join(map(re.escape, host.split("*"))), ".*".join(map(re.escape, path.split("*")))
        return re.compile(rf"(?:[^/]*\.)?{host}" + (f"/{path}" if slash else r"(?=/|\Z)"), re.DOTALL)


def parted(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), path


def _token_counts(tokens: set[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for place in batch["place"].to_pylist():
                counts.update(tokens.intersection(_TOKEN.findall(place)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["token", "urls"])
    return run


def _judged(index: dict[str, list[Rule]], default: str):
    patterns = {rule: rule.pattern for rules in index.values() for rule in rules}
    verdict_of = {"allow": 0, "block": 1}

    def judge(place: str) -> Rule | None:
        found = [rule for token in {"", *_TOKEN.findall(place)} for rule in index.get(token, ()) if patterns[rule].match(place)]
        return max(found, key=lambda rule: (len(rule.text), verdict_of[rule.verdict], rule.text), default=None)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules = [judge(place) for place in batch["place"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["record"], batch["host"], batch["path"], pa.array([r and r.text for r in rules], pa.string()),
                                              pa.array([r.verdict if r else default for r in rules], pa.string())], ["record", "host", "path", "rule", "verdict"])
    return run


def judged_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], keep: list[str], default: str = "allow") -> DataFrame:
    """Applies ``rules`` (text, ``allow`` or ``block``) to the column ``url`` of ``pages``.

    Of several rules that fit the longest wins, of equally long ones one that blocks, then the
    last in ASCII order.  Returns ``record`` (a struct of the columns ``keep``), ``host``, ``path``,
    ``rule`` (null where none fits) and ``verdict``, which is ``default`` where no rule fits.  A url
    that is null or has no ``://`` has an empty host and path.
    """
    ship_library(pages.sparkSession)
    rules = [Rule(text, verdict) for text, verdict in sorted(set(rules))]
    host, path = parted(F.coalesce("url", F.lit("")))
    places = pages.select(F.struct(*[pages[f"`{c}`"] for c in keep]).alias("record"), host.alias("host"), path.alias("path"))
    places = places.withColumn("place", F.concat("host", "path"))
    tokens = set().union(*(rule.tokens for rule in rules))
    urls = dict(places.select("place").mapInArrow(_token_counts(tokens), "token string, urls long").groupBy("token").agg(F.sum("urls")).collect())
    index = defaultdict(list)
    for rule in rules:  # one without a token of its own is tried on every url
        index[min(rule.tokens, key=lambda token: (urls.get(token, 0), token), default="")].append(rule)
    schema = T.StructType([*places.drop("place").schema.fields, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return places.mapInArrow(_judged(dict(index), default), schema)
