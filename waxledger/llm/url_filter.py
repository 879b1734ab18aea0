"""Allow or block URLs by longest-match lookup in a trie of host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    translate,
)

from waxledger.llm.documents import to_arrow_batch_schema
from waxledger.sources import scratch

ALLOW, BLOCK = "allow", "block"

# Each trie is broadcast to every Python worker and uses about 300 bytes per entry. Extra rules go in a new trie.
MOST_TRIE_ENTRIES = 2_000_000
MAX_RULE_LENGTH = 2048

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Sentinel keys. Nodes are keyed by host label or path segment; neither contains a slash, so these cannot collide.
PATHS, ENDINGS = "/paths", "/endings"

# Tuple ordering defines match precedence: longer host, then longer path, then "block" over "allow".
Match = tuple[int, int, str, str]
MATCH_SCHEMA = "host_length int, path_length int, verdict string, rule string"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def parse_rules(lines: Iterable[str]) -> list[Rule]:
    """Parse lines such as ``block example.com/ads/``, ignoring blank lines and ``#`` comments."""
    rules = []
    for line in lines:
        if tokens := line.partition("#")[0].split():
            if len(tokens) != 2:
                raise ValueError(f"not a verdict and a place: {line!r}")
            host, slash, rest = tokens[1].partition("/")
            rules.append(Rule(tokens[0], host, slash + rest))
    return rules


def build_tries(rules: Iterable[Rule]) -> Iterator[dict]:
    """Yield size-limited tries keyed by reversed host labels, then by path segments.

    The text after a rule's last slash is stored under ``ENDINGS`` and matched as a segment prefix.
    """
    root, n_entries = {}, 0
    for verdict, host, path in rules:
        is_valid_pattern = (
            host
            and "/" not in host
            and path[:1] in ("", "/")
            and len(host + path) <= MAX_RULE_LENGTH
        )
        if verdict not in (ALLOW, BLOCK) or not is_valid_pattern:
            raise ValueError(f"not a rule: {verdict} {host}{path}")
        if n_entries >= MOST_TRIE_ENTRIES:
            yield root
            root, n_entries = {}, 0
        node, host, (*segments, last_segment) = (
            root,
            host.translate(LOWER_CASE),
            path.split("/"),
        )
        for key in (*reversed(host.split(".")), PATHS, *segments, ENDINGS):
            n_entries += key not in node
            node = node.setdefault(key, {})
        n_entries += last_segment not in node
        node[last_segment] = max(
            node.get(last_segment, ()), (len(host), len(path), verdict, host + path)
        )
    yield root


def longest_match(trie: dict, host: str, path: str) -> Match | None:
    """Return the matching rule with the most host labels, breaking ties by the longest path."""
    match = None
    node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        match = _longest_path_match(node.get(PATHS), segments) or match
    return match


def _longest_path_match(node: dict | None, segments: list[str]) -> Match | None:
    match = None
    for segment in segments:
        if node is None:
            break
        if prefix_rules := node.get(ENDINGS):
            prefixes = (
                segment[:length]
                for length in range(min(len(segment), MAX_RULE_LENGTH), -1, -1)
            )
            match = next(
                (prefix_rules[prefix] for prefix in prefixes if prefix in prefix_rules),
                match,
            )
        node = node.get(segment)
    return match


def _lookup_in_trie(trie: Broadcast, url_parts: Column) -> Column:
    match_type = pa.struct(to_arrow_batch_schema(MATCH_SCHEMA))

    @arrow_udf(MATCH_SCHEMA)
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        root = trie.value
        return pa.array(
            [longest_match(root, host, path) for host, path in urls], match_type
        )

    return match_urls(url_parts["host"], url_parts["path"])


def _match_in_passes(urls: DataFrame, tries: Iterable[dict]) -> DataFrame:
    """Find the best ``match`` for each ``place`` (host and path), broadcasting only one trie at a time."""
    matches = urls.distinct().withColumn("match", lit(None))
    for trie in tries:
        broadcast_trie = urls.sparkSession.sparkContext.broadcast(trie)
        best_match = greatest("match", _lookup_in_trie(broadcast_trie, col("place")))
        matches = scratch.materialize(
            matches.withColumn("match", best_match), "url-matches"
        )
        broadcast_trie.destroy()
    return matches


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    *,
    default: str = ALLOW,
    bare_host: bool = True,
) -> DataFrame:
    """Classify ``url`` and add a ``judgement`` struct of ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. With ``bare_host``, user info, the port and trailing dots
    are stripped from the host so that they cannot be used to bypass a rule.

    A URL that is null or has no ``://`` has an empty host and path. If no rule matches, ``rule`` is null
    and the verdict is ``default``. If the same host and path are both allowed and blocked, block takes
    precedence. Duplicate rows get the same verdict, and all other columns pass through. There is no
    shuffle unless the rules span multiple tries, in which case the distinct URLs are matched against
    each trie in turn and joined back.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default}")
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    if bare_host:
        host = rtrim(
            regexp_replace(substring_index(host, "@", -1), r":[0-9]*\z", ""), lit(".")
        )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host")
    url_parts = struct(host, path.alias("path"))
    pages = pages.drop("judgement")
    tries = build_tries(rules)
    first_trie = next(tries)
    second_trie = next(tries, None)
    if second_trie is None:
        result_df = pages
        match = _lookup_in_trie(
            pages.sparkSession.sparkContext.broadcast(first_trie), url_parts
        )
    else:
        matches = _match_in_passes(
            pages.select(url_parts.alias("place")),
            chain([first_trie, second_trie], tries),
        )
        result_df = pages.join(matches, url_parts == matches["place"], "left")
        match = matches["match"]
    verdict = coalesce(match["verdict"], lit(default)).alias("verdict")
    classification = struct(
        host, path.alias("path"), match["rule"].alias("rule"), verdict
    )
    return result_df.select(pages["*"], classification.alias("judgement"))
