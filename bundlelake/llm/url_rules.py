"""Allow and block rules for page addresses, matched in a trie."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A node takes some hundred bytes in every Python worker, so the broadcast trie stays under about 200 MB.
MOST_RULES = 200_000
PATH = "/"  # leads from a host's node into its paths; no host label holds a slash
RULE = ""  # a node's own rule; no path step is empty
TAILS = "?"  # rules that end within a path step; no path step holds a question mark
STEPS = re.compile(r"[^/]*/|[^/]+")


class RuleTrie:
    """Rules by host labels from the last to the first, then by path segments.

    A rule fits its host and all subdomains, for paths that start with its own.  The
    longest host that fits decides, then the longest path on it."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(ascii_lower(host).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(PATH, {})
            *whole, last = [*STEPS.findall(path), ""] if path.endswith("/") or not path else STEPS.findall(path)
            for step in whole:
                node = node.setdefault(step, {})
            rules_here = node.setdefault(TAILS, {}) if last else node
            key = last or RULE
            if key not in rules_here or verdict == "block":
                rules_here[key] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """(rule, verdict) of the longest rule that fits, or (None, None)."""
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if PATH in node:
                hosts.append(node[PATH])
        steps = STEPS.findall(path) if hosts else []
        for node in reversed(hosts):
            found = node.get(RULE)
            for step in [*steps, ""]:
                tails = node.get(TAILS, {})
                for length in sorted({len(t) for t in tails if len(t) <= len(step)}, reverse=True):
                    if step[:length] in tails:
                        found = tails[step[:length]]
                        break
                node = node.get(step) if step.endswith("/") else None
                if node is None:
                    break
                found = node.get(RULE, found)
            if found:
                return found
        return None, None


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """The verdict on every page's address: (page_id, host, path, rule, verdict).

    ``rules`` are (host, path, "allow" or "block"); of two equal ones, block holds.
    ``default`` is the verdict on addresses that no rule fits, among them null and empty ones and those
    without ``://``; their ``rule`` is null.  Hosts are compared as written, with port and user.

    Every row is judged alone and where it lies, so repeated rows get equal rows, and an empty
    table gives an empty result.  Only addresses are read.  More than ``MOST_RULES`` rules are an error,
    since all tasks hold them: join lists of single hosts instead."""
    rules = list(rules)
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules, at most {MOST_RULES} can be sent to every task")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def match(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(trie.value.find, hosts, paths), columns=["rule", "verdict"], dtype=object)

    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", match("host", "path"))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
