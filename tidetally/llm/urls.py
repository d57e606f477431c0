"""URL filtering with site rules and globs, where each rule list is compiled into a bit-parallel automaton.

URLs are matched as ``.`` + host + path, so ``*.example.org/**`` also matches the bare host. Site rules are
first applied to the raw URL. If none matches, all rules are applied to its canonical form, so ports, user
names, percent-encoding, uppercase and dot segments cannot be used to bypass a rule.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidetally.llm.wildcards import WildcardAutomaton, escape_glob
from tidetally.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Size limit for one automaton's bitmasks, estimated as total pattern length times alphabet size.
AUTOMATON_BITS = 1 << 29

_OUTCOME_TYPE = pa.struct(dict.fromkeys(("rule", "glob", "verdict"), pa.string()))
# Percent-decode repeatedly, since the percent sign can itself be encoded.
_MAX_DECODE_PASSES = 3


@dataclass(frozen=True)
class SiteRule:
    """Matches a host and all its subdomains when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{escape_glob(self.name)}**"


@dataclass(frozen=True)
class GlobRule:
    """Matches the full canonical URL; see ``WildcardAutomaton`` for the syntax."""

    verdict: str
    glob: str


# Hostname keywords for gambling, adult, drug, spam or advertising sites, and executable file extensions.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "porn",
    "xxx",
    "adult",
    "pills",
    "viagra",
    "spam",
    "ads",
)
EXECUTABLE_EXTENSIONS = ("exe", "msi", "apk", "dmg")
DEFAULT_GLOBS = (
    *(GlobRule(BLOCK, f"*[._-]{word}[._/-]**") for word in BLOCKED_HOST_WORDS),
    *(GlobRule(BLOCK, f"*/**.{extension}") for extension in EXECUTABLE_EXTENSIONS),
)


def read_rules(table: DataFrame) -> tuple[list[SiteRule], list[GlobRule]]:
    """Load site rules and glob rules from a (priority, verdict, pattern) table, in ascending priority order.

    Patterns containing a wildcard are globs. All others are a blocklist-style host with an optional path.
    """
    sites, globs = [], []
    rows = table.filter((F.col("pattern") != "") & F.col("verdict").isNotNull()).sort(
        "priority", "pattern", "verdict"
    )
    for verdict, pattern in rows.select("verdict", "pattern").toLocalIterator():
        if escape_glob(pattern) == pattern:
            host, _, path = pattern.partition("/")
            sites.append(SiteRule(verdict, host.lower(), f"/{path}"))
        else:
            globs.append(GlobRule(verdict, pattern))
    return sites, globs


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``."""
    text = F.make_valid_utf8(F.coalesce(url, F.lit("")))
    host, path = (
        F.regexp_extract(text, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return (
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path,
    )


def canonicalize(address: str) -> str:
    """Percent-decode and lowercase host + path, removing user, port, trailing dot, dot segments and extra slashes."""
    authority, _, path = address.replace("\\", "/").partition("/")
    host = re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2])
    for _ in range(_MAX_DECODE_PASSES):
        host, path = unquote(host), unquote(path)
    if not host.isascii():
        with suppress(UnicodeError):
            host = host.encode("idna").decode()
    resolved = posixpath.normpath(f"/{path.lstrip('/')}")
    is_directory = f"/{path}".endswith(("/", "/.", "/..")) and resolved != "/"
    return f"{host.strip('.')}{resolved}{'/' * is_directory}".lower()


def classify_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule],
    globs: Sequence[GlobRule] = DEFAULT_GLOBS,
    default: str = ALLOW,
    automaton_bits: int = AUTOMATON_BITS,
) -> DataFrame:
    """Classify ``url`` and return (page, host, path, rule, glob, verdict); ``page`` is the input row as a struct.

    The longest site rule matching the raw URL takes precedence, with ties broken by list order. If none
    matches, ``rule`` is null and the verdict falls back to the longest site rule matching the canonical URL,
    then the first match in ``globs``, then ``default``. Null, empty or malformed URLs have an empty host and
    path. URLs are never truncated. Other columns may have any names. Duplicate rows are preserved, and empty
    input yields empty output. Rules exceeding ``automaton_bits`` run in extra passes over materialized rows.
    """
    longest_first = sorted(sites, key=lambda site: -len(site.name))
    canonical_sites = [
        GlobRule(site.verdict, f"*.{escape_glob(canonicalize(site.name))}**")
        for site in longest_first
    ]
    host, path = parse_host_and_path(F.col("url"))
    rows = pages.select(
        F.struct("*").alias("page"),
        host.alias("host"),
        path.alias("path"),
        F.lit(None).alias("found"),
    )
    for rules, match_raw in (
        (longest_first, True),
        ([*canonical_sites, *globs], False),
    ):
        for chunk_idx, rule_chunk in enumerate(_chunk_rules(rules, automaton_bits)):
            rows = materialize(rows) if chunk_idx else rows
            unmatched = F.when(
                F.col("found").isNull(), F.concat("host", "path")
            ).otherwise("")
            rows = rows.withColumn(
                "found",
                F.coalesce(
                    "found", _match_first_rule(rule_chunk, unmatched, match_raw)
                ),
            )
    outcome = F.col("found").cast("STRUCT<rule: STRING, glob: STRING, verdict: STRING>")
    classified = rows.withColumn("found", outcome).select(
        "page", "host", "path", "found.*"
    )
    return classified.fillna(default, ["verdict"])


def _chunk_rules(
    rules: Sequence[SiteRule | GlobRule], max_bits: int
) -> Iterator[list[SiteRule | GlobRule]]:
    chunk, n_chars, alphabet = [], 0, set()
    for rule in rules:
        chunk.append(rule)
        n_chars += len(rule.glob) + 1
        alphabet.update(rule.glob)
        if n_chars * len(alphabet) >= max_bits:
            yield chunk
            chunk, n_chars, alphabet = [], 0, set()
    if chunk:
        yield chunk


def _match_first_rule(
    rules: Sequence[SiteRule | GlobRule], address: Column, match_raw: bool
) -> Column:
    automaton = WildcardAutomaton([rule.glob for rule in rules])
    rule_outcomes = [
        (rule.name if match_raw else None, rule.glob, rule.verdict) for rule in rules
    ]
    outcomes = pa.array([*rule_outcomes, None], _OUTCOME_TYPE)

    @F.arrow_udf("rule STRING, glob STRING, verdict STRING")
    def find_first_match(addresses: pa.Array) -> pa.Array:
        texts = pa.array(
            [
                f".{text if match_raw else canonicalize(text)}"
                for text in addresses.to_pylist()
            ],
            pa.string(),
        )
        return outcomes.take(automaton.first_matches(texts) % len(outcomes))

    return find_first_match(address)
