"""URL filtering with allow and block rules, all matched at once by a wildcard automaton.

A URL's canonical form is its lowercase host followed by its path. Each rule expands to glob
patterns over that form. Matching is a single pass with no shuffle; each URL byte costs a
few operations for every 64 characters of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from wayledger.llm.batches import to_struct_array, make_text_udf
from wayledger.llm.corpus import sanitize_text
from wayledger.llm.wildcards import WildcardAutomaton, escape

ALLOW, BLOCK = "allow", "block"
# The bitmasks are sent to every executor and take 64 bytes per pattern byte.
MAX_PATTERN_BYTES = 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs whose canonical form matches any glob; see `wildcards`."""

    verdict: str
    name: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, got {self.verdict!r}"
            )


def make_site_rule(verdict: str, host: str, path: str = "") -> Rule:
    """Create a rule for a host and all its subdomains, where the URL's path starts with `path`."""
    name = host.translate(_LOWER_CASE) + path
    host_globs = [f"{escape(name)}**"] if path else [escape(name), f"{escape(name)}/**"]
    return Rule(verdict, name, (*host_globs, *(f"*.{glob}" for glob in host_globs)))


def make_glob_rule(verdict: str, glob: str) -> Rule:
    """Create a rule from a single glob pattern, such as `*casino*/**` or `**.exe`."""
    return Rule(verdict, glob, (glob,))


def sort_by_specificity(rules: Sequence[Rule]) -> list[Rule]:
    """Sort rules by descending name length, with block rules first on ties."""
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of `url`, the first matching `rule`, and its `verdict`.

    The host runs from the first `://` to a slash, `?` or `#`, and the path from there to `?` or
    `#`. Both are empty for a null URL or one without `://`. If no rule matches, `rule` is null and
    the verdict is `default`. URLs are never truncated and every row is classified, including
    duplicates. Existing columns are preserved unless an output column has the same name.
    """
    globs = [(glob, rule) for rule in rules for glob in rule.globs]
    if sum(len(glob.encode()) + 1 for glob, _ in globs) > MAX_PATTERN_BYTES:
        raise ValueError(
            f"the rules have more than {MAX_PATTERN_BYTES} bytes of patterns"
        )
    automaton = WildcardAutomaton([glob for glob, _ in globs])
    rule_lookup = to_struct_array(
        rule=[rule.name for _, rule in globs],
        verdict=[rule.verdict for _, rule in globs],
    )
    match_rule_udf = make_text_udf(
        lambda urls: rule_lookup.take(automaton.first_match(urls)),
        "struct<rule: string, verdict: string>",
    )
    host = translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase)
    matched_rule = match_rule_udf(concat("host", "path"))
    return df.withColumns({"host": host, "path": _extract_url_part(2)}).withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": coalesce(matched_rule["verdict"], lit(default)),
        }
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
