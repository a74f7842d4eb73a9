import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_tuples
from wayledger.llm.queries import SITE_RULES
from wayledger.llm.url_filter import (
    BLOCK,
    make_glob_rule,
    classify_urls,
    sort_by_specificity,
    make_site_rule,
)
from wayledger.llm.wildcards import WildcardAutomaton

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def matches(glob, text):
    tokens = re.findall(r"\*\*|\\.|.", glob)
    return re.fullmatch(
        "".join(GLOB_TO_REGEX.get(t) or re.escape(t[-1]) for t in tokens), text
    )


def collect_url_verdicts(spark, urls, rules):
    urls_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    return collect_tuples(
        classify_urls(urls_df, rules).select("host", "path", "rule", "verdict")
    )


@pytest.mark.parametrize("count", [0, 1, 12, 150])
def test_automaton_matches_regex_reference(count):
    rng = random.Random(count)
    tokens = [*"aabb//é.?*", "**", r"\*"]
    globs = ["".join(rng.choices(tokens, k=rng.randint(3, 7))) for _ in range(count)]
    texts = ["".join(rng.choices("aabb/é.*", k=rng.randint(0, 9))) for _ in range(600)]
    expected = [
        next((i for i, glob in enumerate(globs) if matches(glob, text)), None)
        for text in texts
    ]
    assert WildcardAutomaton(globs).first_match(pa.array(texts)).to_pylist() == expected


def test_pattern_can_span_multiple_state_words():
    automaton = WildcardAutomaton(["", "ab" * 100 + "*c"])
    texts = ["", "ab" * 100 + "xc", "ab" * 99 + "c"]
    assert automaton.first_match(pa.array(texts)).to_pylist() == [0, 1, None]


def test_longest_site_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://x.com/a.net/b://c": ("x.com", "/a.net/b://c", None, "allow"),
        "x://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        collect_url_verdicts(spark, [*cases, *cases], sort_by_specificity(SITE_RULES))
        == [*cases.values()] * 2
    )


def test_handles_globs_site_rules_long_urls_and_empty_input(spark):
    rules = [make_site_rule(BLOCK, "Bad.org"), make_glob_rule(BLOCK, "**.exe")]
    urls = [
        "a://bad.org",
        "a://x.bad.org/y",
        "a://bad.organic/",
        f"a://b/{'c/' * 20_000}.exe",
    ]
    assert [row[2] for row in collect_url_verdicts(spark, urls, rules)] == [
        "bad.org",
        "bad.org",
        None,
        "**.exe",
    ]
    assert collect_url_verdicts(spark, ["a://b/"], []) == [("b", "/", None, "allow")]
    assert collect_url_verdicts(spark, [], rules) == []
