"""Features for classifying candidate secrets, as Spark SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
)

# Common words in identifiers, paths and placeholders.
DICTIONARY = """
    access account action add address admin api app application array auth base buffer build cache
    call change check class client code column config connect context control core count create
    data date default delete demo dev document download dummy element enable end entry env error
    event example factory fake false field file filter first form format get group handle header
    here home host http image index info input insert instance item key last lib line link list
    load local log main manager map max message method min mode model module name new node none
    null number object option order output package page param pass password path place port print
    private process project property provider public query read record replace request resource
    response result root route sample search secret server service session set share size source
    src start state static status store stream string style system table target task template test
    text time token true type update url user util value version view web window word write your
""".split()
# Keywords near or in a candidate that indicate a secret, a harmless value or a placeholder.
SECRET_WORDS = (
    "apikey auth bearer credential key pass passphrase passwd password pwd secret token"
)
HARMLESS_WORDS = (
    "build checksum commit digest etag hash id integrity md5 revision sha uuid version"
)
PLACEHOLDER_WORDS = (
    "changeme dummy example fake insert placeholder redacted replace sample xxxx your"
)
# Path substrings that indicate real configuration, examples or generated files.
PATH_WORDS = {
    "settings": "conf credential deploy env prod secret settings",
    "examples": "demo doc example fixture mock readme sample test",
    "generated": "dist lock node_modules vendor",
}
# Documented prefixes of common access token formats.
_ISSUER_PREFIX = (
    r"^(?:AKIA|ASIA|AIza|eyJ|gh[opsur]_|glpat-|hf_|npm_|sk-|[rs]k_live_|xox[abps]-)"
)


def secret_features() -> dict[str, Column]:
    """Return feature columns derived from a finding's `value`, `before`, `after` and `path`."""
    value, before, after, path = (
        coalesce(col(name), lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    unmatched_text = regexp_replace(lower(value), dictionary_pattern, "")
    preceding_word = regexp_extract(before, r"([A-Za-z][A-Za-z0-9]*)[^A-Za-z0-9]*$", 1)

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "vowels": match_rate("[AEIOUaeiou]"),
        "separators": match_rate("[^A-Za-z0-9]"),
        "distinct_characters": size(array_distinct(split(value, ""))),
        "letter_digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "unchanged_transitions": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - F.length(unmatched_text) / length,
        "is_stand_in": _contains_any(value, PLACEHOLDER_WORDS),
        "has_issuer_prefix": value.rlike(_ISSUER_PREFIX),
        "is_assigned": before.rlike(r"""[=:] ?["']?$"""),
        "follows_secret_word": _ends_with_any(preceding_word, SECRET_WORDS),
        "follows_harmless_word": _ends_with_any(preceding_word, HARMLESS_WORDS),
        "secret_word_nearby": _contains_any(
            concat_ws(" ", before, after), SECRET_WORDS
        ),
        **{
            f"path_of_{kind}": _contains_any(path, words)
            for kind, words in PATH_WORDS.items()
        },
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _contains_any(text: Column, keywords: str) -> Column:
    return text.rlike(f"(?i){'|'.join(keywords.split())}")


def _ends_with_any(text: Column, keywords: str) -> Column:
    return text.rlike(f"(?i)(?:{'|'.join(keywords.split())})s?[0-9]*$")
