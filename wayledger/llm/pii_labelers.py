"""Labeling functions: noisy heuristics that vote PII (1), not PII (-1) or abstain (0) on a span."""

from __future__ import annotations

import re
from typing import NamedTuple

from wayledger.llm.pii_candidates import (
    HIGH_CONFIDENCE_KINDS,
    KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    alice ana andrea andreas anna antonio barbara bob carlos carmen charles christian christopher
    claire daniel david elena elizabeth emily emma francisco françois george hans helen isabel
    jacques james jane javier jean jennifer jessica john joseph josé juan julia karen klaus laura
    linda lisa lucas luis manuel maria marie martin mary maría matthew michael michel monika nancy
    nathalie nicolas olivia patricia paul pedro peter petra philippe pierre richard robert sabine
    sandra sarah sofia sophie stefan susan thomas ursula william wolfgang
    """.split())
SURNAMES = frozenset("""
    anderson bauer becker bernard brown clark davis doe dubois dupont durand fernández fischer
    garcia garcía gonzález gómez harris hernández hoffmann jackson johnson jones koch laurent lee
    lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller moore moreau müller
    nguyen patel petit pérez richter robinson rodriguez rodríguez schmidt schneider schulz smith
    sánchez taylor thompson wagner walker wang weber white williams wilson
    """.split())
# Street suffixes, and words that mark a name as a place or an organisation.
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road st street way".split()
)
IMPERSONAL_WORDS = frozenset("""
    airport bank city college company county foundation gmbh group hotel inc institute island lake
    license ltd museum park public river school society state states station the university
    """.split())
# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CUES = {
    kind: frozenset(words.split())
    for kinds, words in {
        "email mailbox": "contact correo courriel email mail reach write",
        "ip": "address client from host ip login",
        "card account iban": "account card carte cuenta iban karte konto passport tarjeta visa",
        "phone telephone": "call cell fax mobile phone tel telefon teléfono téléphone",
        "ssn": "security social ssn taxpayer",
        "birthdate": "birth birthday born dob geboren nacida nacido naissance née",
        "address": "address adresse dirección lives living resides wohnt",
        "name": "dear dr frau herr miss mme mr mrs ms name patient prof regards signed sr sra",
    }.items()
    for kind in kinds.split()
}
COUNTER_CUES = frozenset(
    "article build invoice isbn item order published released serial sku updated version".split()
)

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W\d_]+")
_STRICT_FORMS = {
    "mailbox": re.compile(r".*(?:\.|[\])] ?)[a-z]{2,6}"),
    "iban": re.compile(r"[A-Z]{2}(?: ?[A-Z0-9]){13,32}"),
    "ssn": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    "telephone": re.compile(r"\(\d{3}\) \d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
}


class Mention(NamedTuple):
    """A span and its context, used as labeler input. All word lists are lowercased."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def extract_mention(text: str, span: Span) -> Mention:
    """Extract a span and its surrounding context words from the text."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARACTERS]
    words, before, after = (
        _WORD.findall(part.lower()) for part in (value, left_context, right_context)
    )
    return Mention(
        KINDS[span.kind], value, words, before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS]
    )


def strict_form(mention: Mention) -> int:
    """Vote positive if the span exactly matches the standard format for its kind."""
    pattern = _STRICT_FORMS.get(mention.kind)
    return int(
        mention.kind in HIGH_CONFIDENCE_KINDS
        or bool(pattern and pattern.fullmatch(mention.value))
    )


def check_digits(mention: Mention) -> int:
    """Vote on IBANs and card numbers by validating their checksums."""
    if mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        numeric_iban = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        return 1 if int(numeric_iban) % 97 == 1 else -1
    return int(mention.kind == "card" and passes_luhn(extract_digits(mention.value)))


def known_first_word(mention: Mention) -> int:
    """Vote positive on a known given name, and negative on a name with no known part or cue."""
    if mention.kind != "name":
        return 0
    if not GIVEN_NAMES.isdisjoint(mention.words[:-1]):
        return 1
    return 0 if mention.words[-1] in SURNAMES or cue_before(mention) else -1


def known_last_word(mention: Mention) -> int:
    """Vote positive on a name ending in a known surname; vote on addresses by street suffix."""
    if mention.kind == "address":
        return -1 if STREET_WORDS.isdisjoint(mention.words[1:]) else 1
    return int(mention.kind == "name" and mention.words[-1] in SURNAMES)


def impersonal_word(mention: Mention) -> int:
    """Vote negative on a name that refers to a place, an organisation or an object."""
    is_personal = all(
        gazetteer.isdisjoint(mention.words)
        for gazetteer in (IMPERSONAL_WORDS, STREET_WORDS)
    )
    return -int(mention.kind == "name" and not is_personal)


def cue_before(mention: Mention) -> int:
    """Vote positive after a cue word, and negative on ambiguous dates and numbers without one."""
    if not CUES[mention.kind].isdisjoint(mention.before):
        return 1
    return -int(mention.kind in ("birthdate", "account"))


def counter_cue_before(mention: Mention) -> int:
    """Vote negative on a span preceded by a non-PII keyword, unless the span is a name."""
    return -int(mention.kind != "name" and not COUNTER_CUES.isdisjoint(mention.before))


# Two regex labelers, three gazetteer labelers and two context labelers.
LABELERS = (
    strict_form,
    check_digits,
    known_first_word,
    known_last_word,
    impersonal_word,
    cue_before,
    counter_cue_before,
)
