"""Labeling functions: column expressions that vote on a candidate span, or return null to abstain."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a `pii_candidates.CANDIDATE_SCHEMA` struct to true (PII), false (non-PII) or null (abstain).
Labeler = Callable[[Column], Column]

# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Lukas Manuel Maria
    María Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter Petra Philippe Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García Gómez
    González Hoffmann Johnson Jones Laurent Lefebvre Leroy López Martin Martínez Meyer Miller Moore
    Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Wagner Weber
    Williams Wilson
""".split()

# Common suffixes of street, place and organization names.
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Square Street Way".split()
)
INSTITUTION_WORDS = """
    Airport Bank Bridge Church City College Company Corporation County Foundation Hospital Hotel Inc
    Institute Island Library License Ltd Museum Park Press River School Station University
""".split()

# Standard format for each kind of PII.
_FORMAT_PATTERNS = {
    "email": r"\.[A-Za-z]{2,}$",
    "ip": r"^[1-9][0-9]{0,2}\.",
    "card": r"^[2-6][0-9]{3}([ -]?[0-9]{4}){3}$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .(-]",
    "secret": r"^(AKIA|ghp_|xox)|^(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "local_phone": r"^(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}$",
    "spelled_email": r"[.\])] ?[A-Za-z]{2,6}$",
}

# Context keywords that typically precede each kind of PII.
_MAIL_CUES = "e-?mail|mail|contact|write|courriel|correo"
_PHONE_CUES = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_ACCOUNT_CUES = (
    "card|visa|mastercard|amex|account|iban|konto|karte|compte|carte|cuenta|tarjeta"
)
_CUES_BY_KIND = {
    "email": _MAIL_CUES,
    "spelled_email": _MAIL_CUES,
    "ip": "ip|host|client|server|login",
    "card": _ACCOUNT_CUES,
    "iban": _ACCOUNT_CUES,
    "account": _ACCOUNT_CUES,
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "secret": "token|secret|password|passwd|pwd|api.?key",
    "national_id": "ssn|social security",
    "address": "address|lives at|living at|ship to",
}
_TITLES = (
    "mr|mrs|ms|dr|prof|dear|herr|frau|mme|monsieur|madame|sra|señora?|name is|signed"
)
_NON_PII_CUES = (
    "version|release|isbn|doi|order|invoice|serial|part|section|timestamp|sku"
)

# Matches a repeated word or character, a placeholder value, or a date.
_PLACEHOLDER = r"(?iU)^(\w+) \1$|(\w)\2{6}|changeme|placeholder|^your[_-]|^[0-9]{4}-[0-9]{2}-[0-9]{2}\b"


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return whether `field` matches the pattern for the span's kind, or null if there is none."""
    matches = (
        F.when(span.kind == kind, span[field].rlike(regex))
        for kind, regex in patterns.items()
    )
    return F.coalesce(*matches)


def _span_word(span: Column, position: int) -> Column:
    return F.substring_index(span.value, " ", position)


def _is_place_name(span: Column) -> Column:
    suffixes = STREET_WORDS + INSTITUTION_WORDS
    return _span_word(span, -1).isin(suffixes) | F.regexp_extract(
        span.after, r"^ (\w+)", 1
    ).isin(suffixes)


def checksum(span: Column) -> Column:
    """Pattern: vote PII if the span passes validation for its kind, and non-PII if it fails."""
    return span.valid


def usual_format(span: Column) -> Column:
    """Pattern: vote PII if the span matches the standard format for its kind."""
    return F.when(_matches_kind_pattern(span, "value", _FORMAT_PATTERNS), True)


def placeholder(span: Column) -> Column:
    """Pattern: vote non-PII if the span looks like a placeholder or a date."""
    return F.when(span.value.rlike(_PLACEHOLDER), False)


def given_name(span: Column) -> Column:
    """Gazetteer: vote PII if a name starts with a known given name."""
    return F.when((span.kind == "name") & _span_word(span, 1).isin(GIVEN_NAMES), True)


def family_name(span: Column) -> Column:
    """Gazetteer: if a name ends in a known family name, vote non-PII for places and PII otherwise."""
    return F.when(
        (span.kind == "name") & _span_word(span, -1).isin(FAMILY_NAMES),
        ~_is_place_name(span),
    )


def place_word(span: Column) -> Column:
    """Gazetteer: vote PII for an address with a street suffix, and non-PII for a place name."""
    is_street = (span.kind == "address") & _span_word(span, -1).isin(STREET_WORDS)
    return F.when(is_street, True).when(
        (span.kind == "name") & _is_place_name(span), False
    )


def personal_cue(span: Column) -> Column:
    """Context: vote PII for a span shortly after a keyword for its kind, or a name after a title."""
    patterns = {
        kind: rf"(?iU)(?<!\p{{L}})({cues})\b\D{{0,15}}$"
        for kind, cues in _CUES_BY_KIND.items()
    }
    patterns["name"] = rf"(?iU)\b({_TITLES})[.:,]? $"
    return F.when(_matches_kind_pattern(span, "before", patterns), True)


def impersonal_cue(span: Column) -> Column:
    """Context: vote non-PII if the span directly follows a keyword such as "invoice" or "version"."""
    return F.when(
        span.before.rlike(rf"(?iU)\b({_NON_PII_CUES})( no| number)?\W{{1,3}}$"), False
    )


LABELERS: tuple[Labeler, ...] = (
    checksum,
    usual_format,
    placeholder,
    given_name,
    family_name,
    place_word,
    personal_cue,
    impersonal_cue,
)
