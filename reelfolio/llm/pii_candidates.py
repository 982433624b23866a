"""Candidate span generation for PII detection. Every regex search runs in linear time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from reelfolio.llm.batches import with_computed_columns, whole_text

CANDIDATE_SCHEMA = (
    "struct<kind: string, start: long, end: long, base: boolean, valid: boolean, "
    "value: string, before: string, after: string, byte_start: int, byte_end: int>"
)

_CONTEXT_CHARACTERS = 40


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _luhn_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    def is_valid(value: str) -> bool:
        digits = [int(digit) for digit in reversed(_extract_digits(value))]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return (
            min_digits <= len(digits) <= max_digits
            and (sum(digits[::2]) + sum(doubled)) % 10 == 0
        )

    return is_valid


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_iban(value: str) -> bool:
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


@dataclass(frozen=True)
class _Detector:
    """Regex detector for one `kind` of PII, run only on texts matching the cheap `trigger` prefilter.

    A span runs from capture group `first` to capture group `last`. Matches without `last` are skipped.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], bool] | None = None
    first: int = 0
    last: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int, bool | None]]:
        for match in re.finditer(self.pattern, text):
            start = match.start(self.first)
            end = match.end(self.last)
            if end > start:
                yield start, end, self.check and self.check(text[start:end])


# Valid matches from these detectors are always PII, regardless of the model. The email pattern
# consumes every run of local-part characters to avoid rescanning long runs that have no domain.
_BASE_DETECTORS = (
    _Detector(
        "email", "@", r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?", last=1
    ),
    _Detector("ip", "[0-9]", r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}", _is_ip),
    _Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])+", _luhn_validator(16, 19)),
    _Detector(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
)
_EXTENDED_DETECTORS = (
    _Detector(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    _Detector(
        "secret",
        "[=:]",
        r"(?i)(?:key|token|secret|password|passwd|pwd)[\"']? ?[=:] ?[\"']?([\w+/.-]{7,}\w)",
        first=1,
    ),
    _Detector(
        "secret", "AKIA|ghp_|xox[abp]-", r"\b(?:AKIA|ghp_|xox[abp]-)[A-Za-z0-9-]{16,}"
    ),
    _Detector(
        "national_id", "[0-9]", r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    _Detector(
        "account",
        "[0-9]",
        r"[0-9](?<![\w.].)(?:[ -]?[0-9]){12,18}(?!\w)",
        _luhn_validator(13, 19),
    ),
    _Detector(
        "local_phone", "[0-9]", r"[(0-9](?<![\w.+-].)(?:\)?[ ./-]?[0-9]){8,11}(?!\w)"
    ),
    _Detector("address", "[0-9]", r"[0-9](?<!\w.)[0-9]{0,4}(?: [A-Z][a-z]+){2,4}\b"),
    _Detector(
        "spelled_email",
        r"at[\])]",
        r"(?<![\w.+-])[\w.+-]+ ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+",
    ),
    _Detector(
        "name", "", r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]+ (?=([A-ZÀ-Þ][a-zß-ÿ]+)\b)", last=1
    ),
)

KINDS = tuple(
    dict.fromkeys(detector.kind for detector in _BASE_DETECTORS + _EXTENDED_DETECTORS)
)
BASE_KINDS = KINDS[: len(_BASE_DETECTORS)]
_TRIGGERS = tuple(
    {detector.trigger for detector in _BASE_DETECTORS + _EXTENDED_DETECTORS}
)


def find_candidates(text: str) -> list[tuple]:
    """Return a `CANDIDATE_SCHEMA` tuple per span, ordered by kind as in `KINDS` and then by start.

    Base matches that fail validation are dropped. Extended candidates are skipped if they overlap a
    base span or a span that has already passed validation.
    """
    matched_triggers = {trigger for trigger in _TRIGGERS if re.search(trigger, text)}
    candidates = []
    covered_mask = bytearray(len(text))
    for index, detector in enumerate(_BASE_DETECTORS + _EXTENDED_DETECTORS):
        is_base = index < len(_BASE_DETECTORS)
        for start, end, is_valid in (
            detector.spans(text) if detector.trigger in matched_triggers else ()
        ):
            if (is_valid is False) if is_base else (1 in covered_mask[start:end]):
                continue
            if is_base or is_valid:
                covered_mask[start:end] = b"\x01" * (end - start)
            before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            value_and_context = (
                text[start:end],
                before,
                text[end : end + _CONTEXT_CHARACTERS],
            )
            candidates.append(
                (detector.kind, start, end, is_base, is_valid, *value_and_context)
            )
    candidates.sort(key=lambda candidate: (KINDS.index(candidate[0]), candidate[1]))
    bounds = sorted({offset for candidate in candidates for offset in candidate[1:3]})
    byte_offsets = dict(
        zip(
            bounds,
            accumulate(len(text[a:b].encode()) for a, b in pairwise([0, *bounds])),
        )
    )
    return [
        (*candidate, byte_offsets[candidate[1]], byte_offsets[candidate[2]])
        for candidate in candidates
    ]


def with_candidates(docs: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, an array of the candidate spans in each text."""

    def find_batch_candidates(texts: pa.Array) -> tuple[list]:
        return ([find_candidates(text) for text in texts.to_pylist()],)

    return with_computed_columns(
        docs,
        find_batch_candidates,
        f"{output_col} array<{CANDIDATE_SCHEMA}>",
        whole_text(),
    )
