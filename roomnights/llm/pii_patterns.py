"""Regex-based PII detection and validation rules for candidate spans."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

from roomnights.llm.span_tagger import Span

KINDS = ("email", "ip", "card", "phone")

# These patterns limit backtracking, so matching takes linear time on any input.
_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_OBFUSCATED_AT = re.compile(r" ?[\[({] ?(?:at|@) ?[\])}] ?| @ ", re.IGNORECASE)
_OBFUSCATED_DOT = re.compile(r" ?[\[({] ?(?:dot|\.) ?[\])}] ?", re.IGNORECASE)
_LOOSE_EMAIL = re.compile(r"[\w.%+-]++@[\w-]++(?:\.[\w-]++)++")
_LOOSE_CARD = re.compile(r"[0-9](?:[ .-]?[0-9])++")
_LOOSE_PHONE = re.compile(
    r"(?:\+[0-9]|\(?0[0-9]++[ )/.-])[ ()/.0-9-]++|\(?[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}"
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind. A match that fails validation is dropped entirely."""
    spans = list(_find_email_spans(text))
    if _DIGIT.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ipv4),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a span predicted by the tagger is plausible for its kind. Kinds with no validator always pass."""
    deobfuscated = _OBFUSCATED_DOT.sub(".", _OBFUSCATED_AT.sub("@", value))
    match kind:
        case "email":
            return bool(_LOOSE_EMAIL.fullmatch(deobfuscated))
        case "ip":
            return len(deobfuscated) >= len("0.0.0.0") and _is_ip_address(deobfuscated)
        case "card":
            return bool(_LOOSE_CARD.fullmatch(value)) and is_card(value)
        case "phone":
            return bool(_LOOSE_PHONE.fullmatch(value)) and _is_phone(value)
    return True


def is_card(value: str) -> bool:
    """Return whether ``value`` has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(value))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain first, then scan back for the local part, to avoid testing every word as a local part."""
    search_start = 0
    for domain_match in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain_match.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        has_local_part = start < domain_match.start()
        if has_local_part:
            yield Span("email", start, domain_match.end())
        search_start = domain_match.end() if has_local_part else domain_match.start()


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
