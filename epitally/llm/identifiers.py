"""Detect identifier mentions in a single text: valid identifiers of known formats, and identifier-like strings."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every identifier contains a digit or "@", so match from there and scan backwards to find the start.
_LOOKALIKE_TAIL = re.compile(r"[0-9@][\w@%+./-]*+(?:\)? \(?[0-9][\w@%+./-]*+)*+")
_LEADING_SYMBOLS = "_%+./-"
_MIN_LENGTH, _MIN_DIGITS = 6, 4

_NOT_DIGITS = re.compile("[^0-9]+")
_DIGITS = re.compile("[0-9]+")
_CONTEXT_CHARS = 80


class Mention(NamedTuple):
    """A span of code points from `start` (inclusive) to `end` (exclusive). `kind` is None for a lookalike."""

    start: int
    end: int
    kind: str | None


def mentions(text: str) -> list[Mention]:
    """Return valid identifiers and any lookalikes that do not overlap them. Runs in time linear in the text length."""
    if not _LOOKALIKE_TAIL.search(text):
        return []
    valid = list(_find_valid_identifiers(text))
    covered = bytearray(len(text))
    for start, end, _ in valid:
        covered[start:end] = b"\1" * (end - start)
    return valid + [
        mention
        for mention in _find_lookalikes(text)
        if covered.find(1, mention.start, mention.end) < 0
    ]


def context_patterns(text: str, mention: Mention) -> list[str]:
    """Return a mention's context patterns, such as 'call me on _', lowercased and with numbers normalized to 0."""
    before = (
        _DIGITS.sub("0", text[max(mention.start - _CONTEXT_CHARS, 0) : mention.start])
        .lower()
        .split()
    )
    after = (
        _DIGITS.sub("0", text[mention.end : mention.end + _CONTEXT_CHARS])
        .lower()
        .split()
    )
    patterns = (
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    )
    return [pattern for pattern in patterns if any(map(str.isalpha, pattern))]


def _find_valid_identifiers(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.end() if start < domain.start() else domain.start() + 1
        if start < domain.start():
            yield Mention(start, domain.end(), "email")
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Mention(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _NOT_DIGITS.sub("", value)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", value)) <= 15


def _find_lookalikes(text: str) -> Iterator[Mention]:
    min_start = 0
    for match in _LOOKALIKE_TAIL.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip("./-"))
        while start > min_start and (
            text[start - 1].isalnum() or text[start - 1] in _LEADING_SYMBOLS
        ):
            start -= 1
        if start > min_start and text[start - 1] == "(" and ")" in match[0]:
            start -= 1
        value, min_start = text[start:end], match.end()
        if len(value) >= _MIN_LENGTH and (
            "@" in value or len(_NOT_DIGITS.sub("", value)) >= _MIN_DIGITS
        ):
            yield Mention(start, end, None)
