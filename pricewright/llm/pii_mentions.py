"""Extract well-formed PII and identifier-like candidates from a single text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

BASE_KINDS = ("email", "ip", "card", "phone")
# Every mention contains a match for this pattern.
PREFILTER_PATTERN = r"[0-9@_]|[(\[]at[)\]]"

_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The lookbehind keeps the search linear on long character runs without changing the matches.
_NEXT_EMAIL_RE = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_RE.pattern)
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Identifier-like strings, with one named group per shape.
_CANDIDATE_RE = re.compile(
    r"""(?<![\w.%+@-])(?:
        (?P<address>[\w.%+-]*+(?:@|[ ]?[(\[]at[)\]][ ]?)
            \w++(?:(?:[.-]|[ ]?[(\[]dot[)\]][ ]?)\w++)*+)
      | (?P<number>\(?\+?[0-9](?:[ ()./-]{0,2}[0-9]){5,30}(?!\w))
      | (?P<code>(?=[\w-]*?[0-9_])(?=[\w-]*?[^\W0-9_])\w[\w-]{4,}\w)
    )""",
    re.VERBOSE,
)
_SHAPE_BY_KIND = {
    "email": "address",
    "ip": "number",
    "card": "number",
    "phone": "number",
}
_CONTEXT_WORD_RE = re.compile(r"[^\W0-9_]+")
_CONTEXT_CHARS = 48


def mentions(text: str) -> list[tuple]:
    """Return ``(start, end, kind, instance, patterns, excluded_kinds)`` for each mention.

    The kind is ``None`` for a candidate: an identifier-like string that overlaps no base match.
    """
    spans = [
        (*span, kind, _SHAPE_BY_KIND[kind]) for kind, span in find_base_matches(text)
    ]
    base_mask = bytearray(len(text))
    for start, end, _, _ in spans:
        base_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE_RE.finditer(text):
        if base_mask.find(1, *match.span()) < 0:
            spans.append((*match.span(), None, match.lastgroup))
    records = []
    for start, end, kind, shape in spans:
        value = text[start:end]
        patterns = _extract_context_patterns(text, start, end, shape)
        excluded_kinds = (
            _get_excluded_kinds(value) if shape == "number" and kind is None else []
        )
        records.append(
            (start, end, kind, hash_instance(value), patterns, excluded_kinds)
        )
    return records


def find_base_matches(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Yield the leftmost, non-overlapping matches of each base kind that pass validation."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL_RE.match(text, position) or _NEXT_EMAIL_RE.search(
        text, position
    ):
        yield "email", match.span()
        position = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        yield from (
            (kind, match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def hash_instance(value: str) -> bytes:
    """Return a case-insensitive digest of ``value``, so tables need not store the raw value."""
    return blake2b(value.lower().encode(), digest_size=12).digest()


def _get_excluded_kinds(number: str) -> list[str]:
    """Return the base kinds that ``number`` is invalid for, regardless of format or context."""
    groups = re.findall("[0-9]+", number)
    digits = "".join(groups)
    is_possible = {
        "ip": len(groups) == 4 and _is_ip(".".join(groups)),
        "card": 12 <= len(digits) <= 19 and _passes_luhn(digits),
        "phone": len(digits) <= 15,
    }
    return [kind for kind, possible in is_possible.items() if not possible]


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= sum(map(str.isdigit, value)) <= 19 and _passes_luhn(value)


def _passes_luhn(value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= sum(map(str.isdigit, value)) <= 15


def _extract_context_patterns(text: str, start: int, end: int, shape: str) -> list[str]:
    """Build patterns like ``call <number>`` from the shape and one or two words on its line."""
    line_before = text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    line_after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    words_before = _CONTEXT_WORD_RE.findall(line_before.lower())
    words_after = _CONTEXT_WORD_RE.findall(line_after.lower())
    return [
        " ".join(
            [
                *words_before[len(words_before) - n_before :],
                f"<{shape}>",
                *words_after[:n_after],
            ]
        )
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if len(words_before) >= n_before and len(words_after) >= n_after
    ]
