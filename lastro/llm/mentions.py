"""Detect PII in a text by format, and extract candidates that may be PII depending on context."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

BASE_KINDS = ("email", "ip", "card", "phone")
# The kind for candidate tokens that can only be classified as PII from their context.
IDENTIFIER = "identifier"
KINDS = (*BASE_KINDS, IDENTIFIER)
MIN_CANDIDATE_LENGTH = 6

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_IDENTIFIER_HINT_PATTERN = r"[0-9@_]|[(\[]at[)\]]"
_IDENTIFIER_PREFILTER_RE = re.compile(r"[0-9@_(\[]")
# Matches a token containing a digit, underscore or at sign, plus any preceding digit groups.
_CANDIDATE_RE = re.compile(
    rf"(?<!\S)(?:[(+]?[0-9][0-9().-]*+ (?=\(?[0-9]))*+\S*?(?:{_IDENTIFIER_HINT_PATTERN})\S*+"
)
_LEADING_PUNCTUATION = string.punctuation.translate(str.maketrans("", "", "(+@"))
_CONTEXT_WORD_RE = re.compile(r"(?<!\w)[^\W\d_]++(?!\w)")
_CONTEXT_WINDOW_CHARS = 64


def find_mentions(
    text: str, min_length: int = MIN_CANDIDATE_LENGTH
) -> list[tuple[str, int, int, str, list[str]]]:
    """Return (kind, start, end, lowercase value, context patterns) per base span and candidate.

    Results are sorted by start, then by kind. Offsets are in code points.
    """
    if not _IDENTIFIER_PREFILTER_RE.search(text):
        return []
    base_spans = find_base_spans(text)
    spans = sorted(
        [*base_spans, *_find_candidates(text, base_spans, min_length)],
        key=_span_sort_key,
    )
    return [
        (k, a, b, text[a:b].lower(), _extract_context_patterns(text, a, b))
        for k, a, b in spans
    ]


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each base kind's leftmost matches that pass validation."""
    spans = [("email", *span) for span in _find_emails(text)]
    for kind, regex, is_valid in (
        ("ip", _IP_RE, _is_valid_ip),
        ("card", _CARD_RE, _is_valid_card),
        ("phone", _PHONE_RE, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    ):
        spans += [
            (kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=_span_sort_key)


def replace_spans(text: str, spans: list[dict]) -> str:
    """Replace each span with a ``<kind>`` placeholder. ``spans`` must be sorted by start."""
    parts, max_end = [], 0
    for span in spans:
        if span["start"] >= max_end:
            parts += text[max_end : span["start"]], f"<{span['kind']}>"
        max_end = max(max_end, span["end"])
    return "".join([*parts, text[max_end:]])


def _span_sort_key(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning back from the domain to stay linear on long runs of letters."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_valid_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_candidates(
    text: str, base_spans: list[tuple[str, int, int]], min_length: int
) -> Iterator[tuple[str, int, int]]:
    """Yield the spans of candidate identifiers that do not overlap a base span."""
    starts = [start for _, start, _ in base_spans]
    max_ends = [0, *accumulate((end for _, _, end in base_spans), max)]
    for match in _CANDIDATE_RE.finditer(text):
        start = match.end() - len(match[0].lstrip(_LEADING_PUNCTUATION))
        end = match.start() + len(match[0].rstrip(string.punctuation))
        if end - start >= min_length and max_ends[bisect_left(starts, end)] <= start:
            yield IDENTIFIER, start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical patterns around a span, with ``_`` as a placeholder for the span.

    Letters adjacent to the span belong to its token and are excluded from the context.
    """
    before = _CONTEXT_WORD_RE.findall(
        f"{text[max(0, start - _CONTEXT_WINDOW_CHARS) : start]}_".lower()
    )
    after = _CONTEXT_WORD_RE.findall(
        f"_{text[end : end + _CONTEXT_WINDOW_CHARS]}".lower()
    )
    return [
        " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
