"""Extract rule-based entity mentions and candidate identifiers from a single text."""

import re
import string
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")

# Span kind for tokens that match none of the rules.
IDENTIFIER = "identifier"

# Equivalent of `_TOKEN` in Spark's regex syntax.
SPARK_TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:[._/+-]++[\p{L}\p{N}]++)*+"

_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_LOCAL_PART_CHARACTERS = _ALPHANUMERIC + "._%+-"
_IDENTIFIER_SEPARATORS = "._/+-"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 64

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# The lookbehind anchors matches to the first digit of a run, keeping long digit runs linear-time.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FROM_FIRST_DIGIT = re.compile(r"[0-9][A-Za-z0-9._/+-]*")
_DIGIT = re.compile(r"[0-9]")
_CONTEXT_WORD = re.compile(r"[^\W_]+")
_TOKEN = re.compile(r"[^\W_]++(?:[._/+-]++[^\W_]++)*+")


class Span(NamedTuple):
    """A text span given as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_mentions(text: str, seeds: Collection[str] = ()) -> list[Span]:
    """Return rule matches, followed by the `seeds` and candidate identifiers that do not overlap them.

    Rule matches are leftmost and non-overlapping within each kind.
    """
    mentions = [
        *_find_emails(text),
        *(
            Span("ip", *match.span())
            for match in _IP.finditer(text)
            if _is_ip(match[0])
        ),
        *(
            Span("card", *match.span())
            for match in _CARD.finditer(text)
            if _is_card_number(match[0])
        ),
        *(
            Span("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 9 <= len(_DIGIT.findall(match[0])) <= 15
        ),
    ]
    mentions += _exclude_overlapping(mentions, _find_seeds(text, seeds))
    return mentions + _exclude_overlapping(mentions, _find_candidates(text))


def _exclude_overlapping(
    existing: Iterable[Span], candidates: Iterable[Span]
) -> list[Span]:
    existing = sorted(existing, key=lambda span: span.start)
    starts = [s.start for s in existing]
    max_ends = list(accumulate((s.end for s in existing), max, initial=0))
    return [
        span
        for span in candidates
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]


class ContextPatternMatcher:
    """Match tokens, with or without digits, against trusted context patterns and their confidence scores."""

    def __init__(self, trusted_patterns: Mapping[str, float]):
        self._trusted = trusted_patterns
        contexts = [
            [side.split() for side in pattern.partition("_")[::2]]
            for pattern in trusted_patterns
        ]
        self._openers = {before[-1] for before, _ in contexts if before}
        self._closers = {after[0] for before, after in contexts if after and not before}
        self._neighbours = self._openers | self._closers

    def tokens_in(
        self, text: str, seeds: Collection[str]
    ) -> Iterator[tuple[Span, float, bool]]:
        """Yield (span, confidence, is_assigned) for each matching token that is not already a mention.

        `confidence` is that of the best matching pattern. `is_assigned` is true if the token follows = or :.
        """
        tokens = list(self._tokens_beside_a_pattern_word(text))
        for span in (
            _exclude_overlapping(find_mentions(text, seeds), tokens) if tokens else ()
        ):
            before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
            is_assigned = before.rstrip(" \t\"'`@" + _IDENTIFIER_SEPARATORS).endswith(
                ("=", ":")
            )
            confidence = max(
                self._trusted.get(pattern, 0.0)
                for pattern in extract_context_patterns(text, span)
            )
            # Avoid treating the next word of a longer pattern, as in "passport number", as the value.
            token = text[span.start : span.end].lower()
            if confidence and (
                is_assigned
                or (len(token) >= _MIN_IDENTIFIER_LENGTH and token not in self._openers)
            ):
                yield span, confidence, is_assigned

    def _tokens_beside_a_pattern_word(self, text: str) -> Iterator[Span]:
        if self._neighbours.isdisjoint(
            ["^", "$", "0", *_CONTEXT_WORD.findall(text.lower())]
        ):
            return
        prev_token = None
        follows_prefix = False
        last_word = "^"
        for token in _TOKEN.finditer(text):
            lowercased = token[0].lower()
            words = [lowercased] if lowercased.isalpha() else _context_words(lowercased)
            if prev_token and (follows_prefix or words[0] in self._closers):
                yield Span(IDENTIFIER, *prev_token.span())
            prev_token = token
            follows_prefix = last_word in self._openers
            last_word = words[-1]
        if prev_token and (follows_prefix or "$" in self._closers):
            yield Span(IDENTIFIER, *prev_token.span())


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return four lexical patterns built from the words around `span`, such as `account number _`."""
    before = [
        "^",
        "^",
        *_context_words(text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]),
    ]
    after = [*_context_words(text[span.end : span.end + _CONTEXT_CHARACTERS]), "$", "$"]
    return [
        f"{before[-1]} _",
        f"{before[-2]} {before[-1]} _",
        f"{before[-1]} _ {after[0]}",
        f"_ {after[0]} {after[1]}",
    ]


def _context_words(text: str) -> list[str]:
    return [
        "0" if _DIGIT.search(word) else word
        for word in _CONTEXT_WORD.findall(text.lower())
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email address spans.

    Scanning outwards from each @ takes linear time on long words, unlike a left-to-right search.
    """
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = start


def _is_ip(value: str) -> bool:
    return all(
        len(part) <= 3 and int(part or 0) <= 255
        for part in (part.lstrip("0") for part in value.split("."))
    )


def _is_card_number(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _find_seeds(text: str, seeds: Collection[str]) -> Iterator[Span]:
    """Yield occurrences of `seeds`, regardless of format, that neither start nor end inside a token."""
    matched_seeds = [seed for seed in seeds if seed and seed in text]
    tokens = _TOKEN.finditer(text) if matched_seeds else ()
    interior_offsets = {
        offset for token in tokens for offset in range(token.start() + 1, token.end())
    }
    for seed in matched_seeds:
        for match in re.finditer(re.escape(seed), text):
            if interior_offsets.isdisjoint(match.span()):
                yield Span(IDENTIFIER, *match.span())


def _find_candidates(text: str) -> Iterator[Span]:
    """Yield alphanumeric tokens, with optional inner separators, that contain a digit and meet the minimum length."""
    min_start = 0
    for suffix in _FROM_FIRST_DIGIT.finditer(text):
        start = min_start + len(
            text[min_start : suffix.start()].rstrip(
                _ALPHANUMERIC + _IDENTIFIER_SEPARATORS
            )
        )
        start = suffix.start() - len(
            text[start : suffix.start()].lstrip(_IDENTIFIER_SEPARATORS)
        )
        end = suffix.start() + len(suffix[0].rstrip(_IDENTIFIER_SEPARATORS))
        min_start = suffix.end()
        if end - start >= _MIN_IDENTIFIER_LENGTH:
            yield Span(IDENTIFIER, start, end)
