"""Detect and redact credentials in text using known patterns and entropy.

Positions are zero-based code point offsets, and a span's end is exclusive. A null text is treated
as empty and has no spans. Scanning is row-wise and needs no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column

from candleworks.llm.text import map_texts

Span = tuple[str, int, int]

# Known patterns: kind, regex whose last group is the secret, and the secret's minimum length.
_SECRET_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    ("hex", re.compile(r"([0-9a-f]{16,})"), 16),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in _SECRET_PATTERNS)

# High-entropy strings that aren't secrets: UUIDs, labelled checksums, inline images, documentation
# placeholders, and alphabet sequences. A placeholder in a name doesn't exempt the assigned value.
ALLOW_LIST = (
    r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b",
    r"(?i)\b(sha-?(1|256|384|512)|md5|commit|checksum|etag)[-:= \"']{1,4}[\w+/=-]+",
    r";base64,[\w+/=]+",
    r"(?i)(?<![\w+/-])[\w+/-]*(example|placeholder|abcdefgh|01234567)[\w+/-]*",
)

# Characters of context on each side of a candidate to search for allow-list matches.
_ALLOW_LIST_CONTEXT_CHARS = 32

_TRANSITION_PATTERN = re.compile(r"[a-z](?=[A-Z\d])|[A-Z](?=\d)|\d(?=[A-Za-z])")

# Character types in keys (lowercase, uppercase, digit, symbol) and the size of each in an alphabet.
_SMALL, _CAPITAL, _DIGIT, _SIGN = range(4)
_CHAR_TYPE_SIZES = 26, 26, 10, 2

# Approximate probabilities of the next character type in words and identifiers: after each type,
# and after two uppercase letters.
_CHAR_TYPE_TRANSITIONS = (
    (0.82, 0.08, 0.015, 0.085),
    (0.72, 0.22, 0.02, 0.04),
    (0.08, 0.06, 0.64, 0.22),
    (0.55, 0.28, 0.12, 0.05),
)
_TRANSITIONS_AFTER_CAPITALS = 0.05, 0.83, 0.015, 0.105

# Approximate letter frequencies in European languages, and the probability of a vowel given the
# number of preceding consonants.
_VOWEL_FREQUENCIES = dict(zip("aeiouy", (85, 130, 72, 65, 42, 12)))
_CONSONANT_FREQUENCIES = dict(
    zip("nrstldcmhp", (75, 66, 68, 72, 46, 44, 34, 28, 28, 22))
)
_CONSONANT_FREQUENCIES |= dict(zip("gbfvkwzjxq", (18, 16, 16, 13, 11, 10, 6, 3, 3, 3)))
_LETTER_PROBS = {
    letter: n / sum(freqs.values())
    for freqs in (_VOWEL_FREQUENCIES, _CONSONANT_FREQUENCIES)
    for letter, n in freqs.items()
}
_NEXT_VOWEL_PROBS = 0.18, 0.6, 0.72

# A consonant that follows a group's first letter is one of its other letters half of the time.
_CONSONANT_CLUSTERS = {
    group[0]: group[1:]
    for group in "chkt fft ghr lld mbmp ndgt pfhr scst thrst".split()
}

# Minimum log2 odds that a substring is a random key rather than words.
_KEY_LOG_ODDS_THRESHOLD = 6

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def sliding_entropy(string: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window from left to right.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step
    updates only two counts, so it takes constant time.
    """
    if len(string) < window:
        return
    c_log_c = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts = Counter(string[:window])
    total = sum(c_log_c[count] for count in counts.values())
    yield (c_log_c[window] - total) / window
    for outgoing, incoming in zip(string, string[window:]):
        counts[outgoing] -= 1
        total += c_log_c[counts[outgoing]] - c_log_c[counts[outgoing] + 1]
        counts[incoming] += 1
        total += c_log_c[counts[incoming]] - c_log_c[counts[incoming] - 1]
        yield (c_log_c[window] - total) / window


def _transition_rate(string: str) -> float:
    """Return the rate of character-type transitions, which are rare in ordinary words."""
    return len(_TRANSITION_PATTERN.findall(string)) / len(string)


def _key_log_odds(string: str) -> float:
    """Return the log2 odds that a string is random over its character types rather than words."""
    bits = 0.0
    char_types = []
    n_consonants = 0
    type_probs = _CHAR_TYPE_TRANSITIONS[_SIGN]
    for character, (prev_letter, letter) in zip(string, pairwise(f" {string.lower()}")):
        if char_prob := _LETTER_PROBS.get(letter):
            char_type = _CAPITAL if character.isupper() else _SMALL
            is_vowel = letter in _VOWEL_FREQUENCIES
            vowel_prob = _NEXT_VOWEL_PROBS[min(n_consonants, 2)]
            if not is_vowel and (successors := _CONSONANT_CLUSTERS.get(prev_letter)):
                char_prob = (char_prob + (letter in successors) / len(successors)) / 2
            char_prob *= vowel_prob if is_vowel else 1 - vowel_prob
            n_consonants = 0 if is_vowel else n_consonants + 1
        else:
            char_type = _DIGIT if character.isdigit() else _SIGN
            char_prob = 1 / _CHAR_TYPE_SIZES[char_type]
            n_consonants = 0
        bits -= math.log2(type_probs[char_type] * char_prob)
        char_types.append(char_type)
        type_probs = (
            _TRANSITIONS_AFTER_CAPITALS
            if char_types[-2:] == [_CAPITAL] * 2
            else _CHAR_TYPE_TRANSITIONS[char_type]
        )
    # Assume the full alphabet for digit-only strings, which are just numbers, and for strings with
    # symbols, which only mixed-case alphabets include.
    alphabet_types = (
        {*char_types}
        if {_SMALL, _CAPITAL} & {*char_types} and _SIGN not in char_types
        else range(4)
    )
    return bits - len(string) * math.log2(
        sum(_CHAR_TYPE_SIZES[char_type] for char_type in alphabet_types)
    )


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and the entropy threshold at which a ``window`` of it counts as random.

    Long words and identifiers have high entropy too. A span must therefore also switch between
    digits and letters, or from lowercase to uppercase, at a rate of at least ``min_switches``; or
    else be improbable as words, which catches letter-only keys.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_switches: float

    def random_stretches(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, int]]:
        """Yield key-like spans of ``text[start:end]``, merging overlapping high-entropy windows."""
        for run in re.compile(f"[{self.alphabet}]{{{self.window},}}").finditer(
            text, start, end
        ):
            spans: list[list[int]] = []
            for offset, entropy in enumerate(
                sliding_entropy(run[0], self.window), run.start()
            ):
                if entropy < self.min_bits:
                    continue
                if spans and offset <= spans[-1][1]:
                    spans[-1][1] = offset + self.window
                else:
                    spans.append([offset, offset + self.window])
            for span_start, span_end in spans:
                candidate = text[span_start:span_end]
                if (
                    _transition_rate(candidate) >= self.min_switches
                    or _key_log_odds(candidate) >= _KEY_LOG_ODDS_THRESHOLD
                ):
                    yield span_start, span_end


# About 99% of random windows from each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 2.95, 0.15),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.5, 0.05),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 20, 3.6, 0.25),
    CharacterClass("entropy_base36", "a-z0-9", 20, 3.2, 0.25),
    CharacterClass("entropy_base36", "A-Z0-9", 20, 3.2, 0.25),
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets that match known patterns, plus high-entropy strings that those don't cover.

    The allow-list suppresses only high-entropy spans, when they lie inside one of its matches.
    Matches of known patterns are always reported.

    An assignment's span covers only its value, so that redaction preserves the name. With
    ``whole_matches`` it runs from the name through the value.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array of (``kind``, ``start``, ``end``), by start and then detection order."""
        return map_texts(
            lambda texts: pa.array(
                [self.scan(value) for value in texts.to_pylist()], _SPANS_TYPE
            ),
            "array<struct<kind: string, start: bigint, end: bigint>>",
            text,
        )

    def redacted(self, text: Column | str = "text", mark: str = "[SECRET]") -> Column:
        """Replace each group of overlapping spans in the text with a single ``mark``."""

        def redact(value: str) -> str:
            parts, cursor = [], 0
            for _, start, end in self.scan(value):
                if start >= cursor:
                    parts += [value[cursor:start], mark]
                cursor = max(cursor, end)
            return "".join(parts) + value[cursor:]

        return map_texts(
            lambda texts: pa.array(map(redact, texts.to_pylist()), texts.type),
            "string",
            text,
        )

    def scan(self, text: str) -> list[Span]:
        """Return the spans of the secrets in a single text."""
        spans, covered = [], bytearray(len(text))
        for kind, pattern, min_length in _SECRET_PATTERNS:
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if end - start >= min_length:
                    spans.append(
                        (kind, match.start() if self.whole_matches else start, end)
                    )
                    covered[start:end] = b"\1" * (end - start)
        for kind, start, end in self._random_spans(text):
            if covered.find(0, start, end) >= 0:
                spans.append((kind, start, end))
                covered[start:end] = b"\1" * (end - start)
        return sorted(spans, key=lambda span: span[1])

    def _random_spans(self, text: str) -> Iterator[Span]:
        """Find candidate strings in one pass, then test each character class on those only."""
        if not self.classes:
            return
        alphabet = "".join(char_class.alphabet for char_class in self.classes)
        min_window = min(char_class.window for char_class in self.classes)
        for candidate in re.finditer(
            f"(?<![{alphabet}])[{alphabet}]{{{min_window},}}", text
        ):
            spans = [
                (char_class.kind, *span)
                for char_class in self.classes
                for span in char_class.random_stretches(text, *candidate.span())
            ]
            allowed_spans = (
                self._allowed_around(text, *candidate.span()) if spans else []
            )
            for kind, start, end in spans:
                if not any(
                    left <= start and end <= right for left, right in allowed_spans
                ):
                    yield kind, start, end

    def _allowed_around(self, text: str, start: int, end: int) -> list[tuple[int, int]]:
        left = max(start - _ALLOW_LIST_CONTEXT_CHARS, 0)
        right = end + _ALLOW_LIST_CONTEXT_CHARS
        patterns = map(re.compile, self.allow_list)
        return [
            match.span()
            for pattern in patterns
            for match in pattern.finditer(text, left, right)
        ]
