"""Password strength estimation, based on Wheeler's zxcvbn (USENIX Security 2016).

An attacker tries patterns before brute force. Each substring matching a dictionary word, date,
repeat or keyboard walk costs log2 of the number of guesses its pattern needs. Dynamic programming
then finds the minimum-cost segmentation of the value into pattern matches and brute-force spans.
Runtime is linear in the length of the value.
"""

import math
import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Top entries from public lists of leaked passwords, most common first.
COMMON_PASSWORDS = """
    password 123456 qwerty admin welcome letmein monkey dragon login master abc123 iloveyou
    sunshine princess football baseball shadow superman batman trustno1 hello freedom whatever
    secret starwars michael charlie hunter summer winter spring autumn root guest test default
    changeme pass user love
""".split()
# Maps common leetspeak substitutions back to letters.
_LEET_TRANSLATION = str.maketrans("@4310$57!", "aaeiossti")
# US keyboard rows as (unshifted, shifted). Each row is offset half a key right of the one above.
_KEYBOARD_LAYOUT = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD_LAYOUT)
    for layer in layers
    for column, key in enumerate(layer)
}
_SHIFTED_KEYS = frozenset("".join(shifted for _, shifted in _KEYBOARD_LAYOUT))
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_YEARS, _DAYS, _DATE_LAYOUTS = 200, 366, 15
_DATE_PATTERNS = (
    (re.compile(rf"(?=({_YEAR}))", re.ASCII), math.log2(_YEARS)),
    *[
        (
            re.compile(r"(?=({}([-/._]?){}\2{}))".format(*parts), re.ASCII),
            math.log2(_YEARS * _DAYS * _DATE_LAYOUTS),
        )
        for year in (_YEAR, r"\d\d")
        for parts in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
    ],
)

MIN_WORD, MAX_WORD = 3, 24
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_WORD}}}?)\1++", re.DOTALL)
_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_SYMBOL_ALPHABET_SIZE = 33
# Per-segment overhead: the attacker must also guess the pattern type.
SEGMENT_BITS = math.log2(5)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessModel:
    """An attacker model whose dictionary ranks common passwords first, then ``words`` in order."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        self.words = dict.fromkeys(words)
        ranked_words = dict.fromkeys(chain(COMMON_PASSWORDS, self.words))
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}
        self._prefixes = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        return total_bits(self.segment(value))

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, from left to right."""
        matches_by_end: dict[int, list[Segment]] = {}
        for match in self.matches(value):
            matches_by_end.setdefault(match.end, []).append(match)
        bits_per_char = brute_force_bits(value)

        # cost[end] is the minimum cost of value[:end]. Brute-force cost per character is constant,
        # so the best span start stays optimal for every end until a later start becomes cheaper.
        cost, backpointers, span_start = [0.0], [None], 0
        for end in range(1, len(value) + 1):
            if (
                cost[end - 1]
                < cost[span_start] + (end - 1 - span_start) * bits_per_char
            ):
                span_start = end - 1
            span = Segment(
                "brute_force", span_start, end, (end - span_start) * bits_per_char
            )
            best = min(
                chain(matches_by_end.get(end, ()), [span]),
                key=lambda s: cost[s.start] + s.bits,
            )
            cost.append(cost[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all dictionary, date, repeat and keyboard-walk matches in ``value``."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        lower = "".join(character.lower()[0] for character in value)
        for variant in dict.fromkeys([lower, lower.translate(_LEET_TRANSLATION)]):
            for start in range(len(value)):
                for end in range(start + 1, len(value) + 1):
                    word = variant[start:end]
                    if word not in self._prefixes:
                        break
                    if word in self._ranks:
                        num_substitutions = sum(
                            a != b for a, b in zip(word, lower[start:end])
                        )
                        bits = math.log2(self._ranks[word]) + _case_bits(
                            value[start:end]
                        )
                        yield Segment("word", start, end, bits + num_substitutions)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in _REPEAT_PATTERN.finditer(value):
            unit_bits = self.bits(match[1]) - SEGMENT_BITS
            num_repeats = len(match[0]) // len(match[1])
            yield Segment("repeat", *match.span(), unit_bits + math.log2(num_repeats))


def total_bits(segments: Iterable[Segment]) -> float:
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def brute_force_bits(value: str) -> float:
    """Return the brute-force bits per character, based on the character classes in ``value``."""
    chars = set(value)
    size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return math.log2(
        size + _SYMBOL_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)) or 1
    )


def _case_bits(word: str) -> float:
    """Return the capitalisation cost: one bit for any capitals, plus position bits if irregular."""
    num_upper = sum(map(str.isupper, word))
    if word.isupper() or num_upper == 1 and word[0].isupper():
        return 1.0
    return 1 + math.log2(math.comb(len(word), num_upper)) if num_upper else 0.0


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        yield from (
            Segment("date", *match.span(1), bits) for match in pattern.finditer(value)
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by start key, length, and changes of direction or shift state."""
    positions = [_KEY_POSITIONS.get(key) for key in value]
    for start in range(len(value) - 2):
        bits = math.log2(len(_KEY_POSITIONS))
        direction = None
        for i in range(start + 1, min(start + MAX_WORD, len(value))):
            previous, current = positions[i - 1], positions[i]
            offset = (
                previous
                and current
                and (current[0] - previous[0], current[1] - previous[1])
            )
            if offset not in _ADJACENT_KEY_OFFSETS:
                break
            bits += math.log2(len(_ADJACENT_KEY_OFFSETS)) * (offset != direction)
            bits += (value[i - 1] in _SHIFTED_KEYS) != (value[i] in _SHIFTED_KEYS)
            direction, walk_length = offset, i + 1 - start
            if walk_length >= 3:
                yield Segment(
                    "keyboard_walk", start, i + 1, bits + math.log2(walk_length)
                )
