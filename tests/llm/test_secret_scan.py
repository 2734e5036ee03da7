"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
from functools import cache

import pytest

from sluiceway.llm import guessing, queries
from tests.llm.samples import table

MODEL = guessing.GuessModel(["correct", "horse", "required", "your", "here"])
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("value", "kinds"),
    [
        ("correcthorse", ["word", "word"]),
        ("P@ssw0rd1987", ["word", "date"]),
        ("Horse24.12.1999", ["word", "date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("zxcvbnm,", ["keyboard_walk"]),
        (
            "dragonQ8#kL1qaz2wsx",
            ["word", "brute_force", "keyboard_walk", "keyboard_walk"],
        ),
        ("", []),
    ],
)
def test_each_pattern_is_recognised(value, kinds):
    assert [segment.kind for segment in MODEL.segment(value)] == kinds


def test_segmentation_has_minimum_bit_cost():
    rng = random.Random(4)
    for _ in range(300):
        value = "".join(
            rng.choices(["horse", "1999", "asdf", "zz", "Q", "7", "#", "pass"], k=5)
        )
        matches = list(MODEL.matches(value))

        @cache
        def compute_min_bits(start: int) -> float:
            candidates = [(m.end, m.bits) for m in matches if m.start == start] + [
                (end, (end - start) * guessing.brute_force_bits(value))
                for end in range(start + 1, len(value) + 1)
            ]
            return min(
                (
                    b + guessing.SEGMENT_BITS + compute_min_bits(e)
                    for e, b in candidates
                ),
                default=0,
            )

        assert MODEL.bits(value) == pytest.approx(compute_min_bits(0))
