"""Synthetic text generation and pure Python helpers for brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "tré", "Bo", "vü", "ra", "zen", "di", "po")


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    syllable_counts = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts."""
    assert Counter(map(tuple, actual.collect())) == Counter(expected)
