"""Brute-force, single-machine reference implementations of the operators."""

import re
from collections.abc import Callable, Sequence
from itertools import combinations


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct word n-grams as tuples of words."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[tuple[int, int]]:
    """Return each item's connected component label (the lowest index in the component) and its degree."""
    labels, degrees = list(range(len(items))), [0] * len(items)
    for left, right in combinations(range(len(items)), 2):
        if has_edge(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted((labels[left], labels[right]))
            if low != high:
                labels = [low if label == high else label for label in labels]
    return list(zip(labels, degrees))
