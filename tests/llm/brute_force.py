"""Brute-force reference implementations of the operators."""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def find_true_spans(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` span of each maximal run of true flags."""
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def repeated_flags(sequences: Sequence[Sequence], window_size: int) -> list[list[bool]]:
    """Flag each symbol covered by a window that occurs more than once across all sequences."""
    window_hashes = [
        [hash(s[i : i + window_size]) for i in range(len(s) - window_size + 1)]
        for s in sequences
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    all_flags = []
    for sequence, hashes in zip(sequences, window_hashes):
        flags, span_end = [], 0
        for i in range(len(sequence)):
            if i < len(hashes) and counts[hashes[i]] > 1:
                span_end = i + window_size
            flags.append(i < span_end)
        all_flags.append(flags)
    return all_flags


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = tuple(word.lower() for word in split_words(text))
    return {words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))}


def similar_pairs(sets: Sequence[set], threshold: str) -> list[tuple[int, int]]:
    inverted_index = defaultdict(list)
    for i, elements in enumerate(sets):
        for element in elements:
            inverted_index[element].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    (numerator, denominator), sizes = Fraction(threshold).as_integer_ratio(), list(
        map(len, sets)
    )
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if denominator * n >= numerator * (sizes[a] + sizes[b] - n)
    ]


def min_connected_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
