"""Tokenize batches of text into integer arrays, and hash words and shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gleaner.llm.batches import lengths_to_bounds, concat_ranges


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return one hash per token. Hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and their offsets per text.

        A text with at least one but fewer than ``size`` words yields one shingle of all its words.
        """
        n_words = np.diff(self.bounds)
        counts = np.maximum(n_words - size + 1, n_words > 0)
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], size), 0)
        hashes = np.zeros(len(padded) - size, np.uint64)
        for shift in range(size):
            hashes = mix64(hashes + padded[shift : shift - size])
        return hashes[
            concat_ranges(lengths_to_bounds(n_words + size)[:-1], counts)
        ], lengths_to_bounds(counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on runs of ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    bounds = lengths_to_bounds(non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))
