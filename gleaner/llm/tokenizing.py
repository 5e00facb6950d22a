"""Tokenizes documents and splits the token ids into pieces that each fit a training sequence.

A null or empty text produces one piece containing only the end token. Rows with null or duplicate
ids are tokenized separately. Other columns are ignored. Empty input produces empty output.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gleaner.llm.batches import (
    MEGABYTE,
    Batches,
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    bounds_to_run_ids,
    concat_ranges,
    slice_batches_by_bytes,
)
from gleaner.llm.corpus import with_doc_key
from gleaner.llm.words import split_words
from gleaner.operators.layout import repartition_if_needed

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 * MEGABYTE
_WORDS_PER_CALL = 256


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded using the ``tokenizers`` file, without adding special tokens, and
    ``end_id`` is appended. Documents longer than ``max_length`` are split into full-length pieces
    and a remainder. ``ids`` is a binary column of little-endian 32-bit integers. The tokenizer
    file has a fixed size and is broadcast.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each distinct word
    is then encoded once, which gives the same ids several times faster.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, so this dict also serves as a per-worker cache.
    state_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json, "words": []}
    )

    def tokenize(batches: Batches) -> Batches:
        worker_state = state_broadcast.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = Tokenizer.from_str(worker_state["definition"])
        tokenizer = worker_state["tokenizer"]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in slice_batches_by_bytes(batches, 4 * MEGABYTE):
            if by_word:
                ids, bounds = _encode_by_word(
                    tokenizer, batch["text"], worker_state["words"]
                )
            else:
                ids, bounds = _encode(tokenizer, batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids, np.diff(bounds) + 1, max_length
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return repartition_if_needed(
        with_doc_key(docs).select("doc_id", "text")
    ).mapInArrow(tokenize, schema)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the bounds of each text."""
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate(ids), lengths_to_bounds(list(map(len, ids)))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return each word's token ids as bytes. Words are batched to amortize per-call overhead."""
    ids = [np.zeros(0, TOKEN_ID_DTYPE)]
    word_indices = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words.slice(start, _WORDS_PER_CALL)
        encoding = tokenizer.encode(
            " ".join(batch.to_numpy(False)), add_special_tokens=False
        )
        word_ends = np.cumsum(pc.utf8_length(batch).to_numpy() + 1)
        ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        word_indices.append(
            start + np.searchsorted(word_ends, [end for _, end in encoding.offsets])
        )
    counts = np.bincount(np.concatenate(word_indices), minlength=len(words))
    return to_binary_array(np.concatenate(ids), lengths_to_bounds(counts))


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: list[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_encode``, but encode each distinct word once and cache it, up to the size limit."""
    words = split_words(texts)
    schema = pa.schema({"word": words.vocabulary.type, "ids": pa.binary()})
    cache_table = pa.Table.from_batches(cache, schema)
    vocab_index = pc.index_in(cache_table["word"], words.vocabulary)
    cached_codes = vocab_index.drop_null().to_numpy()
    new_codes = np.delete(np.arange(len(words.vocabulary)), cached_codes)
    new_words = words.vocabulary.take(new_codes)
    new_ids = _encode_words(tokenizer, new_words)
    if cache_table.nbytes < _MAX_CACHE_BYTES:
        cache.append(pa.record_batch([new_words, new_ids], schema=schema))

    ids = pa.concat_arrays(
        [*cache_table["ids"].filter(vocab_index.is_valid()).chunks, new_ids]
    )
    vocab_order = np.argsort(np.concatenate([cached_codes, new_codes]))
    data, bounds = flat_bytes(ids.take(vocab_order).take(words.codes))
    return data.view(TOKEN_ID_DTYPE), bounds[words.bounds] // TOKEN_ID_DTYPE.itemsize


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_ids: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-n_ids // max_length)
    doc_index = bounds_to_run_ids(lengths_to_bounds(n_pieces))
    piece_index = concat_ranges(0, n_pieces)
    length = np.minimum(n_ids[doc_index] - piece_index * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_length,
            "length": length,
            "ids": to_binary_array(ids, lengths_to_bounds(length)),
        }
    )
