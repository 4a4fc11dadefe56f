"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillvoice.llm.batches import (
    get_document_keys,
    split_batches,
    map_batches,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_padded_bytes,
    concat_ranges,
    split_words,
)
from tillvoice.llm.documents import DOC_KEY_SCHEMA, select_key_and_text

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMORY_BYTES = 40 << 20
_WORDS_PER_CHUNK = 200
_WORD_SEPARATOR = " ` "
_PROBE_TEXT = "  Two\twords,\n\nand.so... 34 more\x0b's \x0c\r\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into chunks of at most ``max_tokens``.

    Returns ``DOC_KEY``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (binary, see ``TOKEN_ID_DTYPE``). A null or empty text yields only ``eos_id``, and duplicate rows each get
    their own chunks. The tokenizer file uses the JSON format of the ``tokenizers`` library and is read on the driver.
    Extra columns are ignored, and empty input gives empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize(batches):
        # Workers reuse their copy of a broadcast across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _BatchEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in split_batches(batches):
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_tokens)
            row_indices = offsets_to_row_indices(lengths_to_offsets(chunk_counts))
            chunk_indices = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * max_tokens, max_tokens
            )
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(ids),
            ]
            yield {
                **get_document_keys(batch, row_indices),
                "piece": chunk_indices,
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(row_indices), buffers
                ),
            }

    texts_df = select_key_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_batches(
        texts_df,
        tokenize,
        f"{DOC_KEY_SCHEMA}, piece int, start long, length long, ids binary",
    )


class _BatchEncoder:
    """Encodes batches of texts into token ids.

    If a probe text shows that the tokenizer encodes words and trailing punctuation independently and discards
    whitespace, each distinct word is encoded only once and its ids are reused.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self._encode_text(_WORD_SEPARATOR)
        words, _ = _split_words_and_punctuation(pa.array([_PROBE_TEXT]))
        per_word_ids = np.concatenate(
            [self._encode_text(word) for word in words.to_pylist()]
        )
        self._by_word = len(self._divider_ids) == 1 and np.array_equal(
            self._encode_text(_PROBE_TEXT), per_word_ids
        )
        # Word cache: the words seen so far, their concatenated token ids, and per-word offsets into those ids.
        self._words = pa.array([], pa.large_string())
        self._ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets into them."""
        if not self._by_word:
            ids, lengths = self._encode_apart(texts)
            return ids, lengths_to_offsets(lengths)
        words, word_offsets = _split_words_and_punctuation(texts)
        dict_encoded = words.dictionary_encode()
        ids, starts, lengths = self._look_up(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        return (
            ids[concat_ranges(starts[word_indices], lengths[word_indices])],
            lengths_to_offsets(lengths[word_indices])[word_offsets],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct word's start and length in it, encoding any cache misses."""
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        chunks = [
            self._encode_words(misses[start : start + _WORDS_PER_CHUNK])
            for start in range(0, len(misses), _WORDS_PER_CHUNK)
        ]
        ids = np.concatenate([self._ids, *(ids for ids, _ in chunks)])
        offsets = lengths_to_offsets(
            np.concatenate(
                [np.diff(self._offsets), *(lengths for _, lengths in chunks)]
            )
        )
        # Frequent words are cached early, so a full cache stops growing rather than evicting entries.
        if (
            self._words.nbytes + misses.nbytes + ids.nbytes + offsets.nbytes
            <= _MEMORY_BYTES
        ):
            self._words, self._ids, self._offsets = (
                pa.concat_arrays([self._words, misses]),
                ids,
                offsets,
            )
        # Growing arrays cannot reuse the smaller blocks freed earlier, so return those to the OS.
        pa.default_memory_pool().release_unused()
        return (
            ids,
            offsets[cache_indices],
            offsets[cache_indices + 1] - offsets[cache_indices],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one delimited string, since a call's overhead is as costly as encoding a word.

        Falls back to one call per word if any word contains the separator.
        """
        ids = self._encode_text(
            _WORD_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        )
        is_separator = ids == self._divider_ids[0]
        if is_separator.sum() != len(words):
            return self._encode_apart(words)
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def _encode_apart(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated token ids and per-text token counts."""
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )


def _split_words_and_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``split_words``, but also split before a comma or period that follows a lowercase ASCII letter."""
    data, offsets = to_padded_bytes(texts, before=b" ")
    split_points = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_points = split_points[
        (data[split_points - 1] >= ord("a")) & (data[split_points - 1] <= ord("z"))
    ]
    buffers = map(
        pa.py_buffer,
        (
            offsets + np.searchsorted(split_points, offsets),
            np.insert(data, split_points, ord(" ")),
        ),
    )
    return split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))
