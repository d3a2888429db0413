"""Encode texts as token ids using the `tokenizers` library."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rentlens.llm.arrays import to_binary_array, sizes_to_offsets
from rentlens.llm.words import WHITESPACE_SPLIT_TABLE, Words, iter_text_chunks

MAX_CACHED_WORDS = 2_000_000

_PROBE_TEXT = " It's  A <b>tëst</b>:\t12 345,\r\n\nThe (Über-all)\v\u0301x\fΣΑΣ 漢字 ... 's, Word, e.g. it's. 🙂 End."
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, ".,")
)
_LOWER_CASE_BIT = 0x20


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the words and the word count per text."""
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    return (
        to_binary_array(words.data, np.append(words.starts, len(words.data))),
        words.counts,
    )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like `_words`, but lowercase initial capitals and split off trailing periods and commas to reduce cardinality."""
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    data, starts = words.data, words.starts
    data[
        starts[_IS_LETTER[data[starts]] & _IS_LETTER[data[starts + 1]]]
    ] |= _LOWER_CASE_BIT
    has_trailing_punct = (
        _IS_STOP[data[words.ends - 1]] & _IS_LETTER[data[words.ends - 2]]
    )
    space_idx = words.ends[has_trailing_punct]
    data[space_idx - 1], data[space_idx] = data[space_idx], data[space_idx - 1]
    offsets = np.sort(np.concatenate([starts, space_idx, [len(data)]]), kind="stable")
    return to_binary_array(data, offsets), words.counts + np.bincount(
        words.texts[has_trailing_punct], minlength=len(texts)
    )


class Encoder:
    """Encodes texts without truncation or added special tokens.

    Many tokenizers drop whitespace and encode each word independently, and some are case-insensitive. A probe text
    detects this behavior. Where it applies, each distinct word is encoded once and cached in the worker process.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join([_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)])]
        )

        def encode_flat(texts: pa.Array) -> list[int]:
            strings = texts.cast(pa.large_string()).to_pylist()
            return [
                token_id
                for text in strings
                for token_id in self._tokenizer.encode(
                    text, add_special_tokens=False
                ).ids
            ]

        compatible_splitters = (
            split
            for split in (_split_normalized_words, _words)
            if encode_flat(split(probe)[0]) == encode_flat(probe)
        )
        self._split = next(compatible_splitters, None)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded_chunks = [self._ids[:0]]
        for chunk in iter_text_chunks(texts):
            strings = texts[chunk].cast(pa.large_string()).fill_null("").to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            encoded_chunks.append(
                pa.LargeListArray.from_arrays(
                    sizes_to_offsets([len(text_ids) for text_ids in ids]), flat_ids
                )
            )
        return pa.concat_arrays(encoded_chunks)

    def _coded(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, tuple[np.ndarray, ...]]:
        """Return the dictionary-encoded words and, for each chunk, the word count per text."""
        words, word_counts = zip(
            *(self._split(texts[chunk]) for chunk in iter_text_chunks(texts)),
            strict=True,
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        return (
            dict_encoded.combine_chunks()
            if len(dict_encoded)
            else words[0].dictionary_encode()
        ), word_counts

    def _encode_distinct(self, words: pa.Array) -> pa.LargeListArray:
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        # Arrow's memory pool would otherwise retain the memory freed by large arrays from earlier steps.
        pa.default_memory_pool().release_unused()
        cache_idx = np.full(len(words), -1)
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. A null text produces an empty list."""
        if not self._split:
            return self._encode_each(texts)
        dict_encoded, word_counts = self._coded(texts)
        ids = self._encode_distinct(dict_encoded.dictionary)
        encoded_chunks = []
        for offset, counts in zip(
            sizes_to_offsets([counts.sum() for counts in word_counts]), word_counts
        ):
            ids_by_word = ids.take(dict_encoded.indices.slice(offset, counts.sum()))
            encoded_chunks.append(
                pa.LargeListArray.from_arrays(
                    ids_by_word.offsets.take(sizes_to_offsets(counts)),
                    ids_by_word.values,
                )
            )
        return pa.concat_arrays(encoded_chunks)
