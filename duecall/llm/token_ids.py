"""Encode texts as token ids using a ``tokenizers`` JSON definition."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from duecall.llm.arrays import to_list_array

_WORD_CACHE_SIZE = 2**20
_WORDS_PER_CALL = 2048
_WHITESPACE_PROBE_TEXT = " It's two\twords,  then 12\r\n\nmore . "


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def ignores_spacing(self) -> bool:
        """Check whether a probe text gets the same ids when encoded whole and word by word."""
        per_word_ids = [
            token_id
            for word in _WHITESPACE_PROBE_TEXT.split()
            for token_id in self._ids(word)
        ]
        return self._ids(_WHITESPACE_PROBE_TEXT) == per_word_ids

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, for tokenizers that split on whitespace and discard it.

    Only about the first million words are cached, which bounds memory without affecting the output.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        if not self.ignores_spacing():
            raise ValueError(
                "This tokenizer depends on white space and cannot work word by word"
            )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_matches.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_matches.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        token_ids = pa.concat_arrays([self._word_ids, *self._encode_words(new_words)])
        if (
            len(self._words) < _WORD_CACHE_SIZE
            and token_ids.nbytes < 64 * _WORD_CACHE_SIZE
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> list[pa.ListArray]:
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words.slice(start, _WORDS_PER_CALL).to_pylist()
            tokens = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(chunk)
            )
            encoded.append(to_list_array(np.array(tokens.ids, np.uint32), counts))
        return encoded


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in this process."""
    return WordEncoder(definition) if by_word else TextEncoder(definition)
