"""Encode text with a tokenizer from the ``tokenizers`` library, at a fraction of its usual cost per text."""

import re
from functools import cached_property
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tunelift.llm.batches import to_list_array, slice_by_size
from tunelift.llm.words import WordCache, split_words

# Limit the input per call: the tokenizer uses a few hundred bytes of memory per byte of text.
_BYTES_PER_CALL = 2**14

# A plain word is a sequence of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*$"


class TextEncoder:
    """Encodes texts to token ids using a tokenizer JSON file, without adding special tokens.

    With ``word_by_word``, each distinct word is encoded once, which is many times faster. The ids only match if
    the tokenizer splits on whitespace and discards it; a tokenizer that fails a basic check of this is rejected.

    The library spends most of its time on normalization and pre-tokenization. If probing shows that these steps map
    plain words letter by letter and split off their punctuation, such words go directly to the tokenizer's model.
    """

    def __init__(self, path: str, word_by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = word_by_word
        if word_by_word:
            tokenizer = Tokenizer.from_str(self._definition)
            text = " It's a test,\n\nof  2 lines.\t"
            text_encoding, *word_encodings = tokenizer.encode_batch(
                [text, *text.split()], add_special_tokens=False
            )
            if text_encoding.ids != [
                token_id for encoding in word_encodings for token_id in encoding.ids
            ]:
                raise ValueError(
                    f"{path} does not encode words independently of the white space around them"
                )
            self._spelling = _build_character_map(tokenizer)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of ids, treating null as empty."""
        if self._word_by_word:
            return self._known_words.encode(*split_words(texts))
        return self._encode_in_full(texts.fill_null(""))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_words(self) -> WordCache:
        if not self._spelling:
            return WordCache(self._encode_in_full)
        letters_cache = WordCache(self._encode_letters)
        remainder_cache = WordCache(self._encode_in_full)

        def encode_words(words: pa.Array) -> pa.ListArray:
            is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
            ones = np.ones(len(words), np.intp)
            letter_ids = letters_cache.encode(
                pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), ""), ones
            )
            remainder_ids = remainder_cache.encode(
                pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words), ones
            )
            interleaved = pa.concat_arrays([letter_ids, remainder_ids]).take(
                np.arange(2 * len(words)).reshape(2, -1).T.ravel()
            )
            return pa.ListArray.from_arrays(
                interleaved.offsets[::2], interleaved.values
            )

        return WordCache(encode_words)

    def _encode_in_full(self, texts: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for chunk in slice_by_size(texts, _BYTES_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return to_list_array(np.array(ids, np.int32), lengths)

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        normalized = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spelling)
            .split(" ")
        )
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


def _build_character_map(tokenizer: Tokenizer) -> list[str] | None:
    """Return each letter's preprocessed form, indexed by code point, or None if preprocessing is context-dependent."""

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        set(content) <= set(_LETTERS + _PUNCTUATION) for content in added_tokens
    ):
        return None
    char_map = [
        "".join(preprocess(char)) if char in _LETTERS else char
        for char in map(chr, range(256))
    ]
    probes = [
        *((left + right, "") for left, right in product(_LETTERS, repeat=2)),
        *product(_LETTERS, _PUNCTUATION),
    ]
    is_valid = all(
        preprocess(word + suffix) == [word.translate(char_map), *preprocess(suffix)]
        for word, suffix in probes
    )
    return char_map if is_valid else None
