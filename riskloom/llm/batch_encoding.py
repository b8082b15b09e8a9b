"""Batch text encoding with the ``tokenizers`` library inside a Spark task."""

import os
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from riskloom.llm.arrays import lengths_to_offsets, pack_rows, split_words, unpack_rows
from riskloom.llm.tasks import WordCache

_WORDS_PER_CALL = 256
_SEPARATOR = " \x01 "
# Latin, Greek and Cyrillic letters. Unicode normalization never composes these with an adjacent letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark gives a task one core, so the library's own threads would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_encoder(tokenizer: Tokenizer) -> Callable:
    """Return a function that encodes texts as a ragged array of token ids."""

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    return encode


def word_encoder(tokenizer: Tokenizer) -> Callable:
    """Like ``text_encoder``, but cache the ids per word and tokenize only the cache misses."""
    cache = WordCache(_with_letter_fast_path(tokenizer, _make_word_encoder(tokenizer)))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = split_words(_separate_punctuation(texts))
        ids, word_offsets = unpack_rows(cache(words), "<u4")
        return ids, word_offsets[offsets]

    return encode


def _make_word_encoder(tokenizer: Tokenizer) -> Callable:
    """Return a function that encodes each word as packed token ids."""

    def tokenize(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if (
        tokenize("etc., \t\n\v\f\rto") != [*chain(*map(tokenize, ["etc", ".,", "to"]))]
        or len(tokenize(_SEPARATOR)) != 1
    ):
        raise ValueError("This tokenizer cannot be applied word by word")
    [separator_id] = tokenize(_SEPARATOR)

    def encode_words(words: pa.BinaryArray) -> pa.BinaryArray:
        # Encode each batch in one call, delimited by a control character. If a word contains that
        # character, fall back to one call per word.
        ids = [np.empty(0, "<u4")]
        lengths = [np.empty(0, np.int64)]
        for batch in batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            batch_ids = np.array(tokenize(_SEPARATOR.join([*batch, ""])), "<u4")
            word_ends = np.flatnonzero(batch_ids == separator_id)
            if len(word_ends) == len(batch):
                ids.append(np.delete(batch_ids, word_ends))
                lengths.append(np.diff(word_ends, prepend=-1) - 1)
            else:
                ids_per_word = [np.array(tokenize(word), "<u4") for word in batch]
                ids += ids_per_word
                lengths.append(list(map(len, ids_per_word)))
        return pack_rows(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    return encode_words


def _with_letter_fast_path(tokenizer: Tokenizer, fallback: Callable) -> Callable:
    """Wrap ``fallback`` with a fast path that passes letter-only words directly to the tokenizer's model.

    Normalization and pre-tokenization cost more than merging, and for these words they reduce to a
    per-letter mapping. The model must have an end-of-word suffix; otherwise ``fallback`` encodes every word.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    translations = _build_letter_translation_table(tokenizer)
    if not (suffix and translations):
        return fallback
    bpe_tokenizer = Tokenizer(tokenizer.model)
    letters = "".join(map(chr, translations))
    bpe_tokenizer.pre_tokenizer = WhitespaceSplit()
    word_end_ids = np.array(
        [
            token_id
            for token, token_id in bpe_tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    )

    def encode_alpha_words(words: pa.BinaryArray) -> pa.BinaryArray:
        batches = batched(
            words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        encoded = (
            bpe_tokenizer.encode_batch_fast([" ".join(batch).translate(translations)])[
                0
            ].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return pack_rows(
            ids, np.append(0, np.flatnonzero(np.isin(ids, word_end_ids)) + 1)
        )

    def encode_words(words: pa.BinaryArray) -> pa.BinaryArray:
        is_alpha = pc.match_substring_regex(
            words.cast(pa.string()), f"^[{letters}]+$"
        ).to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                encode_alpha_words(words.filter(is_alpha)),
                fallback(words.filter(~is_alpha)),
            ]
        )
        return encoded.take(
            np.where(is_alpha, is_alpha.cumsum(), is_alpha.sum() + (~is_alpha).cumsum())
            - 1
        )

    sample_words = pa.array([letters, *letters], pa.binary())
    return (
        encode_words
        if encode_alpha_words(sample_words) == fallback(sample_words)
        else fallback
    )


def _build_letter_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map code points to their normalized, pre-tokenized form, for letters that never split a word."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        normalizer is None
        or pre_tokenizer is None
        or any(token.content.isalpha() for token in added_tokens.values())
    ):
        return {}
    splits = {
        letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
        for letter in _LETTERS
    }
    return {
        ord(letter): pieces[0][0][1:-1]
        for letter, pieces in splits.items()
        if len(pieces) == 1
    }


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase ASCII letter and a following period or comma.

    This avoids caching "word", "word." and "word," as three separate entries.
    """
    data, offsets = unpack_rows(texts)
    pos = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    pos = pos[(data[pos - 1] >= ord("a")) & (data[pos - 1] <= ord("z"))]
    return pack_rows(
        np.insert(data, pos, ord(" ")), offsets + np.searchsorted(pos, offsets)
    ).view(pa.string())
