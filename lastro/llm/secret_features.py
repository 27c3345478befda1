"""Tokenization and feature extraction (token shape, context and file type) for the secret tagger.

A token is a run of ASCII letters and digits, a run of non-ASCII characters, or one punctuation
character. Tokens with no whitespace between them form a chunk. Texts are batched into one set of
arrays, and features never cross text boundaries.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lastro.llm.arrays import run_start_mask

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

_SPACE, _WORD, _FOREIGN, _SIGN = range(4)
_LOWER, _UPPER, _DIGIT, _NOT_HEX = 1, 2, 4, 8
# All non-ASCII characters are mapped to this code.
_NON_ASCII_CODE = 128
# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _table(values_by_chars: dict[str, int]) -> np.ndarray:
    table = np.zeros(_NON_ASCII_CODE + 1, np.uint8)
    for chars, value in values_by_chars.items():
        table[list(map(ord, chars))] |= value
    return table


_CHAR_CLASSES = _table(
    {
        string.ascii_letters + string.digits: _WORD,
        "\x80": _FOREIGN,
        string.punctuation: _SIGN,
    }
)
_CHAR_FLAGS = _table(
    {
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _UPPER,
        string.digits: _DIGIT,
        string.ascii_lowercase[6:] + string.ascii_uppercase[6:]: _NOT_HEX,
    }
)


@dataclass(frozen=True)
class Tokens:
    """Parallel arrays of each token's text index, span (in code points) and features.

    ``features`` has one column per token. ``plain`` flags ordinary prose words and punctuation.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    plain: np.ndarray
    features: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize a batch of texts and return their tokens concatenated in order."""
    encoded = "\n".join(["", *texts, " " * 8]).encode("utf-32-le")
    chars = np.minimum(np.frombuffer(encoded, np.uint32), _NON_ASCII_CODE).astype(
        np.uint8
    )
    char_classes = _CHAR_CLASSES.take(chars)
    flags = _CHAR_FLAGS.take(chars)
    boundaries = np.flatnonzero(run_start_mask(char_classes) | (char_classes == _SIGN))
    non_space = np.flatnonzero(char_classes[boundaries] != _SPACE)
    starts = boundaries[non_space]
    ends = boundaries[non_space + 1]
    transitions = np.add.reduceat(
        run_start_mask(flags & 7), boundaries, dtype=np.int32
    )[non_space]
    flags = np.bitwise_or.reduceat(flags, boundaries)[non_space]
    # Require a digit so that words made only of the letters a-f are not treated as hex.
    flags[flags & _DIGIT == 0] |= _NOT_HEX

    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    features = _extract_features(chars, starts, ends, text_ids, flags, transitions)
    is_symbol = (char_classes[starts] == _SIGN) & ~np.isin(chars[starts], list(b".,!?"))
    is_plain = ~is_symbol & (flags & _DIGIT == 0) & (transitions <= 2)
    return Tokens(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        is_plain,
        features,
    )


def _extract_features(
    chars: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_ids: np.ndarray,
    flags: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return hashed feature indices, with one row per feature template.

    ``transitions`` counts each token's changes between lowercase, uppercase, digits and other
    characters, including a change at the start of the token.
    """
    first_chars = chars[starts]
    lengths = ends - starts
    indices = np.arange(len(starts))
    is_word = _CHAR_CLASSES[first_chars] == _WORD
    text_bounds = np.cumsum([0, *np.bincount(text_ids)])
    text_start = text_bounds[text_ids]
    text_end = text_bounds[text_ids + 1]

    def gather(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return ``values`` at ``positions``, or 0 for positions outside the token's own text."""
        return values.take(positions, mode="clip") * (
            (positions >= text_start) & (positions < text_end)
        )

    transition_bucket = _bucketize(transitions, 2, 3, 5, 8, 13)
    length_bucket = _bucketize(lengths, 2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48)
    gap_type = np.where(
        chars[starts - 1] == ord("\n"), 2, _CHAR_CLASSES[chars[starts - 1]] == _SPACE
    )
    coarse_shape = _combine_hashes(
        np.where(is_word, flags + np.int64(256), first_chars), gap_type
    )
    shape = _combine_hashes(coarse_shape, length_bucket, transition_bucket)

    lowercased = chars.tobytes().lower()
    leading_bytes = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=(1,))[
        starts
    ]
    prefix = leading_bytes & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    word = np.where(transitions <= 4, prefix, np.uint64(1))
    prev_word_idx = np.roll(np.maximum.accumulate(np.where(is_word, indices, -1)), 1)
    prev_word_idx[:1] = -1
    prev_word = gather(word, prev_word_idx)

    chunk_starts = np.flatnonzero(gap_type)
    chunk_ids = np.cumsum(gap_type > 0) - 1
    chunk_length_bucket = _bucketize(
        np.add.reduceat(lengths, chunk_starts), 8, 16, 24, 36, 37, 64
    )
    chunk_shape = _combine_hashes(
        chunk_length_bucket, np.maximum.reduceat(transition_bucket, chunk_starts)
    )[chunk_ids]
    file_type = _classify_file_types(text_ids, first_chars, gap_type)[text_ids]

    raw_features = [
        shape,
        gap_type,
        _combine_hashes(gap_type, flags & _DIGIT, transition_bucket > 1),
        _combine_hashes(flags, length_bucket),
        _combine_hashes(flags, transition_bucket),
        np.where(lengths < 16, word, leading_bytes & _BYTE_PREFIX_MASKS[3]),
        *(gather(shape, indices + offset) for offset in (-2, -1, 1, 2)),
        _combine_hashes(coarse_shape, gather(coarse_shape, indices - 1)),
        _combine_hashes(coarse_shape, gather(coarse_shape, indices + 1)),
        _combine_hashes(prev_word, is_word),
        _combine_hashes(prev_word, flags & _DIGIT),
        _combine_hashes(prev_word, gather(coarse_shape, indices - 1)),
        _combine_hashes(gather(prev_word, prev_word_idx), is_word),
        _combine_hashes(gather(word, indices + 1), is_word),
        _combine_hashes(prev_word[chunk_starts][chunk_ids], transition_bucket > 0),
        _combine_hashes(chunk_shape, coarse_shape),
        _combine_hashes(file_type, transition_bucket),
    ]
    features = np.empty((len(raw_features), len(starts)), np.intp)
    for template_id, value in enumerate(raw_features):
        features[template_id] = _combine_hashes(
            value, template_id
        ) * _HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
    return features


def _classify_file_types(
    text_ids: np.ndarray, first_chars: np.ndarray, gap_type: np.ndarray
) -> np.ndarray:
    """Distinguish prose from code and config by punctuation, assignment and newline rates."""
    token_counts = np.maximum(np.bincount(text_ids), 1)
    masks = (
        _CHAR_CLASSES[first_chars] == _SIGN,
        np.isin(first_chars, list(b"=:")),
        gap_type == 2,
    )
    punct_rate, assignment_rate, newline_rate = (
        np.bincount(text_ids, mask) / token_counts for mask in masks
    )
    return _combine_hashes(
        punct_rate > 0.3, assignment_rate > 0.04, newline_rate > 0.06
    )


def _bucketize(values: np.ndarray, *thresholds: int) -> np.ndarray:
    """Return each value's bucket index: the number of thresholds it meets or exceeds."""
    return np.searchsorted(thresholds, np.arange(thresholds[-1] + 1), "right").take(
        values, mode="clip"
    )


def _combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    combined = first.astype(np.uint64)
    for other in others:
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += np.asarray(other).astype(np.uint64, copy=False)
    return combined
