"""Vectorized pre-tokenization for byte-level BPE, which splits a whole batch of texts into words at once.

A regex engine spends most of its time allocating a string for each match. The pattern's decisions depend on at most
three adjacent characters, so array operations can find the same matches without copying any text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from sensorlens.llm.arrays import run_start_mask, flatten_bytes

# The standard GPT-2 pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Character class IDs. All other characters are class 0.
_WHITESPACE_CLASS = 1
_CHAR_CLASSES = {r"\s": _WHITESPACE_CLASS, r"\p{L}": 2, r"\p{N}": 3}


def split_words(texts: pa.Array, seams: np.ndarray | None = None) -> pa.LargeListArray:
    """Return the matches of ``SPLIT_PATTERN`` in each text as bytes. Texts must be valid UTF-8.

    ``seams`` is an optional 256 x 256 boolean lookup table of byte pairs. Matches are also split between any two
    adjacent bytes whose entry is true.
    """
    data, offsets = flatten_bytes(texts)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    char_classes = _classify_bytes(data)
    is_start = np.append(run_start_mask(char_classes), True) | is_text_boundary

    # Split the last character off each whitespace run, and attach it to the next word if it is a plain space.
    word_starts = (
        np.flatnonzero(
            (is_start & ~is_text_boundary)[1:] & (char_classes == _WHITESPACE_CLASS)
        )
        + 1
    )
    last_whitespace = word_starts - 1
    is_start[word_starts] = data[last_whitespace] != ord(" ")
    while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation_byte
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        match_ends = apostrophes + 1
        for letter in suffix:
            match_ends = match_ends[~is_text_boundary[match_ends]]
            match_ends = match_ends[data[match_ends] == letter] + 1
        is_start[match_ends - len(suffix)], is_start[match_ends] = False, True

    if seams is not None:
        is_start[1:-1] |= seams.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    starts = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return pa.LargeListArray.from_arrays(starts.searchsorted(offsets), words)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte.

    Distinct characters are classified with the tokenizers library's regex engine, because Java and Python use
    different Unicode versions than it does.
    """
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    alphabet = "".join(
        map(chr, [*range(256), *np.flatnonzero(np.bincount(code_points))])
    )
    class_lookup = np.zeros(ord(max(alphabet)) + 1, np.uint8)
    for pattern, char_class in _CHAR_CLASSES.items():
        for character, _ in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(alphabet):
            class_lookup[ord(character)] = char_class
    char_classes = class_lookup.take(data)
    char_classes[non_ascii_indices] = class_lookup[code_points].repeat(
        2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes
