r"""Pre-tokenize texts into the pieces within which byte-level BPE applies merges.

The boundaries match those of the standard byte-level tokenizer regex,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed from character classes, vectorized over a batch of texts.
"""

import re
import sys

import numpy as np
from tokenizers import Regex, normalizers

from quayside.llm.batches import Texts, concat_ranges

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Contraction suffixes (after the apostrophe) that are split into separate pieces.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = normalizers.Replace(Regex(negated_pattern), "")
        for start in range(0, len(all_chars), 2**16):
            classes[
                _code_points(
                    class_filter.normalize_str(all_chars[start : start + 2**16])
                )
            ] = char_class
    return classes


def find_piece_boundaries(
    texts: Texts, classes: np.ndarray, added_token_pattern: re.Pattern | None
) -> np.ndarray:
    """Return each piece's start offset in ``texts.data``, followed by the final end offset.

    Args:
        classes: The result of :func:`character_classes`.
        added_token_pattern: Matches the added tokens. Each match is a single piece, and the text
            on either side of it is split independently.
    """
    data = texts.data
    byte_classes = _byte_classes(texts, classes)
    added_starts, added_ends = _find_match_spans(texts, added_token_pattern)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[np.concatenate([texts.offsets, added_starts, added_ends])] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before other text; attach it to that text if a space.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    return np.flatnonzero(is_boundary)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _byte_classes(texts: Texts, classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    byte_classes = texts.classify(classes[:256].tobytes()).copy()
    positions = np.flatnonzero(texts.data >= 0x80)
    non_ascii = texts.data[positions]
    byte_classes[positions] = classes[_code_points(non_ascii.tobytes().decode())][
        np.cumsum(non_ascii >= 0xC0) - 1
    ]
    return byte_classes


def _find_match_spans(texts: Texts, pattern: re.Pattern | None) -> np.ndarray:
    """Return the start and end offsets of all matches. Matches never cross text boundaries."""
    spans = []
    if pattern and pattern.search(texts.data):
        for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
            spans += [
                match.span() for match in pattern.finditer(texts.data, start, end)
            ]
    return np.array(spans, np.int64).reshape(-1, 2).T
