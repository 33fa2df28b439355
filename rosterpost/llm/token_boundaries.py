"""Find boundaries where a text can be split without changing its tokenization.

A boundary finder takes the concatenated UTF-8 bytes of a batch of texts and their bounds, and returns
ascending split offsets within the texts.
"""

import sys
from collections.abc import Callable, Iterable, Sized
from itertools import pairwise

import numpy as np

BoundaryFinder = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Lead bytes of the UTF-8 blocks that contain non-ASCII whitespace, mapped to their sequence length.
_SPACE_BLOCKS = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3, 0xEF: 3}
# One sample per class: letter, digit, symbol. A character takes the class of the sample it forms a
# single pre-token with, and otherwise counts as whitespace.
_CHAR_CLASSES = "a1!"
_WHITE_SPACE = len(_CHAR_CLASSES)
_UNCLASSIFIED = -1


def nowhere(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return no boundaries, for vocabularies whose tokens can span any position."""
    return np.zeros(0, np.int64)


def lone_spaces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offset of each space between two characters of the same text that cannot be whitespace."""
    is_non_space = (data > 0x20) & (data != 0x7F)
    for lead_byte, length in _SPACE_BLOCKS.items():
        is_non_space[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == ord(" ")) & is_non_space[:-2] & is_non_space[2:]
    is_boundary[bounds] = is_boundary[bounds - 1] = False
    return np.flatnonzero(is_boundary)


class CharClassBoundaries:
    """Find boundaries after each run of letters, digits or symbols, where byte-level BPE always starts a new token.

    This also splits texts without spaces, such as Japanese, tables and minified code. Characters are
    classified with the tokenizer's own ``split`` to keep Unicode handling consistent. Boundaries never
    follow an apostrophe, which may start a contraction, or fall inside one of the ``special_tokens``.
    """

    def __init__(self, split: Callable[[str], Sized], special_tokens: Iterable[str]):
        self._split = split
        self._kinds = np.full(sys.maxunicode + 1, _UNCLASSIFIED, np.int8)
        self._learn(np.arange(0x80))
        self._may_part = np.ones((256, 256), bool)
        self._may_part[ord("'")] = False
        for token in special_tokens:
            for prev_byte, next_byte in pairwise(token.encode()):
                self._may_part[prev_byte, next_byte] = False

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        classes = self._kinds[data]
        is_multibyte = data >= 0x80
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        classes[is_multibyte] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[:-1] != classes[1:]) & (
            classes[:-1] != _WHITE_SPACE
        )
        is_boundary[bounds] = False
        splits = np.flatnonzero(is_boundary)
        return splits[self._may_part[data[splits - 1], data[splits]]]

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNCLASSIFIED]
        ).tolist():
            matches = (
                idx
                for idx, sample in enumerate(_CHAR_CLASSES)
                if len(self._split(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _WHITE_SPACE)
