"""Vectorised tokenisation of text batches into word offsets and case-insensitive hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from creelhouse.llm.arrays import (
    SpanHasher,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

# Maps a character to its class. A word is a run of a single class; class 0 marks separators.
CharacterKind = Callable[[str], int]


def letters(character: str) -> int:
    return character.isalpha()


def non_spaces(character: str) -> int:
    return not character.isspace()


def letters_and_digits(character: str) -> int:
    return character.isalnum()


def words_and_punctuation(character: str) -> int:
    return 0 if character.isspace() else 1 if character.isalnum() else 2


class Words:
    """The word tokens of ``texts``, in order.

    ``starts`` and ``ends`` are offsets into the texts joined and padded with spaces. ``hash``
    accepts any such offsets and treats every separator as a space. ``owners`` holds the text index
    of each word, and ``counts`` the number of words in each text.
    """

    def __init__(self, texts: Sequence[str], classify_char: CharacterKind) -> None:
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, np.uint32).astype(np.intp)
        histogram = np.bincount(code_points)
        classes = np.zeros(len(histogram), np.uint8)
        lowercased = np.zeros(len(histogram), np.uint64)
        for code_point in np.flatnonzero(histogram).tolist():
            classes[code_point] = char_class = classify_char(chr(code_point))
            lowercased[code_point] = ord(
                chr(code_point).lower()[0] if char_class else " "
            )

        classes = classes[code_points]
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        start_indices = np.flatnonzero(classes[boundaries])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.hash = SpanHasher(mix64(lowercased)[code_points])
        padded_lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.counts = np.diff(
            self.starts.searchsorted(lengths_to_offsets(padded_lengths))
        )
        self.owners = lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return self.hash(self.starts, self.ends)
