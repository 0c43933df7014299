"""Classify the characters in UTF-8 bytes as letters, numbers, whitespace or other."""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

LETTER, NUMBER, OTHER, SPACE, _UNKNOWN = range(5)


class CharacterClassCache:
    """Lazily populated cache of character classes, keyed by code point.

    Unicode adds letters every year, and libraries support different versions. Classifying each
    uncached character with the ``tokenizers`` package keeps the classes consistent with it.
    """

    def __init__(self) -> None:
        self._splitter = ByteLevel(add_prefix_space=False)
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn(np.arange(0x80))

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = data[starts].astype(np.int64) & (0x7F >> width)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            self._learn(np.unique(code_points[self._classes[code_points] == _UNKNOWN]))
            for offset in range(width):
                classes[starts + offset] = self._classes[code_points]
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        for code_point in code_points.tolist():
            self._classes[code_point] = SPACE
            for char_class, probe_char in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
                if (
                    len(self._splitter.pre_tokenize_str(probe_char + chr(code_point)))
                    == 1
                ):
                    self._classes[code_point] = char_class
                    break
