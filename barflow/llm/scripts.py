"""Unicode script lookup and tokenization of texts into single-script words."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from barflow.llm.arrays import lengths_to_offsets, spans

# Unicode blocks of the widely used scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)),
}
# Script IDs start at 2. ID 1 is for letters of unlisted scripts, and 0 is for non-letters.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
GRAM_LENGTHS = 4

_NUM_CODE_POINTS = 0x110000
_COMBINING_MARKS_END = 0x1800
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def get_script_table() -> np.ndarray:
    """Return a lookup table from code point to script ID. A script's combining marks count as letters."""
    table = np.ones(_NUM_CODE_POINTS, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in ranges:
            table[first : last + 1] = script_id
    is_word_char = np.char.isalpha(
        np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    )
    is_word_char[
        [
            cp
            for cp in range(_COMBINING_MARKS_END)
            if unicodedata.category(chr(cp))[0] == "M"
        ]
    ] = True
    return table * is_word_char


class TokenizedTexts:
    """A batch of texts tokenized into lowercase words (maximal runs of letters in one script).

    The tokens of text i are at indices ``bounds[i]:bounds[i + 1]``. Each has a ``start`` offset in
    its text, a ``length`` and a vocabulary ID, ``kind``. ``scripts`` maps vocabulary IDs to script IDs.
    """

    def __init__(self, texts: Sequence[str], table: np.ndarray):
        # U+0130 is the only letter that gets longer when lowercased, which would shift the offsets.
        joined = " ".join(["", *texts, ""]).replace("İ", "i").lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        script_ids = table.take(code_points)
        boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
        starts = boundaries[script_ids[boundaries] > 0]
        ends = boundaries[script_ids[boundaries - 1] > 0]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(starts, text_starts)
        self.start = starts - np.repeat(text_starts[:-1], np.diff(self.bounds))
        self.length = ends - starts

        buffers = [
            None,
            *map(
                pa.py_buffer,
                (4 * lengths_to_offsets(self.length), code_points[script_ids > 0]),
            ),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        self.kind = encoded.indices.to_numpy()
        vocab_to_token = np.empty(len(encoded.dictionary), np.int64)
        vocab_to_token[self.kind] = np.arange(len(starts))
        self.scripts = script_ids[starts[vocab_to_token]]

        # Store each distinct word once, zero-padded on both sides to mark its boundaries.
        self.padded_lengths = self.length[vocab_to_token] + 2
        self._padded = code_points[
            spans(starts[vocab_to_token] - 1, self.padded_lengths)
        ]
        offsets = lengths_to_offsets(self.padded_lengths)
        self._padded[offsets[:-1]] = self._padded[offsets[1:] - 1] = 0

    def gram_buckets(self, bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at every position of the padded vocabulary.

        N-grams that would cross into the next word are assigned bucket ``2 ** bits``.
        """
        ends = np.repeat(
            lengths_to_offsets(self.padded_lengths)[1:], self.padded_lengths
        )
        remaining = ends - np.arange(len(ends))
        hashes = np.zeros(len(ends), np.uint32)
        for offset in range(GRAM_LENGTHS):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(self._padded, -offset) + 1
            ) * _HASH_MULTIPLIER
            yield np.where(remaining > offset, hashes >> (32 - bits), 1 << bits)
