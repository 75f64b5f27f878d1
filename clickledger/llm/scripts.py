"""Unicode script lookup by code point range, and tokenization into single-script words."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from clickledger.llm import ragged

# Inclusive code point ranges of each script's Unicode blocks. Unlisted letters share one script ID.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
# IDs of listed scripts start at 2. ID 1 is for unlisted letters, and 0 for everything else.
NUM_SCRIPT_IDS = len(SCRIPT_RANGES) + 2


def split_words_by_script(texts: pa.Array) -> ragged.Words:
    """Split texts into lowercase UTF-32 words, each a run of letters and marks of one script.

    The returned `starts` are code point offsets into the batch.
    """
    data, _ = ragged.flatten_bytes(pc.utf8_lower(texts))
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return ragged.split_runs(code_points, script_table().take(code_points), offsets)


@cache
def script_table() -> np.ndarray:
    """Return a lookup table from code point to script ID."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * _code_points(r"[\p{L}\p{M}]+")


@cache
def letter_table() -> np.ndarray:
    """Return a boolean lookup table marking the code points that are letters."""
    return _code_points(r"\p{L}+")


def _code_points(pattern: str) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(
        pattern, str(code_points, "utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask
