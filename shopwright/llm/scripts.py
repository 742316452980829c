"""Tokenizes text into words, defined as runs of letters from the same Unicode script."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shopwright.llm.arrays import Ragged

# Unicode scripts that get their own code. All other letters map to OTHER_SCRIPT.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
NO_LETTER, MARK, OTHER_SCRIPT, FIRST_SCRIPT = range(4)
SCRIPT_CODES = FIRST_SCRIPT + len(SCRIPTS)


@dataclass(frozen=True)
class LetterWords:
    """Words extracted from a block of texts. `starts` and `ends` are code point offsets within each word's text."""

    words: Ragged
    vocabulary: Ragged
    starts: np.ndarray
    ends: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script code using Unicode character properties."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = [
        r"\p{M}",
        r"\p{L}",
        *(rf"[\p{{Script={name}}}&&\p{{L}}]" for name in SCRIPTS),
    ]
    script_table = np.zeros(len(all_chars), np.uint8)
    for code, char_class in enumerate(char_classes, MARK):
        for match in regex.finditer(f"{char_class}+", all_chars, regex.V1):
            script_table[match.start() : match.end()] = code
    return script_table


def extract_letter_words(texts: pa.Array, script_table: np.ndarray) -> LetterWords:
    """Extract lowercase words from `texts` as indices into a vocabulary of code point sequences.

    Combining marks inherit the script of their base character.
    """
    padded_texts = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    code_points = np.frombuffer(
        Ragged.from_bytes(padded_texts).values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    text_offsets = Ragged.from_lengths(
        code_points, pc.utf8_length(padded_texts).to_numpy()
    ).offsets
    scripts = script_table[code_points]
    marks = np.flatnonzero(scripts == MARK)
    scripts[marks] = scripts[
        np.maximum.accumulate(np.where(scripts[marks - 1] == MARK, 0, marks - 1))
    ]

    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[scripts[boundaries] != NO_LETTER]
    ends = boundaries[scripts[boundaries - 1] != NO_LETTER]
    encoded = (
        Ragged.from_lengths(code_points[scripts != NO_LETTER], ends - starts)
        .to_bytes()
        .dictionary_encode()
    )
    words = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets))
    text_starts = np.repeat(text_offsets[:-1] + 1, words.lengths)
    return LetterWords(
        words,
        Ragged.from_bytes(encoded.dictionary, np.uint32),
        starts - text_starts,
        ends - text_starts,
    )
