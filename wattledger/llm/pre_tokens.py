"""Split text into pre-tokens, which byte-level BPE encodes independently.

Regex engines use different Unicode versions, so they disagree on whether thousands of recently
added characters are letters or digits. Token ids must match tiktoken's, so the character classes
are derived from its regex engine and written into the pattern as explicit ranges.
"""

import re
from functools import cache

import numpy as np
import tiktoken

# The split pattern used with the public byte-level rank files, and its character classes.
PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
)
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "s": r"\s"}

_END_OF_BASIC_PLANE = 0x10000
_END_OF_UNICODE = 0x110000
_FIRST_SURROGATE = 0xD800
_END_OF_SURROGATES = 0xE000


def pre_tokenise(text: str) -> list[str]:
    """Split `text` into pre-tokens that concatenate back to the original text."""
    # Basic Multilingual Plane (BMP) classes take one table lookup; higher ranges need a linear scan.
    is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
    return _compile_split_pattern(
        _END_OF_BASIC_PLANE if is_bmp else _END_OF_UNICODE
    ).findall(text)


@cache
def _compile_split_pattern(end: int) -> re.Pattern:
    """Compile the split pattern for texts whose code points are all below `end`."""
    code_points = np.r_[:_FIRST_SURROGATE, _END_OF_SURROGATES:end]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    ranges = {
        name: _format_regex_ranges(_get_class_members(pattern, characters))
        for name, pattern in CHARACTER_CLASSES.items()
    }
    return re.compile(PATTERN.format(**ranges))


def _get_class_members(character_class: str, characters: str) -> str:
    """Return the characters tiktoken assigns to a class, relying on it to skip unmatched input."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=character_class, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(characters)).decode()


def _format_regex_ranges(sorted_characters: str) -> str:
    code_points = np.frombuffer(sorted_characters.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
