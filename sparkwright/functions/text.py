"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code-point ranges deleted from review text: zero-width joiner, enclosed
# characters through dingbats and symbols (U+24C2..U+1F251), emoticons and
# pictographs (U+1F300..U+1F64F), transport and map symbols (U+1F680..U+1F6FF)
# and supplemental gestures (U+1F926..U+1F937). Inclusive bounds.
EMOJI_RANGES = [
    (0x200D, 0x200D),
    (0x24C2, 0x1F251),
    (0x1F300, 0x1F64F),
    (0x1F680, 0x1F6FF),
    (0x1F926, 0x1F937),
]


def emoji_class(ranges=EMOJI_RANGES) -> str:
    """A Java regex character class matching one or more characters in ``ranges``."""
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]+"


# Scripts kept when stripping is asked to preserve Chinese, Japanese and Korean text.
CJK_SCRIPTS = ["Han", "Hiragana", "Katakana", "Hangul"]


def strip_emoji(col: Column | str, ranges=EMOJI_RANGES, preserve_cjk: bool = False) -> Column:
    """Delete every character in ``ranges``; everything else, white space included, stays.

    The wide range U+24C2..U+1F251 also covers CJK characters; with
    ``preserve_cjk=True`` those scripts are subtracted from the class.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = emoji_class(ranges)
    if preserve_cjk:
        keep = "".join(f"\\p{{Is{s}}}" for s in CJK_SCRIPTS)
        pattern = pattern[:-2] + f"&&[^{keep}]" + "]+"
    return F.regexp_replace(c, pattern, "")
