"""Case and accent normalization, word tokenization and character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# The Unicode block "Combining Diacritical Marks".
ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))

# Hangul syllables are ordered by initial consonant, vowel, then final consonant. The first of every 28 has no final.
HANGUL_SYLLABLES = "".join(map(chr, range(0xAC00, 0xD7A4)))
HANGUL_FINALS = "".join(map(chr, range(0x11A8, 0x11C3)))

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


@cache
def _decomposable_chars() -> str:
    return "".join(
        filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    )


@cache
def _accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented characters to base characters and drop combining accents."""
    drop_accents = dict.fromkeys(map(ord, ACCENTS))
    base_by_char = {}
    for char in _decomposable_chars():
        base = unicodedata.normalize(
            "NFC", unicodedata.normalize("NFD", char).translate(drop_accents)
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char) + ACCENTS, "".join(base_by_char.values())


@cache
def _compositions() -> dict[str, str]:
    """Map character pairs to their composed form, excluding pairs that end in an accent or a Hangul final."""
    pairs = {
        unicodedata.normalize("NFD", syllable): syllable
        for syllable in HANGUL_SYLLABLES[:: len(HANGUL_FINALS) + 1]
    }
    for char in _decomposable_chars():
        codes = unicodedata.decomposition(char).split()
        if (
            len(codes) == 2
            and not codes[0].startswith("<")
            and unicodedata.is_normalized("NFC", char)
        ):
            pairs["".join(chr(int(code, 16)) for code in codes)] = char
    return {pair: char for pair, char in pairs.items() if pair[1] not in ACCENTS}


@cache
def _combining_mark_pattern() -> str:
    """Build a regex for a character that can compose with the preceding one. A cheap range check runs first."""
    marks = "".join(sorted({pair[1] for pair in _compositions()}.union(HANGUL_FINALS)))
    return f"[{marks[0]}-{marks[-1]}&&[{marks}]]"


def _compose(unaccented: Column) -> Column:
    """Apply Unicode composition to unaccented text: Hangul jamo, kana voicing marks and Indic vowel signs.

    Spark has no Unicode normalization, and regex backreferences can only copy from the input. A lookup table is
    therefore appended to the text, with an accent as the delimiter. Each match finds its replacement in the table
    with a lookahead, and the last match strips the table.
    """
    delimiter = ACCENTS[0]
    skip_to_table = f"[^{delimiter}]*+{delimiter}"

    def replace_with_lookup(
        text: Column, table: str, pattern: str, replacement: str
    ) -> Column:
        return regexp_replace(
            concat(text, lit(delimiter + table)),
            f"(?s){delimiter}.*|{pattern}",
            replacement,
        )

    composition_table = "".join(pair + char for pair, char in _compositions().items())
    # Two passes are needed because some vowel signs decompose into three code points.
    for _ in range(2):
        unaccented = replace_with_lookup(
            unaccented,
            composition_table,
            rf"(.{_combining_mark_pattern()})(?={skip_to_table}(?:...)*?\1(.))",
            "$2",
        )
    skip_to_syllable = rf"{skip_to_table}(?:.{{{len(HANGUL_FINALS) + 1}}})*?\1"
    finals_pattern = "|".join(
        f"{final}(?={skip_to_syllable}.{{{i}}}(.))"
        for i, final in enumerate(HANGUL_FINALS)
    )
    return replace_with_lookup(
        unaccented,
        HANGUL_SYLLABLES,
        f"(.)(?:{finals_pattern})",
        "".join(f"${2 + i}" for i in range(len(HANGUL_FINALS))),
    )


def normalize_text(text: Column | str) -> Column:
    """Normalize text for key and name comparison: strip accents, compose the remaining characters and lowercase.

    Letters such as ``ø`` and ``ß`` are preserved, as is whitespace. Multiple marks on one letter are not reordered.
    """
    text = as_column(text)
    is_ascii = octet_length(text) == length(text)
    unaccented = translate(text, *_accent_table())
    return lower(
        when(is_ascii, text)
        .when(text.rlike(_combining_mark_pattern()), _compose(unaccented))
        .otherwise(unaccented)
    )


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def string_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Normalize text and tokenize it into alphanumeric words, preserving order. Null yields an empty array."""
    return regexp_extract_all(
        string_or_empty(normalize_text(text)), lit(WORD_PATTERN), 0
    )


def char_ngrams(text: Column | str, size: int, char_class: str = ".") -> Column:
    """Extract all overlapping n-grams of ``size`` code points that match the regex class ``char_class``."""
    return regexp_extract_all(text, lit(f"(?s)(?=({char_class}{{{size}}}))."), 1)
