"""Normalize common obfuscations of addresses and numbers while tracking source offsets.

A transducer scans text and yields replacements. Three transducers run in sequence, each producing an
alignment that maps spans of its output back to its input.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

# (input start, input end, replacement text), where the replacement is a single character or empty.
Replacement = tuple[int, int, str]
Transducer = Callable[[str], Iterator[Replacement]]

# Homoglyphs that have no Unicode compatibility mapping to ASCII, paired with their ASCII equivalents.
HOMOGLYPHS = {
    "Cyrillic capitals": ("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ"),
    "Cyrillic small letters": ("аеорсухѕіјһԁԛԝӏ", "aeopcyxsijhdqwl"),
    "Greek capitals": ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    "Greek small letters": ("αικνορυ", "aikvopu"),
    "dashes and dots": ("‐‑‒–—−·。｡", "------..."),
}

# The digits 0 to 9 in English, German, Spanish and French.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
)

# Spelled-out forms of the symbols used in addresses and numbers, in the same languages.
SIGN_NAMES = {
    "@": "at arroba arobase",
    ".": "dot punkt punto point",
    "+": "plus",
    "-": "dash hyphen",
}

NAME_TO_DIGIT = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
NAME_TO_SIGN = {
    name: sign for sign, names in SIGN_NAMES.items() for name in names.split()
}


def _build_ascii_mapping() -> dict[str, str]:
    """Map Unicode digits, homoglyphs and full-width or styled forms to ASCII, and invisible characters to empty."""
    mapping = {}
    for char in map(chr, range(0x80, 0x20000)):
        if unicodedata.category(char) == "Cf":
            mapping[char] = ""
        elif char.isdecimal():
            mapping[char] = str(unicodedata.decimal(char))
        elif (
            len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            mapping[char] = normalized
    for confusables, ascii_chars in HOMOGLYPHS.values():
        mapping.update(zip(confusables, ascii_chars, strict=True))
    return mapping


ASCII_MAPPING = _build_ascii_mapping()

# Match non-ASCII characters except accented Latin-1 letters, which are by far the most common and never obfuscation.
UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7F\xC0-\xFF]")
DIGIT_NAME_PATTERN = re.compile(
    rf"(?<![^\W\d])(?:{'|'.join(NAME_TO_DIGIT)})(?![^\W\d])"
)
_SIGN = "|".join(NAME_TO_SIGN)
_DOT = "|".join(SIGN_NAMES["."].split())
SIGN_NAME_PATTERN = re.compile(
    rf"[\[({{<] ?(?P<fenced>{_SIGN}|[@.]) ?[\])}}>]|[ _](?P<bare>{_SIGN}|[@.])[ _]"
)
OBFUSCATED_DOMAIN_PATTERN = re.compile(
    rf"[a-z0-9.-]{{1,253}}(?: ?[\[({{<] ?|[ _])(?:{_DOT})(?![a-z])"
)


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase text without changing offsets. U+0130 is the only character that would expand to two."""
    return text.replace("İ", "I").lower()


def homoglyphs(text: str) -> Iterator[Replacement]:
    """Yield replacements for homoglyphs and full-width, styled or invisible characters."""
    if not text.isascii():
        for match in UNUSUAL_CHAR_PATTERN.finditer(text):
            if match[0] in ASCII_MAPPING:
                yield *match.span(), ASCII_MAPPING[match[0]]


def spelled_digits(text: str) -> Iterator[Replacement]:
    """Yield replacements for spelled-out digits, dropping separators so that "one nine two" becomes 192."""
    previous_end = None
    for match in DIGIT_NAME_PATTERN.finditer(_lower_preserving_offsets(text)):
        if previous_end is not None and text[previous_end : match.start()] in (
            " ",
            "-",
            ", ",
        ):
            yield previous_end, match.start(), ""
        yield *match.span(), NAME_TO_DIGIT[match[0]]
        previous_end = match.end()


def spelled_signs(text: str) -> Iterator[Replacement]:
    """Yield replacements for obfuscated symbols such as "[at]", " dot " and " @ ", including surrounding spaces.

    A bare "at" is usually an ordinary word, so it is replaced only before a domain with an obfuscated dot, or when
    it is uppercase between lowercase letters.
    """
    lowered = _lower_preserving_offsets(text)
    previous_end = 0
    for match in SIGN_NAME_PATTERN.finditer(lowered):
        (start, end), name = match.span(), match["fenced"] or match["bare"]
        if match["fenced"]:
            start = start - text.endswith(" ", 0, start)
            end = end + text.startswith(" ", end)
        elif name == "at":
            has_case_contrast = (
                text.startswith("AT", start + 1)
                and (text[start - 1 : start] + text[end : end + 1]).islower()
            )
            if not (has_case_contrast or OBFUSCATED_DOMAIN_PATTERN.match(lowered, end)):
                continue
        sign = NAME_TO_SIGN.get(name, name)
        keep_leading_space = sign == "+" and text[start] == " "
        yield max(start + keep_leading_space, previous_end), end, sign
        previous_end = end


TRANSDUCERS: tuple[Transducer, ...] = (homoglyphs, spelled_digits, spelled_signs)


class AlignedText:
    """A transducer's output ``text``, with an offset mapping back to its input."""

    def __init__(self, source: str, transducer: Transducer):
        self._replacements = list(transducer(source))
        self._places: list[int] = []
        segments, n_read, n_written = [], 0, 0
        for start, end, output in self._replacements:
            segments += (source[n_read:start], output)
            self._places.append(n_written + start - n_read)
            n_read = end
            n_written = self._places[-1] + len(output)
        self.text = "".join([*segments, source[n_read:]])

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        index = bisect_right(self._places, position) - 1
        if index < 0:
            return position, position + 1
        start, end, output = self._replacements[index]
        offset = position - self._places[index] - len(output)
        return (start, end) if offset < 0 else (end + offset, end + offset + 1)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


class DeobfuscatedText:
    """The ``text`` produced by applying all transducers, with an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        for transducer in TRANSDUCERS:
            self._steps.append(AlignedText(self.text, transducer))
            self.text = self._steps[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to code point offsets in the source."""
        for step in reversed(self._steps):
            start, end = step.source_span(start, end)
        return start, end
