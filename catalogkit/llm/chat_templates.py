"""The default chat template, which delimits turns and reversibly escapes its control strings."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


# A template is any callable that renders turns as text.
Template = Callable[[Sequence[Turn]], str]

# Control strings and their escape sequences. Colons are also escaped in roles, since a colon terminates the role.
ESCAPES = {"\\": r"\\", "###": r"\h", "</turn>": r"\e"}
COLON_ESCAPE = r"\c"

UNESCAPES = {escaped: raw for raw, escaped in ESCAPES.items()} | {COLON_ESCAPE: ":"}
ESCAPED = re.compile("|".join(map(re.escape, UNESCAPES)))
TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Escape control strings so that the text cannot close its turn or open another."""
    for raw, escaped in ESCAPES.items():
        text = text.replace(raw, escaped)
    return text


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda match: UNESCAPES[match[0]], text)


def _swap_initial_case(role: str) -> str:
    """Swap the case of a leading ASCII letter. This is reversible, so "user" and "User" remain distinct."""
    return role[:1].swapcase() + role[1:] if role[:1].isascii() else role


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render each turn as ``### Role: text</turn>`` followed by a newline."""
    return "".join(
        f"### {escape(_swap_initial_case(role)).replace(':', COLON_ESCAPE)}: {escape(text)}</turn>\n"
        for role, text in turns
    )


def read_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of ``marked_turns`` back into turns."""
    return [
        Turn(_swap_initial_case(unescape(role)), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]
