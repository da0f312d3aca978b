"""Chat template markers, and escaping that prevents message text from injecting them.

    [SYSTEM]...[/SYSTEM][INST]...[/INST][REPLY]...</s>[ROLE]tool[SAYS]...[/ROLE]

A control string in message text is escaped by inserting a backslash after its first character, even if it already has
backslashes there. Escaped text therefore never contains a control string, and removing one backslash from each such
position restores the original.
"""

import re
from collections.abc import Iterator

from pulselake.llm.content_parts import PLACEHOLDERS

ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For any other role, the role name is written between NAME_START and NAME_END.
NAME_START = "[ROLE]"
NAME_END = "[SAYS]"
NAMED_END = "[/ROLE]"

_TURN_MARKERS = [
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    NAME_START,
    NAME_END,
    NAMED_END,
]
CONTROL_STRINGS = (*_TURN_MARKERS, *PLACEHOLDERS.values(), "<s>")

_CONTROL_SUFFIX_PATTERN = "|".join(
    re.escape(control[1:]) for control in CONTROL_STRINGS
)
_ESCAPE_PATTERN = re.compile(rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))")
_TURN_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _TURN_MARKERS))})")
_ROLE_BY_START_MARKER = {
    start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Attachments appear as their placeholders."""
    pieces = _TURN_MARKER_PATTERN.split(formatted_text)
    for before, marker, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
        if marker in _ROLE_BY_START_MARKER:
            yield _ROLE_BY_START_MARKER[marker], unescape(after)
        elif marker == NAME_END:
            yield unescape(before), unescape(after)
