"""A chat template that round-trips losslessly for any turn content.

    <s>[SYS]system text[/SYS][INST]user text[/INST][ANS]assistant text</s>

Any other role is written as `[ROLE]name[TEXT]text[/TEXT]`. Text is escaped by doubling backslashes
and inserting a backslash after the first character of each control string, so escaped text never
contains a control string.
"""

import re

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
BEGIN = "<s>"

_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_TEXT_END = "[/TEXT]"
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _MARKERS.items()}

CONTROL_STRINGS = (BEGIN, *sum(_MARKERS.values(), ()), _ROLE, _TEXT, _TEXT_END)

_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPED = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and control strings in `text`. Reversed by `unescape`."""
    return _CONTROL.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _ESCAPED.sub(r"\1", text)


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the opening and closing markers that wrap a turn's escaped text."""
    return _MARKERS.get(role) or (f"{_ROLE}{escape(role)}{_TEXT}", _TEXT_END)


def marker_tokens(role: str) -> int:
    """Return a turn's maximum marker tokens: one per control string and custom role name byte."""
    return 2 if role in _MARKERS else 3 + len(escape(role).encode())


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one (role, text) pair per turn."""
    turns, role = [], ""
    _, *parts = _CONTROL.split(formatted)
    for marker, text in zip(parts[::2], map(unescape, parts[1::2]), strict=True):
        if marker == _ROLE:
            role = text
        elif marker == _TEXT or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, role), text))
    return turns
