r"""A chat template whose output can be parsed back losslessly.

A turn is ``### Assistant: text</turn>`` followed by a newline. In the text, the two delimiters and
the backslash are escaped as ``\h``, ``\e`` and ``\\``, so content cannot open or close a turn.
"""

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

_ROLE_TO_LABEL = {"system": "System", "user": "User", "assistant": "Assistant"}
_LABEL_TO_ROLE = {label: role for role, label in _ROLE_TO_LABEL.items()}
_CUSTOM_ROLE_PREFIX = "~"
_ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e"}
_UNESCAPES = {escaped: original for original, escaped in _ESCAPES.items()}
_ESCAPE_PATTERN = re.compile(r"\\[\\he]")
_TURN_PATTERN = re.compile(r"### ([^:]*): (.*?)</turn>\n", re.DOTALL)


def render(turns: Sequence[tuple[str, str]]) -> str:
    """Render a conversation of (role, text) pairs as a string."""
    return "".join(
        f"### {_encode_role(role)}: {escape(text)}</turn>\n" for role, text in turns
    )


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse the output of ``render`` back into (role, text) pairs."""
    return [
        (_decode_role(label), unescape(text))
        for label, text in _TURN_PATTERN.findall(rendered)
    ]


def escape(text: str) -> str:
    for original, escaped in _ESCAPES.items():
        text = text.replace(original, escaped)
    return text


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def _encode_role(role: str) -> str:
    return _ROLE_TO_LABEL.get(role) or _CUSTOM_ROLE_PREFIX + quote(role, safe="")


def _decode_role(label: str) -> str:
    return _LABEL_TO_ROLE.get(label) or unquote(label.removeprefix(_CUSTOM_ROLE_PREFIX))
