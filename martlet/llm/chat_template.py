"""Chat templates that render turns, escape control strings in message text, and parse the result back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote, unquote

Turn = tuple[str, str]

_CONTROL_STRING = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")


class ChatTemplate:
    """A reversible chat format that wraps each message in a role-specific prefix and suffix.

    ``frames`` maps each role to its ``(prefix, suffix)`` pair. ``other`` is the fallback for unlisted roles, and
    its prefix must contain a ``{role}`` placeholder.

    Every ``<...>`` or ``[...]`` in a frame, in ``opening`` or in ``reserved`` is a control string, and each prefix
    and suffix must begin with one. A control string in message text is escaped by inserting a backslash after its
    first character, even if there are already backslashes there. This prevents message text from injecting a
    turn, leaves other backslashes unchanged, and makes unescaping lossless.
    """

    def __init__(
        self,
        frames: Mapping[str, tuple[str, str]],
        other: tuple[str, str],
        opening: str = "",
        reserved: str = "",
    ):
        delimiters = [
            delimiter for frame in (*frames.values(), other) for delimiter in frame
        ]
        if not all(map(_CONTROL_STRING.match, delimiters)) or "{role}" not in other[0]:
            raise ValueError(
                "each half of a frame must begin with a control string, and one frame must take a {role}"
            )
        self.opening = opening
        self._frames = dict(frames)
        self._other = other
        self.control_strings = sorted(
            set(_CONTROL_STRING.findall("".join([*delimiters, opening, reserved])))
        )
        first_char_pattern = "|".join(
            rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
            for control in self.control_strings
        )
        self._unescaped = re.compile(f"({first_char_pattern})")
        self._escaped = re.compile(rf"({first_char_pattern})\\")

        fallback_pattern = re.escape(other[0]).replace(
            re.escape("{role}"), "([A-Za-z0-9_.~%-]*)"
        )
        self._turn_start = re.compile(
            "|".join(
                [
                    *(re.escape(prefix) for prefix, _ in frames.values()),
                    fallback_pattern,
                ]
            )
        )
        self._role_of = {prefix: role for role, (prefix, _) in frames.items()}

    def escape(self, text: str) -> str:
        """``text`` free of control strings."""
        return self._unescaped.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(r"\1", text)

    def render(
        self, turns: Iterable[Turn], learned_role: str, opens: bool = True
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted turns and the half-open code point range of each ``learned_role`` message."""
        parts = [self.opening if opens else ""]
        offset, spans = len(parts[0]), []
        for role, text in turns:
            (prefix, suffix), body = self._frame(role), self.escape(text)
            if role == learned_role:
                spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
            parts += [prefix, body, suffix]
            offset += len(prefix) + len(body) + len(suffix)
        return "".join(parts), spans

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse text produced by ``render`` back into the original turns."""
        position = len(self.opening) if formatted.startswith(self.opening) else 0
        while position < len(formatted):
            if not (prefix_match := self._turn_start.match(formatted, position)):
                raise ValueError(f"no turn begins at character {position}")
            role = (
                self._role_of[prefix_match[0]]
                if prefix_match[1] is None
                else unquote(prefix_match[1])
            )
            suffix = self._frame(role)[1]
            end = formatted.index(suffix, prefix_match.end())
            yield role, self.unescape(formatted[prefix_match.end() : end])
            position = end + len(suffix)

    def _frame(self, role: str) -> tuple[str, str]:
        return self._frames.get(role) or (
            self._other[0].replace("{role}", quote(role, safe="")),
            self._other[1],
        )


INSTRUCT = ChatTemplate(
    {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    other=("[ROLE]{role}\n", "[/ROLE]"),
    opening="<s>",
    reserved="<unk>",
)
CHATML = ChatTemplate(
    {}, other=("<|im_start|>{role}\n", "<|im_end|>\n"), reserved="<|endoftext|>"
)
