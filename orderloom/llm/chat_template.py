"""A chat template with reversible escaping that prevents control token injection."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: ``start``, role, ``separator``, text and ``end``.

    Roles and texts are escaped by doubling ``escape``, then inserting it after the first character
    of any delimiter or ``reserved`` token. For example, ``</s>`` becomes ``<␛/s>``.
    """

    start: str = "<|start|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    # Control tokens used by common tokenizers and templates.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        tokens = self._controls
        if len(self.escape) != 1 or any(len(t) < 2 or self.escape in t for t in tokens):
            raise ValueError(
                "The escape must be one character, and control strings two others."
            )
        suffix_chars = {char for token in tokens for char in token[1:]}
        if any(
            t[0] in suffix_chars or sum(other.startswith(t) for other in tokens) > 1
            for t in tokens
        ):
            raise ValueError("Control strings must not be able to overlap.")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def escaped(self, values: pa.Array) -> pa.Array:
        """Escape all control tokens and escape characters in ``values``."""
        values = pc.replace_substring(values, self.escape, self.escape * 2)
        for token in self._controls:
            values = pc.replace_substring(
                values, token, token[0] + self.escape + token[1:]
            )
        return values

    def unescaped(self, value: str) -> str:
        """Unescape a string produced by ``escaped``."""
        return re.sub(re.escape(self.escape) + "(.)", r"\1", value, flags=re.DOTALL)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
        for turn in formatted.split(self.end)[:-1]:
            role, text = turn.removeprefix(self.start).split(self.separator)
            yield self.unescaped(role), self.unescaped(text)
