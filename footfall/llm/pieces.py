"""Cutting long texts into pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

PIECE_BYTES = 1 << 20
SPACE = re.compile(rb"\s")


def pieces(text: bytes, separator: re.Pattern[bytes] = SPACE, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """``text`` in pieces of ``size`` bytes or a little more, each ending after a ``separator``."""
    at = 0
    while at < len(text):
        found = separator.search(text, at + size)
        end = found.end() if found else len(text)
        yield text[at:end]
        at = end
