"""Texts as compressed frames that can be read one at a time.

A text is cut into frames, each compressed on its own with zstandard and stored with the
number of units that start in it.  To find a unit, only the frame that holds it
is decompressed.  Frames in a row are a valid zstandard file of the whole text.

A unit is a run of ASCII letters or any other single character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard

FRAME_BYTES = 1 << 16

_letter = np.zeros(256, bool)
_letter[[*range(65, 91), *range(97, 123)]] = True
_inner = np.zeros(256, bool)
_inner[0x80:0xC0] = True


class Frame(NamedTuple):
    """Compressed text, the units that start in it, its characters, and whether it begins inside a run of letters."""

    data: bytes
    units: int
    chars: int
    joined: bool


class Place(NamedTuple):
    """A position in a text: number of the frame, and bytes before it in that frame."""

    frame: int
    at: int


def unit_starts(text: bytes, joined: bool) -> np.ndarray:
    """Where units start, in bytes; ``joined`` says that letters at the start belong to an earlier unit."""
    data = np.frombuffer(text, np.uint8)
    letter = _letter[data]
    starts = ~_inner[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    if joined and len(data) and letter[0]:
        starts[0] = False
    return np.flatnonzero(starts)


def characters(text: bytes) -> int:
    return len(text) - int(np.count_nonzero(_inner[np.frombuffer(text, np.uint8)]))


class Packer:
    """Compresses text into frames and takes over frames that are compressed already."""

    def __init__(self, size: int = FRAME_BYTES) -> None:
        self._zstd, self._size = zstandard.ZstdCompressor(level=1), size
        self.frames: list[bytes] = []
        self._held = b""

    def compress(self, text: bytes) -> bytes:
        return self._zstd.compress(text)

    def text(self, text: bytes) -> None:
        self._held += text
        if len(self._held) >= self._size:
            self.flush()

    def frame(self, data: bytes) -> None:
        self.flush()
        self.frames.append(data)

    def flush(self) -> None:
        if self._held:
            self.frames.append(self.compress(self._held))
            self._held = b""

    def take(self) -> list[bytes]:
        """All frames since the last call."""
        self.flush()
        frames, self.frames = self.frames, []
        return frames


def framed(text: bytes, packer: Packer, size: int = FRAME_BYTES) -> list[Frame]:
    """Cut ``text`` between characters into frames of about ``size`` bytes."""
    out, at, joined = [], 0, False
    while at < len(text):
        end = min(at + size, len(text))
        while end < len(text) and _inner[text[end]]:
            end += 1
        piece = text[at:end]
        out.append(Frame(packer.compress(piece), len(unit_starts(piece, joined)), characters(piece), joined))
        at, joined = end, bool(_letter[piece[-1]])
    return out


class Reader:
    """Reads a text from its frames, keeping the frame read last."""

    def __init__(self, frames: list[bytes]) -> None:
        self.frames = frames
        self._zstd, self._last = zstandard.ZstdDecompressor(), (-1, b"")

    def read(self, frame: int) -> bytes:
        if self._last[0] != frame:
            self._last = (frame, self._zstd.decompress(self.frames[frame]))
        return self._last[1]

    def copy(self, start: Place, end: Place, packer: Packer) -> None:
        """Hand on the text between two places; frames that lie between them whole stay compressed."""
        for frame in range(start.frame, min(end.frame + 1, len(self.frames))):
            begin = start.at if frame == start.frame else 0
            if begin == 0 and frame < end.frame:
                packer.frame(self.frames[frame])
            elif frame < end.frame or end.at > begin:
                packer.text(self.read(frame)[begin : end.at if frame == end.frame else None])

    def stream(self, start: Place, end: Place) -> Iterator[bytes]:
        """The text between two places, frame by frame."""
        for frame in range(start.frame, min(end.frame + 1, len(self.frames))):
            if frame < end.frame or end.at:
                yield self.read(frame)[start.at if frame == start.frame else 0 : end.at if frame == end.frame else None]

    def find(self, marks: Iterable[bytes]) -> list[Place]:
        """Where each of ``marks`` first starts, each after the one before; marks may lie across frames."""
        places, frame, at = [], 0, 0
        for mark in marks:
            while True:
                text = self.read(frame)
                found = text.find(mark, at)
                if found >= 0:
                    break
                tail = max(len(text) - len(mark) + 1, at)
                ahead, following = b"", frame + 1
                while len(ahead) < len(mark) - 1 and following < len(self.frames):
                    ahead += self.read(following)[: len(mark) - 1 - len(ahead)]
                    following += 1
                across = (text[tail:] + ahead).find(mark)
                if across >= 0:
                    found = tail + across
                    break
                frame, at = frame + 1, 0
            places.append(Place(frame, found))
            at = found + 1
        return places

    def after(self, place: Place, length: int) -> Place:
        """The place ``length`` bytes after ``place``."""
        frame, at = place.frame, place.at + length
        while frame < len(self.frames) and at >= len(text := self.read(frame)):
            frame, at = frame + 1, at - len(text)
        return Place(frame, at)
