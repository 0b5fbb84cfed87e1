"""Words of a text as 64-bit hashes, computed on its UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full((1 << 12) - 1, _STEP)], dtype=np.uint64)
#: Bytes hashed at a time, so that memory doesn't grow with a text.
_PIECE = 1 << 20


def byte_codes(separators: bytes, fold: bool = True) -> np.ndarray:
    """A random code per byte value: 0 for separators, equal for ``A-Z`` and ``a-z`` unless ``fold`` is false."""
    codes = np.random.default_rng(1729).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = byte_codes(b"\t\n\v\f\r ")
#: The same words, told apart by case.
CASED = byte_codes(b"\t\n\v\f\r ", fold=False)
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
LETTERED = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_hashes(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """One hash per word, in order; words that differ only in the case of A-Z are equal."""
    if len(text) <= _PIECE:
        return _hashes(text, codes)
    parts, at = [], 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and codes[text[end]]:
            end += 1
        parts.append(_hashes(text[at:end], codes))
        at = end
    return np.concatenate(parts)


def _hashes(text: np.ndarray, codes: np.ndarray) -> np.ndarray:
    values = codes[text]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.r_[0, starts]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.r_[starts, len(text)])
    powers = _POWERS if lengths.max() <= len(_POWERS) else np.resize(_POWERS, lengths.max())
    places = np.arange(starts[0], len(text)) - np.repeat(starts, lengths)
    sums = np.add.reduceat(values[starts[0]:] * powers[places], starts - starts[0])
    return sums ^ (sums >> np.uint64(31))


def word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words, in order."""
    runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for place in range(width):
        runs = (runs ^ words[place:len(runs) + place]) * _STEP
        runs ^= runs >> np.uint64(32)
    return runs


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    return np.unique(word_runs(words, min(width, len(words)))) if len(words) else words


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; NULL is empty."""
    for text in column:
        buffer = text.as_buffer()
        yield np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
