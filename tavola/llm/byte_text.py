"""Arrow text columns as flat byte arrays: bounded pieces, tokens and 64-bit hashes.

A column of texts is one run of UTF-8 bytes with row offsets, so tokenising and
hashing are a few whole-array numpy steps instead of a Python loop over words.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into pieces: (first row, bytes, row offsets within the bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    rows = len(column)
    if not rows:
        return
    column = column.cast(pa.large_string())
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        bounds = offsets[first : last + 1]
        yield first, data[bounds[0] : bounds[-1]], bounds - bounds[0]
        first = last


def byte_classes(*groups: bytes, rest: int) -> np.ndarray:
    """A class number per byte value: 0 for the first group, 1 for the second, ``rest`` for all others."""
    classes = np.full(256, rest, np.uint8)
    for number, group in enumerate(groups):
        classes[list(group)] = number
    return classes


def tokens(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of one non-zero byte class: starts, ends, and the first token of each row (one entry more than rows)."""
    kind = classes[data]
    change = np.ones(len(data) + 1, bool)
    if len(data):
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    if len(starts):
        held = kind[starts] != 0
        starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class TokenHasher:
    """Hashes any spans of a byte array from one running sum over it.

    The sum of code(byte) * base**position over a span, divided by
    base**start, does not depend on where the span lies. A-Z hash as a-z.
    """

    def __init__(self) -> None:
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        codes[65:91] = codes[97:123]
        self.codes = codes
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            steps = np.full(max(size, PIECE_BYTES + 1), _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, _MASK + 1)
            self.inverses = np.multiply.accumulate(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """The running sum that :meth:`spans` reads."""
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=total[1:])
        return total

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive values; empty when there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for step in range(width):
        total *= np.uint64(_BASE)
        total += hashes[step : step + count]
    return mix(total)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (tokens by columns, or one column) within each row; zero for rows without tokens."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), np.float64)
    held = first[1:] > first[:-1]
    if held.any():
        out[held] = np.add.reduceat(values, first[:-1][held], axis=0, dtype=np.float64)
    return out


def row_maxima(values: np.ndarray, first: np.ndarray, empty: float = 0.0) -> np.ndarray:
    """Largest of ``values`` within each row, column by column; ``empty`` for rows without tokens."""
    out = np.full((len(first) - 1, *values.shape[1:]), empty, values.dtype)
    held = first[1:] > first[:-1]
    if held.any():
        out[held] = np.maximum.reduceat(values, first[:-1][held], axis=0)
    return out
