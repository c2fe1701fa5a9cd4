"""Hash the words of whole Arrow text columns with numpy, without a Python object per word.

A word is a run of bytes that are not separators; A-Z count as a-z. Its 64-bit hash is a polynomial over its bytes,
taken as a difference of prefix sums, so a column costs a few array operations per block of bytes. Equal words have
equal hashes in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; temporary arrays take about forty times as much memory.
BLOCK = 1 << 20
SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_byte = np.arange(256)
WHITE_SPACE = (_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D))
_letter_or_digit = ((_byte >= 48) & (_byte < 58)) | ((_byte >= 65) & (_byte < 91)) | ((_byte >= 97) & (_byte < 123))
PUNCTUATION = ~(_letter_or_digit | (_byte >= 128))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODE = mixed(np.where((_byte >= 65) & (_byte < 91), _byte + 32, _byte).astype(np.uint64) + np.uint64(1))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, for positions below `size`."""
    if len(_powers[0]) < size:
        for slot, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[slot] = np.cumprod(steps)
    return _powers[0], _powers[1]


def _block_end(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray, start: int) -> int:
    """Where a block from `start` may end without cutting a word: at a separator or at the end of a text."""
    end = start + BLOCK
    if end >= len(data):
        return len(data)
    text_end = int(bounds[np.searchsorted(bounds, end)])
    while end < text_end:
        found = np.flatnonzero(separator[data[end:min(end + BLOCK, text_end)]])
        if len(found):
            return end + int(found[0])
        end += BLOCK
    return text_end


def word_hashes(texts: pa.Array, separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the index of each text's first word (one more entry at the end).

    A null text has no words.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    _, offsets, content = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8)[bounds[0]:bounds[-1]] if content else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    hashes, positions, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(data):
        end = _block_end(data, bounds, separator, start)
        block = data[start:end]
        inside = ~separator[block]
        breaks = np.zeros(len(block) + 1, bool)
        inner = bounds[np.searchsorted(bounds, start):np.searchsorted(bounds, end, "right")] - start
        breaks[inner] = True
        breaks[[0, -1]] = True
        first = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))))
        last = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        power, inverse = _power_tables(len(block))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODE[block] * power[:len(block)])))
        hashes.append(mixed((sums[last] - sums[first]) * inverse[first]))
        positions.append(first + start)
        start = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), bounds)


def shingle_sets(words: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted: runs of five words, or the whole sequence of a shorter text."""
    weights = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for k, weight in enumerate(weights):
        runs += words[k:k + count] * weight
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = np.sum(words[a:b] * weights[:b - a], dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
