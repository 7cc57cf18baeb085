"""Words, lines and shingles of many texts at once, as arrays of 64-bit fingerprints.

Words are runs of characters other than the six ASCII blanks (space, tab, line feed,
vertical tab, form feed, carriage return).  Working on the UTF-8 bytes of a whole Arrow
column keeps the cost per word at a few vector operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    values ^= values >> np.uint64(32)
    values *= _MIX
    values ^= values >> np.uint64(32)
    values *= _MIX
    values ^= values >> np.uint64(32)
    return values


def span_hashes(octets: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints of byte spans; ``octets`` needs 8 spare bytes at its end."""
    eights = np.ndarray((len(octets) - 7,), "<u8", octets, 0, (1,))
    hashes = mix(sizes.astype(np.uint64) * _ODD)
    hashes = mix(hashes ^ (eights[starts] & _KEEP[np.minimum(sizes, 8)]))
    live, done = np.flatnonzero(sizes > 8), 8
    while len(live):
        rest = sizes[live] - done
        value = eights[starts[live] + done] & _KEEP[np.minimum(rest, 8)]
        hashes[live] = mix(hashes[live] * _ODD ^ value)
        live, done = live[rest > 8], done + 8
    return hashes


@dataclass
class Texts:
    """The bytes of a column of texts and where its texts and words lie.

    ``at`` and ``word_at`` have one entry more than there are texts: text ``i`` has the
    bytes from ``at[i]`` to ``at[i + 1]`` and the words from ``word_at[i]`` to
    ``word_at[i + 1]``.
    """

    octets: np.ndarray
    at: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    word_at: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        """Find the words of every text; ``lower`` turns A-Z to a-z.  Null texts are empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        octets = np.zeros(at[-1] - at[0] + 8, np.uint8)
        if data is not None:
            octets[:-8] = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        if lower:
            octets = _LOWER[octets]
        solid = ~_BLANK[octets]
        solid[at[-1]:] = False
        cut = np.zeros(len(octets), bool)  # a text begins here
        cut[at[:-1]] = True
        before = np.concatenate(([False], solid[:-1]))
        starts = np.flatnonzero(solid & (~before | cut))
        after = np.concatenate((solid[1:] & ~cut[1:], [False]))
        sizes = np.flatnonzero(solid & ~after) + 1 - starts
        return cls(octets, at, starts, sizes, np.searchsorted(starts, at))

    def hashes(self) -> np.ndarray:
        """A fingerprint of each word."""
        return span_hashes(self.octets, self.starts, self.sizes)

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``wanted``, a table of 256 flags."""
        return sums(wanted[self.octets], self.at)


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from ``at[i]`` to ``at[i + 1]``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of all runs of ``width`` words, in order; empty if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    result = hashes[:count].copy()
    for k in range(1, width):
        result *= _ODD
        result += hashes[k:k + count]
    return mix(result)


def shingle_set(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Distinct shingles of one text's words, ascending; a shorter text is one shingle."""
    return np.unique(windows(hashes, min(width, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)
