"""Vectorised word, phrase and window hashing over the UTF-8 bytes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_STEP = 0xA24BAED4963EE407 | 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Every byte except space and the control characters tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Lower-case letters, digits and every byte outside ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True


def text_blocks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes padded with 8 zeros, row offsets) of consecutive rows; NULL counts as empty.

    A block holds rows of at most ``max_bytes`` together, or one longer row, which keeps the
    working arrays small whatever the size of the Arrow batch.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        part = np.zeros(int(offsets[end] - offsets[row]) + 8, np.uint8)
        part[:-8] = data[offsets[row] : offsets[end]]
        yield row, part, offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) byte positions of the words, and the index of each row's first word (one more than rows)."""
    mask = inside[data[:-8]]
    n = len(mask)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens = mask.copy()
    opens[1:] &= ~mask[:-1]
    opens[edges] = mask[edges]
    closes = mask.copy()
    closes[:-1] &= ~mask[1:]
    closes[edges - 1] = mask[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes, eight bytes of all words at a time."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _ODD
    live, at, left = None, starts, lengths
    while True:
        part = eight[at]
        short = left < 8
        part = np.where(short, part & ((np.uint64(1) << (np.where(short, left, 0) * 8).astype(np.uint64)) - np.uint64(1)), part)
        if live is None:
            hashes = mixed(hashes ^ part)
        else:
            hashes[live] = mixed(hashes[live] ^ part)
        more = np.flatnonzero(left > 8)
        if len(more) == 0:
            return hashes
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8


def run_hashes(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """The hash of every ``size`` consecutive items, in order; rows are not told apart."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    items = mixed(hashes + np.uint64(salt)) if salt else hashes
    with np.errstate(over="ignore"):
        total, width, multiplier = items, 1, np.uint64(_STEP)
        done, done_width = None, 0
        rest = size
        while True:  # square and multiply over widths
            if rest & 1:
                if done is None:
                    done, done_width = total, width
                else:
                    keep = len(done) - width
                    done = done[:keep] * np.uint64(pow(_STEP, width, 1 << 64)) + total[done_width : done_width + keep]
                    done_width += width
            rest >>= 1
            if not rest:
                break
            total = total[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + total[width:]
            width *= 2
    return mixed(done[:n])


def lowest_in_window(keys: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest key (the first, if tied in its upper 32 bits) in every window of ``width``."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    marked = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(keys)] = marked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
