"""Range asymmetric numeral system coding of token ids in independent, interleaved blocks.

A segment is a self-contained byte string:

    4 bytes   b"RTS1"
    6 x u32   tokens, blocks, lanes, steps, table bytes, documents bytes
    table     zlib: quantised frequency of every id from 0 (u32), shared by all blocks
    documents zlib: document ids (i64) and token counts (u32), two equal-length arrays
    index     one checkpoint per block: word offset u32, crc32 of its ids u32, lane states u64
    words     u32 words of all blocks, each block's in reading order

All numbers are little-endian. Token ``t`` of a block lies on lane ``t % lanes``;
any block can be decoded alone from its checkpoint. Blocks advance in step, so
numpy works on all lanes of all blocks at once.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RTS1"
PRECISION = 20          # frequencies of a table sum to 2**PRECISION
LANES = 32
BLOCK_TOKENS = 1 << 15
LOW = np.uint64(1 << 31)
_U32 = np.uint64(32)
_BITS = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2**PRECISION``, at least 1 for every id that occurs."""
    total = 1 << PRECISION
    used = counts > 0
    freq = np.zeros(len(counts), np.int64)
    freq[used] = np.maximum(1, counts[used] * (total - used.sum()) // counts.sum())
    freq[np.argmax(counts)] += total - freq.sum()
    return freq


def _shape(tokens: int) -> tuple[int, int]:
    blocks = max(1, -(-tokens // BLOCK_TOKENS))
    return blocks, -(-tokens // (blocks * LANES))


def encode_segment(ids: np.ndarray, doc_ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """Encode the concatenated ids (below ``2**19``) of some documents."""
    blocks, steps = _shape(len(ids))
    counts = np.bincount(ids)
    freq = quantise(counts)
    first = (np.cumsum(freq) - freq).astype(np.uint64)
    freq64 = freq.astype(np.uint64)
    padded = np.full(blocks * steps * LANES, np.argmax(counts), np.uint32)
    padded[:len(ids)] = ids
    lanes = padded.reshape(blocks, steps, LANES)
    state = np.full((blocks, LANES), LOW, np.uint64)
    spilled = np.zeros((blocks, steps, LANES), bool)
    words = np.zeros((blocks, steps, LANES), np.uint32)
    for step in range(steps - 1, -1, -1):
        symbol = lanes[:, step]
        f = freq64[symbol]
        over = state >= (f << np.uint64(63 - PRECISION))
        spilled[:, step] = over
        words[:, step] = state  # keeps the low 32 bits
        state = np.where(over, state >> _U32, state)
        quotient = state // f
        state = (quotient << _BITS) + (state - quotient * f) + first[symbol]
    used = spilled.sum(axis=(1, 2))
    table = zlib.compress(freq.astype("<u4").tobytes(), 6)
    documents = zlib.compress(doc_ids.astype("<i8").tobytes() + lengths.astype("<u4").tobytes(), 1)
    size = steps * LANES
    index = b"".join(
        struct.pack("<II", offset, zlib.crc32(ids[b * size:(b + 1) * size].astype("<u4").tobytes()))
        + state[b].astype("<u8").tobytes() for b, offset in enumerate(np.cumsum(used) - used))
    return b"".join([MAGIC, struct.pack("<6I", len(ids), blocks, LANES, steps, len(table), len(documents)),
                     table, documents, index, words[spilled].astype("<u4").tobytes()])


def decode_segment(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, document ids and token counts of a segment; raises if a checksum differs."""
    if data[:4] != MAGIC:
        raise ValueError("not a token segment")
    tokens, blocks, width, steps, table_size, documents_size = struct.unpack_from("<6I", data, 4)
    at = 28
    freq = np.frombuffer(zlib.decompress(data[at:at + table_size]), "<u4").astype(np.uint64)
    at += table_size
    documents = zlib.decompress(data[at:at + documents_size])
    at += documents_size
    n = len(documents) // 12
    doc_ids, lengths = np.frombuffer(documents, "<i8", n), np.frombuffer(documents, "<u4", n, 8 * n)
    entry = np.dtype([("offset", "<u4"), ("crc", "<u4"), ("state", "<u8", (width,))])
    index = np.frombuffer(data, entry, blocks, at)
    words = np.frombuffer(data, "<u4", offset=at + blocks * entry.itemsize)
    words = np.append(words, np.uint32(0))  # a place to point at after the last word
    first = np.cumsum(freq) - freq
    symbol_of = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    state, position = index["state"].copy(), index["offset"].astype(np.int64)
    out = np.empty((blocks, steps, width), np.uint32)
    for step in range(steps):
        slot = state & _MASK
        symbol = symbol_of[slot]
        out[:, step] = symbol
        state = freq[symbol] * (state >> _BITS) + slot - first[symbol]
        under = state < LOW
        taken = np.cumsum(under, axis=1)
        where = np.where(under, np.minimum(position[:, None] + taken, len(words)) - 1, len(words) - 1)
        state = np.where(under, (state << _U32) | words[where], state)
        position += taken[:, -1]
    ids, size = out.reshape(-1)[:tokens], steps * width
    for b, crc in enumerate(index["crc"]):
        if zlib.crc32(ids[b * size:(b + 1) * size].astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {b} is damaged")
    return ids, doc_ids, lengths
