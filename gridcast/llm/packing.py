"""Packing documents into training sequences of a fixed number of tokens.

Harmonic packing: what a document has beyond whole sequences falls into the
class of lengths between ``capacity / (k + 1)`` and ``capacity / k``, and every
sequence of that class takes ``k`` such documents. Which sequence a document
goes to thus depends on nothing but the documents before it in the same
partition, so workers pack on their own and nothing is shuffled.

The room a full sequence has left is filled as well: by the next document that
fits in whole, or, once the gaps add up to a sequence, by cutting one up.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.documents import read_documents
from gridcast.llm.pieces import LATIN, byte_letters

SEQUENCE_TOKENS = 4096
CLASSES = 16        # all documents shorter than a sixteenth of a sequence share the last class
LEAST_GAP = 16      # fewer free tokens are padding
END_ID = 2
MAX_WORDS = 1_000_000   # distinct words a worker remembers before it starts afresh; no effect on results
BATCH_BYTES = 1 << 23


# How the tokenizer divides a word of common characters, once in lower case.
_PLAIN = re.compile(f"[!-~{LATIN}]+")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[^{LATIN}0-9]+")


class WordEncoder(dict):
    """Token ids, as bytes, of every word, for tokenizers that ignore case and drop white space between words."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        text = word.decode()
        if word.isalpha():  # ASCII letters only
            ids = [token.id for token in self.model.tokenize(text.lower())]
        elif "<|" in text or not _PLAIN.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:  # the same without the work around the model
            ids = [token.id for part in _PARTS.findall(text.lower())
                   for token in self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))]
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


class HarmonicPacker:
    """Deals documents to sequences: ``(document, start, length, sequence, offset)`` per piece."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: list[list[tuple]] = [[] for _ in range(CLASSES + 1)]
        self.gaps: list[tuple[int, int, int]] = []  # free tokens, sequence, offset; ascending
        self.free = 0

    def _sequence(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def _leave(self, free: int, sequence: int, offset: int) -> None:
        if free >= LEAST_GAP:
            insort(self.gaps, (free, sequence, offset))
            self.free += free

    def _fill(self, document, start: int, length: int) -> Iterator[tuple]:
        """Into the tightest gap that holds all of it, or else cut over the widest ones."""
        while length:
            free, sequence, offset = self.gaps.pop(min(bisect_left(self.gaps, (length,)), len(self.gaps) - 1))
            self.free -= free
            taken = min(free, length)
            yield document, start, taken, sequence, offset
            self._leave(free - taken, sequence, offset + taken)
            start, length = start + taken, length - taken

    def add(self, document, length: int) -> Iterator[tuple]:
        start = 0
        while length - start >= self.capacity:
            yield document, start, self.capacity, self._sequence(), 0
            start += self.capacity
        length -= start
        if not length:
            return
        if self.gaps and (length <= self.gaps[-1][0] or self.free >= self.capacity):
            yield from self._fill(document, start, length)
            return
        count = min(self.capacity // length, CLASSES)
        members = self.waiting[count]
        members.append((document, start, length))
        if len(members) == count:
            sequence, offset = self._sequence(), 0
            for document, start, length in members:
                yield document, start, length, sequence, offset
                offset += length
            members.clear()
            self._leave(self.capacity - offset, sequence, offset)

    def finish(self) -> Iterator[tuple]:
        """Documents whose sequence never filled up: into the gaps, then end to end.

        The last tokens, too few for a sequence, make up to one short sequence
        per power of two, so that none needs padding.
        """
        left = [member for members in reversed(self.waiting) for member in members]
        tokens = sum(length for _, _, length in left)
        rooms = self.gaps[::-1]
        tokens -= sum(free for free, _, _ in rooms)
        while tokens > 0:
            size = self.capacity if tokens >= self.capacity else 1 << (tokens.bit_length() - 1)
            rooms.append((size, self._sequence(), 0))
            tokens -= size
        rooms.reverse()
        free = 0
        for document, start, length in left:
            while length:
                if not free:
                    free, sequence, offset = rooms.pop()
                taken = min(free, length)
                yield document, start, taken, sequence, offset
                start, length, offset, free = start + taken, length - taken, offset + taken, free - taken


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Pack the token ids of all texts, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns a row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (place in the sequence) and ``ids`` (little-endian unsigned 32-bit
    integers). The pieces of a sequence leave no gap between them; what is
    missing to ``capacity`` is padding, but for the last few sequences of each
    partition, whose lengths are powers of two.

    The tokenizer must drop white space. A null or empty text has only its
    ``end_id``; rows without ``doc_id`` and repeated rows are packed like all
    others; an empty table gives no pieces. Other columns are ignored. Equal
    partitions are packed equally, as when a table is read from the same files.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 32)
        end = struct.pack("<I", end_id)
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal held
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:-1]]
            out = pa.RecordBatch.from_arrays([*columns, pa.array([r[-1] for r in rows], pa.binary())],
                                             [part.split()[0] for part in schema.split(", ")])
            rows.clear()
            held = 0
            return out

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield from packer.add((doc_id.as_py(), ids), len(ids) // 4)
            yield from packer.finish()

        for (doc_id, ids), start, length, sequence, offset in pieces():
            rows.append((doc_id, start, length, len(ids) // 4, sequence, offset, ids[4 * start:4 * (start + length)]))
            held += 4 * length + 100
            if held >= BATCH_BYTES:
                yield flush()
        if rows:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (pack_documents(read_documents(spark, data_dir), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
