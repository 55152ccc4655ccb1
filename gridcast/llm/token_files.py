"""Writing documents as compressed token ids, and reading them back.

Documents are ordered by ``doc_id`` with a range shuffle; every task encodes
its own stretch into segments (see :mod:`gridcast.llm.rans`) of whole
documents. The table on disk is Parquet with one segment per row, so Spark's
commit protocol guards against lost executors and any store will do:

    part int, segment int, n_tokens long, body binary

``(part, segment)`` ascends with ``doc_id``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.documents import read_documents
from gridcast.llm.pieces import piece_encoder
from gridcast.llm.rans import decode_segment, encode_segment
from gridcast.session import fresh_dir

SEGMENT_TOKENS = 1 << 21
END_ID = 0
NULL_ID = -(1 << 63)  # stands for a null doc_id inside a segment


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Write the ids of every text, each followed by ``END_ID``, to the new folder ``path``.

    A null text counts as empty; rows without ``doc_id`` come first; rows that
    share a ``doc_id`` stay separate. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        part, segment, held, ids, tokens = TaskContext.get().partitionId(), 0, [], [], 0
        end = np.array([END_ID], "<u4").tobytes()

        def flush():
            nonlocal segment, held, ids, tokens
            body = encode_segment(np.frombuffer(b"".join(ids), "<u4"), np.array(held, np.int64),
                                  np.array([len(x) // 4 for x in ids]))
            row = pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                 "n_tokens": pa.array([tokens], pa.int64()), "body": pa.array([body], pa.binary())})
            segment, held, ids, tokens = segment + 1, [], [], 0
            return row

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id = doc_id.as_py()
                held.append(NULL_ID if doc_id is None else doc_id)
                ids.append(encoder.encode(text.as_py() or "") + end)
                tokens += len(ids[-1]) // 4
                if tokens >= SEGMENT_TOKENS:
                    yield flush()
        if held:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part int, segment int, n_tokens long, body binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table, in file order: ``start``, ``n_tokens`` and ``ids`` checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    crc32 of its ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, body in zip(*map(batch.column, range(3))):
                ids, doc_ids, lengths = decode_segment(body.as_py())
                ends = np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                raw = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(raw[4 * s:4 * e]) for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.repeat(part, len(crc)), "segment": pa.repeat(segment, len(crc)),
                     "doc_id": pa.array(doc_ids, pa.int64(), mask=doc_ids == NULL_ID),
                     "offset": pa.array(starts, pa.int64()),
                     "n_tokens": pa.array(lengths.astype(np.int64)), "ids_crc32": pa.array(crc, pa.int64())})

    segments = spark.read.parquet(path)
    # Offsets come from the totals of each part, then of the segments within it.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    starts = (segments.select("part", "segment", inside.alias("inside"))
              .join(parts.select("part", before.alias("before")), "part")
              .select("part", "segment", (F.col("before") + F.col("inside")).alias("start")))
    schema = "part int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    return (segments.select("part", "segment", "body").mapInArrow(decode, schema)
            .join(starts, ["part", "segment"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the work folder and describe what they hold."""
    return store_token_ids(spark, read_documents(spark, data_dir), tokenizer_dir)


def store_token_ids(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    path = fresh_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path)
