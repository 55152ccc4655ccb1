"""Token counts per document, without building its token ids.

A corpus repeats its pieces. The tokenizer runs once per distinct piece; a
document's count is the sum over its piece frequencies times the piece's count.

The join of both comes in two parts. Pieces with a fixed share of all
frequencies are few whatever the corpus, so they are broadcast, and nothing of
the documents moves. The rest are joined with a shuffle. None of these can be
frequent, so no task gets more than its part.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.documents import read_documents
from gridcast.llm.pieces import count_pre_tokens, piece_encoder
from gridcast.session import checkpoint_dir

CONTEXT_TOKENS = 1024
PIECE_CHARS = 32        # longer pieces hardly repeat; they are encoded where they stand
COMMON_PIECES = 1_000_000   # a piece that makes up one in so many of all frequencies is broadcast
BATCH_ROWS = 100_000


def piece_frequencies(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """How often each text has each piece: ``doc_id, key, n_bytes, piece, n``.

    ``key`` is a hash of id and text.

    With a tokenizer, every text gets one more row, without a piece, whose ``n``
    counts the tokens of its long pieces.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path) if tokenizer_path else None
        keys: list[tuple] = []
        sizes: list[int] = []
        pieces: list[str | None] = []
        numbers: list[int] = []

        def flush():
            at = pa.array(np.repeat(np.arange(len(keys)), sizes))
            texts = [pa.array(c, pa.int64()).take(at) for c in zip(*keys)]
            out = pa.RecordBatch.from_arrays([*texts, pa.array(pieces, pa.string()), pa.array(numbers, pa.int64())],
                                             ["doc_id", "key", "n_bytes", "piece", "n"])
            for held in (keys, sizes, pieces, numbers):
                held.clear()
            return out

        for batch in batches:
            for *key, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                found = count_pre_tokens(text.as_py() or "")
                long = {p: found.pop(p) for p in [p for p in found if len(p) > PIECE_CHARS]}
                before = len(pieces)
                pieces += found
                numbers += found.values()
                if encoder:
                    pieces.append(None)
                    numbers.append(encoder.count(long))
                keys.append(key)
                sizes.append(len(pieces) - before)
                if len(pieces) >= BATCH_ROWS:
                    yield flush()
        if keys:
            yield flush()

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"),
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(count, "doc_id long, key long, n_bytes long, piece string, n long"))


def piece_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every distinct piece with the number of texts that have it and its tokens: ``piece, texts, tokens``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: Counter[str] = Counter()

        def flush():
            out = pa.RecordBatch.from_pydict({"piece": pa.array(list(texts), pa.string()),
                                              "texts": pa.array(list(texts.values()), pa.int64())})
            texts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                texts.update([p for p in count_pre_tokens(text.as_py() or "") if len(p) <= PIECE_CHARS])
                if len(texts) >= 4 * BATCH_ROWS:
                    yield flush()
        yield flush()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        for batch in batches:
            tokens = [encoder.count({piece: 1}) for piece in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], ["piece", "texts", "tokens"])

    return (docs.select("text").mapInArrow(count, "piece string, texts long")
            .groupBy("piece").agg(F.sum("texts").alias("texts"))
            .mapInArrow(encode, "piece string, texts long, tokens long"))


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens``, one row per row of ``docs``.

    Tokens are those of the tokenizer file, without added special tokens. Special strings inside a text become their
    special token, as the library does by default. A null text counts as empty;
    rows without ``doc_id`` and repeated rows stay. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    tokens = piece_tokens(docs, tokenizer_path).checkpoint()
    total = tokens.agg(F.sum("texts")).first()[0] or 0
    # No more than COMMON_PIECES pieces can have this share of the total.
    is_common = F.col("texts") * COMMON_PIECES >= total
    common = F.broadcast(tokens.where(is_common).select("piece", "tokens"))
    rare = tokens.where(~is_common).select("piece", "tokens")

    own = F.when(F.col("piece").isNull(), F.col("n")).otherwise(F.col("n") * F.coalesce("tokens", F.lit(0)))
    near = (piece_frequencies(docs, tokenizer_path).join(common, "piece", "left").groupBy("key", "doc_id", "n_bytes")
            .agg(F.sum(own).alias("tokens"), F.count_if(F.col("piece").isNull()).alias("rows")))
    far = (piece_frequencies(docs).select("key", "doc_id", "piece", "n").join(common, "piece", "left_anti").join(rare, "piece")
           .groupBy("key", "doc_id").agg(F.sum(F.col("n") * F.col("tokens")).alias("tokens")))
    # Repeated rows were counted together.
    return (near.unionByName(far, allowMissingColumns=True).groupBy("key", "doc_id")
            .agg(*[F.max(c).alias(c) for c in ("n_bytes", "rows")], F.sum("tokens").alias("tokens"))
            .select("doc_id", "n_bytes", (F.col("tokens") / F.col("rows")).cast("long").alias("n_tokens"),
                    F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("_row")).drop("_row"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_documents(spark, data_dir), path).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
