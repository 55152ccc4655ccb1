"""From raw documents to token files: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontamination import benchmark_overlaps
from gridcast.llm.documents import broadcast_if_small, read_documents
from gridcast.llm.language_id import UNDETERMINED, detect_language, fit_language_model, training_sample
from gridcast.llm.near_duplicates import near_duplicates
from gridcast.llm.source_mix import mix_sources
from gridcast.llm.token_files import store_token_ids
from gridcast.session import checkpoint_dir, fresh_dir


def _without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(doc_ids.select("doc_id").distinct()), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a language; fill in the language where the row has none."""
    model = fit_language_model(*training_sample(docs))
    found = docs.withColumn("_found", detect_language(F.col("text"), model)["lang"])
    if model is None:  # nothing to learn from: only texts without a letter are known to have no language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (found.where(F.col("_found") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows that repeat both ``doc_id`` and text are reduced to one; rows without
    ``doc_id`` stay.
    """
    checkpoint_dir(spark)
    left = _without(docs, near_duplicates(docs).where("NOT kept"))
    repeated = broadcast_if_small(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    return (left.join(repeated, "doc_id", "left_anti")
            .unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return _without(docs, benchmark_overlaps(docs, read_documents(spark, data_dir, "benchmark"))).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their targets.

    What the mix takes of a document, in multiples of its size, is rounded up or
    down by a hash of its id, which keeps the totals. Texts without words stay out.
    """
    checkpoint_dir(spark)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(1_000_000)) / 1_000_000
    copies = (mix_sources(docs).where("size > 0").groupBy("doc_id")
              .agg(F.floor(F.sum("taken") / F.sum("size") + chance).cast("int").alias("_copies"))
              .where("_copies > 0"))
    taken = broadcast_if_small(copies).alias("taken")
    return (docs.alias("docs").join(taken, F.col("docs.doc_id").eqNullSafe(F.col("taken.doc_id")))
            .select("docs.*", F.explode(F.sequence(F.lit(1), "taken._copies"))).select("docs.*"))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and return what they hold per document."""
    return store_token_ids(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, "pipeline", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
