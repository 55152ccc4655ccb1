"""Mixing sources to target weights in equal-token blocks.

Every source is cut into shards, every shard into blocks of about
``BLOCK_WORDS`` words. Sainte-Laguë apportionment hands the mix's blocks to the
sources and then to each source's shards by highest quotients, so all quotas
are integers and add up exactly. A shard takes whole passes over its blocks as
often as its quota allows, and the rest as an evenly spread, seeded choice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.documents import read_documents
from gridcast.session import checkpoint_dir

BLOCK_WORDS = 64
MAX_REPEATS = 3
SEED = 17


def apportion(parties: DataFrame, votes: str, seats: str, order: list[str], within: list[str] | None = None,
              ) -> DataFrame:
    """Add ``quota``: the Sainte-Laguë share of ``seats`` by ``votes``, per group ``within``.

    Seats go one by one to the highest quotient ``votes / (2 * held + 1)``,
    ties to the first in ``order``. All but a few of them are settled at once:
    dividing by slightly too large and too small a price per seat brackets
    every quota, and only the quotients in between, about two per party, are
    ranked. Parties without votes get none.
    """
    within = within or []
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    total, members = F.sum(votes).over(group), F.count(F.lit(1)).over(group)

    def rounded(price: Column) -> Column:
        return F.when(price > 0, F.floor(F.col(votes) / price + F.lit(0.5))).otherwise(0).cast("long")

    bounds = (parties.withColumn("_total", total).withColumn("_slack", members / 2.0 + 1)
              .withColumn("_low", F.when(F.col(seats) > F.col("_slack"),
                                         rounded(F.col("_total") / F.greatest(F.col(seats) - F.col("_slack"), F.lit(1e-9))))
                          .otherwise(0).cast("long"))
              .withColumn("_high", rounded(F.col("_total") / (F.col(seats) + F.col("_slack")))))
    open_seats = F.col(seats) - F.sum("_low").over(group)
    keys = [*within, *order]
    contested = (bounds.withColumn("_open", open_seats).where("_high > _low")
                 .select(*keys, "_open", F.col(votes).alias("_votes"),
                         F.explode(F.sequence("_low", F.col("_high") - 1)).alias("_held")))
    ranking = group.orderBy((F.col("_votes") / (2 * F.col("_held") + 1)).desc(), *order, "_held")
    won = (contested.withColumn("_rank", F.row_number().over(ranking)).where("_rank <= _open")
           .groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_won")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (bounds.join(won, same, "left")
            .select(*parties.columns, (F.col("_low") + F.coalesce("_won", F.lit(0))).alias("quota")))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's words in the mix, given ``weight`` and ``source_size``.

    The mix is as large as all sources together and is shared by weight. No
    source gets more than ``max_repeats`` times its size; what it can't take is
    shared again among the others. Sources fill up in order of size per weight,
    so the water level follows from running sums.
    """
    everything = Window.partitionBy(F.lit(0))
    by_fill = everything.orderBy("_fill", "rank")
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = max_repeats * F.col("source_size")
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    # The first source that stays below its cap fixes the level for all after it.
    leveled = (sources.withColumn("_fill", cap / F.col("weight")).withColumn("_level", level)
               .withColumn("_final", F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "rank", "_level")))
                           .over(everything)["_level"]))
    return (leveled.withColumn("target", F.least(cap.cast("double"), F.coalesce("_final", F.lit(float("inf")))
                                                 * F.col("weight")))
            .drop("_fill", "_level", "_final"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """Words each document gives to the mix: ``doc_id, source, size, source_size, target, taken``.

    Sources weigh 1, 2, 3, 1, ... in code-point order, a null source last. A
    null or blank text has size 0 and gives nothing; equal rows are all kept
    and may differ in ``taken``. Reruns give the same result up to which of
    several rows with one ``doc_id``, source and size gives what.
    """
    checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # Cut here so that texts are read once; what remains is a few bytes per document.
    sized = docs.select("doc_id", "source", size.alias("size")).checkpoint()

    # Few enough shards to hold many documents each, enough of them to split a hot source.
    shards = max(1, math.ceil(math.sqrt(sized.count()) / 4))
    sized = sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)))

    cut = (sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
           .withColumn("blocks", F.when(F.col("shard_size") > 0, F.greatest(
               F.lit(1), F.round(F.col("shard_size") / block_words))).otherwise(0).cast("long")))
    totals = cut.groupBy("source").agg(F.sum("shard_size").alias("source_size"), F.sum("blocks").alias("source_blocks"))
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    targets = source_targets(
        totals.withColumn("rank", rank).withColumn("weight", (F.col("rank") - 1) % 3 + 1), max_repeats)
    wanted = (targets.withColumn("votes", F.when(F.col("source_size") > 0, F.col("target") * F.col("source_blocks")
                                                 / F.col("source_size")).otherwise(0.0))
              .withColumn("seats", F.round(F.sum("votes").over(Window.partitionBy(F.lit(0))))))
    shared = (apportion(wanted, "votes", "seats", ["rank"])
              .select("source", "source_size", "target",
                      F.least("quota", max_repeats * F.col("source_blocks")).alias("source_quota")))
    quotas = apportion(
        cut.join(shared.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "blocks", "source_quota", ["shard"], ["source"])

    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    placed = sized.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    quotas = quotas.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "blocks",
                           "source_size", "target", F.least("quota", max_repeats * F.col("blocks")).alias("quota"))
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    taken = (joined
             .withColumn("rest", F.expr("quota % greatest(blocks, 1)"))
             .withColumn("turn", F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.greatest("blocks", F.lit(1))))
             .withColumn("taken", F.when(F.col("size") > 0, F.expr("size * (quota div greatest(blocks, 1))")
                                         + _chosen_before("end") - _chosen_before("(end - size)")).otherwise(0)))
    return taken.select("doc_id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))


def _chosen_before(position: str) -> Column:
    """Words in chosen blocks before ``position`` of a shard.

    Block ``k`` is chosen when ``(k + turn) * rest / blocks`` passes a whole
    number on its way to ``k + 1``, which holds for exactly ``rest`` blocks.
    """
    block = f"({position} * blocks div greatest(shard_size, 1))"
    before = f"(({block} + turn) * rest div greatest(blocks, 1) - turn * rest div greatest(blocks, 1))"
    through = f"(({block} + 1 + turn) * rest div greatest(blocks, 1) - turn * rest div greatest(blocks, 1))"
    return F.expr(f"(shard_size * {before} + ({through} - {before}) * ({position} * blocks - {block} * shard_size))"
                  " div greatest(blocks, 1)")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document gives to a mix of all sources, as large as the corpus."""
    return mix_sources(read_documents(spark, data_dir))
