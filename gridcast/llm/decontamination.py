"""Finding benchmark passages in documents with spaced seeds.

A mask looks at six words of a short stretch and skips the ones between, so
a stretch still matches when skipped words were replaced. Benchmark items and
documents are hashed under every mask at every position and joined on the
hashes. Around each hit the item is laid over the document word by word, and
the best stretch with at least four equal words in five counts as the overlap.
Where that is too short, the whole item counts if four in five of its words are equal.

Short items have masks of their own length, which together find every copy with
at least four equal words in five.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.documents import broadcast_if_small, read_documents
from gridcast.session import checkpoint_dir

# Word positions that count. Whichever three of fifteen words are replaced, one of these still fits somewhere.
MASKS = [(0, 1, 2, 3, 5, 6), (0, 1, 4, 8, 9, 10), (0, 1, 3, 5, 9, 10)]
SPAN = 7                # words that the shortest of them covers
LEAST = 2               # a single word is no evidence of a leak
SHORT = 15              # items under so many words have masks of their own
MIN_OVERLAP = 13        # words of an item that must reappear, or the whole item if it is shorter
MISMATCH_COST = 4       # equal words that pay for a replaced one


def _plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def own_masks(size: int) -> list[tuple[int, ...]]:
    """Masks over a whole item; one of them looks at equal words only if at most a fifth are replaced."""
    replaced = size // 5
    blocks = size if replaced < 2 else 5
    return [tuple(i for i in range(size) if i * blocks // size not in left_out) for left_out in combinations(range(blocks), replaced)]


def _seeds(table: DataFrame, key: str, words: Column, masks: list[tuple[int, tuple[int, ...]]], span: int) -> DataFrame:
    """``key, position, seed`` for every numbered mask at every position with ``span`` words left."""
    def at(w: Column, i: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(m), *[F.get(w, i + p) for p in mask]) for m, mask in masks])

    def seeds(w: Column) -> Column:
        return F.when(F.size(w) >= span, F.transform(F.sequence(F.lit(0), F.size(w) - span), lambda i: at(w, i)))

    # As the variable of an outer transform the words are split once, not at every
    # position; the outer explodes keep Spark from evaluating it all again in a filter.
    hashed = table.select(key, F.transform(F.array(words), seeds)[0].alias("_at"))
    return (hashed.select(key, F.posexplode_outer("_at").alias("position", "_seeds"))
            .select(key, "position", F.explode_outer("_seeds").alias("seed")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: one row per ``doc_id`` and ``item_id``.

    ``start`` and ``n_words`` place the longest overlap in the document's plain
    words, ``n_equal`` counts its equal words, and ``item_share`` is the part of
    the item it covers. Null or blank texts, rows without an id and items of a
    single word have no overlaps; repeated rows count once.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.where("item_id IS NOT NULL").select("item_id", _plain_words(F.col("text")).alias("item"))
    items = items.where(F.size("item") >= LEAST).distinct()
    masks = list(enumerate(MASKS))
    item_seeds = _seeds(items, "item_id", F.col("item"), masks, SPAN)
    sizes = sorted(r[0] for r in items.select(F.size("item")).distinct().collect() if r[0] < SHORT)
    for size in sizes:
        own = list(enumerate(own_masks(size), len(masks)))
        item_seeds = item_seeds.union(_seeds(items.where(F.size("item") == size), "item_id", F.col("item"), own, size))
        masks += own
    item_seeds = broadcast_if_small(item_seeds.withColumnRenamed("position", "item_position"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    hits = (_seeds(texts, "doc_id", _plain_words(F.col("text")), masks, min([SPAN, *sizes]))
            .join(item_seeds, "seed")
            .select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift")).distinct())

    # Lay the item over the document and keep the stretch with the best score:
    # one for an equal word, minus MISMATCH_COST for another, never below zero.
    laid = (texts.join(broadcast_if_small(hits), "doc_id")
            .select("doc_id", "item_id", "shift", _plain_words(F.col("text")).alias("words"))
            .join(items, "item_id"))
    stretch = F.expr(f"""
        aggregate(sequence(0, size(item) - 1),
            named_struct('score', 0, 'from', 0, 'equal', 0, 'best', 0, 'start', 0, 'end', 0, 'n_equal', 0),
            (s, i) -> CASE
                WHEN i + shift >= 0 AND get(words, i + shift) = item[i] THEN named_struct(
                    'score', s.score + 1, 'from', s.from, 'equal', s.equal + 1,
                    'best', greatest(s.best, s.score + 1),
                    'start', if(s.score + 1 > s.best, s.from, s.start),
                    'end', if(s.score + 1 > s.best, i + 1, s.end),
                    'n_equal', if(s.score + 1 > s.best, s.equal + 1, s.n_equal))
                WHEN s.score > {MISMATCH_COST} THEN named_struct(
                    'score', s.score - {MISMATCH_COST}, 'from', s.from, 'equal', s.equal,
                    'best', s.best, 'start', s.start, 'end', s.end, 'n_equal', s.n_equal)
                ELSE named_struct('score', 0, 'from', i + 1, 'equal', 0,
                    'best', s.best, 'start', s.start, 'end', s.end, 'n_equal', s.n_equal) END)""")
    size = F.size("item")
    equal = F.expr("size(filter(item, (w, i) -> i + shift >= 0 AND get(words, i + shift) <=> w))")
    long_enough = F.col("s.end") - F.col("s.start") >= F.least(F.lit(MIN_OVERLAP), F.col("size"))
    # The part of the whole item that lies within the document.
    whole = F.struct(F.greatest(-F.col("shift"), F.lit(0)).alias("start"), F.least("size", F.col("n_doc") - F.col("shift")).alias("end"),
                     F.col("equal").alias("n_equal"))
    found = (laid.select("doc_id", "item_id", "shift", size.alias("size"), F.size("words").alias("n_doc"), equal.alias("equal"),
                         stretch.alias("s"))
             .where(long_enough | ((MISMATCH_COST + 1) * F.col("equal") >= MISMATCH_COST * F.col("size")))
             .withColumn("s", F.when(long_enough, F.struct("s.start", "s.end", "s.n_equal")).otherwise(whole))
             .select("doc_id", "item_id", (F.col("s.end") - F.col("s.start")).alias("n_words"), F.col("s.n_equal").alias("n_equal"),
                     (F.col("shift") + F.col("s.start")).alias("start"), "size"))
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_equal", "n_words", (-F.col("start")).alias("before"), "size")).alias("m"))
            .select("doc_id", "item_id", (-F.col("m.before")).alias("start"), "m.n_words", "m.n_equal",
                    (F.col("m.n_words") / F.col("m.size")).alias("item_share")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat a benchmark passage, with the item and the place."""
    return benchmark_overlaps(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))
