"""Quality rules: text statistics, fixed limits and a decision list learned from labels.

The decision list is learned by sequential covering. A rule is a conjunction of
thresholds on the statistics; it grows one threshold at a time on two thirds of
the labelled documents, is pruned on the remaining third, and is kept if it is
precise there. What a rule covers is set aside before the next one is sought.
All counting is done by Spark over every labelled row; only counts per
statistic and threshold come back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.documents import read_documents, words
from gridcast.session import checkpoint_dir

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

THRESHOLDS = 24         # candidate thresholds per statistic, at even quantiles
MIN_PRECISION = 0.95    # of a rule on the labelled documents held back for pruning
MIN_COVERED = 5         # bad documents a rule must find while growing


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its statistics; a null text has no words and zeros throughout.

    ``n_repeat_words`` counts the words in 8-word windows that occur twice or
    more in the text. Windows are compared by 64-bit hashes: sorted with their
    positions, equal ones are neighbours, so long texts stay cheap.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stats = (docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
             .withColumn("n_words", F.size("_words").cast("long"))
             .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
             .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
             .withColumn("n_capitals", (F.length(text) - F.length(
                 F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long"))
             .withColumn("n_lines", F.size("_lines").cast("long"))
             .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    window = ", ".join(f"get(_words, i + {k})" for k in range(REPEAT_WINDOW))
    hashes = F.expr(f"CASE WHEN n_words > {REPEAT_WINDOW} THEN transform(sequence(0, size(_words) - {REPEAT_WINDOW}), "
                    f"i -> xxhash64({window})) END")
    repeated = F.size("_windows") > F.size(F.array_distinct("_windows"))
    stats = (stats.drop("text", "_lines").withColumn("_windows", hashes).drop("_words")
             .withColumn("_sorted", F.when(repeated, F.array_sort(
                 F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
             .drop("_windows")
             .withColumn("_starts", F.expr(
                 "array_sort(transform(filter(_sorted, (x, k) -> (k > 0 AND get(_sorted, k - 1).h = x.h)"
                 " OR coalesce(get(_sorted, k + 1).h = x.h, false)), x -> x.i))"))
             .drop("_sorted"))
    # Each repeated window adds the words up to the next repeated one, its own length at most.
    covered = F.expr(f"aggregate(transform(_starts, (s, k) -> least({REPEAT_WINDOW}, coalesce(get(_starts, k + 1) - s, "
                     f"{REPEAT_WINDOW}))), 0L, (total, n) -> total + n)")
    return stats.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _ratios() -> dict[str, Column]:
    """The statistics rules are built from; all are 0 for an empty text."""
    def per(count: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(count) / F.col(total)).otherwise(0.0)

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "duplicate_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _ratios()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule))


def learn_rules(labelled: DataFrame, fold: Column) -> list[Rule]:
    """Ordered rules that find the bad documents (``bad`` true) of a table of statistics.

    ``fold`` is 0 for the third that rules are pruned on. Rows with a null
    ``bad`` are ignored; without bad documents there are no rules.
    """
    checkpoint_dir(labelled.sparkSession)
    rows = labelled.where("bad IS NOT NULL").withColumn("_grow", fold != 0)
    names = list(_ratios())
    shares = [(k + 0.5) / THRESHOLDS for k in range(THRESHOLDS)]
    found = rows.where("bad").select(
        *[F.percentile_approx(c, shares, 1000).alias(n) for n, c in _ratios().items()]).first()
    if found[names[0]] is None:
        return []
    cuts = [sorted(set(found[n])) for n in names]
    # A value's bin is the number of thresholds below it.
    bins = [sum(((value > cut).cast("int") for cut in cuts[i]), F.lit(0)) for i, value in enumerate(_ratios().values())]
    rows = rows.withColumn("_bins", F.array(*bins)).checkpoint()

    def candidates(data: DataFrame) -> list[tuple[Condition, tuple[int, int]]]:
        """Every single threshold with the bad and good documents that meet it, from one pass."""
        binned = data.select("bad", F.posexplode("_bins").alias("feature", "bin"))
        held = {(r.feature, r.bin, r.bad): r["count"] for r in binned.groupBy("feature", "bin", "bad").count().collect()}
        out = []
        for i, name in enumerate(names):
            for j, cut in enumerate(cuts[i]):
                above, below = [tuple(sum(held.get((i, b, bad), 0) for b in side) for bad in (True, False))
                                for side in (range(j + 1, len(cuts[i]) + 1), range(j + 1))]
                out += [(Condition(name, True, cut), above), (Condition(name, False, cut), below)]
        return out

    def counts(data: DataFrame, tests: list[Column]) -> list[tuple[int, int]]:
        """Bad and good documents for which each test holds, in one pass."""
        row = data.agg(*[F.count_if(t & (F.col("bad") == bad)) for t in tests for bad in (True, False)]).first()
        return [(row[i], row[i + 1]) for i in range(0, len(row), 2)]

    def precision(found: tuple[int, int]) -> float:
        return (found[0] + 1) / (sum(found) + 2)

    rules: list[Rule] = []
    left = rows
    while True:
        grow, prune = left.where("_grow"), left.where("NOT _grow")
        rule: Rule = ()
        best = 0.0
        while True:
            data = grow.where(_holds(rule)) if rule else grow
            usable = [(precision(f), f[0], c) for c, f in candidates(data) if f[0] >= MIN_COVERED]
            top = max(usable, key=lambda u: u[:2], default=(0.0,))
            if top[0] <= best:
                break
            best, rule = top[0], (*rule, top[2])
        if not rule:
            break
        heads = [rule[:n] for n in range(1, len(rule) + 1)]
        tried = counts(prune, [_holds(h) for h in heads])
        score, i = max((precision(f), -i) for i, f in enumerate(tried))
        bad, good = tried[-i]
        if bad == 0 or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(heads[-i])
        left = left.where(~_holds(heads[-i]))
    return rules


def matched_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that a row of statistics meets, else null."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        found = F.when(_holds(rules[number - 1]), number).otherwise(found)
    return found


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, fixed limits and learned verdict for every document."""
    labels = (read_documents(spark, data_dir, "labels").groupBy("doc_id")
              .agg((F.min("quality") == 0).alias("bad")))
    checkpoint_dir(spark)
    stats = text_statistics(read_documents(spark, data_dir).select("doc_id", "text")).checkpoint()
    rules = learn_rules(stats.where(~base_failed()).join(labels, "doc_id"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)))
    return (stats.withColumn("base_failed", base_failed()).withColumn("rule", matched_rule(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
