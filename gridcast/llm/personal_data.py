"""Personal data in texts: fixed forms, and identifiers found by the company they keep.

E-mail and IP addresses, card and phone numbers are found by their form. They
then all serve as seeds: the two words before them are patterns, and every other
number-like word that follows a pattern is an instance of it. Scores flow back
and forth between patterns and instances for a few rounds; what stands behind a
pattern that ends up confident is reported as ``id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.documents import broadcast_if_small, read_documents
from gridcast.session import checkpoint_dir

# A match may start where a run of its first characters starts or where the last
# match ended; any later start would fail like the first. With possessive
# quantifiers this keeps long runs linear and changes no match.
_MAIL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that every text with a match passes.
_HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[+][0-9]"}
_CANDIDATE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_SPANS = "array<struct<start:int,end:int,value:string>>"

CONTEXT_WORDS = 2
CONTEXT_CHARS = 80
ROUNDS = 3
BLOCK = 512             # matches that are gathered before they join the others of a text
MIN_SEEDS = 3           # different seeds behind a pattern
MIN_CONFIDENCE = 0.7


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into blocks; an empty one gives one empty block."""
    return _with(items, lambda a: F.transform(F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(BLOCK)),
                                              lambda i: F.slice(a, i, F.lit(BLOCK))))


def locate(text: Column, pattern: str, hint: str, context: bool = False) -> Column:
    """All matches, leftmost first, with their place in code points; with the text before each on demand."""
    kind = _SPANS.replace("value", "before:string,value") if context else _SPANS
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        fields = [start.alias("start"), end.alias("end"), x["hit"].alias("value")]
        state = [F.coalesce(end, start).alias("at")]
        if context:
            before = F.right(F.concat(s["tail"], F.right(x["gap"], F.lit(CONTEXT_CHARS))), F.lit(CONTEXT_CHARS))
            fields.insert(2, before.alias("before"))
            state.append(F.right(F.concat(before, F.coalesce(x["hit"], F.lit(""))), F.lit(CONTEXT_CHARS)).alias("tail"))
        return F.struct(*state, F.when(x["hit"].isNull(), s["found"]).otherwise(
            F.concat(s["found"], F.array(F.struct(*fields)))).alias("found"))

    nothing = F.array().cast(kind)
    start = F.struct(F.lit(0).alias("at"), *([F.lit("").alias("tail")] if context else []), nothing.alias("found"))

    def block(s: Column, xs: Column) -> Column:
        # Appending copies the array, so that one array for all matches would take quadratic time.
        end = F.aggregate(xs, s.withField("found", nothing), step)
        return _with(end, lambda e: e.withField("found", F.concat(s["found"], e["found"])))

    found = F.aggregate(_blocks(steps), start, block)["found"]
    return F.when(text.rlike(hint), found).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, 9 less beyond 9."""
    doubled = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d, i: F.when(
        i % 2 == 1, (2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10).cast("int")).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, "[.]"), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False))),
    "card": lambda v: F.when(F.length(_digits(v)).between(16, 19), _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(8, 15),
}


def _valid_only(kind: str) -> Column:
    return F.filter(kind, lambda x: _VALID[kind](x["value"]))


def _joined(spans: list[tuple[str, Column]]) -> Column:
    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.concat(F.lit(f"{kind}:"), x["start"], F.lit(":"), x["end"]))

    return F.array_join(F.concat(*[named(kind, found) for kind, found in spans]), ",")


def confident_patterns(occurrences: DataFrame) -> DataFrame:
    """Patterns that mostly stand before personal data, from ``pattern, value, seed``.

    A seed has score 1. In every round a pattern gets the mean score of its
    instances, one unknown one added, and an instance that is no seed gets the
    mean score of its patterns.
    """
    edges = occurrences.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).withColumn(
        "score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("weight"),
                                                F.count_if("seed").alias("seeds"))
        values = (edges.join(patterns, "pattern").groupBy("value")
                  .agg(F.when(F.max("seed"), 1.0).otherwise(F.avg("weight")).alias("score")))
        edges = edges.select("pattern", "value", "seed").join(values, "value").checkpoint()
    return patterns.where((F.col("weight") >= MIN_CONFIDENCE) & (F.col("seeds") >= MIN_SEEDS)).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans per row: ``doc_id``, arrays ``email, ip, card, phone, id`` of ``start, end, value``.

    Places are code points, ends exclusive. A null or empty text has no spans;
    repeated rows are all answered. ``id`` holds what the learned patterns add
    and never overlaps the other kinds.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *[locate(text, p, _HINTS[k], context=True).alias(k) for k, p in PATTERNS.items()],
                        locate(text, _CANDIDATE, "[0-9]", context=True).alias("_near"))
    found = found.select("doc_id", *[_valid_only(kind).alias(kind) for kind in PATTERNS], "_near")

    def instance(x: Column, seed: bool) -> Column:
        # Words before the one that the instance stands in.
        before = F.array_remove(F.split(F.lower(F.regexp_replace(x["before"], r"(?<!\S)\S+$", "")), r"\s+"), "")
        pattern = F.when(F.size(before) >= CONTEXT_WORDS, F.array_join(F.slice(before, -CONTEXT_WORDS, CONTEXT_WORDS), " "))
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), pattern.alias("pattern"),
                        F.lit(seed).alias("seed"))

    def overlap(a: Column, b: Column) -> Column:
        return F.coalesce((a["start"] < b["end"]) & (a["end"] > b["start"]), F.lit(False))

    # Blocks of neighbouring spans with their reach spare a comparison of every word with every span.
    blocks = F.transform(_blocks(F.array_sort("_base")), lambda s: F.struct(
        F.array_min(s["start"]).alias("start"), F.array_max(s["end"]).alias("end"), s.alias("spans")))
    unknown = _with(blocks, lambda all_blocks: F.filter("_near", lambda x: ~F.exists(
        all_blocks, lambda b: overlap(b, x) & F.exists(b["spans"], lambda s: overlap(s, x)))))
    near = F.concat(F.transform("_base", lambda x: instance(x, True)), F.transform(unknown, lambda x: instance(x, False)))
    # Kept without texts; the row number ties spans to rows whatever their doc_id.
    found = (found.withColumn("_base", F.concat(*PATTERNS)).withColumn("_near", near).drop("_base")
             .withColumns({kind: F.transform(kind, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))
                           for kind in PATTERNS})
             .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    near = found.select("_row", F.explode("_near").alias("c")).select("_row", "c.*").where("pattern IS NOT NULL")
    patterns = broadcast_if_small(confident_patterns(near))
    more = (near.where("NOT seed").join(patterns, "pattern").groupBy("_row")
            .agg(F.array_sort(F.collect_list(F.struct("start", "end", "value"))).alias("id")))
    return (found.drop("_near").join(more, "_row", "left").drop("_row")
            .withColumn("id", F.coalesce("id", F.array().cast(_SPANS))))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, data_dir))
    base = [(k, F.col(k)) for k in PATTERNS]
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined([*base, ("id", F.col("id"))]).alias("spans"))
