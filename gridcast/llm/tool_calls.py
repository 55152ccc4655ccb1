"""Chat turns with tool calls as checked, ordered, canonical JSON.

An assistant turn calls tools with the text
``{"tool_calls": [{"id": ..., "name": ..., "arguments": {...}}]}`` and a turn of
role ``tool`` answers with ``{"tool_call_id": ..., "content": ...}``. A string
argument ``"$<id>"`` stands for the result of the call with that id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import checkpoint_dir

# Type names of parsed values that count as each declared parameter type.
TYPES = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "boolean": "^BOOLEAN$",
         "array": "^ARRAY.*$", "object": "^OBJECT.*$"}


def _argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a map of parsed arguments, given ``name, type, required`` per parameter."""
    def wrong(p: Column) -> Column:
        kind = F.schema_of_variant(F.get(F.map_values(F.map_filter(arguments, lambda k, _: k == p["name"])), F.lit(0)))
        fits = F.lit(False)
        for name, pattern in TYPES.items():
            fits = fits | ((p["type"] == name) & kind.rlike(pattern))
        return F.map_contains_key(arguments, p["name"]) & ~F.coalesce(fits, F.lit(False))

    missing = F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["name"]))
    unknown = F.filter(F.map_keys(arguments), lambda k: ~F.exists(parameters, lambda p: p["name"] == k))
    return F.concat(F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
                    F.transform(unknown, lambda k: F.concat(F.lit("unknown "), k)),
                    F.transform(F.filter(parameters, wrong), lambda p: F.concat(F.lit("wrong type "), p["name"])))


def _ordered(calls: DataFrame) -> DataFrame:
    """``place`` (turn, depth) of calls: never before a call whose result they use; null if circular.

    Round by round, the calls of a conversation are placed whose needs all have
    a place. What is left when a round places none depends on a circle.
    """
    own = F.struct(F.greatest("turn", F.coalesce("answered", "turn")).alias("turn"), F.lit(0).alias("depth"))
    numbered = calls.select("conv_id", "id", "uses", own.alias("own"),
                            (F.row_number().over(Window.partitionBy("conv_id").orderBy("id")) - 1).alias("n"))
    needs = (numbered.select("conv_id", "n", F.explode(F.array_distinct("uses")).alias("used"))
             .join(numbered.select("conv_id", F.col("id").alias("used"), F.col("n").alias("need")), ["conv_id", "used"])
             .groupBy("conv_id", "n").agg(F.collect_list("need").alias("needs")))
    grouped = (numbered.join(needs, ["conv_id", "n"], "left").groupBy("conv_id")
               .agg(F.array_sort(F.collect_list(F.struct("n", "id", "own", F.coalesce("needs", F.array().cast("array<int>")).alias("needs"))))
                    .alias("calls")))
    latest = "array_max(transform(c.needs, k -> get(s.places, k)))"
    places = F.expr(f"""
        aggregate(sequence(1, size(calls)),
            named_struct('places', transform(calls, c -> if(c.n < 0, c.own, null)), 'open', size(calls), 'done', false),
            (s, i) -> if(s.done, s, transform(
                array(transform(calls, c -> CASE
                    WHEN get(s.places, c.n) IS NOT NULL THEN get(s.places, c.n)
                    WHEN exists(c.needs, k -> get(s.places, k) IS NULL) THEN null
                    WHEN {latest} >= c.own THEN named_struct('turn', {latest}.turn, 'depth', {latest}.depth + 1)
                    ELSE c.own END)),
                p -> named_struct('places', p, 'open', size(filter(p, x -> x IS NULL)),
                                  'done', size(filter(p, x -> x IS NULL)) IN (0, s.open)))[0])).places""")
    return (grouped.withColumn("places", places)
            .select("conv_id", F.explode(F.expr("transform(calls, c -> named_struct('id', c.id, 'place', get(places, c.n)))")).alias("c"))
            .select("conv_id", "c.id", "c.place"))


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, messages, n_calls, n_unanswered, n_invalid, n_orphans``.

    ``turns`` has ``conv_id, turn, role, text``; ``tools`` has a row per tool
    parameter: ``tool, name, type, required``. ``messages`` is a JSON array with
    sorted keys and no spaces: every call with its result and the problems of
    its arguments, placed where both are known, and all other turns in order.
    Equal rows count once; a second call or result with the same id is dropped
    in favour of the earliest. Results without a call are only counted, as are
    calls without a result or to unknown tools. Turns with null text have null
    content; rows without ``conv_id`` or ``turn`` are left out. A tool-call
    text that is no valid JSON, or lists no calls, stays an ordinary message, and
    so does the ``content`` beside calls. A call without an id can have no
    result; it stays in its turn with that problem.
    """
    checkpoint_dir(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    called = F.from_json("text", "content string, tool_calls array<struct<id:string,name:string,arguments:variant>>")
    answered = F.from_json("text", "tool_call_id string, content variant")
    parsed = (turns.withColumn("_called", F.when(F.col("role") == "assistant", called))
              .withColumn("_calls", F.col("_called.tool_calls"))
              .withColumn("_answer", F.when(F.col("role") == "tool", answered)).checkpoint())

    results = (parsed.where("_answer.tool_call_id IS NOT NULL")
               .select("conv_id", F.col("_answer.tool_call_id").alias("id"),
                       F.struct("turn", F.to_json("_answer.content").alias("content")).alias("r"))
               .groupBy("conv_id", "id").agg(F.min("r").alias("result")))
    calls = (parsed.select("conv_id", "turn", F.explode("_calls").alias("c")).where("c.id IS NOT NULL")
             .select("conv_id", F.col("c.id").alias("id"),
                     F.struct("turn", F.col("c.name").alias("name"), F.to_json("c.arguments").alias("arguments")).alias("c"))
             .groupBy("conv_id", "id").agg(F.min("c").alias("c")).select("conv_id", "id", "c.*"))
    schemas = tools.groupBy("tool").agg(F.collect_set(F.struct("name", "type", "required")).alias("parameters"))
    linked = (calls.join(results, ["conv_id", "id"], "full_outer").join(schemas, F.col("name") == F.col("tool"), "left")
              .withColumn("_given", F.coalesce(F.from_json("arguments", "map<string,variant>"), F.create_map().cast("map<string,variant>")))
              .withColumn("problems", F.when(F.col("tool").isNull(), F.array(F.lit("unknown tool")))
                          .otherwise(_argument_problems(F.col("_given"), F.col("parameters"))))
              .withColumn("uses", F.coalesce(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"')), F.array().cast("array<string>")))
              .select("conv_id", "id", "turn", "name", "arguments", F.col("result.turn").alias("answered"),
                      F.col("result.content").alias("content"), "problems", "uses").checkpoint())
    made = linked.where("turn IS NOT NULL")
    placed = made.join(_ordered(made), ["conv_id", "id"])
    problems = F.when(F.col("place").isNull(), F.concat("problems", F.array(F.lit("circular")))).otherwise(F.col("problems"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f'"{name}":'), F.coalesce(value, F.lit("null")))

    def quoted(value: Column) -> Column:
        return F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", "")

    call_json = F.concat(F.lit("{"), F.concat_ws(
        ",", field("arguments", F.col("arguments")), field("id", quoted(F.col("id"))), field("name", quoted(F.col("name"))),
        field("problems", F.to_json(F.array_sort("problems"))), field("result", F.col("content")), F.lit('"role":"tool_call"')), F.lit("}"))
    beside = F.when(F.col("_calls").isNull(), F.col("text")).when(F.size("_calls") == 0, F.coalesce("_called.content", "text"))
    spoken = (parsed.where("_answer.tool_call_id IS NULL").withColumn("said", beside.otherwise(F.col("_called.content")))
              .where("said IS NOT NULL OR coalesce(size(_calls), 0) <= 0"))
    spoken_json = F.concat(F.lit("{"), field("content", quoted(F.col("said"))), F.lit(","), field("role", quoted(F.col("role"))), F.lit("}"))
    nameless = (parsed.select("conv_id", "turn", F.explode("_calls").alias("c")).where("c.id IS NULL")
                .select("conv_id", "turn", "c.name", F.to_json("c.arguments").alias("arguments"), F.array(F.lit("no id")).alias("problems")))
    rows = (placed.withColumn("problems", problems).unionByName(nameless, allowMissingColumns=True)
            .select("conv_id", F.coalesce("place.turn", "turn").cast("long").alias("turn"), F.coalesce("place.depth", F.lit(0)).alias("depth"),
                    call_json.alias("json"), F.lit(1).alias("call"), F.col("answered").isNull().cast("int").alias("unanswered"),
                    (F.size("problems") > 0).cast("int").alias("invalid"), F.lit(0).alias("orphan"))
            .unionByName(spoken.select("conv_id", F.col("turn").cast("long").alias("turn"), F.lit(-1).alias("depth"), spoken_json.alias("json"),
                                       *[F.lit(0).alias(c) for c in ("call", "unanswered", "invalid", "orphan")]))
            .unionByName(linked.where("turn IS NULL").select(
                "conv_id", F.col("answered").cast("long").alias("turn"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("json"),
                *[F.lit(int(c == "orphan")).alias(c) for c in ("call", "unanswered", "invalid", "orphan")])))
    messages = F.transform(F.filter(F.array_sort(F.collect_list(F.struct("turn", "depth", "json"))), lambda m: m["json"].isNotNull()),
                           lambda m: m["json"])
    return rows.groupBy("conv_id").agg(
        F.concat(F.lit("["), F.array_join(messages, ","), F.lit("]")).alias("messages"), F.sum("call").alias("n_calls"),
        F.sum("unanswered").alias("n_unanswered"), F.sum("invalid").alias("n_invalid"), F.sum("orphan").alias("n_orphans"))
