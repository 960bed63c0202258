"""Parse chat transcripts with tool use into linked, ordered, validated, canonical JSON events.

Assistant turns may contain calls, and turns with the role ``tool`` may contain results::

    <tool_call>{"id": "b", "name": "fetch", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

In any other turn these tags are plain text. All logic uses Spark expressions and never groups by
conversation, so conversations can be of any length. Only identifiers are used as join keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import skew_join
from riskloom.llm.json_schema import find_violations

_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESULT_PATTERN = r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)"
_JOIN_KEYS = ["conv_id", "call_id"]

# Kahn's algorithm over the calls of one turn. Each iteration assigns a level to the calls whose
# parents all have one. Calls in or downstream of a cycle keep a null level.
_DEPENDENCY_LEVELS_EXPR = """aggregate(
    sequence(0, size(calls) - 1),
    transform(calls, c -> struct(
        int(NULL) AS level,
        filter(transform(c.depends_on, d -> array_position(calls.call_id, d)), p -> p > 0)
            AS parents)),
    (nodes, wave) -> if(wave > 0 AND NOT array_contains(nodes.level, wave - 1) <=> true, nodes,
        transform(nodes, n -> struct(
            coalesce(n.level, if(exists(n.parents, p -> nodes[p - 1].level IS NULL), NULL, wave))
                AS level,
            n.parents AS parents)))
).level"""
_TOPOLOGICAL_SORT_EXPR = """sort_array(transform(levels, (level, i) -> struct(
    level IS NULL AS cyclic, level, i, calls[i] AS call)))"""


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Expand ``(conv_id, turn, role, text)`` turns into one row per message, call and result.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. The output columns are
    ``conv_id, turn, tie, step, kind, call_id, problems, json``; sort by the first four to get
    transcript order. A turn's text comes first, then its calls in topological order, each followed
    by its result regardless of where that was logged. ``tie`` is a hash that breaks ties between
    rows with the same turn number. ``json`` is compact, with keys sorted at every depth.

    Invalid events are kept, and ``problems`` lists why they are unsuitable for training:

    - ``malformed``: not a JSON object with an ``id``; ``json`` then contains the raw text
    - ``unknown_tool``, or the path and keyword of each schema violation
    - ``duplicate``: an earlier call, or result, has the same id; the earliest ones are linked
    - ``missing_result`` for an unmatched call and ``missing_call`` for an unmatched result
    - ``cycle``: the call is in or downstream of a dependency cycle, and sorts last in its turn
    - ``unmet_dependency``: the call depends on one not made in the same or an earlier turn

    Identical rows are deduplicated. A null ``conv_id`` or ``turn`` is treated as a regular value
    and sorts first; a null role or text stays null in the JSON.
    """
    turns = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("tie"), "role", "text"
    )
    calls_df = _extract_calls(turns, tools)
    results_df = _extract_results(turns)
    positions_df = calls_df.selectExpr(*_JOIN_KEYS, "place AS call").unionByName(
        results_df.selectExpr(*_JOIN_KEYS, "place AS result"), allowMissingColumns=True
    )
    earliest_df = positions_df.where("call_id IS NOT NULL").groupBy(*_JOIN_KEYS)
    earliest_df = earliest_df.agg(
        F.min("call").alias("first_call"), F.min("result").alias("first_result")
    )
    events_df = _extract_messages(turns).union(_link_calls(calls_df, earliest_df))
    events_df = events_df.union(_link_results(results_df, earliest_df))
    return events_df.select("conv_id", "place.*", "kind", "call_id", "problems", "json")


def _extract_messages(turns: DataFrame) -> DataFrame:
    """Return each turn's text without calls or results, skipping turns that contain only those."""
    tag_pattern = F.when(F.col("role") == "assistant", _CALL_PATTERN).when(
        F.col("role") == "tool", _RESULT_PATTERN
    )
    stripped_text = F.btrim(F.regexp_replace("text", tag_pattern, ""), F.lit(" \t\r\n"))
    stripped_df = turns.withColumn(
        "rest", F.when(F.regexp_like("text", tag_pattern), stripped_text)
    )
    message = F.struct(F.coalesce("rest", "text").alias("content"), "role")
    return (
        stripped_df.where("NOT rest <=> ''")
        .select(
            "conv_id",
            _build_sort_key(F.lit(0)),
            F.lit("message").alias("kind"),
            F.lit(None).cast("string").alias("call_id"),
            _build_problem_array({}).alias("problems"),
            F.to_json(message, {"ignoreNullFields": "false"}).alias("json"),
        )
        .distinct()
    )


def _extract_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Extract each call with its sort key and the problems detectable within its own turn."""

    def parse_call(raw: Column) -> Column:
        dependencies = F.try_variant_get(
            F.try_parse_json(raw), "$.depends_on", "array<string>"
        )
        dependencies = F.sort_array(
            F.array_distinct(F.array_compact(F.coalesce(dependencies, F.array())))
        )
        return F.struct(
            _extract_call_id(raw), dependencies.alias("depends_on"), raw.alias("raw")
        )

    parsed_calls = F.transform(
        F.regexp_extract_all("text", F.lit(_CALL_PATTERN)), parse_call
    )
    calls_df = (
        turns.where("role = 'assistant' AND contains(text, '<tool_call>')")
        .withColumn("calls", parsed_calls)
        .withColumn("levels", F.expr(_DEPENDENCY_LEVELS_EXPR))
        .select("conv_id", "turn", "tie", F.posexplode(F.expr(_TOPOLOGICAL_SORT_EXPR)))
        .select(
            "conv_id", _build_sort_key(2 * F.col("pos") + 1), "col.cyclic", "col.call.*"
        )
    )
    # Some logs store the arguments as a JSON-encoded string.
    raw_args = F.try_variant_get(F.try_parse_json("raw"), "$.arguments", "variant")
    arguments = F.coalesce(
        F.try_parse_json(raw_args.cast("string")), raw_args, F.parse_json(F.lit("{}"))
    )
    name = F.try_variant_get(F.try_parse_json("raw"), "$.name", "string")
    violations = F.when(F.col("call_id").isNull(), F.lit(["malformed"]))
    for tool, schema in tools.items():
        violations = violations.when(
            F.col("name") == tool, find_violations(F.col("arguments"), schema)
        )
    problems = F.concat(
        violations.otherwise(F.lit(["unknown_tool"])),
        _build_problem_array({"cycle": "cyclic"}),
    )
    fields = {name: F.col(name) for name in ("arguments", "depends_on", "name")}
    return calls_df.withColumns({"arguments": arguments, "name": name}).select(
        *_JOIN_KEYS,
        "place",
        "depends_on",
        problems.alias("problems"),
        _to_canonical_json("assistant", fields),
    )


def _extract_results(turns: DataFrame) -> DataFrame:
    matches = F.posexplode(F.regexp_extract_all("text", F.lit(_RESULT_PATTERN))).alias(
        "pos", "raw"
    )
    results_df = turns.where("role = 'tool'").select("conv_id", "turn", "tie", matches)
    content = F.try_variant_get(F.try_parse_json("raw"), "$.content", "variant")
    return results_df.select("*", _extract_call_id(F.col("raw"))).select(
        *_JOIN_KEYS,
        _build_sort_key(F.col("pos") + 1),
        _to_canonical_json("tool", {"content": content}),
    )


def _link_calls(calls_df: DataFrame, earliest_df: DataFrame) -> DataFrame:
    """Validate calls by looking up their own ids and their dependencies in a single join."""
    references_df = calls_df.withColumnRenamed("call_id", "own_id").selectExpr(
        "*", "posexplode(array_prepend(depends_on, own_id)) AS (mention, call_id)"
    )
    same_or_earlier_turn = (
        "struct(first_call.turn, first_call.tie) <= struct(place.turn, place.tie)"
    )
    checks = {
        "duplicate": "any(mention = 0 AND first_call != place)",
        "missing_result": "any(mention = 0 AND first_call = place AND first_result IS NULL)",
        "unmet_dependency": f"any(mention > 0 AND (first_call IS NULL OR NOT {same_or_earlier_turn}))",
    }
    return (
        skew_join(references_df, earliest_df, _JOIN_KEYS, "left")
        .groupBy("conv_id", "place", "own_id", "problems", "json")
        .agg(_build_problem_array(checks).alias("more"))
        .selectExpr(
            "conv_id",
            "place",
            "'tool_call'",
            "own_id",
            "concat(problems, more)",
            "json",
        )
    )


def _link_results(results_df: DataFrame, earliest_df: DataFrame) -> DataFrame:
    """Validate results and position each call's first result directly after the call."""
    is_linked = F.expr("place = first_result AND first_call IS NOT NULL")
    after_call = F.col("first_call").withField("step", F.col("first_call.step") + 1)
    checks = {
        "malformed": "call_id IS NULL",
        "duplicate": "place != first_result",
        "missing_call": "call_id IS NOT NULL AND first_call IS NULL",
    }
    sort_key = F.when(is_linked, after_call).otherwise(F.col("place"))
    columns = (
        "conv_id",
        sort_key,
        F.lit("tool_result"),
        "call_id",
        _build_problem_array(checks),
        "json",
    )
    return (
        skew_join(results_df, earliest_df, _JOIN_KEYS, "left")
        .select(*columns)
        .distinct()
    )


def _extract_call_id(raw: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(raw), "$.id", "string").alias("call_id")


def _build_sort_key(step: Column) -> Column:
    return F.struct("turn", "tie", step.alias("step")).alias("place")


def _build_problem_array(conditions: Mapping[str, str]) -> Column:
    problems = (
        F.when(F.expr(condition), name) for name, condition in conditions.items()
    )
    return F.array_compact(F.array(*problems).cast("array<string>"))


def _to_canonical_json(role: str, fields: Mapping[str, Column]) -> Column:
    """Serialize a call or result to JSON. Variants sort their keys and normalise their numbers."""

    def to_sorted_json(members: Mapping[str, Column]) -> Column:
        sorted_struct = F.struct(
            *(members[name].alias(name) for name in sorted(members))
        )
        return F.to_json(sorted_struct, {"ignoreNullFields": "false"})

    parsed_json = to_sorted_json(
        {**fields, "id": F.col("call_id"), "role": F.lit(role)}
    )
    fallback_json = to_sorted_json({"raw": F.col("raw"), "role": F.lit(role)})
    return (
        F.when(F.col("call_id").isNull(), fallback_json)
        .otherwise(parsed_json)
        .alias("json")
    )
