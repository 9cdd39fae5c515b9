"""Format chats with tool calls as canonical JSON records in a valid order.

Results are joined to their calls by identifier. A call may name an earlier call whose
result it builds on, so calls form chains; a record is placed after everything it depends
on, even where the recorded turns say otherwise. Every record is a row of its own: a
conversation may be longer than a task could hold.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.operators.ordering import materialize

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
# Keywords that describe a value without restricting it.
REMARKS = {"title", "description", "default", "examples", "$schema", "$id", "$comment", "deprecated", "readOnly", "writeOnly"}
RESTRICTIONS = {"type", "enum", "const", "required", "properties", "additionalProperties", "items", "minimum", "maximum", "exclusiveMinimum",
                "exclusiveMaximum", "minLength", "maxLength", "minItems", "maxItems", "pattern", "anyOf", "allOf"}


def canonical_json(value) -> str:
    """One spelling for equal values: sorted keys, no spaces, plain characters. Half a
    surrogate pair, which no text can hold, stays escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def has_type(value, kind: str) -> bool:
    """Whether a value is of a JSON type; true and false are no numbers."""
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def broken_limit(value, schema: dict) -> str | None:
    """The first limit on size, length or form that a value breaks."""
    number, length = has_type(value, "number"), len(value) if isinstance(value, (str, list)) else None
    sized = ("minLength", "maxLength") if isinstance(value, str) else ("minItems", "maxItems")
    broken = {"minimum": number and value < schema.get("minimum", value), "maximum": number and value > schema.get("maximum", value),
              "exclusiveMinimum": number and "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"],
              "exclusiveMaximum": number and "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"],
              sized[0]: length is not None and length < schema.get(sized[0], 0), sized[1]: length is not None and length > schema.get(sized[1], length),
              "pattern": isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value)}
    return next((name for name, is_broken in broken.items() if is_broken), None)


def argument_problem(value, schema: dict | bool, at: str = "arguments") -> str | None:
    """First way in which ``value`` breaks a JSON schema. A schema with a keyword outside
    RESTRICTIONS and REMARKS is reported, as nobody can tell whether the value fits it."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    if unknown := sorted(schema.keys() - RESTRICTIONS - REMARKS):
        return f"{at}: schema has the unsupported keyword {unknown[0]}"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(has_type(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    allowed = schema.get("enum", [schema["const"]] if "const" in schema else None)
    if allowed is not None and canonical_json(value) not in map(canonical_json, allowed):
        return f"{at}: not an allowed value"
    if limit := broken_limit(value, schema):
        return f"{at}: breaks {limit}"
    if "anyOf" in schema and (problems := [argument_problem(value, one, at) for one in schema["anyOf"]]) and all(problems):
        return problems[0]
    for one in schema.get("allOf", []):
        if problem := argument_problem(value, one, at):
            return problem
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name not in known and others is False:
                return f"{at}.{name}: unknown"
            if problem := argument_problem(value[name], known.get(name, others), f"{at}.{name}"):
                return problem
    for i, item in enumerate(value if isinstance(value, list) and "items" in schema else ()):
        if problem := argument_problem(item, schema["items"], f"{at}[{i}]"):
            return problem
    return None


@F.pandas_udf(StructType().add("arguments", StringType()).add("problem", StringType()))
def checked_arguments(arguments: pd.Series, schemas: pd.Series) -> pd.DataFrame:
    """Arguments as canonical JSON, and what is wrong with them under the tool's schema.
    Arguments that aren't JSON stay as they are."""
    def check(text, schema):
        try:
            value = json.loads(text or "")
            canonical = canonical_json(value)
        except (ValueError, RecursionError):
            return text, "arguments: not valid JSON"
        if schema is None:
            return canonical, "unknown tool"
        try:
            problem = argument_problem(value, json.loads(schema))
        except (ValueError, TypeError, AttributeError, KeyError, RecursionError, re.error):
            problem = "the tool's schema is not valid"
        # A name in the arguments may hold half a surrogate pair too.
        return canonical, problem and problem.encode("utf-8", "replace").decode()

    return pd.DataFrame([check(*row) for row in zip(arguments, schemas)], columns=["arguments", "problem"], dtype=object)


def dependency_order(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth, at_turn, cyclic`` for ``calls(conv_id, call_id, after_id,
    turn)`` with unique ids. ``depth`` counts the calls before it in its chain and ``at_turn``
    is the latest turn in that chain, itself included.

    Each round lets every call look twice as far back as before, so the number of rounds is
    the logarithm of the longest chain. A round that completes no call proves that only
    circles are left.
    """
    ahead = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("ptr"))
    state = materialize(calls.join(ahead, (F.col("conv_id") == F.col("c")) & (F.col("after_id") == F.col("ptr")), "left").select(
        "conv_id", "call_id", "ptr", F.col("ptr").isNotNull().cast("long").alias("depth"), F.col("turn").alias("at_turn")))
    open_before = None
    while (left := state.where(F.col("ptr").isNotNull()).count()) and left != open_before:
        open_before = left
        up = state.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), F.col("ptr").alias("next"), F.col("depth").alias("more"), F.col("at_turn").alias("turn"))
        state = materialize(state.join(up, (F.col("conv_id") == F.col("c")) & (F.col("ptr") == F.col("i")), "left").select(
            "conv_id", "call_id", F.col("next").alias("ptr"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.greatest("at_turn", "turn").alias("at_turn")))
    return state.select("conv_id", "call_id", "depth", "at_turn", F.col("ptr").isNotNull().alias("cyclic"))


def chat_records(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """All messages, calls and results as one row each.

    Inputs: ``messages(conv_id, turn, role, text)``, ``calls(conv_id, turn, call_id, name,
    arguments, after_id)``, ``results(conv_id, turn, call_id, content)`` and ``tools(name,
    schema)`` with one row per name. Output: ``conv_id``, ``at_turn`` and ``step`` (sorting by
    these two puts every record after what it depends on), ``kind``, ``call_id``, ``record``
    (canonical JSON) and ``problem`` (null if there is none).

    Problems that are reported, never dropped: arguments that break the tool's schema, an
    unknown tool, a call without a result, a result without a call, a missing identifier,
    an identifier used for several calls (the earliest is linked) and circular chains.
    """
    calls = materialize(calls.select("conv_id", "turn", "call_id", "name", "arguments", "after_id"))
    first = calls.where(F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()).groupBy("conv_id", "call_id").agg(
        F.min(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "after_id")).alias("first"), F.count(F.lit(1)).alias("uses"))
    answered = results.groupBy("conv_id", "call_id").agg(F.max("turn").alias("answered_at"), F.lit(True).alias("answered"))
    linked = materialize(first.join(answered, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "first.after_id", F.greatest("first.turn", "answered_at").alias("turn"), F.col("first.turn").alias("own_turn"), "uses", F.coalesce("answered", F.lit(False)).alias("answered")))
    # A chain's turn counts the results of earlier calls but not the call's own result.
    order = dependency_order(linked.select("conv_id", "call_id", "after_id", "turn"))
    above = order.select("conv_id", F.col("call_id").alias("after_id"), F.col("at_turn").alias("above_turn"))
    placed = materialize(linked.join(order.drop("at_turn"), ["conv_id", "call_id"]).join(above, ["conv_id", "after_id"], "left").select(
        "conv_id", "call_id", "depth", "cyclic", "uses", "answered", F.greatest("own_turn", "above_turn").alias("at_turn")))

    said = messages.select("conv_id", F.col("turn").alias("at_turn"), F.lit(0).cast("long").alias("step"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"),
                           F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("record"), F.lit(None).cast("string").alias("problem"))

    checked = calls.join(tools.select("name", "schema"), "name", "left").withColumn("checked", checked_arguments("arguments", "schema"))
    asked = checked.join(placed, ["conv_id", "call_id"], "left").select(
        "conv_id", F.coalesce("at_turn", "turn").alias("at_turn"), (2 * F.coalesce("depth", F.lit(0)) + 1).alias("step"), F.lit("call").alias("kind"), "call_id",
        F.to_json(F.struct(F.lit("assistant").alias("role"), F.array(F.struct(F.struct(F.col("checked.arguments").alias("arguments"), "name").alias("function"), F.col("call_id").alias("id"), F.lit("function").alias("type"))).alias("tool_calls"))).alias("record"),
        F.coalesce("checked.problem", F.when(F.col("call_id").isNull(), "call without an identifier").when(F.col("uses") > 1, "identifier used for several calls")
                   .when(F.col("cyclic"), "circular chain").when(~F.col("answered"), "call without a result")).alias("problem"))

    returned = results.select("conv_id", "turn", "call_id", "content").join(placed, ["conv_id", "call_id"], "left").select(
        "conv_id", F.greatest("turn", "at_turn").alias("at_turn"), (2 * F.coalesce("depth", F.lit(0)) + 2).alias("step"), F.lit("result").alias("kind"), "call_id",
        F.to_json(F.struct(F.coalesce("content", F.lit("")).alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))).alias("record"),
        F.when(F.col("depth").isNull(), "result without a call").alias("problem"))
    return said.unionByName(asked).unionByName(returned)
