"""Chat formatting: link tool calls to their results, order them, check their arguments, write canonical JSON."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved

# How the type of a JSON value reads in Spark for each type that a schema may name.
JSON_TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "object": "^OBJECT<.*$",
    "array": "^ARRAY<.*$",
}


@dataclass(frozen=True)
class Parameter:
    """A named argument of a tool: its JSON type and whether calls must give it."""

    name: str
    kind: str
    required: bool = True


def argument_errors(tool: Column, arguments: Column, tools: dict[str, list[Parameter]]) -> Column:
    """What is wrong with a call's arguments: an array of short texts, empty for a valid call."""
    value = F.try_parse_json(arguments)
    keys = F.json_object_keys(arguments)
    broken = value.isNull() | keys.isNull()
    out = F.array(F.lit("unknown tool"))
    for name, parameters in tools.items():
        found = [F.transform(F.array_except(keys, F.array(*[F.lit(p.name) for p in parameters]).cast("array<string>")),
                             lambda k: F.concat(F.lit("unknown argument "), k))]
        for p in parameters:
            kind = F.schema_of_variant(F.try_variant_get(value, f"$['{p.name}']", "variant"))
            given = F.array_contains(keys, p.name)
            wrong = F.when(given & ~F.coalesce(kind.rlike(JSON_TYPES[p.kind]), F.lit(False)), f"{p.name} is not of type {p.kind}")
            if p.required:
                wrong = F.when(~given, f"{p.name} is missing").otherwise(wrong)
            found.append(F.array_compact(F.array(wrong)))
        out = F.when(tool == name, F.when(broken, F.array(F.lit("arguments are not a JSON object"))).otherwise(F.concat(*found))).otherwise(out)
    return out


def order_calls(calls: DataFrame) -> DataFrame:
    """``calls`` (conv_id, call_id, after) with ``step``: how many calls must come before, one after another.

    ``after`` names the call of the same conversation whose result a call
    uses.  Each round doubles the length of the chains that are followed, so a
    chain of n calls takes about log2(n) rounds.  A call without ``after``, or
    whose ``after`` does not exist, has step 0; calls on a cycle, or after
    one, have a null step.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    at = saved(
        calls.join(ids, ["conv_id", "after"], "left").select(
            "conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("up"),
            F.when(F.col("known"), 1).otherwise(0).cast("long").alias("step")), "call-order")
    open_ = at.filter("up is not null").count()
    while open_:
        above = at.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("step").alias("_step"))
        at = saved(
            at.join(above, ["conv_id", "up"], "left").select(
                "conv_id", "call_id", F.col("_up").alias("up"), (F.col("step") + F.coalesce("_step", F.lit(0))).alias("step")),
            "call-order")
        before, open_ = open_, at.filter("up is not null").count()
        if open_ == before:  # chains that end get fewer in every round: only cycles are left
            break
    return at.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def link_tool_calls(messages: DataFrame, tools: dict[str, list[Parameter]]) -> DataFrame:
    """One row for each tool call of a conversation, with its result, place in order, errors and canonical JSON.

    ``messages`` has conv_id, turn, role, text, call_id, tool, arguments and
    after.  Rows of role ``tool`` with a call_id are results, other rows with a
    call_id are calls; the rest are passed over, as are rows without conv_id.
    Of several calls or results with one identifier the earliest turn counts.
    Sorted by (step, turn, call_id), a conversation's calls stand after those
    whose results they use.  The JSON has sorted keys and no blanks; arguments
    that are not JSON are kept as a string.  Results without a call are rows
    with the error "result without a call".
    """
    rows = messages.filter(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    first = F.min(F.struct("turn", "tool", "arguments", "after", "text"))
    calls = rows.filter(~is_result).groupBy("conv_id", "call_id").agg(first.alias("c"))
    calls = saved(calls.select("conv_id", "call_id", "c.turn", "c.tool", "c.arguments", "c.after"), "tool-calls")
    results = rows.filter(is_result).groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "text")).alias("r"))
    order = order_calls(calls.select("conv_id", "call_id", "after"))
    linked = (
        calls.withColumn("is_call", F.lit(True)).join(order, ["conv_id", "call_id"])
        .join(results, ["conv_id", "call_id"], "full")
    )
    errors = F.when(F.col("is_call").isNull(), F.array(F.lit("result without a call"))).otherwise(F.concat(
        argument_errors(F.col("tool"), F.col("arguments"), tools),
        F.array_compact(F.array(
            F.when(F.col("r").isNull(), "no result"),
            F.when(F.col("step").isNull(), "waits for itself"),
            F.when(F.col("r.turn") < F.col("turn"), "result before its call"),
        ))))
    text = F.to_json(
        F.struct(  # in the order of their names
            F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"),
            "call_id", F.col("r.text").alias("result"), "step", "tool",
        ), {"ignoreNullFields": "false"})
    return linked.select(
        "conv_id", "call_id", "turn", "step", "tool", F.col("r.text").alias("result"), errors.alias("errors"), text.alias("json"))
