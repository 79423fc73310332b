"""Chat transcripts with their tool calls linked, ordered and checked.

Calls and results meet by identifier.  A call may use the result of another
call of its conversation ({"$result": "<call_id>"} anywhere in its arguments),
and comes after it in the output.  Arguments are checked against the schema of
the tool, and each linked call is written as canonical JSON: sorted keys, no
blanks, characters unescaped.

A call without a result keeps a null result.  Of calls or results that repeat
an identifier in a conversation the first by turn counts.  The others, results
without a call and calls without an identifier are rows of their own that are
not valid.  Turns that are neither calls nor results are written as well, so
that no text of a transcript is lost.  Calls that wait for each other, or for a call that
does not exist, get no place in the order and are not valid.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict, deque
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodstream.llm.grouped import per_key
from moodstream.operators.skew import spread_join

CALL = ["conv_id", "call_id"]
REFERENCE = r'\{\s*"\$result"\s*:\s*"([^"]+)"\s*\}'
TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)
}


def canonical(value: object) -> str:
    """JSON text that is equal for equal values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is(value: object, kind: str) -> bool:
    """Whether a JSON value has a type; truth values are no numbers, and unknown types hold anything."""
    return isinstance(value, TYPES.get(kind, object)) and (isinstance(value, bool) <= (kind not in ("integer", "number")))


def fault(schema: object, value: object, path: str = "", more: bool = True) -> str | None:
    """The first thing in a value that its JSON schema forbids, or None.

    Understands type (one or a list), enum, required, properties,
    additionalProperties (``more`` if it is missing) and items, at any depth;
    other keywords forbid nothing.  A reference to another call's result fits
    any schema.
    """
    if schema is False:
        return f"unexpected: {path}"
    if not isinstance(schema, Mapping) or (isinstance(value, dict) and re.fullmatch(REFERENCE, json.dumps(value))):
        return None
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return f"not {' or '.join(kinds)}: {path}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"no choice: {path}"
    if isinstance(value, dict):
        known, rest = schema.get("properties") or {}, schema.get("additionalProperties", more)
        for name in sorted({*(schema.get("required") or []), *value}):
            inner = f"{path}.{name}" if path else name
            if name not in value:
                return f"missing: {inner}"
            if found := fault(known.get(name, rest), value[name], inner):
                return found
    if isinstance(value, list):
        return next(filter(None, (fault(schema.get("items"), v, f"{path}[{i}]") for i, v in enumerate(value))), None)
    return None


def problem(schema: Mapping | None, arguments: object) -> str | None:
    """What is wrong with a call's arguments, or None.  Arguments that the schema doesn't name are wrong unless it allows more."""
    if schema is None:
        return "unknown tool"
    return fault(schema, arguments, more=False) if isinstance(arguments, dict) else "arguments are no object"


def order_calls(needs: dict[str, list[str]]) -> dict[str, int]:
    """Level of each call: one more than the highest of those it waits for.

    Calls that wait for each other, or for one that isn't there, have none.
    """
    waiting, used_by = {call: len(own) for call, own in needs.items()}, defaultdict(list)
    for call, own in needs.items():
        for other in own:
            used_by[other].append(call)
    levels, ready = {}, deque(call for call, n in waiting.items() if not n)
    while ready:
        call = ready.popleft()
        levels[call] = max((levels[other] + 1 for other in needs[call]), default=0)
        for user in used_by[call]:
            waiting[user] -= 1
            if not waiting[user]:
                ready.append(user)
    return levels


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of all calls that have a level.

    Each conversation is ordered in one pass over its identifiers; no texts
    take part.
    """
    needs = F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), 1)).alias("needs")
    narrow = calls.select(*CALL, needs).repartition("conv_id").sortWithinPartitions("conv_id")
    return per_key(narrow, "call_id string, level int", lambda _, rows: order_calls({call: own for _, call, own in rows}).items())


def _split(rows: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """The first row by turn of each identifier, and all others; ``named`` tells if those have an identifier."""
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = rows.filter(named).groupBy(*CALL).agg(F.min(F.struct(*fields)).alias("first"), F.count(F.lit(1)).alias("n"))
    equal = rows.filter(named).groupBy(*CALL, *fields).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    later = F.col("copies") - F.struct(*fields).eqNullSafe(F.col("first")).cast("int")
    again = spread_join(equal, first.filter("n > 1").drop("n"), CALL, fields)
    again = again.select(*CALL, *fields, F.explode(F.array_repeat(F.lit(True), later)).alias("named"))
    return first.select(*CALL, "first.*"), again.unionByName(rows.filter(~named).select(*CALL, *fields, F.lit(False).alias("named")))


@F.pandas_udf(StringType())
def _message(role: pd.Series, text: pd.Series) -> pd.Series:
    return pd.Series([canonical({"role": r, "text": t}) for r, t in zip(role, text, strict=True)], dtype=object)


def link_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping], messages: DataFrame | None = None) -> DataFrame:
    """One row per call, result without its call, and message: conv_id, call_id, turn, level, valid, problem, json.

    ``calls`` has conv_id, turn, call_id, tool and arguments (JSON text);
    ``results`` has conv_id, turn, call_id and content; ``messages``, the other
    turns, has conv_id, turn, role and text.  Within a conversation the order
    by level, turn and call_id puts every call after those it uses.  Only
    linked calls have a level, and messages have no call_id.
    """
    first, more_calls = _split(calls, ["turn", "tool", "arguments"])
    answers, more_results = _split(results, ["turn", "content"])
    linked = first.withColumn("is_call", F.lit(True)).join(_levels(first), CALL, "left").join(answers.withColumnRenamed("turn", "answered"), CALL, "full")
    lost = "result without a call"
    ordered = (
        linked.withColumns({"turn": F.coalesce("turn", "answered"), "is_call": F.col("is_call").isNotNull()})
        .withColumn("fault", F.when(~F.col("is_call"), lost))
        .drop("answered")
        .unionByName(more_calls.select("*", F.lit(True).alias("is_call"), F.when(F.col("named"), "repeated call").otherwise("call without an identifier").alias("fault")).drop("named"), True)
        .unionByName(more_results.select("*", F.lit(False).alias("is_call"), F.when(F.col("named"), "repeated result").otherwise(lost).alias("fault")).drop("named"), True)
    )

    @F.pandas_udf("problem string, json string")
    def written(call_id: pd.Series, tool: pd.Series, arguments: pd.Series, content: pd.Series, level: pd.Series, is_call: pd.Series, fault: pd.Series) -> pd.DataFrame:
        rows = []
        for i, name, text, result, place, call, wrong in zip(call_id, tool, arguments, content, level, is_call, fault, strict=True):
            if not call:
                rows.append((wrong, canonical({"id": i, "result": result})))
                continue
            try:
                values = json.loads(text or "")
            except ValueError:
                rows.append((wrong or "arguments are no JSON", canonical({"arguments": text, "id": i, "result": result, "tool": name})))
                continue
            wrong = wrong or ("waits for a call that never ends" if pd.isna(place) else problem(schemas.get(name), values))
            rows.append((wrong, canonical({"arguments": values, "id": i, "result": result, "tool": name})))
        return pd.DataFrame(rows, columns=["problem", "json"])

    out = ordered.withColumn("w", written("call_id", "tool", "arguments", "content", "level", "is_call", "fault"))
    out = out.select(*CALL, "turn", "level", F.col("w.problem").isNull().alias("valid"), "w.problem", "w.json")
    if messages is None:
        return out
    return out.unionByName(messages.select("conv_id", "turn", F.lit(True).alias("valid"), _message("role", "text").alias("json")), True)
