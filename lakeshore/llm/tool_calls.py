"""Formatting conversations with tool calls as canonical JSON.

Calls and results are joined by conversation and call identifier. Within a turn,
a call follows the calls whose results it uses. Arguments are checked against
the tool's schema, and each conversation becomes one line of JSON with sorted
keys and no optional white space, so equal conversations are equal strings.

Defined results for odd input:

* a result without a call, or in a NULL conversation, is dropped; a repeated
  result or call row counts once, and of several results for a call the smallest
  text is taken;
* a call without a result has ``null`` there, and one whose name is unknown or
  whose arguments aren't valid is kept with ``"valid": false``;
* calls that need each other in a circle come last, by identifier;
* a call whose turn doesn't exist is placed in a turn of its own, without text.
"""

from __future__ import annotations

import heapq
import json
import math
import re
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"string": str, "integer": (int, float), "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
# Keywords that only describe, and those that are checked.
NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format"}
NESTED, LISTED, NAMED = {"items", "not", "additionalProperties"}, {"anyOf", "allOf", "oneOf"}, {"properties"}
LIMITS = {
    "minimum": lambda v, limit: v >= limit, "maximum": lambda v, limit: v <= limit,
    "exclusiveMinimum": lambda v, limit: v > limit, "exclusiveMaximum": lambda v, limit: v < limit,
    "multipleOf": lambda v, step: Fraction(str(v)) % Fraction(str(step)) == 0,
}
SIZES = {"minLength": (str, 1), "maxLength": (str, -1), "minItems": (list, 1), "maxItems": (list, -1), "minProperties": (dict, 1), "maxProperties": (dict, -1)}
CHECKED = {"type", "enum", "const", "required", "pattern", "uniqueItems", *NESTED, *LISTED, *NAMED, *LIMITS, *SIZES}


def check_schema(schema: dict | bool) -> None:
    """Refuse a schema with keywords or types that ``fits`` doesn't know."""
    if isinstance(schema, bool):
        return
    if unknown := set(schema) - CHECKED - NOTES:
        raise ValueError(f"schema keywords that are not supported: {', '.join(sorted(unknown))}")
    kinds = schema.get("type", [])
    if unknown := set([kinds] if isinstance(kinds, str) else kinds) - set(KINDS):
        raise ValueError(f"schema types that are not known: {', '.join(sorted(unknown))}")
    re.compile(schema.get("pattern", ""))
    for own in [schema[k] for k in NESTED & set(schema)] + [o for k in LISTED & set(schema) for o in schema[k]] + [o for k in NAMED & set(schema) for o in schema[k].values()]:
        check_schema(own)


def same(a: object, b: object) -> bool:
    """Equality of JSON values: 1 is 1.0, but not true."""
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    return a == b


def is_kind(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, KINDS[kind]) and (kind != "integer" or value == int(value))


def fits(value: object, schema: dict | bool) -> bool:
    """Whether a JSON value fits a JSON schema whose keywords ``check_schema`` accepts."""
    if isinstance(schema, bool):
        return schema
    kinds = schema.get("type")
    if kinds is not None and not any(is_kind(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and not any(same(value, e) for e in schema["enum"]) or "const" in schema and not same(value, schema["const"]):
        return False
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not all(check(value, schema[k]) for k, check in LIMITS.items() if k in schema):
        return False
    if not all((len(value) - schema[k]) * sign >= 0 for k, (kind, sign) in SIZES.items() if k in schema and isinstance(value, kind)):
        return False
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return False
    if "anyOf" in schema and not any(fits(value, s) for s in schema["anyOf"]) or not all(fits(value, s) for s in schema.get("allOf", [])):
        return False
    if "oneOf" in schema and sum(fits(value, s) for s in schema["oneOf"]) != 1 or "not" in schema and fits(value, schema["not"]):
        return False
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        return all(name in value for name in schema.get("required", [])) and all(fits(own, known.get(name, others)) for name, own in value.items())
    if isinstance(value, list):
        alike = schema.get("uniqueItems") and any(same(a, b) for k, a in enumerate(value) for b in value[:k])
        return not alike and all(fits(item, schema.get("items", True)) for item in value)
    return True


def in_order(calls: list[dict]) -> list[dict]:
    """Calls after those they need; otherwise by identifier. Circles come last."""
    by_id = {c["call_id"]: c for c in calls}
    waiting = {i: {n for n in (() if c["needs"] is None else c["needs"]) if n in by_id} for i, c in by_id.items()}
    users: dict[str, list[str]] = {}
    for i, needs in waiting.items():
        for n in needs:
            users.setdefault(n, []).append(i)
    ready, done = [i for i, needs in waiting.items() if not needs], []
    heapq.heapify(ready)
    while ready:
        done.append(heapq.heappop(ready))
        for user in users.get(done[-1], []):
            waiting[user].discard(done[-1])
            if not waiting[user]:
                heapq.heappush(ready, user)
    return [by_id[i] for i in done + sorted(set(by_id) - set(done))]


def canonical(value: object) -> str:
    """JSON text with sorted keys; half of a surrogate pair, which is no character, stays an escape."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def finite(text: str) -> float:
    """A number as JSON text; one that no double can hold is refused."""
    if math.isinf(value := float(text)):
        raise ValueError(f"{text} is too large")
    return value


def formatted_call(call: dict, schemas: dict[str, dict]) -> dict:
    """One call with its result; arguments that aren't JSON are kept as text."""
    try:
        arguments = json.loads(call["arguments"] or "", parse_constant=no_constant, parse_float=finite)
        valid = call["name"] in schemas and fits(arguments, schemas[call["name"]])
    except (ValueError, RecursionError):
        arguments, valid = call["arguments"], False
    return {"id": call["call_id"], "name": call["name"], "arguments": arguments, "valid": valid, "result": call["result"]}


def format_conversations(turns: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each conversation: conv_id, n_turns, n_calls, n_valid, n_answered and json.

    ``turns``: conv_id, turn, role, text. ``calls``: conv_id, turn, call_id,
    name, arguments (JSON text), needs (identifiers). ``results``: conv_id,
    call_id, result. ``schemas`` holds a schema for each tool's arguments; one with
    keywords that can't be checked is refused.
    """
    for schema in schemas.values():
        check_schema(schema)
    answers = results.groupBy("conv_id", "call_id").agg(F.min("result").alias("result"))
    asked = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs").where("call_id is not null").distinct()
    linked = asked.join(answers, ["conv_id", "call_id"], "left")
    call = F.struct("call_id", "name", "arguments", "needs", "result")
    none = F.lit(None)
    rows = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("call", none.cast(linked.select(call.alias("c")).schema["c"].dataType))
    rows = rows.unionByName(linked.select("conv_id", "turn", none.cast("string").alias("role"), none.cast("string").alias("text"), call.alias("call")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text", "call")).alias("rows"))

    @F.pandas_udf("n_turns long, n_calls long, n_valid long, n_answered long, json string")
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        out = []
        for entries in conversations:
            messages: dict = {}
            for e in entries:
                texts, own = messages.setdefault(e["turn"], ([], {}))
                if e["call"] is None:
                    texts.append((e["role"] or "", e["text"] or ""))
                else:
                    own[e["call"]["call_id"]] = min(e["call"], own.get(e["call"]["call_id"], e["call"]), key=lambda c: (c["name"] or "", c["arguments"] or ""))
            lines, made = [], []
            for turn in sorted(messages, key=lambda t: (t is None, t)):
                texts, own = messages[turn]
                ordered = [formatted_call(c, schemas) for c in in_order(list(own.values()))]
                made += ordered
                for k, (role, text) in enumerate(sorted(texts) or [("assistant", "")]):
                    lines.append({"role": role, "content": text} | ({"tool_calls": ordered} if ordered and k == 0 else {}))
            out.append((len(lines), len(made), sum(c["valid"] for c in made), sum(c["result"] is not None for c in made), canonical({"messages": lines})))
        return pd.DataFrame(out, columns=["n_turns", "n_calls", "n_valid", "n_answered", "json"])

    return whole.withColumn("made", formatted("rows")).select("conv_id", "made.*")
