"""Linking of tool calls and their results, in Spark expressions only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import keep

CALL = ["conv_id", "call_id"]
LONGEST = 1 << 40  # more than the calls of any conversation
# a string, a number, or what lies between them
JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E-]*+|[^"0-9-]++'
# JSON schema types and what Spark calls such values
JSON_TYPES = {
    "string": r"STRING",
    "integer": r"BIGINT",
    "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": r"BOOLEAN",
    "array": r"ARRAY.*",
    "object": r"OBJECT.*",
    "null": r"VOID",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one
    more than the highest level they need. Calls on a cycle, and those that
    need one, get no row.

    Every need is an edge with a length; calls without needs lead to the
    start (null). Each pass moves an edge over the call at its end if that
    call has one edge only, and keeps the longest of equal ones. So chains
    halve in each pass, and edges never become more.
    """
    known = calls.select(*CALL).where("call_id is not null").distinct()
    needs = calls.select(*CALL, F.explode("needs").alias("to")).distinct().join(known.withColumnRenamed("call_id", "to"), ["conv_id", "to"])
    edges = known.join(needs, CALL, "left").select(*CALL, "to", F.col("to").isNotNull().cast("long").alias("length"))
    edges, before = keep(edges, "call-edges"), None
    while True:
        left = edges.where("to is not null").count()
        if left in (0, before):
            # a call that still leads elsewhere is on a cycle or needs one
            return edges.groupBy(*CALL).agg(F.max("length").cast("int").alias("level"), F.count("to").alias("_open")).where("_open = 0").drop("_open")
        before = left
        hops = edges.groupBy("conv_id", F.col("call_id").alias("to")).agg(F.count(F.lit(1)).alias("_n"), F.max("to").alias("_next"), F.max("length").alias("_more")).where("_n = 1")
        # lengths on a cycle grow without end
        length = F.least(F.col("length") + F.coalesce("_more", F.lit(0)), F.lit(LONGEST))
        moved = edges.join(hops, ["conv_id", "to"], "left").select(*CALL, F.when(F.col("_n").isNull(), F.col("to")).otherwise(F.col("_next")).alias("to"), length.alias("length"))
        edges = keep(moved.groupBy(*CALL, "to").agg(F.max("length").alias("length")), "call-edges")


def plain_numbers(json: Column) -> Column:
    """JSON text with numbers such as ``1.0E2`` written as other texts of the
    same number are (``100``). Those that 38 digits cannot hold stay."""

    def plain(token: Column) -> Column:
        value = token.try_cast("double")
        digits = (
            F.when(F.abs(value) >= 1e17, token.try_cast("decimal(38,0)").cast("string"))
            .when(F.abs(value) >= 1, token.try_cast("decimal(38,18)").cast("string"))
            .otherwise(token.try_cast("decimal(38,37)").cast("string"))
        )
        short = F.when(digits.contains("."), F.regexp_replace(digits, r"\.?0+$", "")).otherwise(digits)
        return F.when(token.rlike(r"^-?[0-9].*(\.0|E-?[0-9]+)$") & (short.try_cast("double") == value), short).otherwise(token)

    tokens = F.regexp_extract_all(json, F.lit(JSON_TOKEN), F.lit(0))
    return F.array_join(F.transform(tokens, plain), "")


def argument_problem(name: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's arguments (a variant), or null.

    ``schemas`` maps tool names to JSON schemas of their arguments, of which
    ``properties`` with their ``type``, ``required`` and
    ``additionalProperties`` are checked.
    """
    fields = F.try_variant_get(arguments, "$", "map<string,variant>")
    out = F.lit("unknown tool")
    for tool, schema in schemas.items():
        problem = F.when(fields.isNull(), F.lit("not an object"))
        for field in schema.get("required", []):
            problem = problem.when(~F.map_contains_key(fields, field), F.lit(f"missing {field}"))
        for field, rule in schema.get("properties", {}).items():
            kind = F.schema_of_variant(F.try_element_at(fields, F.lit(field)))
            problem = problem.when(F.map_contains_key(fields, field) & ~kind.rlike(f"^({JSON_TYPES[rule['type']]})$"), F.lit(f"{field} is not of type {rule['type']}"))
        if schema.get("additionalProperties") is False:
            extra = F.array_except(F.map_keys(fields), F.array(*[F.lit(x) for x in schema.get("properties", {})]).cast("array<string>"))
            problem = problem.when(F.size(extra) > 0, F.lit("unknown argument"))
        out = F.when(name == tool, problem).otherwise(out)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Join every tool call with its result, order the calls and write each
    pair as canonical JSON.

    ``calls`` has conv_id, call_id, name, arguments (JSON text) and needs (ids
    of calls whose results it uses); ``results`` has conv_id, call_id and
    content. Returns per call: conv_id, call_id, ``level`` (its place in the
    topological order, null on a cycle), ``problem`` (null if the arguments
    fit the schema of the tool), ``answered`` and ``json``: one object without
    blanks, keys in order at every depth, each number in one form.

    Several different results with one id are joined, a line each, by their
    text; repeated calls are each linked. Ids that are null or that no call has link with nothing;
    results without a call are left out. Arguments that are no JSON are
    reported as a problem and written as null. No conversation is gathered in
    one place, so its length does not matter.
    """
    answers = results.where("call_id is not null").groupBy(*CALL).agg(F.sort_array(F.collect_set("content")).alias("content"), F.lit(True).alias("answered"))
    answers = answers.withColumn("content", F.when(F.size("content") > 0, F.array_join("content", "\n")))
    # only such arguments can hold numbers that are not written plainly
    odd = F.coalesce(F.col("arguments").rlike("[0-9][eE]|[0-9.]{39}"), F.lit(False)).alias("_odd")
    rows = calls.select(*CALL, "name", F.try_parse_json("arguments").alias("arguments"), odd)
    rows = rows.join(answers, CALL, "left").join(call_levels(calls), CALL, "left")
    # fields in the order of their names
    whole = F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
    text = F.to_json(whole, {"ignoreNullFields": "false"})
    return rows.select(
        *CALL,
        "level",
        argument_problem(F.col("name"), F.col("arguments"), schemas).alias("problem"),
        F.coalesce("answered", F.lit(False)).alias("answered"),
        F.when(F.col("_odd"), plain_numbers(text)).otherwise(text).alias("json"),
    )

