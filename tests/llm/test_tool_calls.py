import json
import random

from starwright.llm.tool_calls import call_levels, link_tool_calls

CALLS = "conv_id long, call_id string, name string, arguments string, needs array<string>"
RESULTS = "conv_id long, call_id string, content string"
SCHEMAS = {
    "search": {"properties": {"query": {"type": "string"}, "limit": {"type": "integer"}}, "required": ["query"]},
    "add": {"properties": {"a": {"type": "number"}, "b": {"type": "number"}}, "required": ["a", "b"], "additionalProperties": False},
}


def test_links_levels_and_problems(spark):
    # invented calls
    calls = [
        (1, "a", "search", '{"query": "x", "limit": 3}', []),
        (1, "b", "add", '{"b": 1, "a": 2.5}', ["a"]),
        (1, "c", "add", '{"a": 1}', ["a", "b"]),
        (1, "d", "search", '{"query": 5}', ["e"]),
        (1, "e", "add", '{"a": 1, "b": 2, "z": 3}', ["d"]),
        (2, "a", "paint", "{}", None),
        (2, "f", "search", "no json", ["missing"]),
        (2, None, "search", "[1]", []),
    ]
    results = [(1, "a", "found"), (1, "a", "later"), (2, "f", None), (1, "zzz", "nobody asked"), (2, None, "lost")]
    out = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()}
    assert {k: (r["level"], r["problem"], r["answered"]) for k, r in out.items()} == {
        (1, "a"): (0, None, True),
        (1, "b"): (1, None, False),
        (1, "c"): (2, "missing b", False),
        (1, "d"): (None, "query is not of type string", False),
        (1, "e"): (None, "unknown argument", False),
        (2, "a"): (0, "unknown tool", False),
        (2, "f"): (0, "not an object", True),
        (2, None): (None, "not an object", False),
    }
    assert out[1, "b"]["json"] == json.dumps({"arguments": {"a": 2.5, "b": 1}, "id": "b", "name": "add", "result": None}, separators=(",", ":"))
    assert json.loads(out[1, "a"]["json"])["result"] == "found\nlater"


def test_empty_tables(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0


def test_levels_equal_a_plain_search(spark):
    # invented calls: random needs, a long chain, cycles of two and three calls and one that needs a cycle
    rng = random.Random(3)
    needs = {(1, f"c{k}"): {f"c{rng.randrange(k)}" for _ in range(rng.randrange(4))} if k else set() for k in range(60)}
    needs |= {(2, f"c{k}"): {f"c{k - 1}"} for k in range(70)}
    needs |= {(3, a): set(b) for a, b in {"a": "b", "b": "a", "c": "d", "d": "e", "e": "c", "f": "eg", "g": "", "h": "g", "i": "i"}.items()}

    def level(call, above=()):
        if call in above:
            return None
        below = [level((call[0], n), (*above, call)) for n in needs[call] if (call[0], n) in needs]
        return None if None in below else max(below, default=-1) + 1

    small = {c: level(c) for c in needs if c[0] != 1}
    for k in range(60):  # needs of the first conversation are all earlier
        small[1, f"c{k}"] = max((small[1, n] for n in needs[1, f"c{k}"]), default=-1) + 1
    calls = spark.createDataFrame([(*c, "search", "{}", sorted(n)) for c, n in needs.items()], CALLS)
    got = {(r["conv_id"], r["call_id"]): r["level"] for r in call_levels(calls.union(calls.limit(5))).collect()}
    assert got == {c: n for c, n in small.items() if n is not None}


def test_one_form_per_number(spark):
    # invented calls
    forms = [
        ("100", ["1e2", "100.0", "100", "1.0E+2"]),
        ("10000000", ["1e7", "10000000"]),
        ("100000000000000000000", ["1e20", "100000000000000000000"]),
        ("-0.00000015", ["-1.5e-7", "-0.00000015"]),
        ("123.5", ["1.235e2", "123.50"]),
        ("0", ["0e0", "0.0", "0"]),
    ]
    text = r"1.0E2 \\ \" 5e3 -"  # stays as it is
    calls = [(1, f"{want}/{k}", "search", f'{{"z": [{number}], "query": "{text}"}}', []) for want, numbers in forms for k, number in enumerate(numbers)]
    for row in link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect():
        want = row["call_id"].split("/")[0]
        assert row["json"] == f'{{"arguments":{{"query":"{text}","z":[{want}]}},"id":"{row["call_id"]}","name":"search","result":null}}'
