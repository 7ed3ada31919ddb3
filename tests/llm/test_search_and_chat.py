"""Top-k search against sorting all scores; tool calls against hand-made chats."""

import math
import random

from pyspark.sql import functions as F

from ordercash.llm.tool_calls import link_tool_calls
from ordercash.llm.top_k import top_k_inner_product, whole_steps


def test_top_k_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.3, 0.7]) for _ in range(4)], "x") for i in range(300)]
    rows += [(1000, None, "x"), (1001, [0.1, None, 0.2, 0.3], "x"), (1002, [float("nan"), 0.0, 0.0, 0.0], "x"),
             (1003, [float("inf"), 0.0, 0.0, 0.0], "x"), (1010, [1.0, 2.0], "x"), (1011, [1.0, -2.0], "x"), (None, [9.0] * 4, "x"),
             (1020, [3e9, 1.0, 1.0], "x"), (1021, [2e3, 1.0, 1.0], "x"), (1022, [-2e3, 1.0, 1.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    vectors = df.select("vec_id", whole_steps(F.col("embedding")).alias("vector"), "score")
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items()
                            if i != q and len(v) == len(whole[q]))
            want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    for shard, block in ((8192, 4096), (5, 7)):
        got = top_k_inner_product(vectors, F.col("vec_id") % 10 == 0, shard_rows=shard, block_rows=block)
        assert {tuple(r) for r in got.collect()} == want
    assert top_k_inner_product(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_top_k_counts_repeated_rows_once(spark):
    rows = [(i, [i, 1]) for i in range(1, 9)] + [(1, [1, 1])] * 5 + [(8, [8, 1])] * 6 + [(3, [20, 0]), (3, [1, 1, 1]), (4, [9, 9, 9]), (1, [1, 1, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for shard in (8192, 4):
        got = top_k_inner_product(vectors, F.col("vec_id") == 1, shard_rows=shard).orderBy("rank").collect()
        assert [tuple(r) for r in got] == [(1, 1, 4, 27), (1, 2, 3, 20), (1, 3, 8, 9), (1, 4, 7, 8), (1, 5, 6, 7)]


def test_tool_calls(spark):
    # Calls and results are made up for the test.
    calls = spark.createDataFrame(
        [(1, "a", "f", '{"y":1, "x":"q", "o":{"b":1,"a":[1, 2]}}', ["b"], 0), (1, "b", "f", '{"x":3,"z":null}', None, 0),
         (1, "b", "f", '{"x":3,"z":null}', None, 1), (1, "c", "g", "[1]", ["d"], 0), (1, "d", "f", "{bad", ["c", "zz"], 0),
         (1, "e", "f", '{"x":""}', ["a", "b"], 0), (2, "a", "f", None, [], 0), (None, "b", "f", "{}", None, 0)],
        "conv_id long, call_id string, name string, arguments string, needs array<string>, step int")
    results = spark.createDataFrame([(1, c, "r") for c in "abe"] + [(1, "a", "r"), (2, None, "r")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("f", [("x", "string", True), ("y", "integer", False), ("o", "object", False)])],
                                    "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, schemas).collect()}
    assert {k: r.step for k, r in got.items()} == {(1, "a"): 1, (1, "b"): 0, (1, "c"): None, (1, "d"): None, (1, "e"): 2, (2, "a"): 0}
    assert got[1, "a"].valid and got[1, "a"].json == '{"arguments":{"o":{"a":[1,2],"b":1},"x":"q","y":1},"id":"a","name":"f","result":"r"}'
    assert got[1, "b"].errors == ["unknown z", "wrong type of x"]
    assert got[1, "c"].errors == ["arguments are no object", "calls wait for each other", "no result", "unknown tool"]
    assert "needed call is missing" in got[1, "d"].errors and got[1, "e"].valid
    assert got[2, "a"].errors == ["arguments are no object", "no result"]
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_calls_that_share_an_identifier_are_all_kept(spark):
    # Calls and results are made up for the test.
    calls = spark.createDataFrame([(1, "call_0", "f", '{"x":1}', None), (1, "call_0", "f", '{"x":2}', ["gone"]), (1, "call_0", "f", '{"x":1}', None)],
                                  "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "call_0", "b"), (1, "call_0", "a")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("f", [("x", "integer", True)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    shared = ["several calls with this identifier", "several results with this identifier"]
    got = sorted((r.json, r.errors) for r in link_tool_calls(calls, results, schemas).collect())
    assert got == [('{"arguments":{"x":%d},"id":"call_0","name":"f","result":"[\\"a\\",\\"b\\"]"}' % x, lost + shared)
                   for x, lost in ((1, []), (2, ["needed call is missing"]))]
