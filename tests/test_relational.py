"""Generic relational operators on small hand-built frames, including NULLs, ties and boundaries."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ordercash.operators import relational as rel

D = dt.datetime


def test_not_in_is_null_aware_per_group(spark):
    left = spark.createDataFrame([("G1", "a"), ("G1", "b"), ("G1", None), ("G2", "a"), ("G2", None), ("G3", None)],
                                 "g string, v string")
    right = spark.createDataFrame([("G1", "a"), ("G2", "b"), ("G2", None)], "g string, w string")
    got = sorted((r.g, r.v) for r in rel.not_in(left, "v", right, "w", by=["g"]).collect())
    # G1: 'b' survives, NULL does not (G1 has right rows); G2: a NULL on the right keeps nothing;
    # G3: no right rows, so even the NULL survives.
    assert got == [("G1", "b"), ("G3", None)]


def test_valid_at_boundary_takes_later_version(spark):
    facts = spark.createDataFrame([("F1", "K", D(2021, 3, 1, 8)), ("F2", "K", D(2020, 1, 1)), ("F3", "Z", D(2021, 1, 1))],
                                  "f string, k string, ts timestamp_ntz")
    vers = spark.createDataFrame([("K", D(2021, 1, 1), D(2021, 3, 1, 8), "old"), ("K", D(2021, 3, 1, 8), None, "new")],
                                 "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, name string")
    got = {r.f: r.v_name for r in rel.valid_at(facts, vers, ["f"], [("k", "k")], "ts").collect()}
    assert got == {"F1": "new", "F2": None, "F3": None}


def test_latest_keeps_ties_first_does_not(spark):
    df = spark.createDataFrame([("K", 2, "x"), ("K", 2, "y"), ("K", 1, "z"), ("L", None, "w")], "k string, t int, p string")
    latest = sorted(r.p for r in rel.latest_per_key(df, ["k"], [F.col("t").desc_nulls_last()]).collect())
    assert latest == ["w", "x", "y"]
    first = {r.k: r.p for r in rel.first_per_group(df, ["k"], [F.col("t").desc_nulls_last(), F.col("p")]).collect()}
    assert first == {"K": "x", "L": "w"}
    top = {r.k: r._a.p for r in df.groupBy("k").agg(rel.top_row_agg([F.col("t")], ["p"]).alias("_a")).collect()}
    assert top == {"K": "y", "L": "w"}


def test_last_two_side_by_side(spark):
    df = spark.createDataFrame([("K", 1, "a"), ("K", 3, "c"), ("K", 2, "b"), ("L", 1, "d")], "k string, t int, s string")
    got = {r.k: (r.latest_s, r.previous_s) for r in rel.last_two(df, ["k"], [F.col("t").desc()], ["s"]).collect()}
    assert got == {"K": ("c", "b"), "L": ("d", None)}


def test_append_missing_and_strings_and_split(spark):
    prim = spark.createDataFrame([("K1", 1)], "k string, v int")
    fb = spark.createDataFrame([("K1", 9), ("K2", 2)], "k string, v int")
    assert sorted(tuple(r) for r in rel.append_missing(prim, fb, ["k"]).collect()) == [("K1", 1), ("K2", 2)]
    lists = spark.createDataFrame([("A", " x, y ,,x")], "id string, l string")
    assert sorted(r.item for r in rel.split_to_rows(lists, "l", "item").collect()) == ["x", "y"]
    joined = rel.join_strings(spark.createDataFrame([("A", "b"), ("A", "a"), ("A", "b")], "k string, v string"),
                              ["k"], "v", "vs").collect()
    assert joined[0].vs == "a,b"


def test_band_join_and_unpivot(spark):
    rows = spark.createDataFrame([("a", 5), ("b", 15), ("c", 40)], "id string, x int")
    bands = spark.createDataFrame([(0, 10, "low"), (10, 30, "mid"), (30, None, "high")], "lo int, hi int, band string")
    got = {r.id: r.band for r in rel.band_join(rows, bands, F.col("x"), "lo", "hi").collect()}
    assert got == {"a": "low", "b": "mid", "c": "high"}
    wide = spark.createDataFrame([("W", 1, 0, None)], "ward string, mon int, tue int, wed int")
    long = sorted((r.day, r.n) for r in rel.unpivot_nonzero(wide, ["ward"], ["mon", "tue", "wed"], "day", "n").collect())
    assert long == [("mon", 1)]


def test_dense_rank_shares_numbers_for_equal_pairs(spark):
    df = spark.createDataFrame([("B1", dt.date(2021, 1, 2), "N1"), ("B2", dt.date(2021, 1, 2), "N1"),
                                ("B1", dt.date(2021, 1, 1), "N9"), ("B1", dt.date(2021, 1, 2), "N0")],
                               "b string, d date, n string")
    got = {(r.b, r.n): r.seq for r in rel.dense_rank_global(df, "d", "n", partitions=3).collect()}
    assert got == {("B1", "N9"): 1, ("B1", "N0"): 2, ("B1", "N1"): 3, ("B2", "N1"): 3}


def test_all_above_at_any_depth_and_in_circles(spark):
    rng = random.Random(3)
    up = {i: rng.randrange(60) for i in range(60)} | {i: i + 1 for i in range(100, 140)} | {200: 201, 201: 202, 202: 200}
    up = {a: b for a, b in up.items() if a != b}
    members = [*range(0, 60, 2), 100, 110, 200, 999]
    want = set()
    for m in members:
        at, levels = m, 0
        while at is not None and (m, at) not in {(a, b) for a, b, _ in want}:
            want.add((m, at, levels))
            at, levels = up.get(at), levels + 1
    got = rel.all_above(spark.createDataFrame([(m,) for m in members + members], "member int"),
                               spark.createDataFrame(list(up.items()), "member int, superior int"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_join_on_either_key_gives_one_match(spark):
    left = spark.createDataFrame([("B1", 1, "a", "x"), ("B1", 2, None, "y"), ("B1", 3, "q", "x"), ("B2", 4, "a", None), ("B1", 5, None, None)],
                                 "b string, id int, k string, l string")
    right = spark.createDataFrame([("B1", "a", "x", 10), ("B1", "a", "z", 9), ("B1", "c", "x", 11), ("B1", None, "y", 12), ("B1", None, None, 13)],
                                  "b string, m string, n string, v int")
    got = {r.id: r.got_v for r in rel.join_any(left, right, ["b"], [("k", "m"), ("l", "n")], ["id"], ["v"], "got_").collect()}
    assert got == {1: 9, 2: 12, 3: 10, 4: None, 5: None}


def test_group_values_split_a_large_group(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, 0).when(F.col("id") < 3990, F.col("id")).alias("k"), "id")
    got = rel.with_group_values(rows, "k", "id", F.count(F.lit(1)).alias("n"), F.min("id").alias("least"))
    assert got.count() == 3990
    assert {tuple(r) for r in got.select("k", "n", "least").distinct().collect()} == {(0, 3000, 0), *((i, 1, i) for i in range(3000, 3990))}
    held = rows.groupBy("k").agg(rel.parts_held("id").alias("parts")).filter("k = 0").first().parts
    assert bin(held & (1 << 64) - 1).count("1") == rel.PARTS


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.choice([None, *range(200)])) for _ in range(330)] + [(i, 900) for i in range(1000, 1500)]
    links += [(i, 2000 + i + d) for i in range(2000, 2100) for d in (0, 1)]  # a long chain
    root = {n: n for n, _ in links}
    changed = True
    while changed:
        least = {}
        for n, v in links:
            if v is not None:
                least[v] = min(least.get(v, root[n]), root[n])
        new = dict(root)
        for n, v in links:
            if v is not None:
                new[n] = min(new[n], least[v])
        changed, root = new != root, new
    got = rel.connected_components(spark.createDataFrame(links, "node long, value long"))
    assert {r.node: r.component for r in got.collect()} == root
