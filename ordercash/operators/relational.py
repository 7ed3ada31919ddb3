"""Relational operators that plain joins and filters do not cover.

Each takes and returns DataFrames and stays inside Spark's native
operators, so the optimiser sees the whole plan. Choices that matter at
scale are noted where they are made: which side may be broadcast, where a
window could concentrate a hot key in one task, and how lineage is cut in
iterative work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ordercash.session import checkpoint_dir, staged


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


# ---------------------------------------------------------------- temporal


def valid_at(facts: DataFrame, versions: DataFrame, fact_key: Sequence[str],
             on: Sequence[tuple[Column | str, str]], ts: Column | str,
             valid_from: str = "valid_from", valid_to: str = "valid_to",
             latest_only: bool = True, how: str = "left") -> DataFrame:
    """As-of lookup of versioned rows (validity intervals, both bounds inclusive).

    ``on`` pairs a fact expression with a version column. A version matches
    when ``valid_from <= ts`` and (``valid_to`` is NULL or ``ts <= valid_to``),
    so a time on a shared boundary matches two versions. With
    ``latest_only`` the match with the greatest ``valid_from`` is kept per
    ``fact_key``. Version columns come back prefixed ``v_``.

    The equi-join may be skewed on a hot customer; AQE splits that join, and
    the latest pick runs on the uniform fact key afterwards.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    v = versions.select([F.col(c).alias(f"v_{c}") for c in versions.columns])
    cond = None
    for fact_expr, vcol in on:
        fe = F.col(fact_expr) if isinstance(fact_expr, str) else fact_expr
        term = fe == F.col(f"v_{vcol}")
        cond = term if cond is None else cond & term
    cond = cond & (F.col(f"v_{valid_from}") <= ts_col) & (
        F.col(f"v_{valid_to}").isNull() | (ts_col <= F.col(f"v_{valid_to}")))
    joined = facts.join(v, cond, how)
    if not latest_only:
        return joined
    w = Window.partitionBy(*_cols(fact_key)).orderBy(F.col(f"v_{valid_from}").desc_nulls_last())
    return (joined.withColumn("_pick", F.row_number().over(w))
                  .filter(F.col("_pick") == 1).drop("_pick"))


# ---------------------------------------------------------- latest per key


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows holding the greatest ``order`` within each key; ties are all kept."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first under a total ``order``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_row_agg(order: Sequence[Column], payload: Sequence[str]) -> Column:
    """Aggregate picking the payload of the row with the greatest ``order``.

    ``max`` over a struct compares field by field, so the order columns
    decide and later fields break ties. Unlike a window it aggregates
    partially before the shuffle, so a key holding a third of all rows does
    not land whole in one task.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p) for p in payload]
    return F.max(F.struct(*fields))


def last_two(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
             fields: Sequence[str]) -> DataFrame:
    """Newest and second-newest row per key, side by side.

    Output has the keys, ``latest_<f>`` and ``previous_<f>`` per field;
    previous values are NULL when the key has one row.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    for f in fields:
        ranked = ranked.withColumn(f"previous_{f}", F.lead(F.col(f)).over(w))
    out = ranked.filter(F.col("_rn") == 1)
    return out.select(*keys, *[F.col(f).alias(f"latest_{f}") for f in fields],
                      *[F.col(f"previous_{f}") for f in fields])


# ------------------------------------------------------------ large groups

PARTS = 64


def _part(spread: str) -> Column:
    return F.pmod(F.xxhash64(spread), F.lit(PARTS)).cast("int")


def parts_held(spread: str) -> Column:
    """Aggregate for ``join_spread``: in which of 64 parts a group has rows, as the bits of a number."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _part(spread)))


def join_spread(rows: DataFrame, groups: DataFrame, key: str, spread: str, parts: str = "parts") -> DataFrame:
    """``rows`` joined with their one row in ``groups``, without bringing a large group together in one task.

    The column ``parts`` of ``groups`` comes from ``parts_held(spread)`` over
    the same rows. Each group is repeated once per part that has rows of it,
    so a small group costs one or a few rows and a large one is shared by up
    to 64 tasks. Rows with a null key are dropped.
    """
    repeated = groups.withColumn("_part", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit(F.col(parts), i) == 1))).drop(parts)
    return rows.withColumn("_part", _part(spread)).join(repeated, [key, "_part"]).drop("_part")


def with_group_values(rows: DataFrame, key: str, spread: str, *values: Column) -> DataFrame:
    """``rows`` with aggregates of their group, like a window but with large groups split by ``spread``."""
    return join_spread(rows, rows.groupBy(key).agg(parts_held(spread).alias("parts"), *values), key, spread)


# ------------------------------------------------------- alternative keys


def join_any(left: DataFrame, right: DataFrame, by: Sequence[str], alternatives: Sequence[tuple[Column | str, str]],
             left_key: Sequence[str], payload: Sequence[str], prefix: str = "") -> DataFrame:
    """Left join on the ``by`` columns and any one of several keys, with at most one match per left row.

    ``alternatives`` pairs a left expression with a right column, in order of
    preference; NULL never matches. Among matches on the same key the least
    ``payload`` wins, so a row that matches twice appears once. ``left_key``
    names a left row. A condition with OR would compare every row of a ``by``
    group with every other; here each key becomes a row of an equi-join.
    """
    def slots(keys: list[Column]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), k.cast("string").alias("key")) for i, k in enumerate(keys)]))

    wanted = left.select(*dict.fromkeys([*left_key, *by]), slots([F.col(e) if isinstance(e, str) else e for e, _ in alternatives]).alias("_s")) \
        .filter("_s.key is not null")
    offered = right.select(*by, F.struct(*payload).alias("_r"), slots([F.col(c) for _, c in alternatives]).alias("_s"))
    found = wanted.join(offered, [*by, "_s"]).groupBy(*left_key).agg(F.min(F.struct("_s.slot", "_r")).alias("_m"))
    return left.join(found, list(left_key), "left").select(left["*"], *[F.col(f"_m._r.{c}").alias(prefix + c) for c in payload])


# ----------------------------------------------------------- set membership


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
           by: Sequence[str] = ()) -> DataFrame:
    """SQL ``NOT IN`` with its null-aware semantics, optionally per group.

    Within a group (``by`` columns equal), a left row is kept when its value
    is absent from the right values. One NULL among the right values keeps
    nothing of that group; a NULL left value survives only when the group
    has no right rows at all. A plain left anti join differs on both.
    """
    by = list(by)
    if not by:
        # Ungrouped: the whole right side is one group.
        out = not_in(left.withColumn("_all", F.lit(0)), left_col,
                     right.withColumn("_all", F.lit(0)), right_col, ["_all"])
        return out.drop("_all")
    rvals = right.select(*by, F.col(right_col).alias("_v"))
    present = rvals.filter(F.col("_v").isNotNull()).distinct()
    has_null = rvals.filter(F.col("_v").isNull()).select(*by).distinct()
    any_right = rvals.select(*by).distinct()

    non_null = left.filter(F.col(left_col).isNotNull())
    p = present.select(*[F.col(b).alias(f"_b_{b}") for b in by], "_v")
    cond = non_null[left_col] == p["_v"]
    for b in by:
        cond = cond & (non_null[b] == p[f"_b_{b}"])
    kept = non_null.join(p, cond, "left_anti").join(has_null, by, "left_anti")
    nulls = left.filter(F.col(left_col).isNull()).join(any_right, by, "left_anti")
    return kept.unionByName(nulls)


def append_missing(primary: DataFrame, fallback: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Primary rows plus fallback rows whose key the primary lacks."""
    return primary.unionByName(fallback.join(primary.select(*keys).distinct(), list(keys), "left_anti"),
                               allowMissingColumns=True)


def split_to_rows(df: DataFrame, column: str, alias: str, sep: str = ",") -> DataFrame:
    """One row per distinct, non-blank item of a separated list."""
    items = F.array_distinct(F.filter(F.transform(F.split(F.col(column), sep), lambda x: F.trim(x)),
                                      lambda x: x != ""))
    return df.withColumn(alias, F.explode(items))


def parse_packed_ranges(df: DataFrame, column: str = "packed") -> DataFrame:
    """Turn ``cust@yymmdd@yymmdd,...`` lists into per-customer date windows.

    Output columns: the input columns but ``column``, then ``cust_id``,
    ``from_date`` and ``to_date``. Malformed items give NULL dates.
    """
    items = split_to_rows(df, column, "_item")
    parts = F.split(F.col("_item"), "@")
    return (items.select(*[c for c in df.columns if c != column],
                         F.upper(F.trim(parts.getItem(0))).alias("cust_id"),
                         F.try_to_timestamp(parts.getItem(1), F.lit("yyMMdd")).cast("date").alias("from_date"),
                         F.try_to_timestamp(parts.getItem(2), F.lit("yyMMdd")).cast("date").alias("to_date")))


def join_strings(df: DataFrame, keys: Sequence[str], column: str, alias: str,
                 sep: str = ",") -> DataFrame:
    """Distinct values of a group joined in ascending order, with their count."""
    return (df.groupBy(*keys)
              .agg(F.array_join(F.sort_array(F.collect_set(F.col(column))), sep).alias(alias)))


# ------------------------------------------------------------ global ranks


def dense_rank_global(df: DataFrame, day_col: str, tie_col: str, alias: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """Dense rank over (day, tie) across the whole table, without one big task.

    Ranks are over distinct pairs, so the dense rank of a pair is its row
    number in the sorted list of distinct pairs. The pairs are range
    partitioned on (day, tie), which balances partitions by sampling even
    when one day holds a large share of the rows, and checkpointed so the
    partition of every pair stays fixed if a task is recomputed. Each pair's
    rank is its row number inside its partition plus the number of pairs in
    all earlier partitions (one count per partition, summed on the driver).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (df.select(F.col(day_col).alias("_d"), F.col(tie_col).alias("_t")).distinct()
               .repartitionByRange(n, "_d", "_t")
               .withColumn("_p", F.spark_partition_id())
               .checkpoint())
    # One count per partition: a short list, accumulated on the driver and broadcast back.
    counts = sorted((r["_p"], r["_n"]) for r in pairs.groupBy("_p").agg(F.count(F.lit(1)).alias("_n")).collect())
    running, rows = 0, []
    for pid, cnt in counts:
        rows.append((pid, running))
        running += cnt
    offsets = spark.createDataFrame(rows or [(0, 0)], "_p int, _off long")
    local = F.row_number().over(Window.partitionBy("_p").orderBy("_d", "_t"))
    ranked = (pairs.withColumn("_r", local).join(F.broadcast(offsets), "_p")
                   .select("_d", "_t", (F.col("_off") + F.col("_r")).alias(alias)))
    return (df.join(ranked, (df[day_col].eqNullSafe(ranked["_d"])) & (df[tie_col].eqNullSafe(ranked["_t"])))
              .drop("_d", "_t"))


# ---------------------------------------------------------------- clusters


def connected_components(links: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """Connected components of nodes linked through shared values.

    ``links`` has one row per (node, value); two nodes are linked when they
    share a value, directly or through others. Returns (node, component)
    with the component named by its least node. Rows without a value still
    name their node; rows without a node are ignored.

    A value links its nodes to the least of them, so a value held by many
    nodes adds one edge per node instead of all pairs.
    """
    pairs = links.select(F.col(node).alias("n"), F.col(value).alias("v")).filter(F.col("n").isNotNull())
    edges = with_group_values(pairs, "v", "n", F.min("n").alias("m")).filter(F.col("n") != F.col("m")).select("n", "m")
    nodes = pairs.select(F.col("n").alias(node)).distinct()
    roots = component_roots(edges, "n", "m").withColumnRenamed("n", node)
    return nodes.join(roots, node, "left").select(node, F.coalesce("root", node).alias("component"))


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The least node of the component of every node that has an edge and is not least itself.

    Alternates two steps until the edges stop changing: every node links its
    larger neighbours to its least neighbour, then its smaller ones. Each
    pair of steps shortens paths by a constant factor, so the number of
    rounds grows with the logarithm of the longest chain. The edges are
    written to the shared folder once a round. A node with many neighbours is
    shared by several tasks. Returns (``left``, root).
    """
    now = staged(edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                      .filter(F.col("a") != F.col("b")).distinct(), "edges")
    state = _edge_state(now)
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = with_group_values(both, "a", "b", F.min("b").alias("m")).filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
        small = with_group_values(large, "a", "b", F.min("b").alias("m")).select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        now = staged(small.filter(F.col("a") != F.col("b")).distinct(), "edges")
        before, state = state, _edge_state(now)
        if state == before:
            return now.select(F.col("a").alias(left), F.col("b").alias("root"))


def _edge_state(edges: DataFrame) -> tuple:
    """Count and two order-free checksums of the edges: equal exactly when a round changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.hash("a", "b").cast("long"))).first())


def all_above(members: DataFrame, superiors: DataFrame, member: str = "member", superior: str = "superior") -> DataFrame:
    """Everyone above each member, at any depth: (member, above, levels).

    ``superiors`` names at most one superior per person. ``levels`` is the
    number of steps up, and 0 for the member itself. People in a circle are
    above each other. Each round doubles the steps looked up, so the rounds
    grow with the logarithm of the deepest chain; the result of each is
    written to the shared folder.
    """
    step = staged(superiors.select(F.col(member).alias("p"), F.col(superior).alias("q")), "superiors")
    found = staged(members.select(F.col(member).alias("m")).distinct().select("m", F.col("m").alias("a"), F.lit(0).alias("levels")), "above")
    count, length = found.count(), 1
    while True:
        higher = found.join(step, F.col("a") == F.col("p")).select("m", F.col("q").alias("a"), (F.col("levels") + length).alias("levels"))
        found = staged(found.unionAll(higher).groupBy("m", "a").agg(F.min("levels").alias("levels")), "above")
        before, count = count, found.count()
        if count == before:
            return found.select(F.col("m").alias(member), F.col("a").alias("above"), "levels")
        far = step.select(F.col("p").alias("_p"), F.col("q").alias("_q"))
        step, length = staged(step.join(far, F.col("q") == F.col("_p")).select("p", F.col("_q").alias("q")), "superiors"), 2 * length


# ------------------------------------------------------------------ ranges


def band_join(df: DataFrame, bands: DataFrame, value: Column, lower: str, upper: str,
              keys: Sequence[str] = (), how: str = "left") -> DataFrame:
    """Join each row to the band holding ``value`` (lower inclusive, upper exclusive).

    ``bands`` is a rule table of bounded size (a handful of rows per key),
    so it is broadcast and the range residual runs next to the scan.
    """
    cond = (value >= F.col(lower)) & (F.col(upper).isNull() | (value < F.col(upper)))
    b = F.broadcast(bands)
    for k in keys:
        cond = cond & (df[k] == b[k])
    out = df.join(b, cond, how)
    for k in keys:
        out = out.drop(b[k])
    return out


def unpivot_nonzero(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name: str, value: str) -> DataFrame:
    """Columns turned into rows, dropping NULL and zero values."""
    out = df.unpivot(list(ids), list(columns), name, value)
    return out.filter(F.col(value).isNotNull() & (F.col(value) != 0))
