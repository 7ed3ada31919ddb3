"""Link the tool calls of chats with their results, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ordercash.session import staged

KEY = ["conv_id", "call_id"]


def call_steps(needs: DataFrame) -> DataFrame:
    """The step of every call in ``needs``: one more than the latest step of the calls it needs.

    ``needs`` has conv_id, call_id and needed_id. Calls that need nothing are
    at step 0. Each round takes the calls whose needs are all done, so there
    are as many rounds as the longest chain has calls. Calls that wait for
    each other, directly or through others, get a null step.
    """
    edges = staged(needs.select(*KEY, "needed_id").distinct(), "needs")
    waiting = edges.select(*KEY).unionAll(edges.select("conv_id", F.col("needed_id").alias("call_id"))).distinct()
    done, step = None, 0
    while True:
        blocked = edges.select(*KEY).distinct()
        ready = staged(waiting.join(blocked, KEY, "left_anti").withColumn("step", F.lit(step)), "ready")
        if ready.isEmpty():
            stuck = waiting.withColumn("step", F.lit(None).cast("int"))
            return stuck if done is None else done.unionAll(stuck)
        done = ready if done is None else done.unionAll(ready)
        waiting = blocked
        freed = ready.select("conv_id", F.col("call_id").alias("needed_id"))
        edges = staged(edges.join(freed, ["conv_id", "needed_id"], "left_anti").select(*KEY, "needed_id"), "needs")
        step += 1


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call: conv_id, call_id, step, valid, errors and its canonical JSON.

    * ``calls``: conv_id, call_id, name, arguments (JSON object as text), needs (ids of calls whose results it uses)
    * ``results``: conv_id, call_id, content
    * ``schemas``: name, parameters (array of name, type, required), with the types string, integer, number,
      boolean, object and array

    Calls and results are joined by chat and identifier. Ordering a chat by
    (step, call_id) puts every call after those it needs. ``errors`` lists
    what is wrong, in alphabetical order: arguments that are no JSON object,
    missing, unknown or ill-typed parameters, an unknown tool, no result, a
    needed call that does not exist, calls that wait for each other, an
    identifier shared by different calls or different results.

    The JSON has sorted keys and no spaces, so equal calls give equal text;
    arguments that cannot be parsed are null there. Exactly repeated rows
    count once. Different calls with one identifier are a row each; different
    results with one identifier are given to its calls as a JSON array, since
    nothing tells which belongs to which. Rows without conv_id or call_id take
    no part. Other columns are ignored.
    """
    own = (calls.select(*KEY, F.struct("name", "arguments", "needs").alias("call")).dropna(subset=KEY)
                .groupBy(*KEY).agg(F.collect_set("call").alias("calls"))
                .select(*KEY, (F.size("calls") > 1).alias("shared"), F.explode("calls").alias("call"))
                .select(*KEY, "shared", "call.*"))
    answers = results.select(*KEY, "content").dropna(subset=KEY).groupBy(*KEY).agg(
        F.array_sort(F.collect_set("content")).alias("contents")).select(
        *KEY, F.when(F.size("contents") > 1, F.to_json("contents")).otherwise(F.get("contents", F.lit(0))).alias("content"),
        (F.size("contents") > 1).alias("several"), F.lit(True).alias("answered"))
    own = staged(own.join(answers, KEY, "left").join(schemas.select("name", "parameters"), "name", "left"), "calls")

    needs = own.select(*KEY, F.explode("needs").alias("needed_id")).filter("needed_id is not null")
    there = own.select("conv_id", F.col("call_id").alias("needed_id"))
    steps = call_steps(needs.join(there, ["conv_id", "needed_id"], "left_semi"))
    lost = needs.join(there, ["conv_id", "needed_id"], "left_anti").groupBy(*KEY).agg(
        F.collect_set("needed_id").alias("lost"))
    linked = own.join(steps.withColumn("ordered", F.lit(True)), KEY, "left").join(lost, KEY, "left")

    # A variant keeps its keys sorted, and knows the type of every value.
    parsed = linked.withColumn("parsed", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("given", F.expr(
        "case when schema_of_variant(parsed) like 'OBJECT%' then cast(parsed as map<string, variant>) end"))
    typed = parsed.withColumn("types", F.expr("transform_values(given, (k, v) -> schema_of_variant(v))"))
    fits = """case p.type when 'string' then types[p.name] = 'STRING' when 'integer' then types[p.name] = 'BIGINT'
        when 'number' then types[p.name] = 'BIGINT' or types[p.name] = 'DOUBLE' or types[p.name] like 'DECIMAL%'
        when 'boolean' then types[p.name] = 'BOOLEAN' when 'object' then types[p.name] like 'OBJECT%'
        when 'array' then types[p.name] like 'ARRAY%' else false end"""
    errors = F.expr(f"""array_sort(array_compact(concat(
        array(case when given is null then 'arguments are no object' end,
              case when parameters is null then 'unknown tool' end,
              case when answered is null then 'no result' end,
              case when arrays_overlap(needs, lost) then 'needed call is missing' end,
              case when ordered and step is null then 'calls wait for each other' end,
              case when shared then 'several calls with this identifier' end,
              case when several then 'several results with this identifier' end),
        coalesce(transform(filter(parameters, p -> given is not null and p.required and not map_contains_key(types, p.name)),
                           p -> concat('missing ', p.name)), array()),
        coalesce(transform(filter(parameters, p -> map_contains_key(types, p.name) and not ({fits})),
                           p -> concat('wrong type of ', p.name)), array()),
        coalesce(transform(filter(map_keys(types), k -> not exists(parameters, p -> p.name = k)),
                           k -> concat('unknown ', k)), array()))))""")
    text = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name",
                              F.col("content").alias("result")), {"ignoreNullFields": "false"})
    return (typed.withColumn("errors", errors)
                 .select(*KEY, F.when(F.col("ordered"), F.col("step")).otherwise(0).alias("step"),
                         (F.size("errors") == 0).alias("valid"), "errors", text.alias("json")))
