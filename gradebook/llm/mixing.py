"""Mixing sources to target weights, by proportionate fair (Pfair) scheduling.

Documents of a source are cut into blocks, and the order is made of rounds.  In
a round every source that still has blocks gives as many as its weight says, or
its last ones if fewer are left.  A source that has run out is missing from the
later rounds; the others keep their weights among themselves.

Inside a round of ``q`` slots, a source with ``a`` blocks gets them evenly
spread: at every slot it is less than one block away from its exact share.
Sources with equal numbers of blocks take turns and are scheduled as one group.
A group with ``a`` blocks in all has a release time ``floor(k q / a)`` and a
deadline ``ceil((k + 1) q / a)`` for its block ``k``; among the released blocks
the one with the earliest deadline comes next.  Rounds do not depend on each
other and are worked out in parallel, inside SQL.

Nothing is dropped or repeated.  Rounds in which every weighted source gives
its full weight are marked as on target.  A null source is a source of its own.
Sources without a weight follow after all others, in equal parts.
"""

from __future__ import annotations

import json
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.llm.frames import free_name, written
from gradebook.session import fresh_run_dir

BUCKET_ROWS = 2_000
PAGE_ROUNDS = 1_000
CHUNK_SLOTS = 1_000

#: The group whose block comes at slot t, if each group has placed ``done`` blocks so far.
_NEXT = """
array_min(transform(parts, (a, i) ->
  if({done}[i] < a and ({done}[i] * period) div a <= t,
     struct((({done}[i] + 1) * period + a - 1) div a as deadline, i as group), null))).group
"""
_PLACED = "transform(array({next}), s -> transform({done}, (d, i) -> d + if(i = s, 1L, 0L)))[0]"
_SLOTS = f"sequence({{chunk}} * {CHUNK_SLOTS}L, least(({{chunk}} + 1) * {CHUNK_SLOTS}L, period) - 1)"

#: Blocks placed before each chunk of slots; a long round is cut into chunks so that no array of all its slots is built.
_STARTS = f"""
aggregate(
  sequence(0L, (period - 1) div {CHUNK_SLOTS}),
  struct(transform(parts, a -> 0L) as done, cast(array() as array<array<bigint>>) as starts),
  (state, c) -> struct(
    if((c + 1) * {CHUNK_SLOTS} >= period, state.done,
       aggregate({_SLOTS.format(chunk="c")}, state.done, (done, t) -> {_PLACED.format(next=_NEXT.format(done="done"), done="done")})) as done,
    concat(state.starts, array(state.done)) as starts),
  state -> state.starts)
"""
#: For every slot of a chunk its group, and the number of the block within the group.
_ORDER = f"""
aggregate(
  {_SLOTS.format(chunk="chunk")},
  struct(start as done, cast(array() as array<struct<group: int, turn: bigint>>) as picked),
  (state, t) -> transform(array({_NEXT.format(done="state.done")}), s -> struct(
    transform(state.done, (d, i) -> d + if(i = s, 1L, 0L)) as done,
    concat(state.picked, array(struct(s as group, state.done[s] as turn))) as picked))[0],
  state -> state.picked)
"""


def _running_start(rows: DataFrame, size: str) -> DataFrame:
    """``rows`` (one per ``late`` and ``round``) with ``start``, the sum of ``size`` over all earlier rounds."""
    rows = rows.withColumn("page", F.expr(f"round div {PAGE_ROUNDS}"))
    # One small row per page of rounds passes the window without a key.
    before = Window.orderBy("late", "page").rowsBetween(Window.unboundedPreceding, -1)
    pages = rows.groupBy("late", "page").agg(F.sum(size).alias("sum"))
    pages = pages.select("late", "page", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("page_start"))
    inside = Window.partitionBy("late", "page").orderBy("round").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("start", F.coalesce(F.sum(size).over(inside), F.lit(0))).join(pages, ["late", "page"])
            .withColumn("start", F.col("start") + F.col("page_start")).drop("page", "page_start"))


def schedule(blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """The slot of every block: columns ``key``, ``k``, ``slot`` and ``on_target``.

    ``blocks`` has ``key`` and ``k``, the block's number within its source;
    ``sources`` has ``key``, ``blocks`` (how many) and ``weight`` (null: none).
    """
    full = sources.agg(F.sum("weight")).first()[0] or 0
    part = F.coalesce("weight", F.lit(1)).cast("long")
    blocks = (blocks.join(sources.select("key", "blocks", F.col("weight").isNull().alias("late"), part.alias("weight")), "key")
              .select("key", "k", "late", F.expr("k div weight").alias("round"), F.expr("k % weight").alias("lap"),
                      F.expr("least(weight, blocks - k div weight * weight)").alias("gives")))
    turns = Window.partitionBy("late", "round", "gives").orderBy("lap", "key")
    blocks = blocks.withColumn("turn", F.row_number().over(turns).cast("long") - 1)

    groups = blocks.groupBy("late", "round", "gives").agg(F.count(F.lit(1)).alias("n"))
    rounds = groups.groupBy("late", "round").agg(F.sum("n").alias("period"), F.array_sort(F.collect_list(F.struct("gives", "n"))).alias("groups"))
    rounds = _running_start(rounds, "period").withColumn("parts", F.expr("groups.n"))
    chunks = rounds.select("*", F.posexplode(F.expr(f"if(size(parts) = 1, array(array(0L)), {_STARTS})")).alias("chunk", "start_done"))
    # A round with one group needs no order: its blocks come by turn.
    mixed = (chunks.filter("size(parts) > 1").withColumn("chunk", F.col("chunk").cast("long"))
             .select("late", "round", "groups", "period", "parts", "chunk", F.col("start_done").alias("start"))
             .select("late", "round", "groups", "chunk", F.posexplode(F.expr(_ORDER)).alias("i", "pick"))
             .select("late", "round", F.expr("groups[pick.group].gives").alias("gives"), F.col("pick.turn").alias("turn"),
                     F.expr(f"chunk * {CHUNK_SLOTS} + i").alias("at")))
    return (blocks.join(rounds.select("late", "round", "start", "period"), ["late", "round"])
            .join(mixed, ["late", "round", "gives", "turn"], "left")
            .select("key", "k", (F.col("start") + F.coalesce("at", "turn")).alias("slot"),
                    (~F.col("late") & (F.col("period") == full)).alias("on_target")))


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def mix_sources(docs: DataFrame, weights: dict[str, int] | None = None, block: int = 8, source: str = "source") -> DataFrame:
    """``docs`` with ``slot`` (the place of its block), ``position`` (of the row) and ``on_target``.

    ``weights`` gives each source a whole number of parts; without it all
    sources have equal parts.  Columns of the three names are replaced.  The
    order within a source is pseudo-random.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "position", "on_target")
    work = fresh_run_dir(spark, "mixing")
    key, bucket, rank = (free_name(docs, c) for c in ("key", "bucket", "rank"))
    # The partition number spreads rows that are equal in every column.
    place = F.xxhash64(*docs.columns, F.spark_partition_id())
    buckets = docs.count() // BUCKET_ROWS + 1
    own = Window.partitionBy(key, bucket)
    ranked = (docs.withColumns({key: _source_key(F.col(source)), rank: place})
              .withColumn(bucket, F.pmod(F.shiftright(rank, 8), F.lit(buckets)))
              .withColumn(rank, F.row_number().over(own.orderBy(rank))))
    ranked = written(spark, ranked, f"{work}/ranked")

    counts = ranked.groupBy(F.col(key).alias("key"), F.col(bucket).alias("bucket")).agg(F.max(rank).cast("long").alias("rows"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(spark, counts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), f"{work}/starts")
    sources = starts.groupBy("key").agg(F.expr(f"(sum(rows) + {block - 1}) div {block}").alias("blocks"))
    if weights is None:
        sources = sources.withColumn("weight", F.lit(1).cast("long"))
    else:
        shared = gcd(*weights.values()) or 1
        parts = json.dumps({f"={s}": w // shared for s, w in weights.items() if w})
        given = spark.range(1).select(F.explode(F.from_json(F.lit(parts), "map<string, bigint>")).alias("key", "weight"))
        sources = sources.join(given, "key", "left")
    sources = written(spark, sources, f"{work}/sources")

    held = starts.select("key", "bucket", "before", F.explode(F.expr(f"sequence(before div {block}, (before + rows - 1) div {block})")).alias("k"))
    slots = schedule(held.filter(F.col("k") * block >= F.col("before")).select("key", "k"), sources)
    # The slots of all blocks that a bucket has rows of, so that each row needs one join.
    found, before = free_name(docs, "found"), free_name(docs, "before")
    held = (held.join(slots, ["key", "k"]).groupBy(F.col("key").alias(key), F.col("bucket").alias(bucket))
            .agg(F.min("before").alias(before), F.array_sort(F.collect_list(F.struct("k", "slot", "on_target"))).alias(found)))
    nth = f"({before} + {rank} - 1)"
    hit = free_name(docs, "hit")
    return (ranked.join(written(spark, held, f"{work}/slots"), [key, bucket])
            .withColumn(hit, F.expr(f"{found}[int({nth} div {block} - {before} div {block})]"))
            .select(*docs.columns, F.col(f"{hit}.slot").alias("slot"), F.expr(f"{hit}.slot * {block} + {nth} % {block}").alias("position"),
                    F.col(f"{hit}.on_target").alias("on_target")))


def in_mixed_order(docs: DataFrame, weights: dict[str, int] | None = None, block: int = 8) -> DataFrame:
    """The documents sorted into the mixed order, with their own columns only."""
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    mixed = mix_sources(plain, weights, block, f"c{names.index('source')}")
    return mixed.orderBy("position").select(plain.columns).toDF(*names)
