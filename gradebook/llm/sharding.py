"""Sharding by extendible hashing: only oversized buckets split.

A row's place is a 60-bit hash of all its columns.  The directory starts with
one bucket that holds everything; a bucket above the byte limit splits on the
next hash bit, until every shard fits.  The work is done on a histogram: bytes
per hash prefix, added up prefix by prefix, with the histogram refined only
below buckets that are still too large.  Rows never gather in one task.

Rows that no bit separates are exact copies.  They are counted, numbered and
hashed again with their number, so a shard of copies splits like any other.
A single row larger than the limit gets a shard of its own.  Nulls hash like
any value; a null or empty text has 0 bytes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.llm.frames import free_name, written
from gradebook.session import fresh_run_dir

BITS = 60
STEP = 12


def _prefix(place: Column, depth: int) -> Column:
    """The first ``depth`` of the hash bits, as a number."""
    return F.shiftright(place, BITS - depth)


def directory(places: DataFrame, limit: int, work: str) -> DataFrame:
    """Columns ``depth``, ``prefix`` and ``bytes`` of each shard, from columns ``place`` and ``bytes``.

    A bucket that is still too large at the last bit appears with depth BITS.
    """
    spark, shards, top = places.sparkSession, [], 0
    open_buckets = spark.range(1).select(F.lit(0).cast("long").alias("parent"))
    rest = places
    while top < BITS:
        leaf = min(top + STEP, BITS)
        counts = (rest.withColumn("parent", _prefix(F.col("place"), top)).join(open_buckets, "parent", "left_semi")
                  .groupBy(_prefix(F.col("place"), leaf).alias("leaf")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")))
        counts = written(spark, counts, f"{work}/counts-{leaf}")
        levels = F.explode(F.sequence(F.lit(top), F.lit(leaf))).alias("depth")
        sums = (counts.select("leaf", "bytes", "rows", levels)
                .groupBy("depth", F.expr(f"shiftright(leaf, {leaf} - int(depth))").alias("prefix"))
                .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
        fits = (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == BITS)
        sums = written(spark, sums.withColumn("fits", fits), f"{work}/sums-{leaf}")
        # A bucket is a shard if it fits and the bucket it was split from does not.
        split = sums.filter(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("half"))
        fitting = sums.filter("fits").withColumn("half", F.expr("shiftright(prefix, 1)"))
        found = fitting.join(split, ["depth", "half"], "left_semi").select("depth", "prefix", "bytes", "rows")
        if top == 0:
            found = found.union(sums.filter("fits and depth = 0").select("depth", "prefix", "bytes", "rows"))
        shards.append(found)
        open_buckets = sums.filter((F.col("depth") == leaf) & ~F.col("fits")).select(F.col("prefix").alias("parent"))
        if open_buckets.isEmpty():
            break
        top = leaf
    return reduce(DataFrame.union, shards)


def assign_shards(docs: DataFrame, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (its hash bits, ``root`` for the only one) and ``shard_bytes``; rows keep their columns.

    Existing columns ``shard`` and ``shard_bytes`` are replaced.  No shard
    exceeds ``limit`` bytes of text unless it is a single row.
    """
    spark = docs.sparkSession
    work = fresh_run_dir(spark, "shards")
    docs = docs.drop("shard", "shard_bytes")
    place, size = free_name(docs, "place"), free_name(docs, "bytes")
    hashed = F.xxhash64(*docs.columns).bitwiseAND(F.lit((1 << BITS) - 1))
    sized = docs.withColumns({place: hashed, size: F.coalesce(F.octet_length(text), F.lit(0)).cast("long")})
    light = written(spark, sized.select(F.col(place).alias("place"), F.col(size).alias("bytes")), f"{work}/places")
    shards = written(spark, directory(light, limit, f"{work}/first"), f"{work}/directory")

    crowded = shards.filter((F.col("depth") == BITS) & (F.col("bytes") > limit) & (F.col("rows") > 1))
    if crowded.isEmpty():
        return _located(sized, shards, place, "").drop(place, size)
    same = crowded.select(F.col("prefix").alias(place))
    copies = sized.join(same, place, "left_semi").groupBy(sized.columns).count()
    number = free_name(sized, "number")
    copies = copies.withColumn(number, F.explode(F.sequence(F.lit(1).cast("long"), "count"))).drop("count")
    copies = copies.withColumn(place, F.xxhash64(place, number).bitwiseAND(F.lit((1 << BITS) - 1))).drop(number)
    again = written(spark, copies.select(F.col(place).alias("place"), F.col(size).alias("bytes")), f"{work}/copies")
    more = written(spark, directory(again, limit, f"{work}/second"), f"{work}/copy-directory")
    return (_located(sized.join(same, place, "left_anti"), shards, place, "")
            .unionByName(_located(copies, more, place, "copy-")).drop(place, size))


def _located(rows: DataFrame, shards: DataFrame, place: str, label: str) -> DataFrame:
    """Look up each row's shard with one join, on as many hash bits as the number of shards needs."""
    depth = shards.count().bit_length() + 1
    slot, found = free_name(rows, "slot"), free_name(rows, "found")
    bits = F.when(F.col("depth") == 0, "root").otherwise(F.expr("lpad(bin(prefix), int(depth), '0')"))
    low, high = f"shiftleft(prefix, {BITS} - int(depth))", f"shiftleft(prefix + 1, {BITS} - int(depth))"
    own = F.struct(F.expr(low).alias("low"), F.expr(high).alias("high"), F.concat(F.lit(label), bits).alias("shard"), "bytes")
    slots = F.expr(f"sequence(shiftright({low}, {BITS - depth}), shiftright({high} - 1, {BITS - depth}))")
    table = shards.select(F.explode(slots).alias(slot), own.alias("own")).groupBy(slot).agg(F.collect_list("own").alias(found))
    hit = F.filter(found, lambda s: (s.low <= F.col(place)) & (F.col(place) < s.high))[0]
    return (rows.withColumn(slot, _prefix(F.col(place), depth)).join(table, slot)
            .withColumn(found, hit).withColumns({"shard": F.col(f"{found}.shard"), "shard_bytes": F.col(f"{found}.bytes")})
            .drop(slot, found))


def write_shards(assigned: DataFrame, path: str, order: str | None = None) -> None:
    """One folder per shard, each written by one task and sorted by ``order``; a shard is bounded by the byte limit."""
    rows = assigned.repartition("shard")
    if order:
        rows = rows.sortWithinPartitions("shard", order)
    rows.write.partitionBy("shard").parquet(path)
