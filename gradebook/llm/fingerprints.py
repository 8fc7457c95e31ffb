"""Document fingerprints by winnowing, in SQL functions only.

The hashes of every GRAM consecutive words are cut into windows of WINDOW
hashes, and each window keeps its smallest hash, the rightmost of equal ones.
Any passage of WINDOW + GRAM - 1 words that two texts share leaves a common
hash in both fingerprints.  The hash of the first words is always in the
fingerprint, so short texts with the same beginning have one in common too.
Positions (in words) are kept with the hashes.

Words are what white space separates.  Where it does not separate words, every
character counts as one: in runs of more than LONGEST_WORD characters, and in
runs with characters of a script that is written without spaces.

A text of fewer than GRAM words has one hash, of all its words; a null text,
or one without words, has an empty fingerprint.  Two empty fingerprints have a
likeness of 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 2
WINDOW = 4
LONGEST_WORD = 24
BUCKET_ROWS = 1_000

_SPACE = r"\x20\x09-\x0D"
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}{_UNSPACED}]{{1,{LONGEST_WORD}}}+(?![^{_SPACE}])|[^{_SPACE}]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and use it several times."""
    return F.transform(F.array(value), then)[0]


def fingerprint(text: Column) -> Column:
    """Selected hashes in text order; each is a 31-bit hash followed by 32 bits that hold 2**32 - 1 - position."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), F.lit(0))

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - GRAM + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.shiftleft(F.xxhash64(F.slice(w, i, GRAM)).bitwiseAND(F.lit((1 << 31) - 1)), 32)
                           + F.lit((1 << 32)) - i)

    def smallest(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(h, i, WINDOW))))

    def with_first(h: Column, kept: Column) -> Column:
        has = F.exists(kept, lambda p: F.shiftright(p, 32) == F.shiftright(h[0], 32))
        return F.when(has, kept).otherwise(F.concat(F.array(h[0]), kept))

    none = F.expr("cast(array() as array<bigint>)")
    return _let(words, lambda w: F.when(F.size(w) == 0, none).otherwise(
        _let(hashes(w), lambda h: _let(smallest(h), lambda kept: with_first(h, kept)))))


def hashes_of(prints: Column) -> Column:
    return F.transform(prints, lambda p: F.shiftright(p, 32))


def positions_of(prints: Column) -> Column:
    """The word positions of a fingerprint, from 0."""
    return F.transform(prints, lambda p: F.lit((1 << 32) - 1) - p.bitwiseAND(F.lit((1 << 32) - 1)))


def as_text(prints: Column) -> Column:
    """The hashes as one hexadecimal string; equal texts have equal strings."""
    return F.array_join(F.transform(prints, lambda p: F.hex(F.shiftright(p, 32))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the distinct hashes of two fingerprints."""
    return _let(F.struct(F.array_distinct(hashes_of(a)).alias("a"), F.array_distinct(hashes_of(b)).alias("b")),
                lambda s: _let(F.size(F.array_intersect(s.a, s.b)), lambda both: F.when(
                    F.size(s.a) + F.size(s.b) == 0, F.lit(1.0)).otherwise(both / (F.size(s.a) + F.size(s.b) - both))))


def with_next(docs: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """Lay documents out so that each can see the next one by id; returns the rows and a function from column to next value.

    Ids fall into ranges of equal width, and each range also receives the
    first row of the following one (the last range, the very first row) as a
    guest, so no range needs another.  Guests have ``guest`` = 1 and must be
    dropped after use.  Missing ids come first; equal ids follow the hash of
    their text.
    """
    known = docs.select("doc_id").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    low, high = (known.low or 0, known.high or 0)
    width = max(1, -(-(high - low + 1) // (known.n // BUCKET_ROWS + 1)))
    spot = F.coalesce(((F.col("doc_id") - low) / width).cast("long"), F.lit(-1))
    rows = docs.select("doc_id", "text", spot.alias("bucket"), F.lit(0).alias("guest"))
    order = F.struct("doc_id", F.xxhash64("text").alias("h"))
    heads = docs.groupBy(spot.alias("bucket")).agg(F.min(order).alias("head"))
    by_bucket = Window.partitionBy(F.lit(0)).orderBy("bucket")
    # One small row per range of ids: its first id, and the range before it.
    heads = heads.select("head", F.coalesce(F.lag("bucket").over(by_bucket), F.max("bucket").over(Window.partitionBy(F.lit(0)))).alias("before"))
    guests = (docs.join(heads.select("before", "head.*").withColumnRenamed("doc_id", "id"),
                        F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("h")))
              .dropDuplicates(["before"]).select("doc_id", "text", F.col("before").alias("bucket"), F.lit(1).alias("guest")))
    own = Window.partitionBy("bucket").orderBy("guest", "doc_id", F.xxhash64("text"))
    return rows.union(guests), lambda name: F.lead(name).over(own)


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness to each other and to the next document.

    The edited copy replaces the last quarter of the characters by as many of
    the first characters of the next document.
    """
    rows, following = with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    chars = F.char_length("text").cast("long")
    cut = F.floor(chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (chars - cut).cast("int")), F.substring(F.col("next_text"), F.lit(1), cut))
    prints = (rows.withColumn("next_text", following("text"))
              .select("doc_id", "bucket", "guest", "text", chars.alias("n_chars"), F.coalesce(edited, F.lit("")).alias("edited"))
              .withColumns({"prints": fingerprint(F.col("text")), "edited_prints": fingerprint(F.col("edited"))}))
    return (prints.withColumn("next_prints", following("prints")).filter("guest = 0")
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    as_text(F.col("prints")).alias("fingerprint"), as_text(F.col("edited_prints")).alias("edited_fingerprint"),
                    likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
                    likeness(F.col("prints"), F.col("next_prints")).alias("near_next")))
