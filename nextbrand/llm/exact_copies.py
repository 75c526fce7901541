"""Exact duplicates by deterministic block naming, in DataFrame operations only.

A first pass gives every text a short fingerprint. Only texts whose fingerprint and
length occur again can have a copy; their identity is then settled without trusting any
hash. Their texts are cut into fixed-size blocks, equal blocks get one integer name by
sorting, and names of adjacent blocks are paired and named again until one name is left
per text. Two texts are equal exactly when their lengths and last names are.

Equal blocks are reduced to one row before they are sorted, and names come back by a join
on a hash with the block itself compared, so a text with millions of copies stays spread
over many tasks.

NULL text counts as empty; all empty texts are copies of each other. Texts are compared
after lower-casing A-Z only. Rows without an id are left out. Rows that repeat an id and
its text count as copies and share one decision.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbrand.runtime import materialize

# Characters of a block, and groups in which names are given.
BLOCK_CHARS = 8192
NAME_GROUPS = 1 << 16


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased, empty for NULL."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _named(rows: DataFrame, content: list[str], name: str) -> DataFrame:
    """Give equal ``content`` equal integers, different content different ones.

    Distinct contents are sorted within hash groups; group and rank make up the name.
    """
    key = F.xxhash64(*content)
    distinct = rows.select(key.alias("_key"), *content).distinct()
    group = F.pmod(F.col("_key"), F.lit(NAME_GROUPS))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_key", *content))
    names = distinct.withColumn("_group", group).withColumn(name, rank.cast("long") * NAME_GROUPS + F.col("_group"))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in content]
    on = F.col("l._key") == F.col("r._key")
    for one in same:
        on = on & one
    left = rows.withColumn("_key", key).alias("l")
    return left.join(names.alias("r"), on).select("l.*", f"r.{name}").drop("_key", *content)


def find_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest id stays.
    """
    spark = df.sparkSession
    texts = df.select(df[id_col].alias("id"), normalized(df[text_col]).alias("text")).where(F.col("id").isNotNull())
    prints = materialize(
        texts.select("id", F.length("text").alias("size"), F.xxhash64("text").alias("print"), F.sha2("text", 256).alias("text_sha256")),
        spark,
        "text-prints",
    )
    again = prints.groupBy("size", "print").count().where("count > 1").drop("count")
    suspects = prints.join(again, ["size", "print"]).select("id", "size", "print").distinct()
    longest = prints.agg(F.max("size")).first()[0] or 0

    blocks = (
        texts.withColumn("print", F.xxhash64("text"))
        .join(suspects, ["id", "print"])
        .select(
            "id",
            "print",
            "size",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / block_chars).cast("int")),
                    lambda i: F.substring("text", i * block_chars + 1, F.lit(block_chars)),
                )
            ).alias("place", "block"),
        )
    )
    # Each round is written, for the next one reads it twice.
    names = materialize(_named(blocks, ["block"], "name"), spark, "block-names")
    for _ in range(math.ceil(math.log2(max(1, math.ceil(longest / block_chars))))):
        pairs = names.groupBy("id", "print", "size", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("second"),
        )
        names = materialize(_named(pairs, ["first", "second"], "name"), spark, "block-names")
    identity = names.select("id", "print", "name").distinct()
    known = prints.join(identity, ["id", "print"], "left")
    # A text without a second fingerprint is alone, so its fingerprint tells it from all others.
    key = ["size", "alone", "name"]
    known = known.withColumn("alone", F.col("name").isNull()).withColumn("name", F.coalesce("name", "print"))
    groups = known.groupBy(*key).agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return known.join(groups, key).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
