"""CSV and JSON files exchanged between the steps of a run.

CSV keeps text exactly: no trimming on write, a doubled quote as the escape,
values with a comma, quote or line break quoted, NULL as an empty cell. List
columns are joined with the delimiter, so rows whose elements contain it are
written to a reject folder instead of a split folder.

Metric files hold one JSON object each; NULL values are written as ``null``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextbrand.config import DEFAULT, Config

SPLITS = ("train", "validation", "test")

SPLIT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("target", T.IntegerType()),
    ]
)

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    # A file with line breaks inside values is read by one task, so files stay small.
    "maxRecordsPerFile": "500000",
}


def has_delimiter(columns: list[str], delimiter: str) -> F.Column:
    """True when any element of the given list columns contains ``delimiter``."""
    found = F.lit(False)
    for c in columns:
        found = found | F.coalesce(F.exists(c, lambda x: x.contains(delimiter)), F.lit(False))
    return found


def joined_lists(df: DataFrame, columns: list[str], delimiter: str) -> DataFrame:
    out = df
    for c in columns:
        out = out.withColumn(c, F.array_join(c, delimiter))
    return out


def write_split_csvs(labelled: DataFrame, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Write ``<folder>/<split>`` CSV folders and ``<folder>/rejected``; return (user_id, target, split, written).

    ``labelled`` is the training table with its ``split`` column, ideally a
    written table: it is scanned once per output folder.
    """
    lists = list(config.list_features)
    marked = labelled.withColumn("_rejected", has_delimiter(lists, config.delimiter))
    columns = [f.name for f in SPLIT_CSV_SCHEMA.fields]
    for name in SPLITS:
        rows = marked.where((F.col("split") == name) & ~F.col("_rejected"))
        joined_lists(rows, lists, config.delimiter).select(*columns).write.options(**_CSV_OPTIONS).csv(
            f"{folder}/{name}"
        )
    rejected = marked.where(F.col("_rejected"))
    joined_lists(rejected, lists, config.delimiter).select(*columns, "split").write.options(**_CSV_OPTIONS).csv(
        f"{folder}/rejected"
    )
    return marked.select(
        "user_id", "target", "split", F.when(F.col("_rejected"), "rejected").otherwise("written").alias("written")
    )


def split_lists(df: DataFrame, columns: list[str], delimiter: str) -> DataFrame:
    """Turn joined text into lists again; every piece is kept unchanged, empty ones too."""
    return df.withColumns({c: F.split(c, re.escape(delimiter)) for c in columns})


def read_split_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one split folder with the declared schema; an empty text cell is empty text."""
    return spark.read.schema(SPLIT_CSV_SCHEMA).options(**_CSV_OPTIONS, multiLine="true").csv(path).fillna("")


def read_split_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the split CSV folders back with the declared schema, tagging each row with its split."""
    parts = [read_split_csv(spark, f"{folder}/{name}").withColumn("split", F.lit(name)) for name in SPLITS]
    return reduce(DataFrame.unionByName, parts).select("split", *[f.name for f in SPLIT_CSV_SCHEMA.fields])


def write_dataset_csv(table: DataFrame, folder: str, config: Config = DEFAULT) -> None:
    """Write the whole training table as ``<folder>/dataset``, rows that cannot be joined as ``<folder>/rejected``."""
    lists = list(config.list_features)
    rejected = has_delimiter(lists, config.delimiter)
    for name, rows in (("dataset", table.where(~rejected)), ("rejected", table.where(rejected))):
        joined_lists(rows, lists, config.delimiter).select(*SPLIT_CSV_SCHEMA.names).write.options(**_CSV_OPTIONS).csv(f"{folder}/{name}")


def read_dataset_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of ``<folder>/dataset``; only age can be NULL, so an empty text cell is empty text."""
    return read_split_csv(spark, f"{folder}/dataset")


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
    ]
)

SPLIT_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("train", T.DoubleType()),
        T.StructField("eval", T.DoubleType()),
        T.StructField("test", T.DoubleType()),
    ]
)


def write_json_object(row: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as one JSON object, keeping NULL fields as null."""
    row.coalesce(1).write.option("ignoreNullFields", "false").json(path)


def read_json_object(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
