"""Mix sources to target weights by Poisson replication.

Every source gets a mean number of repetitions: its target share of the mix times the
number of documents, divided by the documents it has. Each document's own number of
copies inverts the Poisson distribution of that mean at a uniform number drawn from a hash
of seed and document, so reruns and retried tasks repeat the same draw. Copies are then
spread over all partitions in hash order.

Without given weights, a source's share follows its size to the power ``balance``: 1 keeps
the mix as it is, 0 gives every source the same share. NULL is a source of its own. With
given weights, sources that are not named have weight 0 and are left out. An empty
table gives an empty mix. All columns of the input are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources up to which their rates are broadcast; beyond it the join is shuffled.
BROADCAST_SOURCES = 10_000


def poisson_steps(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, up to where doubles reach 1."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k)
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in [0, 1) from a hash of seed and columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mix_sources(
    df: DataFrame,
    weights: dict[str, float] | None = None,
    balance: float = 0.5,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 42,
    copy_col: str | None = None,
) -> DataFrame:
    """The rows of ``df``, each as often as drawn, in random order; ``copy_col`` numbers the copies."""
    spark = df.sparkSession
    sizes = df.groupBy(df[source_col].alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("rows", F.lit(balance)))
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "key string, weight double")
        weighted = sizes.join(F.broadcast(given), sizes["key"].eqNullSafe(given["key"])).select(sizes["key"], "rows", "weight")
    total = weighted.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    rates = weighted.select("key", poisson_steps(share * F.lit(total["rows"] or 0) / F.col("rows")).alias("steps"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    documents = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"))
    drawn = documents.join(rates, F.col(f"row.`{source_col}`").eqNullSafe(F.col("key")))
    u = uniform(seed, F.col(f"row.`{id_col}`"))
    copies = F.size(F.filter("steps", lambda step: step <= u))
    repeated = drawn.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), F.col(f"row.`{id_col}`"), "copy")
    mixed = repeated.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return mixed.select("row.*", *([F.col("copy").alias(copy_col)] if copy_col else []))
