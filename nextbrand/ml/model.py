"""Class-weighted boosted trees on the customer features, with a best-prefix model.

Training fits the trees once (log loss, all rows and features in every round; see ``boosting``).
The learning curve is computed from the fitted trees: the margins after each round are running sums
over the trees, and losses and AUCs are grouped by round. The kept model is the first ``n_rounds``
trees of that fit; scoring always sums trees in round order, so the kept model scores exactly
like the prefix of the full fit and no second fit is needed.

A saved model is a folder: the fitted trees (MLlib format), the token
dictionary and category statistics (Parquet) and a one-row parameter table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextbrand.config import DEFAULT, Config
from nextbrand.functions import metrics as mx
from nextbrand.ml import boosting
from nextbrand.ml import features as fe
from nextbrand.ml.boosting import BoostedTrees
from nextbrand.runtime import fresh_folder, materialize

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("prior", T.DoubleType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("n_rounds", T.IntegerType()),
    ]
)


@dataclass
class Encoders:
    """Everything learned from training rows besides the trees."""

    dictionary: DataFrame
    stats: DataFrame
    prior: float
    median_age: float | None
    # Tokens of each list feature in the dictionary.
    sizes: dict[str, int]

    def first_positions(self, config: Config = DEFAULT) -> dict[str, int]:
        """Where each feature starts in a vector: age, categories, then the tokens of each list."""
        out, at = {"age": 0}, 1
        for c in config.categorical_features:
            out[c], at = at, at + 1
        for c in config.list_features:
            out[c], at = at, at + self.sizes.get(c, 0)
        return out | {"end": at}


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    return {r["feature"]: r["count"] for r in dictionary.groupBy("feature").count().collect()}


def fit_encoders(train_rows: DataFrame, config: Config = DEFAULT) -> Encoders:
    spark = train_rows.sparkSession
    prior = fe.training_prior(train_rows).first()["prior"] or 0.0
    # Written, so that the planner knows their sizes when rows join them.
    dictionary = materialize(fe.token_dictionary(train_rows, list(config.list_features)), spark, "token_dictionary")
    stats = fe.category_target_stats(
        train_rows, prior, list(config.categorical_features), config.encoding_prior_weight
    )
    med = fe.median_age(train_rows).first()["median_age"]
    return Encoders(dictionary, materialize(stats, spark, "category_stats"), prior, med, dictionary_sizes(dictionary))


def _assemble(rows: DataFrame, categories: DataFrame, enc: Encoders, config: Config) -> DataFrame:
    """``rows`` without their feature columns, with ``features`` in the stored form of a sparse vector.

    A vector holds the filled age, the encoded categories, then the token flags of each
    list. ``categories`` is (user_id, feature, encoded).
    """
    at = enc.first_positions(config)
    first = F.create_map(*[F.lit(x) for pair in at.items() for x in pair])
    tokens = fe.bag_of_words(rows, enc.dictionary, list(config.list_features))
    entries = categories.select("user_id", first[F.col("feature")].alias("i"), F.col("encoded").alias("x")).unionByName(
        tokens.select("user_id", (first[F.col("feature")] + F.col("index")).alias("i"), F.lit(1.0).alias("x"))
    )
    lists = entries.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("_e"))
    age = F.coalesce(F.col("age").cast("double"), F.lit(enc.median_age).cast("double"), F.lit(0.0))
    sparse = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(at["end"]).alias("size"),
        F.concat(F.array(F.lit(0)), F.col("_e.i")).alias("indices"),
        F.concat(F.array(age), F.col("_e.x")).alias("values"),
    )
    used = {*config.categorical_features, *config.numeric_features, *config.list_features}
    return rows.join(lists, "user_id").select(*[c for c in rows.columns if c not in used], sparse.alias("features"))


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """A stored table with ``features`` as vectors, the type that MLlib takes.

    Parquet stores a vector as the struct that this column is written as.
    """
    stored = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, VectorUDT() if f.name == "features" else f.dataType) for f in stored]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def as_vectors(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return read_vectors(df.sparkSession, path)


def stored_vectors(rows: DataFrame, enc: Encoders, config: Config = DEFAULT) -> DataFrame:
    """Rows with their sparse feature vectors as (type, size, indices, values)."""
    categories = fe.encoded_categories(rows, enc.stats, enc.prior, list(config.categorical_features))
    return _assemble(rows, categories, enc, config)


def scoring_vectors(rows: DataFrame, enc: Encoders, config: Config = DEFAULT) -> DataFrame:
    """Feature vectors of any rows, with whole-training-split category statistics; written once."""
    return as_vectors(stored_vectors(rows, enc, config), fresh_folder(rows.sparkSession, "scoring_vectors"))


def training_vectors(train_rows: DataFrame, enc: Encoders, config: Config = DEFAULT) -> DataFrame:
    """Stored feature vectors of training rows (ordered statistics) with their class weight."""
    ordered = fe.ordered_target_stats(train_rows, enc.prior, list(config.categorical_features), config)
    weights = fe.class_weights(train_rows).select("target", "weight")
    # One row per class: a checked, tiny table.
    return _assemble(train_rows, ordered.select("user_id", "feature", "encoded"), enc, config).join(F.broadcast(weights), "target", "inner")


def _probability(margin: F.Column) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


class PropensityModel:
    """Encoders plus the boosted trees, scoring with the first ``n_rounds`` trees."""

    def __init__(self, gbt: BoostedTrees, enc: Encoders, n_rounds: int, config: Config = DEFAULT):
        self.gbt = gbt
        self.enc = enc
        self.n_rounds = n_rounds
        self.config = config

    def probability_of(self, vectors: DataFrame, n: int | None = None) -> DataFrame:
        """Adds ``probability`` of class 1 from the first ``n`` (default ``n_rounds``) trees."""
        margin = self.gbt.margins(F.col("features"), self.n_rounds if n is None else n)
        return vectors.withColumn("probability", margin).withColumn("probability", _probability(F.col("probability")))

    def round_probabilities(self, vectors: DataFrame, n: int | None = None) -> DataFrame:
        """Adds ``probabilities``: the class-1 probability after each of the first ``n`` rounds."""
        margins = self.gbt.margins(F.col("features"), len(self.gbt.trees) if n is None else n, every=True)
        return vectors.withColumn("probabilities", margins).withColumn("probabilities", F.transform("probabilities", _probability))

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows without their feature columns, with ``probability`` (class 1) and ``prediction`` (probability > threshold)."""
        scored = self.probability_of(scoring_vectors(rows, self.enc, self.config)).drop("features")
        return scored.withColumn("prediction", (F.col("probability") > self.config.threshold).cast("int"))

    def truncated(self, n_rounds: int) -> "PropensityModel":
        return PropensityModel(self.gbt, self.enc, n_rounds, self.config)

    def save(self, path: str) -> None:
        self.gbt.save(f"{path}/trees")
        save_encoders(self.enc, path, self.n_rounds)

    @classmethod
    def load(cls, spark: SparkSession, path: str, config: Config = DEFAULT) -> "PropensityModel":
        enc, n_rounds = load_encoders(spark, path)
        return cls(BoostedTrees.load(spark, f"{path}/trees"), enc, n_rounds, config)


def save_encoders(enc: Encoders, path: str, n_rounds: int | None = None) -> None:
    """Write dictionary, category statistics and parameters beside a model's own files."""
    enc.dictionary.write.parquet(f"{path}/dictionary")
    enc.stats.write.parquet(f"{path}/category_stats")
    params = [(float(enc.prior), None if enc.median_age is None else float(enc.median_age), n_rounds)]
    enc.dictionary.sparkSession.createDataFrame(params, PARAMS_SCHEMA).coalesce(1).write.json(f"{path}/params")


def load_encoders(spark: SparkSession, path: str) -> tuple[Encoders, int | None]:
    dictionary = spark.read.parquet(f"{path}/dictionary")
    p = spark.read.schema(PARAMS_SCHEMA).json(f"{path}/params").first()
    return Encoders(dictionary, spark.read.parquet(f"{path}/category_stats"), p["prior"], p["median_age"], dictionary_sizes(dictionary)), p["n_rounds"]


def fit_trees(train_vectors: DataFrame, config: Config = DEFAULT, max_iter: int | None = None) -> BoostedTrees:
    return boosting.fit(train_vectors, config, max_iter)


def learning_curve(
    model: PropensityModel, train_vectors: DataFrame, validation_vectors: DataFrame, weights: DataFrame
) -> DataFrame:
    """(iteration, train_log_loss, validation_log_loss, validation_auc) for every round.

    Losses are class-weighted with the training split's weights; the AUC is exact.
    """

    known = F.broadcast(weights.select("target", F.col("weight").alias("_weight")))

    def weighted(vectors: DataFrame, name: str) -> DataFrame:
        # A class that no training row has weighs nothing.
        rows = vectors.select("target", "features").join(known, "target", "left").withColumn("weight", F.coalesce("_weight", F.lit(0.0)))
        return model.gbt.losses(rows).groupBy("iteration").agg(F.try_divide(F.sum("loss"), F.sum("weight")).alias(name))

    probabilities = model.round_probabilities(validation_vectors.select("target", "features"))
    val_rounds = probabilities.select("target", F.posexplode("probabilities").alias("iteration", "p"))
    auc = mx.exact_auc(val_rounds, "target", "p", ["iteration"]).select(
        "iteration", F.col("roc_auc").alias("validation_auc")
    )
    return (
        weighted(train_vectors, "train_log_loss")
        .join(weighted(validation_vectors, "validation_log_loss"), "iteration", "full")
        .join(auc, "iteration", "full")
        .select(F.col("iteration").cast("int"), "train_log_loss", "validation_log_loss", "validation_auc")
    )


def best_round(curve: DataFrame) -> tuple[int, float | None]:
    """(iteration, validation_auc) of the highest validation AUC; earliest on ties."""
    row = curve.orderBy(F.col("validation_auc").desc_nulls_last(), F.col("iteration").asc()).first()
    return int(row["iteration"]), row["validation_auc"]
