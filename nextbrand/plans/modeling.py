"""Model jobs: training with the best prefix, evaluation, scoring and the campaign list.

One training run per application and input folder is kept and shared by the
jobs below; it writes the kept model, its learning curve and the per-split
hard-label AUCs under the shared checkpoint folder. Scored rows are written
once and every metric is aggregated from that written copy, so each row is
scored exactly once.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.functions import metrics as mx
from nextbrand.ml import features as fe
from nextbrand.ml import model as md
from nextbrand.operators import sequences as sq
from nextbrand.operators import split as sp
from nextbrand.plans.common import labelled_training_table, shop_version, stored_histories, tables
from nextbrand.runtime import fresh_folder, materialize
from nextbrand.sources import files
from nextbrand.sources.tables import ShopTables

CAMPAIGN_SIZE = 1000


@dataclass
class TrainingRun:
    root: str
    model_path: str
    model: md.PropensityModel
    curve: DataFrame
    best_iteration: int
    best_auc: float | None


def split_report(scored: DataFrame, threshold: float = DEFAULT.threshold) -> DataFrame:
    """(split, rows, positives, roc_auc, hard_label_auc) from rows with split, target and probability."""
    agg = mx.exact_auc(scored, "target", "probability", ["split"], threshold=threshold)
    return agg.select(
        "split",
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "positives",
        "roc_auc",
        mx.hard_label_auc_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("hard_label_auc"),
    )


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def train_and_save(labelled: DataFrame, root: str, config: Config = DEFAULT) -> TrainingRun:
    """Fit encoders and trees on the 'train' rows, choose the best prefix on 'validation', save.

    Writes under ``root``: ``model`` (kept model), ``learning_curve`` (Parquet),
    ``split_scores`` (JSON object {train, eval, test} of hard-label AUCs).
    """
    spark = labelled.sparkSession
    train = labelled.where(F.col("split") == "train")
    validation = labelled.where(F.col("split") == "validation")
    enc = md.fit_encoders(train, config)
    # A fixed layout (hash of user_id, sorted) makes the fit independent of session settings.
    parts = max(1, -(-train.count() // config.rows_per_training_partition))
    train_vectors = md.as_vectors(
        md.training_vectors(train, enc, config)
        .select("user_id", "target", "weight", "features")
        .repartition(parts, "user_id")
        .sortWithinPartitions("user_id"),
        f"{root}/train_vectors",
    )
    trees = md.fit_trees(train_vectors, config)
    full = md.PropensityModel(trees, enc, len(trees.trees), config)
    validation_vectors = md.scoring_vectors(validation, enc, config).select("user_id", "target", "features")
    curve = _write_read(
        md.learning_curve(full, train_vectors, validation_vectors, fe.class_weights(train)),
        f"{root}/learning_curve",
    )
    best, best_auc = md.best_round(curve)
    kept = full.truncated(best + 1)
    kept.save(f"{root}/model")
    scored = _write_read(kept.score(labelled.select("user_id", "split", "target", *feature_columns(config))), f"{root}/scored")
    report = split_report(scored, config.threshold)
    hard = {r["split"]: r["hard_label_auc"] for r in report.collect()}
    files.write_json_object(
        spark.createDataFrame([(hard.get("train"), hard.get("validation"), hard.get("test"))], files.SPLIT_SCORES_SCHEMA),
        f"{root}/split_scores",
    )
    return TrainingRun(root, f"{root}/model", kept, curve, best, best_auc)


def feature_columns(config: Config) -> list[str]:
    return [*config.categorical_features, *config.numeric_features, *config.list_features]


_lock = threading.RLock()
_runs: dict[tuple, TrainingRun] = {}


def past_items(t: ShopTables, cutoff: str | None) -> ShopTables:
    """The tables with the items before a cutoff time or without a time, or with all of them."""
    if cutoff is None:
        return t
    future = F.col("created_at") >= F.lit(cutoff).cast("timestamp")
    return t.with_items(t.order_items.where(~F.coalesce(future, F.lit(False))))


def trained(spark: SparkSession, folder: str, config: Config = DEFAULT, cutoff: str | None = None) -> TrainingRun:
    """The training run of ``folder`` in this application, fitted on first use.

    With ``cutoff`` it knows only the items of that past.
    """
    key = (spark.sparkContext.applicationId, shop_version(spark, folder), config, cutoff)
    with _lock:
        if key not in _runs:
            if cutoff is None:
                labelled = labelled_training_table(spark, folder, config)
            else:
                rows = materialize(sq.training_table(past_items(tables(spark, folder), cutoff), config), spark, "past_training_table")
                labelled = materialize(sp.three_way_split(rows, config=config), spark, "past_training_table")
            _runs[key] = train_and_save(labelled, fresh_folder(spark, "training_run"), config)
        return _runs[key]


def train_boosted_model(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Rows, ROC-AUC and hard-label AUC per split of the kept model."""
    run = trained(spark, folder, config)
    scored = spark.read.parquet(f"{run.root}/scored")
    return split_report(scored).select("split", "rows", "roc_auc", "hard_label_auc")


def learning_curve(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Training loss, validation loss and validation AUC after every boosting round."""
    return trained(spark, folder, config).curve.orderBy("iteration")


def best_iteration(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """The round with the highest validation AUC and the size of the kept model."""
    run = trained(spark, folder, config)
    return run.curve.where(F.col("iteration") == run.best_iteration).select(
        F.col("iteration").cast("int").alias("best_iteration"),
        "validation_auc",
        (F.col("iteration") + 1).cast("int").alias("n_rounds"),
    )


def holdout_probabilities(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Class-1 probability of every validation and test customer from the kept model."""
    run = trained(spark, folder, config)
    scored = spark.read.parquet(f"{run.root}/scored")
    return scored.where(F.col("split") != "train").select("user_id", "split", "target", "probability")


def class_predictions(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Hard 0/1 predictions (probability above the threshold) of held-out customers."""
    run = trained(spark, folder, config)
    scored = spark.read.parquet(f"{run.root}/scored")
    return scored.where(F.col("split") != "train").select("user_id", "split", "probability", "prediction")


def model_round_trip(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Scores of held-out customers before and after saving and loading the kept model."""
    run = trained(spark, folder, config)
    rows = labelled_training_table(spark, folder, config).where(F.col("split") != "train")
    rows = rows.select("user_id", "split", *feature_columns(config))
    before = run.model.score(rows).select("user_id", "split", F.col("probability").alias("score_before"))
    path = fresh_folder(spark, "model_round_trip")
    run.model.save(path)
    loaded = md.PropensityModel.load(spark, path, config)
    after = loaded.score(rows).select("user_id", F.col("probability").alias("score_after"))
    return before.join(after, "user_id", "inner")


def evaluate_saved_model(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Load the saved model, score the test split once, write the five metrics as one JSON object."""
    run = trained(spark, folder, config)
    return evaluate_model_at(spark, run.model_path, labelled_training_table(spark, folder, config), fresh_folder(spark, "evaluation"), config)


def evaluate_model_at(
    spark: SparkSession, model_path: str, labelled: DataFrame, out: str, config: Config = DEFAULT
) -> DataFrame:
    model = md.PropensityModel.load(spark, model_path, config)
    test = labelled.where(F.col("split") == "test").select("user_id", "target", *feature_columns(config))
    scored = _write_read(model.score(test).select("target", "probability", "prediction"), f"{out}/scored")
    both = mx.exact_auc(scored, "target", "probability", threshold=config.threshold)
    metrics = mx.metrics_from_counts(both, ["roc_auc"]).select("roc_auc", "accuracy", "precision", "recall", "f1_score")
    files.write_json_object(metrics, f"{out}/metrics")
    return files.read_json_object(spark, f"{out}/metrics", files.METRICS_SCHEMA)


def customer_scores(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Probability that each buying customer's next purchase is a target brand, from full history."""
    run = trained(spark, folder, config)
    histories = stored_histories(spark, folder, config).select("user_id", *feature_columns(config))
    path = fresh_folder(spark, "customer_scores")
    md.PropensityModel.load(spark, run.model_path, config).score(histories).select("user_id", F.col("probability").alias("score")).write.parquet(path)
    return spark.read.parquet(path)


def top_customers(scores: DataFrame, k: int = CAMPAIGN_SIZE) -> DataFrame:
    """The ``k`` highest scores (ties to the smaller id) with their rank; a top-k, not a full sort."""
    top = scores.orderBy(F.col("score").desc(), F.col("user_id").asc()).limit(k)
    # The window runs over at most k rows, after the top-k.
    order = Window.orderBy(F.col("score").desc(), F.col("user_id").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int")).select("user_id", "score", "rank")


def campaign_top_customers(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """The 1,000 customers most likely to buy a target brand next; written as a table."""
    top = top_customers(customer_scores(spark, folder, config), CAMPAIGN_SIZE)
    path = fresh_folder(spark, "campaign_top_customers")
    top.write.parquet(path)
    return spark.read.parquet(path)


def feature_vectors(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Each customer's sparse feature vector as the kept model sees it, with split and target.

    ``indices`` are the positions in a vector of ``size`` numbers that ``values`` stand at; all others are 0.
    """
    run = trained(spark, folder, config)
    rows = labelled_training_table(spark, folder, config)
    vec = md.stored_vectors(rows.select("user_id", "split", "target", *feature_columns(config)), run.model.enc, config)
    return vec.select("user_id", "split", "target", "features.size", "features.indices", "features.values")
