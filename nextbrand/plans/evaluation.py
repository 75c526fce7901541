"""Evaluation jobs on the test split, with the model-free history score as the scorer.

The history score (share of a customer's earlier purchases that were target
brands) needs no training, so these jobs check the metric code on exact,
reproducible numbers; the model jobs use the same metric functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.functions import metrics as mx
from nextbrand.plans.common import SPLIT_CTE, TRAINING_TABLE_CTE, labelled_training_table, stored_training_table, tables


def score_rows(df: DataFrame, target_brands: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Add each customer's share of earlier purchases in target brands, repeats included, and its prediction.

    Lists are measured before the join, so they move only if the caller uses them.
    """
    bought = df.select("user_id", F.explode("brand").alias("brand"))
    hits = bought.join(target_brands.select("brand"), "brand", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits"))
    score = F.try_divide(F.coalesce("_hits", F.lit(0)).cast("double"), F.col("_size").cast("double"))
    sized = df.withColumn("_size", F.size("brand"))
    scored = sized.join(hits, "user_id", "left").withColumn("score", score).drop("_hits", "_size")
    return scored.withColumn("prediction", (F.col("score") > config.threshold).cast("int"))


def baseline_history_score(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Per customer: target, share of earlier purchases in target brands, and its 0/1 prediction."""
    targets = tables(spark, folder).target_brands
    tt = stored_training_table(spark, folder, config)
    return score_rows(tt, targets, config).select("user_id", "target", "score", "prediction")


def customer_brand_affinity(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Per customer and target brand they bought before: purchases and their share of earlier purchases."""
    targets = tables(spark, folder).target_brands.select("brand")
    bought = stored_training_table(spark, folder, config).select("user_id", F.size("brand").alias("_n"), F.explode("brand").alias("brand"))
    counts = bought.join(targets, "brand", "left_semi").groupBy("user_id", "brand", "_n").agg(F.count(F.lit(1)).alias("purchases"))
    return counts.select("user_id", "brand", "purchases", (F.col("purchases") / F.col("_n")).alias("share"))


def scored_splits(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Every training customer with its split, history score and prediction."""
    targets = tables(spark, folder).target_brands
    return score_rows(labelled_training_table(spark, folder, config), targets, config)


def test_rows(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    return scored_splits(spark, folder, config).where(F.col("split") == "test")


def confusion_counts(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """tp, fp, fn, tn of the history score's predictions on the test split."""
    return mx.confusion_counts(test_rows(spark, folder, config))


def roc_auc(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Exact ROC-AUC of the history score on the test split, ties half."""
    return mx.exact_auc(test_rows(spark, folder, config))


def hard_label_auc(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """ROC-AUC of the 0/1 predictions on the test split, from confusion counts."""
    c = confusion_counts(spark, folder, config)
    return c.select(
        mx.hard_label_auc_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("hard_label_auc")
    )


def classification_metrics(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1 on the test split."""
    return mx.metrics_from_counts(confusion_counts(spark, folder, config))


def weighted_log_loss(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Class-weighted and plain log loss of the history score on the test split."""
    return mx.weighted_log_loss(test_rows(spark, folder, config))


def split_auc_report(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Rows, positives, exact AUC and hard-label AUC per split, from one scoring pass."""
    scored = scored_splits(spark, folder, config)
    agg = mx.exact_auc(scored, groups=["split"], threshold=config.threshold)
    return agg.select(
        "split",
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "positives",
        "roc_auc",
        mx.hard_label_auc_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("hard_label_auc"),
    )


def roc_auc_binned(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """ROC-AUC of the history score on the test split from at most 1,000 score bins."""
    return mx.binned_auc(test_rows(spark, folder, config), bins=1000)


def roc_auc_by_country(spark: SparkSession, folder: str, config: Config = DEFAULT) -> DataFrame:
    """Exact ROC-AUC of the history score per customer country on the test split."""
    auc = mx.exact_auc(test_rows(spark, folder, config), groups=["country"])
    return auc.select(
        "country", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "roc_auc"
    )


# DuckDB checks of the jobs above (default configuration). The history score
# counts brand list elements that are target brands.

_SCORED_CTE = (
    SPLIT_CTE
    + """,
hits AS (
  SELECT l.user_id, count(t.brand) AS h
  FROM labelled l, unnest(l.brand) AS x(b) LEFT JOIN target_brands t ON x.b = t.brand
  GROUP BY l.user_id
),
scored AS (
  SELECT l.*, coalesce(hits.h, 0) / len(l.brand) AS score,
         CAST(coalesce(hits.h, 0) / len(l.brand) > 0.5 AS INTEGER) AS prediction
  FROM labelled l LEFT JOIN hits ON l.user_id = hits.user_id
),
test AS (SELECT * FROM scored WHERE split = 'test'),
cm AS (
  SELECT count_if(target = 1 AND prediction = 1) AS tp, count_if(target = 0 AND prediction = 1) AS fp,
         count_if(target = 1 AND prediction = 0) AS fn, count_if(target = 0 AND prediction = 0) AS tn FROM test
)"""
)

BASELINE_HISTORY_SCORE_SQL = f"WITH {_SCORED_CTE} SELECT user_id, target, score, prediction FROM scored"

CUSTOMER_BRAND_AFFINITY_SQL = f"""WITH {TRAINING_TABLE_CTE},
bought AS (SELECT user_id, n_purchases - 1 AS n, unnest(brand) AS brand FROM training)
SELECT user_id, brand, count(*) AS purchases, count(*) / n AS share
FROM bought WHERE brand IN (SELECT brand FROM target_brands) GROUP BY user_id, brand, n"""

CONFUSION_COUNTS_SQL = f"WITH {_SCORED_CTE} SELECT tp, fp, fn, tn FROM cm"

HARD_LABEL_AUC_SQL = f"""WITH {_SCORED_CTE}
SELECT CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS hard_label_auc FROM cm"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_SCORED_CTE}
SELECT coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score FROM cm"""

# Exact AUC by brute force over all positive/negative pairs.
ROC_AUC_SQL = f"""WITH {_SCORED_CTE},
p AS (SELECT score FROM test WHERE target = 1), n AS (SELECT score FROM test WHERE target = 0)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM n) AS negatives,
       (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
          / nullif((SELECT count(*) FROM p) * (SELECT count(*) FROM n), 0) FROM p, n) AS roc_auc"""

SPLIT_AUC_REPORT_SQL = f"""WITH {_SCORED_CTE},
pairs AS (
  SELECT a.split, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM scored a JOIN scored b ON a.split = b.split AND a.target = 1 AND b.target = 0 GROUP BY a.split
),
c AS (
  SELECT split, count(*) AS rows, sum(target) AS positives,
         count_if(target = 1 AND prediction = 1) AS tp, count_if(target = 0 AND prediction = 1) AS fp,
         count_if(target = 1 AND prediction = 0) AS fn, count_if(target = 0 AND prediction = 0) AS tn
  FROM scored GROUP BY split
)
SELECT c.split, c.rows, CAST(c.positives AS BIGINT) AS positives,
       pairs.wins / nullif(c.positives * (c.rows - c.positives), 0) AS roc_auc,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS hard_label_auc
FROM c LEFT JOIN pairs ON c.split = pairs.split"""

ROC_AUC_BY_COUNTRY_SQL = f"""WITH {_SCORED_CTE},
pairs AS (
  SELECT a.country, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM test a JOIN test b ON a.country = b.country AND a.target = 1 AND b.target = 0 GROUP BY a.country
),
c AS (SELECT country, count(*) AS rows, sum(target) AS positives FROM test GROUP BY country)
SELECT c.country, c.rows, CAST(c.positives AS BIGINT) AS positives,
       pairs.wins / nullif(c.positives * (c.rows - c.positives), 0) AS roc_auc
FROM c LEFT JOIN pairs ON c.country = pairs.country"""

WEIGHTED_LOG_LOSS_SQL = f"""WITH {_SCORED_CTE},
w AS (SELECT target, sqrt(max(count(*)) OVER () / count(*)) AS weight FROM test GROUP BY target),
l AS (
  SELECT t.target, w.weight,
         CASE WHEN t.target = 1 THEN -ln(least(greatest(t.score, 1e-15), 1 - 1e-15))
              ELSE -ln(1 - least(greatest(t.score, 1e-15), 1 - 1e-15)) END AS loss
  FROM test t JOIN w ON t.target = w.target
)
SELECT sum(weight * loss) / sum(weight) AS log_loss, avg(loss) AS unweighted_log_loss FROM l"""
