"""Jobs that compute evaluation metrics from logged model predictions."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.jobs.tables import read_table
from knotwork.learning import metrics
from knotwork.plans.workspace import tidy

CLASSIFICATION_TARGET_FILTER = "task = 'classification' AND is_target"


def _read_predictions(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "predictions").where(condition)
    return predictions.select(
        "prediction_id", "run_id", "batch_no", "scores", "y"
    ).distinct()


@tidy
def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classification run's loss and accuracy, plus precision and recall for binary classification."""
    return metrics.classification_metrics(
        _read_predictions(spark, data_dir, CLASSIFICATION_TARGET_FILTER)
    )


WITH_CLASSIFIED_SQL = """
WITH classified AS (
    SELECT run_id, batch_no, len(scores)::INT AS classes, y::INT AS actual,
        list_position(scores, list_max(scores)) - 1 AS predicted,
        ln(list_sum([exp(s - list_max(scores)) FOR s IN scores])) + list_max(scores) - scores[y::INT + 1] AS loss
    FROM (SELECT DISTINCT * FROM predictions)
    WHERE task = 'classification' AND is_target AND y = floor(y) AND y >= 0 AND y < len(scores)
        AND len([s FOR s IN scores IF isfinite(s)]) = len(scores))
"""

CLASSIFICATION_METRICS_SQL = f"""{WITH_CLASSIFIED_SQL},
losses AS (
    SELECT run_id, avg(loss) AS run_loss
    FROM (SELECT run_id, batch_no, avg(loss) AS loss FROM classified GROUP BY ALL) GROUP BY ALL)
SELECT run_id, count(*) AS examples, max(classes) AS classes, avg((actual = predicted)::INT) AS accuracy,
    max(run_loss) AS loss,
    if(max(classes) = 2, avg(actual) FILTER (predicted = 1), NULL) AS binary_precision,
    if(max(classes) = 2, avg(predicted) FILTER (actual = 1), NULL) AS binary_recall
FROM classified JOIN losses USING (run_id) GROUP BY run_id
"""


@tidy
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each classification run's confusion matrix, with precision and recall per class."""
    return metrics.confusion_matrix(
        _read_predictions(spark, data_dir, CLASSIFICATION_TARGET_FILTER)
    )


CONFUSION_MATRIX_SQL = f"""{WITH_CLASSIFIED_SQL},
labels AS (SELECT run_id, unnest(range(max(classes)))::INT AS label FROM classified GROUP BY run_id),
cells AS (SELECT run_id, a.label AS actual, p.label AS predicted FROM labels a JOIN labels p USING (run_id))
SELECT run_id, actual, predicted, count(loss) AS examples,
    if(actual = predicted, examples / nullif(sum(examples) OVER (PARTITION BY run_id, predicted), 0), NULL)
        AS class_precision,
    if(actual = predicted, examples / nullif(sum(examples) OVER (PARTITION BY run_id, actual), 0), NULL)
        AS class_recall
FROM cells LEFT JOIN classified USING (run_id, actual, predicted) GROUP BY run_id, actual, predicted
"""


@tidy
def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each regression run's MSE, RMSE, MAE and loss."""
    return metrics.regression_metrics(
        _read_predictions(spark, data_dir, "task = 'regression' AND is_target")
    )


REGRESSION_METRICS_SQL = """
WITH errors AS (
    SELECT run_id, batch_no, scores[1] - y AS e, count(*) OVER (PARTITION BY run_id, batch_no) AS batch_size
    FROM (SELECT DISTINCT * FROM predictions)
    WHERE task = 'regression' AND is_target AND isfinite(y) AND len(scores) = 1 AND isfinite(scores[1]))
SELECT run_id, count(*) AS examples, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    sum(e * e / batch_size) / count(DISTINCT batch_no) AS loss
FROM errors GROUP BY run_id
"""


@tidy
def link_ranking_metrics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report each link-prediction run's hits@k and recall@k, using the top `k` scores of each batch."""
    return metrics.link_metrics(_read_predictions(spark, data_dir, "task = 'link'"), k)


LINK_METRICS_SQL = """
WITH ranked AS (
    SELECT run_id, batch_no, y, ln(1 + exp(if(y = 1, -scores[1], scores[1]))) AS row_loss,
        count(*) OVER (PARTITION BY run_id, batch_no) AS batch_size,
        row_number() OVER (PARTITION BY run_id, batch_no ORDER BY scores[1] DESC, prediction_id DESC) AS place
    FROM (SELECT DISTINCT * FROM predictions)
    WHERE task = 'link' AND y IN (0, 1) AND len(scores) = 1 AND isfinite(scores[1]))
SELECT run_id, count(DISTINCT batch_no) AS batches, count(*) FILTER (place <= 10 AND y = 1) AS hits,
    hits / (10 * batches) AS hits_at_k, hits / nullif(sum(y), 0) AS recall_at_k,
    sum(row_loss / batch_size) / batches AS loss
FROM ranked GROUP BY run_id
"""
