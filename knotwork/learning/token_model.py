"""A vertex classifier whose only features are anchor, distance and context tokens.

Every anchor has a token, so the model grows with the graph. It is therefore stored as a table of
`(token, weights)`, one weight per class, and is trained and applied with joins. A vertex's logits are the
weighted sum of its tokens' weights, where an anchor's contribution halves with each additional hop.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.draws import random_below
from knotwork.functions.vectors import (
    unrolled_array,
    argmax,
    log_sum_exp,
    softmax,
    zeros,
)
from knotwork.learning import metrics
from knotwork.learning.training import TrainingLog, TrainingPlan
from knotwork.plans.frames import create_local_dataframe
from knotwork.plans.workspace import materialize, materialize_with_metrics, write_tables

# Weight of each distance and context token. A vertex's anchor token weights sum to 1.
MINOR_TOKEN_WEIGHT = 0.01


def _explode_tokens(encoded_df: DataFrame) -> DataFrame:
    """Explode each vertex into one row per token with its weight, `amount`. Padding (token 0) acts as a bias term."""
    closeness_sql = "transform(distances, token -> if(token = 0, 0D, pow(0.5D, token - distances[0])))"
    anchor_terms_sql = "zip_with(anchors, closeness, (token, near) -> struct(token, near / total AS amount))"
    minor_terms_sql = f"""transform(array_distinct(minor), token ->
        struct(token, {MINOR_TOKEN_WEIGHT}D * (size(minor) - size(array_remove(minor, token))) AS amount))"""
    passthrough_columns = encoded_df.drop("anchors", "distances", "context").columns
    return (
        encoded_df.selectExpr(
            "*", f"{closeness_sql} AS closeness", "distances || context AS minor"
        )
        .selectExpr(
            "*",
            "greatest(aggregate(closeness, 0D, (sofar, near) -> sofar + near), 1) AS total",
        )
        .selectExpr(
            *passthrough_columns, f"inline({anchor_terms_sql} || {minor_terms_sql})"
        )
    )


def _compute_logits(
    terms: DataFrame, weights: DataFrame, num_classes: int
) -> DataFrame:
    logits_sql = unrolled_array(
        num_classes, lambda c: f"coalesce(sum(amount * weights[{c}]), 0)"
    )
    vertex_columns = terms.drop("token", "amount").columns
    return (
        terms.join(weights, "token", "left")
        .groupBy(*vertex_columns)
        .agg(F.expr(logits_sql).alias("logits"))
    )


def train_token_classifier(
    encoded_df: DataFrame,
    vocabulary: DataFrame,
    labels: DataFrame,
    num_classes: int,
    plan: TrainingPlan,
    folder: str,
) -> None:
    """Train on `(id, label, is_train)` rows with cross-entropy loss, and save the weights and vocabulary to `folder`.

    Batches have at most `plan.batch_size` vertices on average. Each batch runs one Spark job, which takes a
    gradient step on every token using its mean error, so batches should be large.
    """
    labels = labels.where(f"label >= 0 AND label < {num_classes}")
    num_batches = max(1, -(-labels.where("is_train").count() // plan.batch_size))
    terms = materialize(_explode_tokens(encoded_df.join(labels, "id")))
    weights = vocabulary.selectExpr(
        "token", f"CAST({zeros(num_classes)} AS array<float>) AS weights"
    )
    log = TrainingLog(folder, plan)

    def validate(current_weights: DataFrame) -> DataFrame:
        validation_logits = _compute_logits(
            terms.where("NOT is_train"), current_weights, num_classes
        )
        return metrics.classification_metrics(
            metrics.as_one_run(validation_logits, "logits")
        )

    for epoch in range(1, plan.epochs + 1):
        losses = []
        for step in range(num_batches):
            batch = terms.where(
                f"is_train AND {random_below(num_batches, plan.seed, 'id', str(epoch))} = {step}"
            )
            weights, loss = _gradient_step(
                batch, weights, num_classes, plan.learning_rate
            )
            losses.append((step, loss))
        losses_df = create_local_dataframe(
            terms.sparkSession, losses, "step int, loss double"
        )
        if log.record(epoch, losses_df, partial(validate, weights)):
            break
    write_tables({"weights": weights, "vocabulary": vocabulary}, folder)
    log.close(terms.sparkSession)


def _gradient_step(
    batch: DataFrame, weights: DataFrame, num_classes: int, learning_rate: float
) -> tuple[DataFrame, float | None]:
    """Run one gradient step on a batch of terms. Return the updated weights and the batch loss before the update."""
    predictions = _compute_logits(batch, weights, num_classes).selectExpr(
        "id",
        f"{softmax('logits')} AS shares",
        f"{log_sum_exp('logits')} - logits[int(label)] AS loss",
    )
    predictions, batch_metrics = materialize_with_metrics(predictions, loss="avg(loss)")
    mean_error_sql = unrolled_array(
        num_classes,
        lambda c: f"sum(amount * (shares[{c}] - int(label = {c}))) / (sum(amount) + 1)",
    )
    gradients = (
        batch.join(predictions, "id")
        .groupBy("token")
        .agg(F.expr(mean_error_sql).alias("error"))
    )
    update_sql = f"zip_with(weights, error, (weight, slope) -> float(weight - {learning_rate}D * slope))"
    updated_weights = weights.join(gradients, "token", "left").selectExpr(
        "token", f"coalesce({update_sql}, weights) AS weights"
    )
    return materialize(updated_weights), batch_metrics["loss"]


def classify_by_tokens(encoded_df: DataFrame, folder: str) -> DataFrame:
    """Return `(id, predicted, probabilities)` for vertices encoded with the saved model's vocabulary."""
    weights = encoded_df.sparkSession.read.parquet(f"{folder}/weights")
    logits = _compute_logits(
        _explode_tokens(encoded_df), weights, len(weights.first().weights)
    )
    probabilities = logits.selectExpr("id", f"{softmax('logits')} AS probabilities")
    return probabilities.selectExpr(
        "id", f"{argmax('probabilities')} AS predicted", "probabilities"
    )
