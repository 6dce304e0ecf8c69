"""Streaming aggregates: degrees and running metrics.

State is kept in Spark's state store, and each micro-batch writes only the rows that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.learning.metrics import BATCH, classified, regressed
from knotwork.plans.frames import union_all
from knotwork.plans.ordinals import with_running_totals
from knotwork.plans.skew import fan_out_join
from knotwork.plans.workspace import materialize
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import aggregate_by


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, this uses partial aggregation before the shuffle, so duplicates cannot skew a single task.
    Spark uses the same current timestamp for all rows of a micro-batch, even when that micro-batch is replayed.
    """
    timestamped = stream.withColumn("_seen", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        F.expr("min(_seen) = max(_seen) AS _is_first")
    )
    return flagged.where("_is_first").select(*stream.columns)


class DegreeCounts(StreamJob):
    """Tracks distinct neighbors and latest activity per vertex from `(from_id, to_id, at)` writes between two types."""

    def __init__(self, spark: SparkSession, folder: str, from_type: str, to_type: str):
        super().__init__(spark, folder)
        self._ends = f"stack(2, '{from_type}', string(from_id), '{to_type}', string(to_id)) AS (v_type, v_id)"
        self._merge = aggregate_by(
            ["v_type", "v_id"], degree="sum(degree)", last_at="max(last_at)"
        )
        self._degrees = self.table(
            "degrees",
            "v_type string, v_id string, degree bigint, last_at timestamp_ntz",
            self._merge,
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        writes = stream.where("from_id IS NOT NULL AND to_id IS NOT NULL")
        new_pairs = deduplicate_stream(writes.select("from_id", "to_id"))
        activity = writes.selectExpr(
            "from_id", "to_id", "0L AS degree", "at AS last_at"
        )
        return union_all([new_pairs.selectExpr("*", "1L AS degree"), activity])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._degrees.add(
            batch_id, self._merge(batch_df.selectExpr(self._ends, "degree", "last_at"))
        )

    def result(self) -> DataFrame:
        return self._degrees.read()


class RunningAccuracy(StreamJob):
    """Tracks per-batch counts and cumulative accuracy for each run, handling duplicate and late predictions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._merge = aggregate_by(
            BATCH, examples="sum(examples)", correct="sum(correct)"
        )
        self._steps = self.table(
            "steps",
            "run_id bigint, batch_no bigint, examples bigint, correct bigint",
            self._merge,
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        outcomes = classified(stream).selectExpr(
            "prediction_id",
            *BATCH,
            "1 AS examples",
            "int(actual = predicted) AS correct",
        )
        return deduplicate_stream(outcomes)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._steps.add(batch_id, self._merge(batch_df))

    def result(self) -> DataFrame:
        totals = {"running_examples": "examples", "running_correct": "correct"}
        return with_running_totals(
            materialize(self._steps.read()), ["run_id"], "batch_no", totals
        ).selectExpr(
            *BATCH,
            "examples",
            "correct",
            "running_examples",
            "running_correct / running_examples AS running_accuracy",
        )


class RunningEvaluation(StreamJob):
    """Tracks cumulative loss, confusion matrix and regression errors per run and batch from predictions with a `task`.

    Handles duplicate and late predictions. The `classes` table holds each class's current precision and recall.
    """

    RUN = ("run_id", "task")
    CELL = ("actual", "predicted")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sum_exprs = {name: f"sum({name})" for name in ("examples", "loss", "absolute")}
        self._merge_cells = aggregate_by(
            [*self.RUN, "batch_no", *self.CELL], **sum_exprs
        )
        cell_schema = """run_id bigint, task string, batch_no bigint, actual int, predicted int, examples bigint,
            loss double, absolute double"""
        self._cells = self.table("cells", cell_schema, self._merge_cells)
        self._merge_classes = aggregate_by(
            ["run_id", "class"],
            **{name: f"sum({name})" for name in ("members", "claimed", "correct")},
            class_precision="try_divide(sum(correct), sum(claimed))",
            class_recall="try_divide(sum(correct), sum(members))",
        )
        class_schema = """run_id bigint, class int, members bigint, claimed bigint, correct bigint,
            class_precision double, class_recall double"""
        self.classes = self.table("classes", class_schema, self._merge_classes)

    def plan(self, stream: DataFrame) -> DataFrame:
        common_columns = ("prediction_id", *self.RUN, "batch_no", "loss")
        outcomes = [
            classified(stream.where("task = 'classification'")).select(
                *common_columns, *self.CELL
            ),
            regressed(stream.where("task = 'regression'")).selectExpr(
                *common_columns, "abs(error) AS absolute"
            ),
        ]
        return deduplicate_stream(union_all(outcomes))

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        cells = materialize(
            self._merge_cells(batch_df.withColumn("examples", F.lit(1)))
        )
        unpivot = "stack(2, actual, examples, 0L, if(actual = predicted, examples, 0), predicted, 0L, examples, 0L)"
        counts = cells.dropna(subset="actual").selectExpr(
            "run_id", f"{unpivot} AS (class, members, claimed, correct)"
        )
        self.add_all(
            batch_id, {self._cells: cells, self.classes: self._merge_classes(counts)}
        )

    def result(self) -> DataFrame:
        cells = materialize(self._cells.read())
        batch_key = [*self.RUN, "batch_no"]
        agg_exprs = {
            "examples": "sum(examples)",
            "squared": "sum(loss)",
            "absolute": "sum(absolute)",
            "mean_losses": "sum(loss) / sum(examples)",
            "batches": "1L",
        }
        totals = cells.groupBy(*batch_key).agg(
            *(F.expr(sql).alias(f"own_{name}") for name, sql in agg_exprs.items())
        )
        cumulative = with_running_totals(
            totals, self.RUN, "batch_no", {name: f"own_{name}" for name in agg_exprs}
        )
        mse = "if(task = 'regression', squared / examples, NULL)"
        return cumulative.join(
            self._matrices(cells.dropna(subset="actual")), batch_key, "left"
        ).selectExpr(
            *batch_key,
            "examples",
            "mean_losses / batches AS loss",
            "confusion",
            f"{mse} AS mse",
            f"sqrt({mse}) AS rmse",
            "absolute / examples AS mae",
        )

    def _matrices(self, cells: DataFrame) -> DataFrame:
        """Return the cumulative confusion matrix per batch. Missing cells are zero-filled so totals carry forward."""
        batch_key = [*self.RUN, "batch_no"]
        observed_cells = cells.select("run_id", *self.CELL).distinct()
        grid = fan_out_join(
            observed_cells,
            cells.select(*batch_key).distinct(),
            "run_id",
            deal_by="batch_no",
        )
        counts = materialize(
            grid.join(cells, [*batch_key, *self.CELL], "left")
            .drop("loss", "absolute")
            .fillna(0)
        )
        totals = with_running_totals(
            counts, [*self.RUN, *self.CELL], "batch_no", {"total": "examples"}
        )
        matrix = F.expr(
            "sort_array(collect_list(struct(actual, predicted, total AS examples))) AS confusion"
        )
        return totals.where("total > 0").groupBy(*batch_key).agg(matrix)
