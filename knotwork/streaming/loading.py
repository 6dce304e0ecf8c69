"""A loading job that runs continuously."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import conform_to_schema
from knotwork.schema import GraphSchema
from knotwork.sources.loading import LoadingJob, rejected_lines
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import aggregate_by


class LoadingStream(StreamJob):
    """Upserts the lines of one file tag into their target type, keeping the line with the highest `line_id` per key.

    Also maintains a `rejected` table of invalid lines and a `status` table with one row of counts per micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: GraphSchema,
        job: LoadingJob,
        tag: str,
    ):
        super().__init__(spark, folder)
        if len(job.formats[tag].targets) != 1 or job.formats[tag].targets[0].skip_nulls:
            raise ValueError(
                "A stream of lines feeds one type, and each line overwrites all its attributes."
            )
        self._schema = schema
        self._job = job.only(tag)
        self._tag = tag
        (self._target,) = job.formats[tag].targets
        key = schema.type(self._target.type_name).key
        types = schema.column_types(self._target.type_name)
        latest_exprs = {
            name: f"max_by(`{name}`, line_id)"
            for name in self._target.columns
            if name not in key
        }
        self._merge = aggregate_by(
            key, **latest_exprs, line_id="max(line_id)", writes="sum(writes)"
        )
        columns = ", ".join(f"`{name}` {types[name]}" for name in self._target.columns)
        self._loaded = self.table(
            self._target.type_name,
            f"{columns}, line_id bigint, writes bigint",
            self._merge,
        )
        self.rejected = self.table(
            "rejected",
            "line_id bigint, file_name string, reason string, line_text string",
        )
        self.status = self.table(
            "status", "increment bigint, valid bigint, rejected bigint"
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("file_tag") == self._tag)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = self._job.check(batch_df)
        column_exprs = (
            f"{sql} AS `{name}`" for name, sql in self._target.columns.items()
        )
        records = self._job.records(validated, self._tag).where(self._target.where)
        writes = records.selectExpr(*column_exprs, "line_id", "1L AS writes")
        counts = validated.selectExpr(
            f"{batch_id}L AS increment",
            "count(fields) AS valid",
            "count(reason) AS rejected",
        )
        self.add_all(
            batch_id,
            {
                self._loaded: self._merge(
                    conform_to_schema(writes, self._schema, self._target.type_name)
                ),
                self.rejected: rejected_lines(validated),
                self.status: counts,
            },
        )

    def result(self) -> DataFrame:
        return self._loaded.read()
