"""Pair the vertex and edge messages of training batches as they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knotwork.learning.batches import select_worker_batches
from knotwork.plans.frames import union_all
from knotwork.plans.workspace import materialize
from knotwork.sources.messages import BATCH_KEY, with_batch_keys
from knotwork.streaming.job import StreamJob
from knotwork.streaming.tables import keep_latest_by

MESSAGE = "struct<message_id: bigint, sent_at: timestamp_ntz, payload: string>"
MESSAGE_KINDS = ("vertex", "edge")


class BatchPairing(StreamJob):
    """Emits `(topic, batch_no, vertex, edge)` once both messages of a batch have arrived, regardless of the delay.

    Messages are deduplicated by key, keeping the smallest `message_id` even if it arrives late. Only such a late
    arrival rewrites a batch; a redelivered message writes nothing. Messages with invalid keys go to the
    `rejected` table.

    Only unpaired messages are buffered in the `waiting` table, and they are nulled out once paired. Each micro-batch
    looks up IDs first, then reads payloads only from the earlier micro-batches that contain a counterpart.

    A topic's batches are sharded across `workers`, each with its own directory.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, worker: int = 0, workers: int = 1
    ):
        super().__init__(spark, job_dir)
        self._worker, self._workers = worker, workers
        batch_ddl = "topic string, batch_no bigint"
        arrival_ddl = f"{batch_ddl}, half string, arrived_in bigint"
        self._paired = self.table(
            "paired",
            f"{batch_ddl}, vertex {MESSAGE}, edge {MESSAGE}",
            keep_latest_by(*BATCH_KEY),
        )
        self._arrivals = self.table(
            "arrivals",
            f"{arrival_ddl}, message_id bigint",
            keep_latest_by(*BATCH_KEY, "half"),
            BATCH_KEY,
        )
        self.waiting = self.table(
            "waiting",
            f"{arrival_ddl}, message {MESSAGE}",
            keep_latest_by(*BATCH_KEY, "half", "arrived_in"),
        )
        self.rejected = self.table(
            "rejected",
            "message_id bigint, topic string, msg_key string",
            keep_latest_by("message_id"),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return select_worker_batches(
            with_batch_keys(stream),
            self._worker,
            self._workers,
            "coalesce(batch_no, message_id)",
        )

    def update(self, messages: DataFrame, micro_batch_id: int) -> None:
        valid_messages = messages.where("half IS NOT NULL")
        key_cols = [*BATCH_KEY, "half"]
        prior_arrivals = self._arrivals.read(
            before=micro_batch_id, among=valid_messages.select(*BATCH_KEY)
        )
        prior_arrivals = materialize(
            prior_arrivals.withColumn(
                "is_paired", F.count("*").over(Window.partitionBy(*BATCH_KEY)) > 1
            )
        )
        upserts = materialize(
            valid_messages.groupBy(*key_cols)
            .agg(F.expr("min(struct(message_id, sent_at, payload)) AS message"))
            .join(prior_arrivals, key_cols, "left")
            .where("message_id IS NULL OR message.message_id < message_id")
            .selectExpr(*key_cols, f"{micro_batch_id}L AS arrived_in", "message")
        )
        affected = prior_arrivals.join(upserts, BATCH_KEY, "left_semi")
        counterparts = self._earlier_messages(
            affected.join(upserts, key_cols, "left_anti"), micro_batch_id
        )
        message_aggs = (
            F.expr(f"min(if(half = '{kind}', message, NULL)) AS {kind}")
            for kind in MESSAGE_KINDS
        )
        pair_status = (
            union_all([upserts, affected])
            .groupBy(*BATCH_KEY)
            .agg(F.expr("min(half) = max(half) AS is_lone"))
        )
        tombstones = affected.where("NOT is_paired").select(*key_cols, "arrived_in")
        self.add_all(
            micro_batch_id,
            {
                self._paired: union_all([upserts, counterparts])
                .groupBy(*BATCH_KEY)
                .agg(*message_aggs)
                .dropna(),
                self._arrivals: upserts.select(
                    *key_cols, "arrived_in", "message.message_id"
                ),
                self.waiting: union_all(
                    [
                        upserts.join(
                            pair_status.where("is_lone"), BATCH_KEY, "left_semi"
                        ),
                        tombstones,
                    ]
                ),
                self.rejected: messages.where("half IS NULL").select(
                    "message_id", "topic", "msg_key"
                ),
            },
        )

    def _earlier_messages(self, arrivals: DataFrame, micro_batch_id: int) -> DataFrame:
        """Look up messages in the `waiting` table, or in the `paired` table when correcting an emitted batch."""
        micro_batch_ids, has_corrections = arrivals.selectExpr(
            "collect_set(arrived_in)", "bool_or(is_paired)"
        ).first()
        buffered = self.waiting.read(
            micro_batch_id,
            arrivals.where("NOT is_paired").select(*BATCH_KEY, "half", "arrived_in"),
        )
        message_dfs = [buffered.where(F.col("arrived_in").isin(micro_batch_ids))]
        if has_corrections:
            emitted = self._paired.read(
                micro_batch_id, arrivals.where("is_paired").select(*BATCH_KEY)
            ).join(arrivals, BATCH_KEY)
            message_dfs.append(
                emitted.selectExpr(
                    *BATCH_KEY, "half", "if(half = 'vertex', vertex, edge) AS message"
                )
            )
        return union_all(message_dfs)

    def unpaired(self) -> DataFrame:
        """Return the batches that are still missing their vertex or edge message."""
        id_aggs = (
            F.expr(f"min(if(half = '{kind}', message_id, NULL)) AS {kind}_message")
            for kind in MESSAGE_KINDS
        )
        return (
            self._arrivals.read()
            .groupBy(*BATCH_KEY)
            .agg(*id_aggs)
            .where("vertex_message IS NULL OR edge_message IS NULL")
        )

    def result(self) -> DataFrame:
        return self._paired.read()
