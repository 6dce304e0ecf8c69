"""Test retry safety of operators that write or number rows by failing every input task's first attempt."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from knotwork.llm.packing import pack_pieces
from knotwork.llm.sharding import write_shards
from knotwork.llm.warc_reader import list_archives, read_archives
from knotwork.llm.warc_writer import ArchiveConfig, parse_page_id, write_archives
from knotwork.session import build_session
from tests.support import collect_rows

NUM_ROWS = 300


def results_despite_failures(folder: str) -> dict[str, list]:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[2,2]", spark_conf) as spark:
        columns = (
            "id AS doc_id",
            "repeat(sha2(string(id), 256), 30) AS text",
            "0 AS piece",
            "1 + id * 7 % 60 AS length",
        )
        baseline_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(*columns)
        flaky_df = baseline_df.mapInArrow(fail_first_attempt, baseline_df.schema)
        pages = flaky_df.selectExpr("doc_id AS page_id", "'url' AS url", "text AS html")
        write_archives(pages, f"{folder}/archives", ArchiveConfig(file_bytes=5000))
        results = {
            "archived": read_archives(
                list_archives(spark, f"{folder}/archives")
            ).select(parse_page_id("record_id")),
            "sharded": write_shards(
                flaky_df, f"{folder}/shards", max_bytes=200_000
            ).documents.select("doc_id"),
            "packed": pack_pieces(flaky_df.drop("text"), capacity=64),
            "packed steadily": pack_pieces(baseline_df.drop("text"), capacity=64),
        }
        return {name: sorted(collect_rows(df)) for name, df in results.items()}


def test_task_retries_do_not_lose_or_duplicate_rows(folder):
    # The task retry limit is fixed at Spark startup, so this test needs a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(results_despite_failures, folder).result()
    assert results["archived"] == results["sharded"] == [(n,) for n in range(NUM_ROWS)]
    assert (
        results["packed"] == results["packed steadily"]
        and len(results["packed"]) == NUM_ROWS
    )
