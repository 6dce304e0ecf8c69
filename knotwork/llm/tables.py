"""Corpus tables read by the jobs and the pipeline, stored as Parquet under a single data directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
