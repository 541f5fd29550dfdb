"""Monthly sales totals kept up to date as invoice files arrive.

Lines are cleaned as in the batch job and counted per (year, month) of the
invoice date in a stateful streaming aggregate. No watermark is set, on
purpose: a line that arrives after later months have been seen still counts
in its own month and nothing is dropped for lateness. State is bounded by the
number of distinct months.

Each micro-batch emits only the months it changed (update mode). They are
written to ``<output>/epoch=<batch id>``; a replayed batch after a failure
rewrites the same folder with the same rows, so the result is exactly-once.
The current table holds, per month, the row of the latest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.plans.retail.core import clean_retail, monthly_sales
from vigil.sources.schemas import RETAIL


def read_retail_files(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RETAIL).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def _epoch_writer(output_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/epoch={epoch_id}")
    return write


def start_retail_sales_stream(spark: SparkSession, source_dir: str, output_dir: str,
                              checkpoint_dir: str, fmt: str = "parquet",
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    totals = monthly_sales(clean_retail(read_retail_files(spark, source_dir, fmt,
                                                          max_files_per_trigger)))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_epoch_writer(output_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_retail_sales_stream(spark: SparkSession, source_dir: str, output_dir: str,
                            checkpoint_dir: str, fmt: str = "parquet",
                            max_files_per_trigger: int | None = None) -> None:
    query = start_retail_sales_stream(spark, source_dir, output_dir, checkpoint_dir, fmt,
                                      True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def current_monthly_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per (year, month): the totals written by the latest epoch that touched that month."""
    updates = spark.read.parquet(output_dir)
    latest = updates.groupBy("year", "month").agg(
        F.max_by(F.struct("n_lines", "sales"), "epoch").alias("__row"))
    return latest.select("year", "month", F.col("__row.n_lines").alias("n_lines"),
                         F.col("__row.sales").alias("sales"))
