"""Running counts as streams: word counts, the extract cursor and landings per day.

Each is a stateful streaming aggregation (state kept in the checkpoint). Updated rows are appended
to a log table; since every counter only grows, the current value of a key is the largest value
logged for it, which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.functions.names import end_offset
from pagewise.functions.text import tokenize
from pagewise.plans.landing import file_stats, is_page_name, landing_day
from pagewise.session import run_dir
from pagewise.sources.landing import json_files
from pagewise.sources.tables import landed_records, table_files
from pagewise.sources.versioned import path_exists
from pagewise.streaming.ingest import records_stream


def _run_update_log(aggregated: DataFrame, checkpoint: str, log: str) -> DataFrame:
    """Run an aggregated stream to the end of its input; every row logged so far, none if no file ever arrived."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(log)

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    spark = aggregated.sparkSession
    if not path_exists(spark, log):
        return spark.createDataFrame([], aggregated.schema)
    return spark.read.schema(aggregated.schema).parquet(log)


def word_count_stream(stream: DataFrame, text_col: str, checkpoint: str, log: str) -> DataFrame:
    """Run a word count over a stream to the end of its input; (word, count) as of now."""
    counts = stream.select(F.explode(tokenize(text_col)).alias("word")).groupBy("word").count()
    return _run_update_log(counts, checkpoint, log).groupBy("word").agg(F.max("count").alias("count"))


def streaming_word_count(spark: SparkSession, data_dir: str, text_col: str = "Gnrc_Name") -> DataFrame:
    """Running word counts over a text column of the landed records, read as a stream."""
    work = run_dir(spark, "streaming_word_count")
    stream = records_stream(spark, *table_files(spark, data_dir, "spending_records"))
    return word_count_stream(stream, text_col, f"{work}/checkpoint", f"{work}/counts")


def listing_stream(spark: SparkSession, folder: str, name_glob: str = "*") -> DataFrame:
    """Parquet listings of the landing zone (path, size_bytes, modified_at) read as a stream."""
    return (
        spark.readStream.schema("path string, size_bytes bigint, modified_at timestamp")
        .option("pathGlobFilter", name_glob)
        .parquet(folder)
    )


def streaming_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract cursor and the number of listing entries seen, maintained as entries arrive."""
    work = run_dir(spark, "streaming_high_water_mark")
    stream = listing_stream(spark, *table_files(spark, data_dir, "landing_files"))
    running = stream.agg(
        F.max(F.when(is_page_name(), end_offset("path"))).alias("_end"),
        F.count(F.lit(1)).alias("files_seen"),
    )
    return _run_update_log(running, f"{work}/checkpoint", f"{work}/cursor").agg(
        F.greatest(F.coalesce(F.max("_end"), F.lit(0)), F.lit(0)).cast("bigint").alias("next_offset"),
        F.coalesce(F.max("files_seen"), F.lit(0)).cast("bigint").alias("files_seen"),
    )


def streaming_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, empty files and records per landing day as listing entries arrive, late ones included."""
    work = run_dir(spark, "streaming_landing_counts")
    stream = json_files(listing_stream(spark, *table_files(spark, data_dir, "landing_files")))
    per_file = file_stats(landed_records(spark, data_dir)).select("path", F.col("records").alias("_n"))
    counts = (
        stream.join(per_file, "path", "left")
        .groupBy(landing_day().alias("landing_day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).alias("empty_files"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("records"),
        )
    )
    return _run_update_log(counts, f"{work}/checkpoint", f"{work}/counts").groupBy("landing_day").agg(
        F.max("files").alias("files"), F.max("empty_files").alias("empty_files"), F.max("records").alias("records")
    )


def _streaming_high_water_mark_sql() -> str:
    from pagewise.plans.landing import HIGH_WATER_MARK_SQL

    return f"SELECT h.next_offset, (SELECT count(*) FROM landing_files) AS files_seen FROM ({HIGH_WATER_MARK_SQL}) h"


STREAMING_HIGH_WATER_MARK_SQL = _streaming_high_water_mark_sql()
