"""Streaming jobs over landed observation lines.

Lines arrive as files in a landing folder.  Each job reads them with a file
stream source, keeps its progress (and any state) in a checkpoint folder, and
writes through an exactly-once sink: the file sink's commit log, or a
``foreachBatch`` that publishes a new version of a small table (replaying a
batch publishes the same contents again, so a restart never adds a copy).

The ``run_*`` helpers drain everything available (``availableNow``) and
return when done; run them again after new files land and they resume from
the checkpoint.  Given ``every`` (such as ``"5 minutes"``) they instead start a
query that keeps running on that interval and return it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.functions.text import blank_to_null, parse_double, parse_int, trim_spaces
from serieslake.operators.joins import broadcast_if_bounded
from serieslake.plans.bronze import OBSERVATION_TEXT
from serieslake.plans.revisions import CURRENT_COLUMNS, KEY
from serieslake.sources.sinks import folder_exists, publish, read_published


def line_stream(spark: SparkSession, source_dir: str, schema: StructType,
                glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed lines from the Parquet files of ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _with_release(lines: DataFrame, releases: DataFrame, cols: list[str]) -> DataFrame:
    """Stream-static join of each line to its release (the release table is size-checked)."""
    return lines.join(broadcast_if_bounded(releases.select("release_id", *cols)), "release_id",
                      "left")


def _run(writer, checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Drain what is available and stop, or, with ``every``, keep running on that interval.

    A continuously running query is returned to the caller, who stops it.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


# --- incremental bronze ingest ---------------------------------------------------------

def bronze_stream(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Landed lines as bronze rows: trimmed text, release file name, batch ingest time."""
    joined = _with_release(lines, releases, [F.col("file_name").alias("_source_file")])
    return joined.select("line_id", "release_id", "line_no",
                         *[trim_spaces(c).alias(c) for c in OBSERVATION_TEXT],
                         "_source_file", F.current_timestamp().alias("_ingest_ts"))


def run_incremental_ingest(lines: DataFrame, releases: DataFrame, table_dir: str,
                           checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Append newly landed lines to the bronze folder (file sink, exactly once)."""
    writer = (bronze_stream(lines, releases).writeStream.format("parquet")
              .option("path", table_dir).outputMode("append"))
    return _run(writer, checkpoint, every)


# --- daily landing counts ---------------------------------------------------------------

def daily_landing_counts(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Lines and distinct releases per UTC landing day and release kind (stateful).

    No watermark: every line counts whenever it arrives.  The distinct release
    set of a (day, kind) window holds at most the releases landed that day.
    """
    joined = _with_release(lines, releases, ["release_kind"])
    return (joined.groupBy(F.window("landed_at", "1 day").alias("w"), "release_kind")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.size(F.collect_set("release_id")).cast("long").alias("releases"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "release_kind", "lines", "releases"))


def run_daily_landing_counts(lines: DataFrame, releases: DataFrame, table_dir: str,
                             checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    """Keep the counts table current: each batch publishes the full (small) result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, table_dir)

    writer = daily_landing_counts(lines, releases).writeStream.outputMode("complete") \
        .foreachBatch(write)
    return _run(writer, checkpoint, every)


# --- current values merge -------------------------------------------------------------------

def current_value_updates(lines: DataFrame, releases: DataFrame) -> DataFrame:
    """Streaming aggregation giving each key's current line and its release count.

    The greatest (published_at, release_id, line_no, line_id) wins, which is the
    last release in publication order and its last line, whatever the arrival
    order.  Rows failing the silver drop rules never enter.
    """
    joined = _with_release(lines, releases, ["published_at"])
    typed = joined.select("release_id", "line_no", "line_id", "published_at",
                          trim_spaces("series_id").alias("series_id"),
                          parse_int(trim_spaces("year")).alias("year"),
                          trim_spaces("period").alias("period"),
                          parse_double(trim_spaces("value")).alias("value"),
                          blank_to_null(trim_spaces("footnote_codes")).alias("footnote_codes"))
    kept = typed.filter((F.col("series_id") != "") & F.col("year").isNotNull()
                        & (F.col("period") != ""))
    agg = kept.groupBy(*KEY).agg(
        F.max(F.struct("published_at", "release_id", "line_no", "line_id", "value",
                       "footnote_codes")).alias("_w"),
        F.collect_set("release_id").alias("_releases"))
    return agg.select(*KEY, F.col("_w.value").alias("value"),
                      F.col("_w.footnote_codes").alias("footnote_codes"),
                      F.col("_w.release_id").alias("release_id"),
                      F.col("_w.published_at").alias("published_at"),
                      F.size("_releases").cast("int").alias("versions"))


def merge_updates(spark: SparkSession, table_dir: str, updates: DataFrame) -> None:
    """Upsert updated keys into the current-values table as a new published version."""
    try:
        previous = read_published(spark, table_dir)
    except FileNotFoundError:
        previous = None
    merged = updates if previous is None else previous.join(
        updates.select(*KEY), KEY, "left_anti").unionByName(updates)
    publish(merged.select(*CURRENT_COLUMNS), table_dir)


def run_current_values(lines: DataFrame, releases: DataFrame, table_dir: str,
                       checkpoint: str, every: str | None = None) -> StreamingQuery | None:
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_updates(spark, table_dir, batch)

    writer = current_value_updates(lines, releases).writeStream.outputMode("update") \
        .foreachBatch(write)
    return _run(writer, checkpoint, every)


# --- redelivery dedup -----------------------------------------------------------------------

def append_new_lines(batch: DataFrame, table_dir: str) -> None:
    """Append the lines of ``batch`` whose line_id the table doesn't have yet.

    Copies of a line share its landing time, so only the folders of the batch's own
    landing days are compared, however late a line comes.  A batch that is run again
    finds what it wrote before and adds the rest.  Each task takes a range of landing days,
    or a part of a large one, so that there are few more files than tasks and days.
    """
    spark = batch.sparkSession
    new = batch.withColumn("landing_day", F.to_date("landed_at"))
    if folder_exists(spark, table_dir):
        written = spark.read.schema(new.schema).parquet(table_dir).select("landing_day", "line_id")
        days = new.select("landing_day").distinct()
        new = new.join(written.join(days, "landing_day", "left_semi"), ["landing_day", "line_id"],
                       "left_anti")
    new = new.repartitionByRange("landing_day", "line_id").dropDuplicates(["landing_day", "line_id"])
    new.write.mode("append").partitionBy("landing_day").parquet(table_dir)


def run_dedup(lines: DataFrame, table_dir: str, checkpoint: str,
              every: str | None = None) -> StreamingQuery | None:
    """Write each line once, in folders by landing day."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_lines(batch, table_dir)

    return _run(lines.writeStream.foreachBatch(write), checkpoint, every)


# --- late-line routing -------------------------------------------------------------------------

def routed_lines(lines: DataFrame, releases: DataFrame,
                 max_delay: _dt.timedelta = _dt.timedelta(days=7)) -> DataFrame:
    """Each line with its landing delay after publication and whether it is late."""
    joined = _with_release(lines, releases, ["published_at"])
    delay = (F.unix_micros("landed_at") - F.unix_micros("published_at")) / F.lit(3_600_000_000.0)
    return joined.withColumn("delay_hours", delay).withColumn(
        "is_late", F.col("delay_hours") > F.lit(max_delay.total_seconds() / 3600.0))


def run_late_routing(lines: DataFrame, releases: DataFrame, late_dir: str, on_time_dir: str,
                     checkpoint_dir: str,
                     max_delay: _dt.timedelta = _dt.timedelta(days=7),
                     every: str | None = None) -> list[StreamingQuery]:
    """Write late lines to the quarantine folder and on-time lines to bronze.

    Two file-sink queries over the same source, each with its own checkpoint
    and commit log, so every line lands exactly once in exactly one of them.
    A line whose release is unknown (no delay) goes to quarantine.  Returns the
    running queries when ``every`` is given.
    """
    routed = routed_lines(lines, releases, max_delay)
    late = F.coalesce(F.col("is_late"), F.lit(True))
    running = []
    for name, target, cond in (("late", late_dir, late), ("on_time", on_time_dir, ~late)):
        writer = (routed.filter(cond).writeStream.format("parquet").option("path", target)
                  .outputMode("append"))
        query = _run(writer, f"{checkpoint_dir}/{name}", every)
        if query is not None:
            running.append(query)
    return running


# --- reference SQL (DuckDB dialect, over the raw tables) ---------------------------------------

# Each landed line once, whatever was delivered twice.
DEDUPLICATED_LINES_SQL = """
SELECT DISTINCT line_id, release_id, line_no, series_id, year, period, value, footnote_codes,
       landed_at
FROM series_values
"""

LATE_LINE_ROUTING_SQL = """
SELECT v.line_id, v.release_id,
       (epoch_us(v.landed_at) - epoch_us(r.published_at)) / 3600000000.0 AS delay_hours,
       v.landed_at - r.published_at > INTERVAL 7 DAY AS is_late
FROM series_values v LEFT JOIN releases r ON r.release_id = v.release_id
"""

DAILY_LANDING_COUNTS_SQL = """
SELECT date_trunc('day', v.landed_at AT TIME ZONE 'UTC') AS window_start,
       date_trunc('day', v.landed_at AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
       r.release_kind, count(*) AS lines, count(DISTINCT v.release_id) AS releases
FROM series_values v LEFT JOIN releases r ON r.release_id = v.release_id
GROUP BY ALL
"""
