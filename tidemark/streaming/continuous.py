"""Running the queries as Structured Streaming jobs.

* ``table_stream`` reads a Parquet table (or folder) as a file stream.
* ``with_end_of_input`` unions the stream with a job-owned control folder. Closing a
  finite input drops one marker row with a far-future event time there: the watermark
  then passes every real window, so each is emitted exactly once, while the marker's own
  window never closes and so never reaches the output.
* ``drain`` processes what is there and closes the input only if asked to. All later rows
  would be late for a closed stream, so it refuses new files instead of losing them.
* ``run_available`` drains everything available (``availableNow``) and stops;
  progress lives in the checkpoint folder, so a rerun resumes where it stopped.
* ``batch_writer`` makes ``foreachBatch`` output idempotent: each micro-batch is
  written to its own ``batch=<id>`` folder with overwrite, so a replayed batch
  replaces its earlier attempt instead of duplicating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sinks import fs

# Event time of the end-of-input marker: far beyond any real data.
END_OF_INPUT_EPOCH_S = 7258118400  # 2200-01-01 00:00:00 UTC (within pandas timestamp range)
# A well-formed access line at that time, used only to close the last windows.
END_OF_INPUT_ACCESS_LINE = "0.0.0.0 - - 01/01/2200:00:00:00 +0000 GET /"


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """``<base_dir>/<name>.parquet`` as a streaming DataFrame (a file or a folder of files)."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(spark, path) and spark.sparkContext._jvm is not None and _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fsys, p = fs._fs(spark, path)
    return bool(fsys.getFileStatus(p).isDirectory())


def with_end_of_input(stream: DataFrame, spark: SparkSession, control_dir: str) -> DataFrame:
    """Union ``stream`` with the control folder's rows (same schema)."""
    fs.mkdirs(spark, control_dir)
    control = spark.readStream.schema(stream.schema).parquet(control_dir)
    return stream.unionByName(control)


def signal_end_of_input(spark: SparkSession, control_dir: str, marker: dict, schema: StructType) -> None:
    """Append the end-of-input marker row to the control folder."""
    row = [tuple(marker.get(f.name) for f in schema.fields)]
    spark.createDataFrame(row, schema).coalesce(1).write.mode("append").parquet(control_dir)


class ClosedInputError(RuntimeError):
    """New files came for a stream whose input was closed."""


def drain(spark: SparkSession, base_dir: str, name: str, work: str, run: Callable[[], object],
          marker: dict, close: bool) -> None:
    """Let ``run`` process the available files of a table; with ``close``, end the input too.

    A stream that was only drained goes on with new files when it is run again. Closing
    writes down which files there were, before the marker; a later run finishes an
    interrupted close, and raises ``ClosedInputError`` if there are other files.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    files, closed, control = set(table.inputFiles()), fs.join(work, "closed"), fs.join(work, "control")
    if fs.exists(spark, fs.join(closed, "_SUCCESS")):
        new = files - {row.file for row in spark.read.schema("file string").parquet(closed).collect()}
        if new:
            raise ClosedInputError(f"the input of {work} is closed; not read: {min(new)}")
    else:
        run()
        if not close:
            return
        spark.createDataFrame([(file,) for file in files], "file string").write.mode("overwrite").parquet(closed)
    if spark.read.schema(table.schema).parquet(control).isEmpty():
        signal_end_of_input(spark, control, marker, table.schema)
    run()


def batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``out_dir/batch=<id>`` idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").format(fmt).save(fs.join(out_dir, f"batch={batch_id}"))
    return write


def run_available(stream_out: DataFrame, checkpoint: str, output_mode: str,
                  batch_fn: Callable[[DataFrame, int], None] | None = None,
                  every: str | None = None, settings: dict[str, str] | None = None):
    """Process all available input, then stop; with ``every`` (such as ``"1 second"``) keep running,
    one micro-batch at that interval, until the query is stopped. Returns the finished query.

    ``settings`` hold for this query only: it takes them over when it starts."""
    writer = stream_out.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    conf = stream_out.sparkSession.conf
    before = {key: conf.get(key, None) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            conf.set(key, value)
        query = writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    return query


def set_aside(rejected: DataFrame, work: str, every: str | None = None) -> None:
    """Write the lines of a stream that cannot be parsed to ``work/rejected``, each once."""
    run_available(rejected, fs.join(work, "checkpoint-rejected"), "append", batch_writer(fs.join(work, "rejected")), every)


def read_batches(spark: SparkSession, out_dir: str, schema: StructType | str) -> DataFrame:
    """All rows written by ``batch_writer`` (an empty frame if nothing was written)."""
    if not fs.exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).select(
        *[F.col(c) for c in (schema.fieldNames() if isinstance(schema, StructType)
                             else [p.strip().split(" ")[0] for p in schema.split(",")])])
