"""Reading corpus tables and running functions over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's contents; rows that repeat exactly share it."""
    return F.xxhash64(*columns)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then depend on files that outlive any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(texts: list, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``size`` bytes each; a longer text is a range of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if i > start and total + n > size:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, columns: list[str | Column], function: Callable[[list], dict[str, Iterable]],
              schema: str, as_bytes: bool = False) -> DataFrame:
    """Add what ``function`` computes from whole texts to the given columns.

    The last of ``columns`` is the text; the others are passed on as they are. The function
    gets a list of texts (str, or UTF-8 bytes; null as empty) and returns one value for each
    text and each column of ``schema`` (as a list, or as an Arrow array where the type is nested). About a megabyte of text is worked on at a time.
    """
    source = df.select(*columns)
    kept = source.columns[:-1]
    added = StructType.fromDDL(schema)
    target = source.select(*kept).schema
    for field in added:
        target = target.add(field)
    names = [f.name for f in added]

    def run(batches):
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            texts = [t or (b"" if as_bytes else "") for t in
                     (column.cast(pa.binary()) if as_bytes else column).to_pylist()]
            for start, end in pieces(texts):
                values = function(texts[start:end])
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))] + [v if isinstance(v := values[n], pa.Array) else pa.array(v) for n in names],
                    names=[*kept, *names])

    return source.mapInArrow(run, target)
