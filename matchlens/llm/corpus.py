"""Helpers shared by the corpus operators: batches of texts in Python tasks, folds, stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlens.sources.sinks import shared_dir

# Rows handled at once in a Python task; keeps memory flat when texts are long.
ROWS_AT_ONCE = 256


def fold_of(id_column: str | Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id as text, modulo the number of folds."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(column.cast("string").cast("binary")) % folds


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    Later steps read the stored rows, so a lost executor never repeats the work above.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def map_texts(docs: DataFrame, schema: str, setup: Callable[[], Callable[[list, list[str]], dict]],
              id_column: str = "doc_id", text_column: str = "text", keep_null: bool = False) -> DataFrame:
    """Apply a function to batches of (ids, texts) in Python tasks.

    `setup` runs once per task and returns the function, which gives a dict of
    columns for each batch.  A null text arrives as the empty text unless
    `keep_null` is set.
    """
    spark_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(spark_schema)
        work = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column(1).to_pylist()
                if not keep_null:
                    texts = [text or "" for text in texts]
                columns = work(part.column(0).to_pylist(), texts)
                yield pa.RecordBatch.from_pydict(columns, schema=arrow)

    return docs.select(F.col(id_column), F.col(text_column)).mapInArrow(run, spark_schema)


def filter_texts(docs: DataFrame, setup: Callable[[], Callable[[list[str | None]], Sequence[bool]]],
                 text_column: str = "text") -> DataFrame:
    """Keep the rows whose text a function accepts; all columns stay as they are and no row moves.

    `setup` runs once per task and returns the function, which gives one flag for
    each text of a batch.
    """
    position = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = setup()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield part.filter(pa.array([bool(x) for x in accepts(part.column(position).to_pylist())], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def sampled(df: DataFrame, id_column: str, rows: int, count: int) -> DataFrame:
    """About `rows` of `count` rows, chosen by a hash of the id, the same ones on every run."""
    share = 1.0 if count <= rows else rows / count
    return df.where(F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1_000_003)) < int(share * 1_000_003) + 1)


def read_documents(spark: SparkSession, root: str, columns: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select(*columns)
