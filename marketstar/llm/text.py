"""Text helpers shared by the operators.

White space is the six characters space, tab, line feed, vertical tab, form
feed and carriage return; only A-Z are lower-cased.  ``bytes.split``,
``bytes.strip`` and ``bytes.lower`` follow exactly these rules on UTF-8.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.session import ensure_checkpoint_dir

WORD_BREAK = r"[\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed way to deal
    documents into folds.  A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, although ``use``
    may refer to it many times or for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


class Tables:
    """Tables written to a folder of their own below the shared checkpoint folder.

    Several readers do not compute them again, and lost executors do not matter.
    Parquet takes a fraction of what checkpointed rows take.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.path = spark, f"{ensure_checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"

    def written(self, frame: DataFrame) -> DataFrame:
        path = f"{self.path}/{uuid.uuid4().hex}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def remove(self) -> None:
        """Delete the tables, once what was made from them is written itself."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def written(frame: DataFrame) -> DataFrame:
    """The frame's rows as a table that stays (see :class:`Tables`)."""
    return Tables(frame.sparkSession).written(frame)
