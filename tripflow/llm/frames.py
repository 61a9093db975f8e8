"""Small helpers shared by the document and vector operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.fs import work_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder and continue from those files.

    Lost executors then cost a re-read, not a recomputation. The files go when
    Spark's cleaner is told to remove unreferenced checkpoints.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, prefixed until no column of df has them."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def renewed(df: DataFrame) -> DataFrame:
    """df under new column identities, so that it can meet a frame of the same origin."""
    return df.select(*(quoted(c).alias(c) for c in df.columns))


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


@lru_cache(maxsize=8)
def _package_sent(application: str) -> None:
    """Send this package's source to the executors of a Spark application, once."""
    top = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{top.name}", "zip", top.parent, top.name)
    SparkContext.getOrCreate().addPyFile(archive)


def importable(df: DataFrame) -> DataFrame:
    """df, once Python workers can import this package even where it isn't installed."""
    _package_sent(df.sparkSession.sparkContext.applicationId)
    return df


def map_rows(df: DataFrame, task: Callable[[Iterator[dict]], Iterable[dict]], schema: str, rows_per_batch: int = 2000) -> DataFrame:
    """Run task over the rows of each partition, moved as Arrow batches.

    task gets an iterator of column dicts (one dict of Python lists per batch)
    and yields column dicts in the order of schema.
    """
    from pyspark.sql.types import StructType

    target = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)

        def columns() -> Iterator[dict]:
            for batch in batches:
                for at in range(0, batch.num_rows, rows_per_batch):
                    part = batch.slice(at, rows_per_batch)
                    yield {name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)}

        for out in task(columns()):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()  # workers live on between tasks

    return importable(df).mapInArrow(run, target)
