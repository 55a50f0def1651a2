"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.session import checkpoint_root
from smogscope.sources.tables import table_path


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, as ``--py-files`` would."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as made:
            for source in sorted(package.rglob("*.py")):
                made.write(source, source.relative_to(package.parent))
        sc.addPyFile(str(archive))
        _shipped.add(sc.applicationId)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder; Python tasks over it find this package on any executor."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def cut(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint (for small frames after a shuffle)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id written as text, modulo ``modulus``: a stable way to divide documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(modulus)


def draw(df: DataFrame, key: str | list[str], rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all if it has fewer), chosen by a hash of the columns ``key``."""
    count = df.count()
    place = F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key), F.lit(3)), F.lit(1 << 40))
    return df.where(place * F.lit(count / (1 << 40)) < F.lit(rows))


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, so that work arrays stay small.

    A longer text makes a part of its own; no text is split.
    """
    lengths = batch.column(column).cast(pa.binary())
    lengths = pc.fill_null(pc.binary_length(lengths), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, length in enumerate(lengths.tolist()):
        if held and held + length > size:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += length
    if begin < batch.num_rows:
        yield batch.slice(begin)


def row_numbers(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 in ``order`` (bigint column ``name``).

    Rows are sorted by ranges over many tasks; a row's number is its place in its
    partition plus the rows of earlier partitions.  Only one count for each partition
    reaches the driver.  For narrow rows: they are written to the checkpoint folder.
    """
    spark = df.sparkSession
    ordered = cut(df.orderBy(*order)).select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    sizes = sorted((r["part"], r["count"]) for r in ordered.groupBy("part").count().collect())
    begins, total = [], 0
    for part, count in sizes:
        begins.append((part, total))
        total += count
    begins = spark.createDataFrame(begins, "part int, begin long")  # one row for each partition
    return ordered.join(F.broadcast(begins), "part").select("row.*", (F.col("begin") + F.col("place")).alias(name))
