"""What the text operators share: the word rule, table reading and stored steps."""

from __future__ import annotations

import ctypes
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from priceseries.session import fresh_dir

# A word is a run of characters other than the ASCII white space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
find_words = re.compile(WORD_PATTERN).findall


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers are reused: without this, the
    most that a task has held stays with its worker while later steps run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later
    steps neither repeat it nor lose it with an executor."""
    return stored_at(df, fresh_dir(df.sparkSession, purpose))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``fresh_dir`` named and the caller has written and used up."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``doc`` (the columns of ``rows`` as a struct) and ``number``, its place from
    0 in the given order. Rows equal in it are told apart by their place in the input.

    Rows are sorted over all tasks and stored, and every part is numbered from
    where the parts before it end, so no task counts all rows. ``rows`` is computed
    twice, as a sample of it sets the bounds of the parts.
    """
    placed = rows.select(F.struct(*order).alias("order"), F.monotonically_increasing_id().alias("tie"), F.struct("*").alias("doc"))
    # The upper bits of these ids number the sorted parts, the lower 33 the rows of a part.
    placed = stored(placed.orderBy("order", "tie").select("doc", F.monotonically_increasing_id().alias("place")), "numbered")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each part, so their number has the bound of the shuffle's partitions.
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    return placed.join(starts, part == F.col("part")).select("doc", (F.col("start") + F.col("place") % (1 << 33)).alias("number"))
