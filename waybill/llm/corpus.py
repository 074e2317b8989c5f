"""Shared Spark helpers for reading texts, checkpointing intermediate results and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.llm.ragged import split_by_weight
from waybill.session import new_scratch_folder, session_settings

# Sized so that the arrays derived from a slice of text fit in the CPU cache.
SLICE_BYTES = 2**18

_TASKS_PER_CORE = 16
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Rows can be very large, so the Parquet writer checks its buffer size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.expr("make_valid_utf8(coalesce(string(text), ''))")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, dropping rows with a null id."""
    valid_df = documents.where("doc_id IS NOT NULL")
    return valid_df.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most `budget` bytes of `column`, plus one row."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[column]).to_numpy() + 16, budget
        ):
            yield batch[row_slice]


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of rows and return its output columns as a DataFrame."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, budget):
            yield pa.record_batch(func(batch), arrow_schema)

    return rows.mapInArrow(apply, schema)


def make_text_udf(
    func: Callable[[pa.Array], dict], schema: str, budget: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of texts and returns a `schema` struct."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch({"text": texts.fill_null("")})], budget=budget
        )
        results = [
            pa.record_batch(func(batch["text"]), arrow_schema) for batch in slices
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(apply, StructType.fromDDL(schema))


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def stored(*dfs: DataFrame) -> DataFrame:
    """Write the DataFrames sequentially to a new Parquet table on shared storage and read it back.

    Each DataFrame's shuffle files are cleaned up as soon as it is written.
    """
    spark = dfs[0].sparkSession
    path = new_scratch_folder(spark, "table")
    with session_settings(spark, _WRITE_CONF):
        for df in dfs:
            df.write.options(**_PARQUET_OPTIONS).mode("append").parquet(path)
    return spark.read.schema(dfs[0].schema).parquet(path)


def compute_task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count targeting `max_per_task`, or down to `min_per_task` to use all cores."""
    target_parallelism = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        1,
        -(-total_size // max_per_task),
        min(-(-total_size // min_per_task), target_parallelism),
    )


def collect_training_sample(
    examples: DataFrame, fraction: Column, max_rows: int
) -> pa.Table:
    """Collect approximately `fraction` of the distinct examples, capped at `max_rows`.

    Rows are sampled and ordered by a hash of their values, so the result does not depend on
    partitioning or ids.
    """
    sample_key = F.pmod(F.xxhash64(*examples.columns), F.lit(2**52)) / 2**52
    sampled_df = examples.where(sample_key < fraction).distinct()
    return sampled_df.orderBy(sample_key, *examples.columns).limit(max_rows).toArrow()
