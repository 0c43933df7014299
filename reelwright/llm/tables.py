"""DataFrame transformations shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.sampling import deterministic_uniform
from reelwright.sources.workspace import materialize

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# ``monotonically_increasing_id`` stores the partition ID above this many bits of row number.
_ROW_BITS = 33

RowKernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.StructArray]]


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage to survive executor loss, and delete its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def with_kernel_columns(
    df: DataFrame, kernel: RowKernel, schema: str, **inputs: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` by running ``kernel`` as an Arrow UDF.

    ``kernel`` receives batches containing only ``inputs`` and yields one struct per row, in order.
    It is evaluated once per row, however often its output columns are referenced or filtered on.
    """

    @F.arrow_udf(schema)
    def kernel_udf(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(map(pa.RecordBatch.from_struct_array, structs))

    temp_col = f"made_{uuid.uuid4().hex}"
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    return (
        df.withColumn(temp_col, kernel_udf.asNondeterministic()(input_struct))
        .withColumns(
            {name: F.col(temp_col)[name] for name in kernel_udf.returnType.names}
        )
        .drop(temp_col)
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and deduplicate the rest, keeping the greatest row per key.

    Rows are compared column by column, ignoring maps. Duplicate keys are checkpointed so that Spark
    can broadcast them when there are few, in which case only their rows are shuffled.
    """
    df = df.where(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("bigint"))
    duplicate_counts = (
        df.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    )
    if not duplicate_counts.count():
        return df
    row = F.struct("*")
    max_row = F.max_by(
        row, F.struct([row[name] for name, dtype in df.dtypes if "map<" not in dtype])
    )
    keys = checkpoint_rows(duplicate_counts.select(key))
    unique, duplicates = (
        df.join(keys, df[key] == keys[key], how) for how in ("anti", "semi")
    )
    return unique.union(
        duplicates.groupBy(key).agg(max_row.alias("greatest")).select("greatest.*")
    )


def sample_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by the hash of a unique ``key``.

    Pre-filtering stops each task from sending a full-size sample to the final merge task.
    """
    uniform = deterministic_uniform(0, key)
    return (
        df.where(uniform * df.count() < 1.1 * max_rows + 100)
        .orderBy(uniform)
        .limit(max_rows)
    )


def approx_most_frequent_rows(
    df: DataFrame, key: str, count_col: str, max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` approximate top rows by ``count_col``, without a full sort.

    ``df`` should already be materialized. Counts are bucketed by powers of two, and the highest
    bucket that does not fit entirely is sampled.
    """
    bucket = F.floor(F.log2(count_col))
    remaining = max_rows
    for bucket_id, bucket_size in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        if bucket_size > remaining:
            is_sampled = (bucket == bucket_id) & (
                deterministic_uniform(0, key) * bucket_size < remaining
            )
            return (
                df.where((bucket > bucket_id) | is_sampled)
                .orderBy(F.desc(count_col), key)
                .limit(max_rows)
            )
        remaining -= bucket_size
    return df


def add_row_position(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add ``position``, a zero-based global row number by ``sort_cols``, which must have no ties.

    Range partitioning on all sort columns spreads a skewed leading key across many tasks.
    Only the per-partition row counts are collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = checkpoint_rows(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("range_no", F.shiftright("position", _ROW_BITS))
    shifts = {"range_no": [], "shift": []}
    row_offset = 0
    for partition_id, count in sorted(indexed_df.groupBy("range_no").count().collect()):
        shifts["range_no"].append(partition_id)
        shifts["shift"].append(row_offset - (partition_id << _ROW_BITS))
        row_offset += count
    shift_table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in shifts.items()}
    )
    return (
        indexed_df.join(
            F.broadcast(df.sparkSession.createDataFrame(shift_table)), "range_no"
        )
        .withColumn("position", F.col("position") + F.col("shift"))
        .drop("range_no", "shift")
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = combined[key].index(combined[key][-1]).as_py()
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
