"""Replay stored tables through a streaming job to rebuild its output from historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barhouse.functions.numbers import quotient
from barhouse.sources.files import Folder
from barhouse.sources.scratch import scratch_folder, temporary_scratch


def read_file_stream(
    source_folder: Folder, schema: StructType, max_batch_bytes: int = 16 << 30
) -> DataFrame:
    """Stream the Parquet files under a folder, processing any backlog in size-limited micro-batches."""
    source_folder.create()
    reader = source_folder.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(source_folder.path, recursiveFileLookup=True)


def replay(
    start: Callable[..., StreamingQuery],
    *tables: tuple[DataFrame, str],
    num_batches: int = 3
) -> None:
    """Replay all rows of ``tables``, unchanged, through ``start(*streams)`` in batches.

    Each table is paired with its time column, whose range is split into ``num_batches`` equal intervals.
    The query processes all available input and stops after each batch, then resumes from its checkpoint.
    """
    spark = tables[0][0].sparkSession
    with temporary_scratch(spark):
        folders = [scratch_folder(spark, "replay") for _ in tables]
        streams = [
            read_file_stream(folder / "inbox", table.schema)
            for (table, _), folder in zip(tables, folders)
        ]
        batch_exprs = [
            arrival_number(table, time_column, num_batches)
            for table, time_column in tables
        ]
        for batch_index in range(num_batches):
            for (table, _), batch_expr, folder in zip(tables, batch_exprs, folders):
                # A single write partitioned by batch would force every task to sort its entire input.
                table.where(batch_expr == batch_index).write.parquet(
                    (folder / "waiting").path
                )
                (folder / "waiting").move_to(folder / "inbox" / str(batch_index))
            start(*streams).awaitTermination()


def arrival_number(table: DataFrame, time_column: str, num_batches: int) -> Column:
    """Return an expression for each row's zero-based replay batch index."""
    event_micros = F.unix_micros(time_column)
    min_micros, max_micros = (
        table.agg(F.min(event_micros), F.max(event_micros)).fillna(0).first()
    )
    return quotient(
        event_micros - min_micros, (max_micros - min_micros) // num_batches + 1
    )
