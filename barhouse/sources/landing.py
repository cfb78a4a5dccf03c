"""The landing zone, which stores each raw vendor response byte for byte in its own file.

Response bodies go to ``responses/<day>/<shard>/<download_id>.csv``, and the ``requests`` Parquet table
records request parameters and fetch times. Both are partitioned by UTC fetch date, so a date-range scan
lists and reads only the matching partitions.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.functions.dates import utc_date
from barhouse.operators.newest import latest_row_struct
from barhouse.schemas import (
    BAR_FIELDS,
    DOWNLOAD_ORDER,
    LONG,
    RAW_KEY,
    TEXT,
    VENDOR_DOWNLOADS,
    table,
)
from barhouse.session import repartition_by_key
from barhouse.sources.files import Folder
from barhouse.sources.inputs import single_row
from barhouse.sources.scratch import materialise
from barhouse.sources.stored_table import StoredTable
from barhouse.sources.vendor import (
    deduplicate_downloads,
    inspect_responses,
    parse_responses,
)

REQUESTS = StructType([field for field in VENDOR_DOWNLOADS if field.name != "body"])
_DAY = "fetch_day"


def land_responses(downloads: DataFrame, landing: Folder, num_shards: int = 16) -> None:
    """Write every download with a non-null body to the landing folder, from the executors.

    Spark's text writer would append a newline, so the bytes are written with Arrow. A file's
    name and content depend only on the download, so reruns and task retries are idempotent.
    """
    # Arrow uses the s3:// scheme, whereas Hadoop uses s3a://.
    target_uri = (landing / "responses").uri.replace("s3a://", "s3://", 1)

    def write_files(batches):
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(target_uri.removeprefix("file:"))
        for batch in batches:
            ids = batch["download_id"].to_pylist()
            folders = [
                f"{root}/{day}/{download_id % num_shards}"
                for download_id, day in zip(ids, batch[_DAY])
            ]
            for folder in set(folders):
                file_system.create_dir(folder)
            for folder, download_id, body in zip(folders, ids, batch["body"]):
                with file_system.open_output_stream(
                    f"{folder}/{download_id}.csv"
                ) as file:
                    file.write(body.as_buffer())
            yield batch.drop_columns(["body"])

    responses = deduplicate_downloads(downloads.where(F.isnotnull("body")))
    dated_responses = responses.select(
        *REQUESTS.names, utc_date("fetched_at").alias(_DAY), "body"
    )
    requests = dated_responses.mapInArrow(
        write_files, dated_responses.drop("body").schema
    )
    requests.write.mode("append").partitionBy(_DAY).parquet((landing / "requests").path)


def scan_landing(
    landing: Folder, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Return the requested bars from files fetched in a date range, and record skipped files in ``skipped_table``.

    Small files are expensive to open, so they are materialised once and reused for both outputs.
    """
    responses = materialise(
        read_landed_responses(landing, since, until), "landed-responses"
    )
    skipped_table(landing).overwrite(skipped_responses(responses))
    return requested_bars(repartition_by_key(responses, "download_id"))


def skipped_table(landing: Folder) -> StoredTable:
    """Return the table of files skipped by the last scan, with their ``missing`` required columns."""
    return StoredTable(
        landing / "skipped", table(download_id=LONG, symbol=TEXT, missing=TEXT)
    )


def read_landed_responses(
    landing: Folder, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Read the files fetched in an inclusive date range as vendor download records."""
    spark = landing.spark
    response_root = landing / "responses"
    available_days = (
        name.partition("=")[2]
        for name in (landing / "requests").names()
        if name.startswith(_DAY)
    )
    days = [day for day in available_days if since <= date.fromisoformat(day) <= until]
    if not days:
        return single_row(spark, VENDOR_DOWNLOADS).limit(0)
    request_paths = [(landing / "requests" / f"{_DAY}={day}").path for day in days]
    requests = spark.read.schema(REQUESTS).parquet(*request_paths).distinct()
    # Passing many paths makes Spark distribute the file listing across executors.
    shard_paths = [
        (response_root / day / shard).path
        for day in days
        for shard in (response_root / day).names()
    ]
    files = spark.read.format("binaryFile").load(
        shard_paths, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    bodies = files.select(
        F.regexp_extract("path", r"/(-?\d+)\.csv\z", 1)
        .try_cast("long")
        .alias("download_id"),
        F.col("content").cast("string").alias("body"),
    )
    # Spark skips zero-byte files, so recover empty responses from the requests table.
    return requests.join(bodies, "download_id", "left").fillna({"body": ""})


def skipped_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that yield no bars because a required column is missing."""
    invalid_responses = inspect_responses(responses).where(F.size("missing") > 0)
    return invalid_responses.select(
        "download_id", "symbol", F.array_join("missing", ",").alias("missing")
    )


def requested_bars(responses: DataFrame) -> DataFrame:
    """Filter bars to their download's requested date range and return the latest version of each."""
    trade_date = F.col("trade_date")
    bars = parse_responses(responses).where(
        (trade_date >= F.col("start_date")) & (trade_date < F.col("end_date"))
    )
    latest_bar = latest_row_struct([*BAR_FIELDS, "download_id"], DOWNLOAD_ORDER)
    return (
        bars.groupBy(*RAW_KEY)
        .agg(latest_bar.alias("bar"), F.count("*").alias("deliveries"))
        .select(*RAW_KEY, "bar.*", "deliveries")
    )
