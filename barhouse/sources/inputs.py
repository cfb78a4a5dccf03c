"""Input tables, read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barhouse.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def single_row(spark: SparkSession, schema: StructType, **values: object) -> DataFrame:
    """Build a single-row DataFrame from literals, such as job parameters. Omitted columns are null."""
    row = F.struct(
        *(F.lit(values.get(field.name)).cast(field.dataType) for field in schema)
    )
    # Plain literals would be constant-folded into a join condition, turning an equi-join into a nested loop join.
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(row)))
        .toDF(*schema.names)
    )
