"""Build small DataFrames from Python literals, such as the counts that a job reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame like ``createDataFrame``, but without starting a Python worker on every core."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(ArrayType(StructType.fromDDL(schema_ddl))))
    )
