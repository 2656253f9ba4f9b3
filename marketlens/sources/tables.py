"""Input tables. Each is stored in a source folder as `<name>.parquet`, either a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.sizes import estimate_input_bytes
from marketlens.schemas import SCHEMAS, column_types
from marketlens.sources.outputs import Output

# Below this size per core, a table has too few row groups to keep every core busy.
_BYTES_PER_CORE = 32 << 20


def resolve_table_paths(spark: SparkSession, source: str, table: str) -> list[str]:
    """Return the table's data paths, preferring a committed version if the source is also a warehouse."""
    output = Output(spark, f"{source}/{table}")
    return output.paths() if output.version().number else [f"{source}/{table}.parquet"]


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        *resolve_table_paths(spark, source, table)
    )


def read_landing(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a landing table of raw pages or responses for parsing.

    The data compresses so well that a few files can take minutes to parse. Small inputs are therefore repartitioned
    by their id column to use every core; large inputs are parsed without a shuffle.
    """
    raw_df = read_table(spark, source, table)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        raw_df.repartition(num_cores, raw_df.columns[0])
        if estimate_input_bytes(raw_df) < num_cores * _BYTES_PER_CORE
        else raw_df
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types, dropping any others."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in column_types(table).items()
        )
    )
