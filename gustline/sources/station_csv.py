"""Read station metadata, and read and write the station master in the same CSV format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline import schemas
from gustline.sources.storage import Location

# Standard CSV: doubled quotes, literal backslashes, preserved whitespace and multiline fields.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_station_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the ten required metadata columns as strings to preserve leading zeros in IDs.

    ``path`` is a CSV file, a directory of part files with the same header, or a ``.parquet`` table
    that already uses the target column names. Raises ``FileNotFoundError`` if the path does not
    exist, or ``SchemaError`` listing all missing required columns.
    """
    Location(spark, path).require("the station metadata")
    if path.rstrip("/").endswith(".parquet"):
        history_df = spark.read.parquet(path)
        schemas.require_columns(history_df, schemas.HISTORY_HEADER.values(), path)
        return history_df.selectExpr(*schemas.HISTORY_HEADER.values())
    history_df = spark.read.options(**CSV_DIALECT).csv(path, enforceSchema=False)
    schemas.require_columns(history_df, schemas.HISTORY_HEADER, path)
    return history_df.selectExpr(
        *(
            f"`{header}` AS {column}"
            for header, column in schemas.HISTORY_HEADER.items()
        )
    )


def write_station_master(master_df: DataFrame, path: str) -> None:
    """Write CSV part files with headers, overwriting previous output and creating parent dirs."""
    schemas.require_schema(master_df, schemas.STATIONS, "the station master")
    Location(master_df.sparkSession, path).require_replaceable()
    master_df.selectExpr(*schemas.STATIONS).write.options(**CSV_DIALECT).csv(
        path, mode="overwrite"
    )


def read_station_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the station master with its schema. Malformed rows fail instead of producing nulls."""
    Location(spark, path).require("the station master")
    reader = spark.read.schema(schemas.as_ddl(schemas.STATIONS)).options(**CSV_DIALECT)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False)
