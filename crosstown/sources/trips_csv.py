"""Reader for taxi trip CSV files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from crosstown.operators.trips import RAW_COLUMNS
from crosstown.sources import filesystem


def read_trips_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with headers, returning `file` and every field as an untrimmed string (null if empty).

    Fails if a required trip column is missing or if headers differ between files.
    `multi_line` allows newlines inside quoted fields, but each file is then read by a single task.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    # Infer the schema from one file; otherwise Spark launches a task per file just to find the header.
    first_row = (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .select("_metadata.file_path")
        .first()
    )
    if first_row is None:
        return spark.createDataFrame(
            [], ", ".join(f"{name} string" for name in ["file", *RAW_COLUMNS])
        )
    schema = spark.read.csv(
        filesystem.literal(unquote(first_row.file_path)), **options
    ).schema
    missing_cols = [name for name in RAW_COLUMNS if name not in schema.names]
    if missing_cols:
        raise ValueError(
            f"The trip files in {path} lack the columns: {', '.join(missing_cols)}"
        )
    return spark.read.csv(path, schema, **options).selectExpr(
        "_metadata.file_path AS file", "*"
    )
