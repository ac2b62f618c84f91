"""Read the Parquet tables in a data directory. Each is stored as ``<name>.parquet``, a single file or a directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sharetrail.operators.validation import require_columns
from sharetrail.sources.filesystem import escape_pattern

_EVENTS_SCHEMA = {"acct_id": "string", "event_type": "string", "date": "string"}
_FILES_SCHEMA = {"file_path": "string", "content": "string"}

SCHEMAS = {
    "sale_records": {
        "acct_id": "string",
        "product_name": "string",
        "date": "date",
        "unit_sales": "bigint",
        "created_at": "timestamp_ntz",
    },
    "sales_files": _FILES_SCHEMA,
    "sales_refreshes": {
        "delivery_id": "bigint",
        **_FILES_SCHEMA,
        "arrived_at": "timestamp_ntz",
    },
    "product_aliases": {
        "entry_id": "bigint",
        "spelling": "string",
        "canonical": "string",
    },
    "crm_events": _EVENTS_SCHEMA,
    "crm_files": _FILES_SCHEMA,
    "rival_events": _EVENTS_SCHEMA,
    "account_areas": {"acct_id": "string", "area_id": "bigint"},
    "allergy_surveys": {
        "survey_id": "bigint",
        "area_id": "bigint",
        "surveyed_on": "date",
        "respondents": "bigint",
        "allergic": "bigint",
    },
    "weather_reports": {
        "area_id": "bigint",
        "reported_on": "date",
        "temp_c": "int",
        "rain_mm": "int",
    },
}


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` and cast them to their declared types. Raise if any is missing."""
    require_columns(df, SCHEMAS[name], name)
    return df.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in SCHEMAS[name].items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by its stored schema, since a declared one would turn a missing column into nulls."""
    return conform_to_schema(
        spark.read.parquet(f"{escape_pattern(data_dir)}/{name}.parquet"), name
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table's existing and newly arriving files. Only the existing files have their columns validated."""
    try:
        read_table(spark, data_dir, name)
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not has_no_files_yet:
            raise
    reader = spark.readStream.schema(
        ", ".join(f"`{column}` {dtype}" for column, dtype in SCHEMAS[name].items())
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # By default Spark ignores files more than a week older than the newest one, which can happen with copied files.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{escape_pattern(data_dir)}/{{{name}.parquet}}")
