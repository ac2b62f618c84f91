"""Load the full CRM log from a single CSV file of any size, keeping every error traceable to its source line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharetrail.errors import DataQualityError
from sharetrail.operators.cleaning import EVENT_COLUMNS
from sharetrail.sources.crm_files import (
    POSITION_COLUMNS,
    parse_loose_files,
    load_parsed_rows,
)
from sharetrail.sources.csv_ranges import RANGE_BYTES
from sharetrail.sources.store import Store


def load_crm_log(
    path: str, store: Store, *, strict: bool = False, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Publish a log's typed ``events`` and its ``quarantine``, and return all its records.

    Columns are mapped by header; ``note`` is optional. The file is read in ``range_bytes`` ranges and never modified.

    Returns:
        Each record's ``record_number`` and ``line_number``; its values, with null for empty fields and invalid dates;
        and its ``status``, the first that applies of ``no_date``, ``no_account`` and ``ok``.

    Raises:
        DataQualityError: If the log is unreadable or lacks a required column, or, if ``strict``, on the first invalid
            date. Nothing is published in that case.
    """
    result = load_parsed_rows(
        parse_loose_files(store.spark, path, ["note"], range_bytes)
    )
    line_number = F.get_json_object("record", "$.line_number").cast("bigint")
    rejected = result.rejected.withColumn("line_number", line_number)
    is_fatal = F.col("reason") != "no_account" if strict else F.isnull("line_number")
    if error := rejected.filter(is_fatal).orderBy("line_number").first():
        location = (
            f"line {error.line_number} of {error.file_path}"
            if error.line_number
            else error.file_path
        )
        raise DataQualityError(
            f"{error.source}: {error.reason} {error.value!r} in {location}"
        )
    store.publish(
        {"events": result.accepted, "quarantine": rejected.hint("rebalance")}, csv=False
    )
    status = (
        F.when(F.isnull("date"), "no_date")
        .when(F.isnull("acct_id"), "no_account")
        .otherwise("ok")
    )
    return result.records.select(
        *POSITION_COLUMNS, *EVENT_COLUMNS, "note", status.alias("status")
    )
