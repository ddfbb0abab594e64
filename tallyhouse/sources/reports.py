"""Export small reports as CSV for use in spreadsheets."""

import logging

from pyspark.sql import DataFrame

from tallyhouse.sources import files
from tallyhouse.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def export_csv(report: DataFrame, folder: str, *order_by: str) -> DataFrame:
    """Write a report as one sorted CSV file with a header, and return the rows written.

    Each export goes to a new timestamped subfolder, so earlier exports are preserved.
    """
    report = checkpoint(report).coalesce(1)
    if order_by:
        report = report.sortWithinPartitions(*order_by)
    path = files.join(folder, files.generate_unique_name())
    write_csv(report, path)
    log.info("Exported a report to %s", path)
    return report


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new folder with spreadsheet-compatible quoting, preserving whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
