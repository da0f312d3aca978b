"""CSV export job for the result tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pulselake.session import run_concurrently
from pulselake.sources.csv_files import read_csv, write_csv
from pulselake.sources.folders import Folder
from pulselake.sources.schemas import ALERTS, COMPARISON, EVALUATIONS, QUALITY
from pulselake.sources.store import Store

EXPORTS = {
    "alerts": ALERTS,
    "dq": QUALITY,
    "evaluation": EVALUATIONS,
    "stream_batch": COMPARISON,
}


def export_results(store: Store, folder: Folder | None = None) -> dict[str, str]:
    """Export the four result tables in full, overwriting any previous export. Return the output paths by name."""
    folder = folder or store.exports
    tables = {name: store[table].read() for name, table in EXPORTS.items()}
    write_tasks = (
        partial(write_csv, df, folder / name, discard_own=True)
        for name, df in tables.items()
    )
    return {
        name: output.path
        for name, output in zip(EXPORTS, run_concurrently(store.spark, write_tasks))
    }


def read_export(folder: Folder, name: str) -> DataFrame:
    return read_csv(folder / name, StructType.fromDDL(EXPORTS[name].ddl))
