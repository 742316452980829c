"""Loads manually maintained CSV seed files of distribution centers, one table per file."""

import hashlib
import logging
import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.models.tables import CENTER_SEED
from shopwright.quality.runner import run_checks
from shopwright.quality.suite import SEED_CHECKS
from shopwright.session import checkpoint, run_concurrently
from shopwright.sources.seeds import CENTER_SCHEMA, read_csv_texts
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def seed_table(file_name: str) -> Table:
    """The table for a file: `centers_new.csv` gives `seed_centers_new`. A hash keeps odd names apart."""
    match = re.fullmatch(r"([a-z0-9_]+)\.csv", file_name)
    stem = match[1] if match else hashlib.sha256(file_name.encode()).hexdigest()[:16]
    return replace(
        CENTER_SEED,
        name=f"seed_{stem}",
        description=f"The distribution centers in {file_name}.",
    )


def load_seeds(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Write and validate each well-formed CSV in `files` (`file_name`, `csv_text`), skipping malformed files entirely.

    Returns the records of the accepted files, plus one row with `accepted` set to false per rejected file.
    """
    parsed = checkpoint(read_csv_texts(files, CENTER_SCHEMA))
    rejected_files = {
        row.file_name for row in parsed.where(~F.col("accepted")).collect()
    }
    for file_name in sorted(rejected_files):
        log.error("%s is malformed and was not loaded", file_name)

    def load_seed(file_name: str) -> None:
        table = seed_table(file_name)
        warehouse.replace(
            table,
            parsed.where(F.col("file_name") == file_name).drop("file_name", "accepted"),
        )
        run_checks(warehouse, {table.name: SEED_CHECKS})

    accepted_files = {
        row.file_name for row in files.select("file_name").collect()
    } - rejected_files
    run_concurrently(warehouse.spark, load_seed, sorted(accepted_files))
    return parsed
