"""The row counts with which every job reports what it did."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from aislecast.session import run_in_parallel
from aislecast.sources.tables import CsvTable, Table

log = logging.getLogger("aislecast.jobs")

Counts = dict[str, int]


def reported(job: Callable[..., Counts]) -> Callable[..., Counts]:
    """Log a job's counts as well as returning them."""

    @functools.wraps(job)
    def run(*args, **kwargs) -> Counts:
        counts = job(*args, **kwargs)
        log.info(
            "%s: %s",
            job.__name__,
            ", ".join(f"{name}={count:,}" for name, count in counts.items()),
        )
        return counts

    return run


def publish_concurrently(**outputs: tuple[Table | CsvTable, DataFrame]) -> Counts:
    """Replace the content of several tables concurrently, and return each one's row count under its name."""
    writes = [
        functools.partial(table.replace, rows) for table, rows in outputs.values()
    ]
    first_table, _ = next(iter(outputs.values()))
    return dict(zip(outputs, run_in_parallel(first_table.spark, *writes)))
