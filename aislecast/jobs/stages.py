"""Run all stages, from workbook extraction to reporting, as a resumable pipeline.

Each completed stage checkpoints its row counts with a fingerprint of its settings and input versions. A stage is
skipped if its fingerprint still matches. An interrupted run therefore resumes at the incomplete stage, repeating a
completed run is a no-op, and changes to source files, settings or tables rerun only the affected stages.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import functions as F

from aislecast.jobs.counts import Counts, log
from aislecast.jobs.extract import extract_workbooks
from aislecast.jobs.features import build_features
from aislecast.jobs.landing import STAR_SCHEMA, land_extracted
from aislecast.jobs.recommend import recommend_for_holdout
from aislecast.jobs.report import policy_report
from aislecast.jobs.training import train_and_evaluate
from aislecast.settings import FULL_MODEL, ModelSettings, PolicySettings
from aislecast.sources.versions import VersionStore
from aislecast.sources.warehouse import Warehouse
from aislecast.sources.workbooks import read_workbooks


@dataclass(frozen=True)
class Stage:
    """A job with its upstream dependencies and settings. A change to either invalidates its output."""

    name: str
    run: Callable[[], Counts]
    reads: Sequence[VersionStore] = ()
    settings: Any = None


def run_all_stages(
    warehouse: Warehouse,
    source: str,
    policy: PolicySettings,
    model: ModelSettings = FULL_MODEL,
    max_rows: int | None = None,
    source_format: str = "xlsx",
) -> dict[str, Counts]:
    """Run or resume all stages on a directory or table of workbooks and return each stage's row counts."""
    stages = [
        Stage(
            "extract",
            lambda: extract_workbooks(
                warehouse,
                read_workbooks(warehouse.spark, source, source_format),
                max_rows,
            ),
            settings=[_fingerprint_source(warehouse, source), source_format, max_rows],
        ),
        Stage(
            "land",
            lambda: land_extracted(warehouse),
            [warehouse.extracted(name) for name in STAR_SCHEMA],
        ),
        Stage(
            "features",
            lambda: build_features(warehouse),
            [warehouse.table(name) for name in STAR_SCHEMA],
        ),
        Stage(
            "train",
            lambda: train_and_evaluate(warehouse, model),
            [warehouse.frame],
            asdict(model),
        ),
        Stage(
            "recommend",
            lambda: recommend_for_holdout(warehouse, policy),
            [warehouse.frame, warehouse.serving],
            asdict(policy),
        ),
        Stage(
            "report",
            lambda: policy_report(warehouse),
            [warehouse.serving, warehouse.recommendations],
        ),
    ]
    return {stage.name: _run_or_reuse(warehouse, stage) for stage in stages}


def _run_or_reuse(warehouse: Warehouse, stage: Stage) -> Counts:
    checkpoint_store = warehouse.versions(f"stages/{stage.name}")
    fingerprint = json.dumps(
        [stage.settings, [upstream.current().name for upstream in stage.reads]]
    )
    checkpoint = checkpoint_store.latest()
    if checkpoint is not None and checkpoint.note["made_from"] == fingerprint:
        log.info("%s: up to date", stage.name)
        return checkpoint.note["counts"]
    # Invalidate the previous checkpoint first, since an interrupted stage may have overwritten some outputs.
    checkpoint_store.record({"made_from": None})
    counts = stage.run()
    checkpoint_store.record({"made_from": fingerprint, "counts": counts})
    return counts


def _fingerprint_source(warehouse: Warehouse, source: str) -> list[int]:
    """Return the file count and a hash of the paths, sizes and modification times, without reading file contents."""
    files = warehouse.spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    return list(
        files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )
