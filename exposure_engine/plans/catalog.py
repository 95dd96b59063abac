"""Job name -> function, for the command line.

Every public function of the job modules that takes ``(spark, base_dir)`` and returns a DataFrame is a job.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from exposure_engine.plans import checkpoints, cycles, exposure, jobs, ledger, publish, quality, results, segmentation, store, store_validation

Job = Callable[[SparkSession, str], DataFrame]

MODULES = (exposure, checkpoints, store, segmentation, results, quality, store_validation, jobs, ledger, cycles, publish)


def _is_job(module, name: str, value) -> bool:
    own = inspect.isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_")
    if not own:
        return False
    signature = inspect.signature(value)
    return list(signature.parameters)[:2] == ["spark", "base_dir"] and signature.return_annotation == "DataFrame"


JOBS: dict[str, Job] = {name: value for module in MODULES for name, value in vars(module).items() if _is_job(module, name, value)}
