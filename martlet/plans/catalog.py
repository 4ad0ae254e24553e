"""Registry of jobs by name. A job is a function that takes ``(spark, source)`` and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from martlet.lifecycle import jobs as lifecycle
from martlet.loading import jobs as loading
from martlet.mart import jobs as mart
from martlet.models import jobs as models
from martlet.plans.mart_run import mart_and_reports_run
from martlet.quality import jobs as quality
from martlet.reports import jobs as reports
from martlet.sketches import jobs as sketches
from martlet.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS: dict[str, Job] = {"mart_and_reports_run": mart_and_reports_run} | {
    name: job
    for module in (
        mart,
        reports,
        quality,
        loading,
        lifecycle,
        sketches,
        streaming,
        models,
    )
    for name, job in discover_jobs(module).items()
}
