"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sharetrail.plans import (
    audits,
    features,
    lookups,
    market,
    modelling,
    outreach,
    refreshes,
    steps,
    streams,
    studies,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        features,
        refreshes,
        streams,
        audits,
        lookups,
        market,
        outreach,
        studies,
        modelling,
        steps,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]
