"""Registry of jobs that can be run by name.

A job is called as `job(spark, folder, **options)` and returns a DataFrame. `folder` is an export or
a built warehouse. Options are passed to `Warehouse`: `config` for the analysis dates, `settings`
for the business assumptions, and `target` for the output folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.jobs import (
    build,
    customers,
    marketing,
    merchandising,
    operations,
    quality,
    sharing,
    streams,
    trading,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    build,
    quality,
    sharing,
    trading,
    customers,
    merchandising,
    marketing,
    operations,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and name[0] != "_"
    }
