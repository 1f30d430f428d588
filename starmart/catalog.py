"""Registry of jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart import streaming
from starmart.plans import (
    code_study,
    contractors,
    landing,
    learning,
    managers,
    quality,
    reports,
    warehouse,
)

PACKAGES = (
    landing,
    warehouse,
    managers,
    contractors,
    quality,
    reports,
    learning,
    code_study,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
