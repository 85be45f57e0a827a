"""Registry of the jobs available from the command line, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tabulearn.plans import (
    articles,
    clustering,
    evaluation,
    features,
    logistic,
    neighbours,
    records,
    scoring,
    splits,
    streams,
    topics,
    trees,
    vectors,
    words,
)

type Job = Callable[..., DataFrame]

_MODULES = (
    records,
    articles,
    words,
    topics,
    vectors,
    features,
    splits,
    clustering,
    logistic,
    trees,
    scoring,
    neighbours,
    evaluation,
    streams,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find the public functions defined in a module that take ``spark`` and return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
        and inspect.signature(member, eval_str=True).return_annotation is DataFrame
    }


JOBS: dict[str, Job] = {
    name: job for module in _MODULES for name, job in discover_jobs(module).items()
}
