"""Every job by name.

A job takes a session and a folder of tables, and returns a DataFrame. One that stores something also
takes a ``target`` folder for it.
"""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from askmill.audits import jobs as audits
from askmill.graph import jobs as graph
from askmill.learning import jobs as learning
from askmill.plans import jobs as plans
from askmill.recipes import grouping, joining, ordering, selecting, storing, values
from askmill.sketches import jobs as sketches
from askmill.sources import jobs as sources
from askmill.streaming import jobs as streaming
from askmill.upkeep import jobs as upkeep

Job = Callable[[SparkSession, str], DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


JOBS_BY_PACKAGE = {
    "plans": _discover_jobs(plans),
    "sources": _discover_jobs(sources),
    "audits": _discover_jobs(audits),
    "upkeep": _discover_jobs(upkeep),
    "streaming": _discover_jobs(streaming),
    "graph": _discover_jobs(graph),
    "sketches": _discover_jobs(sketches),
    "learning": _discover_jobs(learning),
    "recipes": _discover_jobs(storing, selecting, joining, grouping, ordering, values),
}
JOBS = {name: job for jobs in JOBS_BY_PACKAGE.values() for name, job in jobs.items()}
