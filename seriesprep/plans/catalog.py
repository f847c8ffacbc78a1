"""Registry of batch jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seriesprep.plans import (
    deliveries,
    estimates,
    extracts,
    features,
    forecasting,
    imputation,
    maintenance,
    merging,
    outliers,
    per_file,
    preparation,
    profiling,
    rainfall,
    sequences,
    single_series,
)

_MODULES = (
    deliveries,
    estimates,
    extracts,
    features,
    forecasting,
    imputation,
    maintenance,
    merging,
    outliers,
    per_file,
    preparation,
    profiling,
    rainfall,
    sequences,
    single_series,
)


@dataclass(frozen=True)
class Job:
    """A public function in this package whose first parameters are ``spark`` and ``data_dir``."""

    function: Callable[..., DataFrame]

    @property
    def parameters(self) -> list[str]:
        """The names of the function's parameters."""
        return list(inspect.signature(self.function).parameters)

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> DataFrame:
        """Run the job with default settings, passing ``output_dir`` only if the job accepts it."""
        kwargs = {"output_dir": output_dir} if "output_dir" in self.parameters else {}
        return self.function(spark, data_dir, **kwargs)


JOBS: dict[str, Job] = {
    name: Job(function)
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and Job(function).parameters[:2] == ["spark", "data_dir"]
}
