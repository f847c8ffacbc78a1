"""Group size statistics that let operators detect data skew and handle hot groups separately."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, row_number

from seriesprep.operators.joins import join_on
from seriesprep.session import materialize

TASK_ROWS_SETTING = "spark.seriesprep.taskRows"
MAX_HOT_GROUPS = 250_000
MAX_TASK_ROWS = 1_000_000

_MIN_TASK_ROWS = 32_768
_SAMPLES_PER_GROUP = 32
_TASK_SIZE_THRESHOLD = 3_000
_MAX_TASKS = 200_000


@dataclass(frozen=True, eq=False)
class GroupSizes:
    """Row counts for a table's groups. A group is *hot* if it has more than ``task_rows`` rows."""

    keys: tuple[str, ...]
    counts: DataFrame
    n_rows: int
    n_groups: int
    largest: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Compute exact group sizes in a single scan of the key columns."""
        if not keys:
            return cls.of_one_group(df.sparkSession, df.count())
        return cls.of(materialize(df.groupBy(*keys).agg(expr("count(*) AS _n"))), keys)

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Detect hot groups from a sample, avoiding a full shuffle on high-cardinality keys.

        The sample misses most small groups, so ``n_groups`` is heavily underestimated.
        """
        hot_threshold = int(
            df.sparkSession.conf.get(TASK_ROWS_SETTING, str(_MIN_TASK_ROWS))
        )
        return cls.of(materialize(estimate_group_sizes(df, keys, hot_threshold)), keys)

    @classmethod
    def of(cls, counts: DataFrame, keys: Sequence[str]) -> GroupSizes:
        """Create an instance from a materialized DataFrame with per-group row counts in ``_n``."""
        totals = counts.selectExpr("sum(_n)", "count(*)", "max(_n)").first()
        return cls(tuple(keys), counts, *(total or 0 for total in totals))

    @classmethod
    def of_one_group(cls, spark: SparkSession, n_rows: int) -> GroupSizes:
        """Create an instance for a table with no grouping keys and a known row count."""
        return cls((), spark.sql(f"SELECT {n_rows}L AS _n"), n_rows, 1, n_rows)

    @cached_property
    def task_rows(self) -> int:
        """The target number of rows per task.

        Uses ``spark.seriesprep.taskRows`` if set, otherwise half the rows per core, clamped to a
        fixed range. It is always large enough that at most ``MAX_HOT_GROUPS`` groups can exceed it.
        """
        default_rows = min(
            max(self.n_rows // (2 * self._n_cores), _MIN_TASK_ROWS), MAX_TASK_ROWS
        )
        target_rows = int(
            self.counts.sparkSession.conf.get(TASK_ROWS_SETTING, str(default_rows))
        )
        return max(target_rows, ceil(self.n_rows / MAX_HOT_GROUPS))

    @property
    def has_hot_group(self) -> bool:
        """Whether any group is too large for one task."""
        return self.largest > self.task_rows

    def join_hot(self, df: DataFrame, how: str) -> DataFrame:
        """Broadcast join ``df`` to the hot groups; ``_pieces`` is the task count each one needs."""
        return join_on(df, broadcast(self._hot_groups), self.keys, how)

    def distribute(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition ``df`` by ``keys``, deriving the partition count from the row count.

        Spark would size partitions by shuffle bytes, which yields far too few tasks when narrow
        rows are about to expand into dozens of features or whole sequences.
        """
        target_partitions = 2 * max(ceil(self.n_rows / self.task_rows), self._n_cores)
        partition_limit = self.n_rows // _TASK_SIZE_THRESHOLD + 2
        return df.repartition(
            min(target_partitions, partition_limit, _MAX_TASKS), *keys
        )

    @property
    def _n_cores(self) -> int:
        return self.counts.sparkSession.sparkContext.defaultParallelism

    @cached_property
    def _hot_groups(self) -> DataFrame:
        n_splits = F.ceil(col("_n") / self.task_rows).alias("_pieces")
        return self.counts.select(*self.keys, n_splits).where("_pieces > 1")


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Estimate group sizes (``_n``), sampling enough to detect groups of ``min_rows`` or more."""
    fraction = min(_SAMPLES_PER_GROUP / min_rows, 1.0)
    sample = df.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg(F.ceil(count("*") / fraction).alias("_n"))


def get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "_rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the rank limit before the shuffle, so a hot group sends ``n`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, row_number().over(window)).where(
        col(rank_column) <= n
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest values in ``version_columns``."""
    return get_top_n_rows(df, keys, [desc(name) for name in version_columns], 1).drop(
        "_rank"
    )
