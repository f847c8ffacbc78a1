"""Mix data sources according to a curriculum whose weights change during training.

The area under a source's weight schedule determines its share of the token budget, and the area up
to a given point in training determines its cumulative token quota. Each source's documents are
shuffled, and each document is positioned where the quota reaches the cumulative token count at the
document's midpoint. A single range sort on that position then interleaves all sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    shiftright,
    sqrt,
    transform,
    xxhash64,
)

from seriesprep.llm.common.rows import pack_rows, unpack_rows
from seriesprep.operators.joins import join_on
from seriesprep.operators.lookup import Lookup
from seriesprep.session import materialize

MAX_SOURCES = 100_000

_ROWS_PER_BUCKET = 100_000
_MIN_BUCKET_BITS = 8
_RAMP_TYPE = pa.struct(
    [(name, pa.float64()) for name in ("area", "start", "weight", "slope")]
)
_SOURCES_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "area": pa.float64(),
        "ramps": pa.list_(_RAMP_TYPE),
    }
)


@dataclass(frozen=True)
class Schedule:
    """A piecewise linear weight schedule with ``(progress, weight)`` knots from progress 0 to 1.

    Two knots at the same progress define a step change.
    """

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        progress, weights = zip(*self.knots)
        if (progress[0], progress[-1]) != (0, 1) or list(progress) != sorted(progress):
            raise ValueError("the knots must run in order from progress 0 to 1")
        if min(weights) < 0:
            raise ValueError("a weight must not be negative")

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> Schedule:
        """Create a linear schedule that spans the entire training run."""
        return cls(((0, start_weight), (1, end_weight)))

    @property
    def area(self) -> float:
        """The integral of the weight, which is also its mean."""
        return sum(
            (t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(self.knots)
        )

    def ramps(self) -> list[tuple[float, float, float, float]]:
        """Return ``(preceding area, start, start weight, slope)`` per segment of positive area."""
        ramps, area = [], 0.0
        for (t0, w0), (t1, w1) in pairwise(self.knots):
            if t1 > t0 and w0 + w1 > 0:
                ramps.append((area, t0, w0, (w1 - w0) / (t1 - t0)))
                area += (t1 - t0) * (w0 + w1) / 2
        return ramps


Schedules = Mapping[str | None, Schedule]


def plan_mix(
    docs: DataFrame,
    schedules: Schedules | Callable[[list[str | None]], Schedules],
    *,
    budget_ratio: float = 1.0,
    max_epochs: float = 1,
    source: str = "source",
    size: Column | str = "size",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled during training.

    The budget is ``budget_ratio`` times the total size, and each source is capped at
    ``max_epochs`` times its own size. ``schedules`` may be a function that receives the sources in
    code-point order, nulls last. Null is treated as a regular source, and sources without a
    schedule are not sampled. Schedules are held on the driver, so more than ``MAX_SOURCES``
    sources raise a ``ValueError``.

    Every row is kept, with the added columns ``size``, ``source_size``, ``target`` (its source's
    budget) and ``positions`` (one value from 0 to 1 for each time it is sampled). These replace
    existing columns of the same name. Each source is within half a document of its target. Null
    and negative sizes are treated as 0, and documents of size 0 are never sampled.

    Documents within a source are ordered by a hash of ``seed`` and the ``identity`` columns. The
    order is the same in every epoch, which keeps repeats of a document far apart. Duplicate rows
    are treated as separate documents and are adjacent in that order.
    """
    size = greatest(coalesce(size, lit(0)), lit(0)).cast("long")
    sort_key = xxhash64(lit(seed), *identity)
    df = pack_rows(docs, source=col(source).cast("string"), size=size, order=sort_key)
    # Compute running sums per sort-key bucket, so that no task has to hold an entire source.
    n_bits = max((docs.count() // _ROWS_PER_BUCKET).bit_length(), _MIN_BUCKET_BITS)
    df = df.withColumn("stretch", shiftright("order", 64 - n_bits))
    bucket_sizes = materialize(
        df.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )

    sizes = _collect_source_sizes(bucket_sizes)
    schedules = schedules(list(sizes)) if callable(schedules) else schedules
    sources = _build_source_table(
        sizes, schedules, budget_ratio * sum(sizes.values()), max_epochs
    )
    bucket_offset = _exclusive_prefix_sum(
        Window.partitionBy("source").orderBy("stretch")
    ).alias("earlier")
    offsets_df = materialize(bucket_sizes.select("source", "stretch", bucket_offset))

    row_offset = _exclusive_prefix_sum(
        Window.partitionBy("source", "stretch").orderBy("order", "size")
    )
    df = Lookup.of(offsets_df, ["source", "stretch"]).attach(
        df.withColumn("within", row_offset)
    )
    df = join_on(df, broadcast(docs.sparkSession.createDataFrame(sources)), ["source"])
    midpoint = col("earlier") + col("within") + col("size") / 2
    midpoints = array(
        *(midpoint + n * col("source_size") for n in range(ceil(max_epochs)))
    )
    sampled = F.filter(
        midpoints, lambda tokens: (tokens < col("target")) & (col("size") > 0)
    )
    return unpack_rows(
        df,
        "size",
        "source_size",
        "target",
        positions=transform(sampled, _progress_at_tokens),
    )


def training_order(
    plan: DataFrame, keep_undrawn: bool = False, id_column: str = "doc_id"
) -> DataFrame:
    """Explode a ``plan_mix`` result into one row per sample, range-sorted by ``position``.

    Drops ``positions`` and adds ``epoch`` and ``position``, replacing existing columns with those
    names. With ``keep_undrawn``, unsampled documents come last, with nulls in both columns. Ties
    are broken by id, which also spreads them across range partitions.
    """
    explode = posexplode_outer if keep_undrawn else posexplode
    samples = pack_rows(plan).select(
        "row", explode("row.positions").alias("epoch", "position")
    )
    samples = unpack_rows(samples, "epoch", "position").drop("positions")
    return samples.orderBy(asc_nulls_last("position"), id_column)


def allocate_budget(
    budget: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Split ``budget`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    shares = [0.0] * len(weights)
    uncapped = [i for i, weight in enumerate(weights) if weight > 0]
    uncapped.sort(key=lambda i: caps[i] / weights[i], reverse=True)
    total_weight = sum(weights)
    while (
        uncapped and caps[uncapped[-1]] * total_weight <= budget * weights[uncapped[-1]]
    ):
        capped = uncapped.pop()
        shares[capped] = float(caps[capped])
        budget = budget - caps[capped]
        total_weight = total_weight - weights[capped]
    for i in uncapped:
        shares[i] = budget * weights[i] / total_weight
    return shares


def _collect_source_sizes(bucket_sizes: DataFrame) -> dict[str | None, int]:
    sizes = bucket_sizes.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
    sizes = dict(sizes.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return sizes


def _build_source_table(
    sizes: dict[str | None, int], schedules: Schedules, budget: float, max_epochs: float
) -> pa.Table:
    source_schedules = [schedules.get(source, Schedule.ramp(0, 0)) for source in sizes]
    areas = [schedule.area for schedule in source_schedules]
    targets = allocate_budget(
        budget, areas, [max_epochs * size for size in sizes.values()]
    )
    ramps = [schedule.ramps() for schedule in source_schedules]
    return pa.table(
        [list(sizes), list(sizes.values()), targets, areas, ramps],
        schema=_SOURCES_SCHEMA,
    )


def _exclusive_prefix_sum(window: Window) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _progress_at_tokens(tokens: Column) -> Column:
    """Return the training progress at which the source's cumulative quota reaches ``tokens``.

    Inverts the integral of the schedule by solving a quadratic.
    """
    area = col("area") * tokens / col("target")
    ramp = element_at(F.filter("ramps", lambda segment: segment["area"] < area), -1)
    remaining_area = area - ramp["area"]
    end_weight = sqrt(
        greatest(ramp["weight"] ** 2 + 2 * ramp["slope"] * remaining_area, lit(0.0))
    )
    return ramp["start"] + 2 * remaining_area / (ramp["weight"] + end_weight)
