"""Tests for source mixing: budget targets, sampling and training order."""

from random import Random

import numpy as np
import pytest

from seriesprep.llm.curriculum import (
    Schedule,
    plan_mix,
    allocate_budget,
    training_order,
)
from seriesprep.llm.jobs import curriculum_mix
from tests.llm.corpus import preserves_clashing_columns, table, with_clashing_columns
from tests.support import (
    as_pandas,
    get_physical_plan,
    collect_sorted_rows,
    read_pandas_table,
)

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"
FLAT_SCHEDULE = Schedule.ramp(1, 1)


def redistribute_budget(budget, weights, caps):
    targets = budget * weights / weights.sum()
    while (excess := (targets - caps).clip(min=0).sum()) > 1e-9:
        targets = np.minimum(targets, caps)
        targets += excess * weights * (targets < caps) / weights[targets < caps].sum()
    return targets


def test_budget_above_caps_is_redistributed():
    assert allocate_budget(100, [5, 2, 1, 0], [20, 50, 90, 9]) == [20, 50, 30, 0]
    assert allocate_budget(100, [1, 1], [10, 0]) == [10, 0]


def test_mix_meets_source_targets_on_sample_data(spark, medium_dir):
    docs_pdf = as_pandas(curriculum_mix(spark, medium_dir)).merge(
        read_pandas_table(medium_dir, "documents")
    )
    assert docs_pdf["size"].tolist() == [
        len(text.encode().split()) for text in docs_pdf.text
    ]
    assert len(docs_pdf) == 1000 and (docs_pdf.taken <= 2 * docs_pdf["size"]).all()
    by_source = docs_pdf.groupby("source")
    sizes = by_source["size"].sum().to_numpy()
    targets = redistribute_budget(
        1.5 * sizes.sum(), np.resize([5.0, 2, 1], len(sizes)), 2 * sizes
    )
    assert by_source.source_size.first().tolist() == sizes.tolist()
    assert by_source.target.first().to_numpy() == pytest.approx(targets)
    assert (
        abs(by_source.taken.sum() - targets) <= by_source["size"].max() / 2 + 1e-6
    ).all()


def test_each_source_follows_its_schedule_throughout_training(spark):
    rng = Random(12)
    schedules = {
        "fading": Schedule.ramp(2, 0),
        "late": Schedule(((0, 0), (0.5, 0), (0.5, 1), (1, 3))),
        None: FLAT_SCHEDULE,
    }
    expected_cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: max(t - 0.5, 0) * 2 * t,
        None: lambda t: t,
    }
    rows = [(i, rng.choice(list(schedules)), rng.randint(1, 20)) for i in range(3000)]
    plan_df = plan_mix(
        table(spark, rows, DOCUMENT_SIZES_SCHEMA),
        schedules,
        budget_ratio=1.4,
        max_epochs=2,
    )
    ordered_df = training_order(plan_df)
    assert "rangepartitioning(position" in get_physical_plan(ordered_df)
    samples = ordered_df.collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    for source, cdf in expected_cdfs.items():
        source_samples = [sample for sample in samples if sample.source == source]
        for progress in np.linspace(0, 1, 11):
            cumulative_size = sum(
                sample.size for sample in source_samples if sample.position <= progress
            )
            assert abs(cumulative_size - cdf(progress) * source_samples[0].target) <= 10


def test_plan_is_independent_of_partitioning(spark):
    docs_df = table(
        spark, [(i, f"s{i % 2}", i % 7) for i in range(200)], DOCUMENT_SIZES_SCHEMA
    )
    plans = (
        plan_mix(df, {"s0": FLAT_SCHEDULE, "s1": FLAT_SCHEDULE})
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted_rows(next(plans)) == collect_sorted_rows(next(plans))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "a", 10),
        (3, "a", 10),
        (None, None, 10**12),
    ]
    docs_df = with_clashing_columns(
        table(spark, [*rows, (4, "unplanned", 5)], DOCUMENT_SIZES_SCHEMA), "target"
    )
    plan_df = plan_mix(
        docs_df, {"a": FLAT_SCHEDULE, None: FLAT_SCHEDULE}, max_epochs=2
    ).orderBy("doc_id", "positions")
    result = plan_df.collect()
    expected = [[pytest.approx(0.5)], [], [], [0.125, 0.625], [0.375, 0.875], []]
    assert [row.positions for row in result] == expected
    assert preserves_clashing_columns(result)
    assert (
        training_order(plan_mix(table(spark, [], DOCUMENT_SIZES_SCHEMA), {})).collect()
        == []
    )


@pytest.mark.parametrize("knots", [((0, 1), (0.5, 1)), ((0, 1), (1, -1))])
def test_schedule_rejects_incomplete_range_or_negative_weights(knots):
    with pytest.raises(ValueError):
        Schedule(knots)
