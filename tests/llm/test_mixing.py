"""Tests for source mixing: hand-computed targets and weighted fair queue ordering."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.support import table, with_clashing_columns
from velotally.llm import mixing

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"
EDGE_CASE_ROWS = [
    (1, "a", None),
    (2, "a", " \n"),
    (3, None, "x\u00a0y " * 50_000),
    *[(4, "b", "x")] * 2,
    (None, "b", "y"),
]


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sizes_df = table(
        spark,
        [(0, source, 1) for source in (None, "😀", "b", "\uffff", "B", "b")],
        SIZES_SCHEMA,
    )
    assert dict(mixing.assign_cyclic_weights(sizes_df, (1, 2, 3)).collect()) == {
        "B": 1,
        "b": 2,
        "\uffff": 3,
        "😀": 1,
        None: 2,
    }


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        # "tiny" is capped first; its excess pushes "small" to its cap, and the remaining budget is split 1:3.
        (None, {"tiny": 30, "small": 210, "large": 190, None: 570, "unweighted": 0}),
        (
            10_000,
            {"tiny": 30, "small": 210, "large": 1_500, None: 1_200, "unweighted": 0},
        ),
    ],
)
def test_redistributes_budget_until_no_source_exceeds_its_cap(spark, budget, expected):
    rows = [
        (1, "tiny", 10),
        (2, "small", 70),
        (3, "large", 500),
        (4, None, 400),
        (5, "unweighted", 20),
    ]
    weights_df = table(
        spark,
        [("tiny", 4.0), ("small", 2.0), ("large", 1.0), (None, 3.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    targets_df = mixing.compute_source_targets(
        table(spark, rows, SIZES_SCHEMA), weights_df, budget
    )
    assert {row.source: row.target for row in targets_df.collect()} == pytest.approx(
        expected
    )


def test_mix_is_deterministic_and_proportional_at_every_prefix(spark):
    rng = random.Random(11)
    sources = ["hot"] * 900 + ["few"] * 100 + [None] * 300
    sizes_df = table(
        spark,
        [(doc_id, source, rng.randrange(11)) for doc_id, source in enumerate(sources)],
        SIZES_SCHEMA,
    )
    targets = {"hot": 1_000.0, "few": 1_200.0, None: 1_800.0}
    targets_df = table(spark, list(targets.items()), "source string, target double")
    mix = sorted(
        mixing.build_fair_queue(sizes_df, targets_df).collect(),
        key=lambda row: row.position,
    )

    assert [row.position for row in mix] == [0, *accumulate(row.size for row in mix)][
        :-1
    ]
    running_totals = Counter()
    for row in mix:
        running_totals[row.source] += row.size
        virtual_time = running_totals[row.source] / targets[row.source]
        assert all(
            -1e-6 <= virtual_time * target - running_totals[source] <= 10 + 1e-6
            for source, target in targets.items()
        )
    assert 3_990 < running_totals.total() <= 4_000
    epochs = [row.epoch for row in mix if row.source == "few"]
    assert epochs == sorted(epochs) and set(epochs) == {0, 1, 2}
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
    assert sorted(
        mixing.build_fair_queue(sizes_df.repartition(7), targets_df).collect()
    ) == sorted(mix)
    assert sorted(
        mixing.build_fair_queue(sizes_df, targets_df, seed=1).collect()
    ) != sorted(mix)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), (EDGE_CASE_ROWS, [(3, 0), (4, 0), (4, 1), (4, 2)])]
)
def test_handles_edge_case_rows_and_empty_input(spark, rows, expected):
    corpus_df = with_clashing_columns(
        table(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumnRenamed("rank", "epoch")
    sizes_df = mixing.document_sizes(corpus_df)
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, (1,)), budget=50_003
    )
    mixed_df = mixing.apply_mix(
        corpus_df, mixing.build_fair_queue(sizes_df, targets_df)
    )
    assert sorted((row.doc_id, row.epoch) for row in mixed_df.collect()) == expected
    assert sorted(mixed_df.columns) == sorted([*corpus_df.columns, "position"])
