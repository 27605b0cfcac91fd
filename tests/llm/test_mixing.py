import re
from collections import Counter
from itertools import cycle

import pytest

from coursecast.llm.mixing import (
    REPEAT_BATCH_SIZE,
    WORD_PATTERN,
    MixConfig,
    mix_sources,
    plan_mix,
)
from tests.llm.made_up import (
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)

MIX = MixConfig(weights=(3, 1, 2), budget=1.5, fan_in=8)


def corpus():
    sources = ["hot", "hot", "a", "Z", "é", None, "😀", "￮"]
    docs = [
        (n, prose(n, 1 + n * 7 % 900), sources[n % len(sources)]) for n in range(400)
    ]
    return [*docs, (500, None, "silent"), *make_edge_case_documents()]


def reference_mix_targets(source_sizes, config):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle(config.weights)))
    targets = {}
    while True:
        remaining_budget = config.budget * sum(source_sizes.values()) - sum(
            targets.values()
        )
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


@pytest.mark.usefixtures("large_scale")
def test_sources_meet_targets_and_mix_matches_plan(spark, capsys):
    source_sizes = Counter()
    for _, text, source in corpus():
        source_sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    plan = plan_mix(make_df_with_conflicting_columns(spark, corpus()), MIX).collect()

    assert len(plan) == len(corpus())
    assert all(row.copies <= 2 and row.taken == row.size * row.copies for row in plan)
    for source, target in reference_mix_targets(source_sizes, MIX).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        abs_error = abs(sum(row.taken for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6

    reordered_df = make_df_with_conflicting_columns(spark, corpus()[::-1]).repartition(
        7
    )
    mixed_df = mix_sources(reordered_df, MIX)
    planned_copies = Counter()
    for row in plan:
        planned_copies[row.doc_id] += row.copies
    assert mixed_df.columns == reordered_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies
    mixed_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = [(n, "word " * (1 if n % 2 else 40), "web") for n in range(4000)]
    docs += [(-1, "not listed", "other")]
    plan = plan_mix(
        make_df_with_conflicting_columns(spark, docs), MixConfig({"web": 1}, budget=0.3)
    ).toPandas()
    sampling_rates = plan.groupby("size").copies.mean()
    assert sampling_rates.tolist() == pytest.approx([0.3, 0, 0.3], abs=0.035)
    assert abs(plan.taken.sum() - plan.target.max()) <= 20


def test_heavily_duplicated_row_is_partially_upsampled(spark):
    num_duplicates = 3 * REPEAT_BATCH_SIZE + 5
    docs = [(1, "same old row", "web")] * num_duplicates + [(2, "another", "web")]
    docs_df = make_df_with_conflicting_columns(spark, docs)
    config = MixConfig({"web": 1}, budget=1.4)
    plan = plan_mix(docs_df, config).toPandas()
    assert len(plan) == len(docs) and set(plan.copies) == {1, 2}
    assert abs(plan.taken.sum() - 1.4 * (3 * num_duplicates + 1)) <= 1.5
    partition_ids = (
        mix_sources(docs_df, config)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task
    )
    assert (
        len(partition_ids) == plan.copies.sum()
        and partition_ids.value_counts().max() < num_duplicates
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_df_with_conflicting_columns(spark, []), MIX).isEmpty()


@pytest.mark.parametrize(
    "options", [{"weights": ()}, {"weights": (1, -1)}, {"fan_in": 1}]
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,)} | options)
