"""Permutation importance for feature groups (Breiman, 2001)."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.models.scores import FoldScores, collect_metric
from coursecast.models.training import ModelSpec, TrainingSet
from coursecast.operators.tables import create_local_df, union_all
from coursecast.schema import LABEL, PROBABILITY
from coursecast.settings import SEED

FeatureGroup = Sequence[str]


def build_permuted_copies(
    df: DataFrame, groups: Sequence[FeatureGroup], seed: int
) -> DataFrame:
    """Return a copy of the training rows per `group_no`, with that group's columns jointly permuted.

    Rows are hash-partitioned by user, so each partition is a bounded random sample independent of
    the label. Permuting within partitions avoids a Spark shuffle.
    """
    tagged_df = df.withColumn("group_no", F.lit(0))
    return tagged_df.mapInArrow(
        partial(_permute_bucket, groups, abs(seed)), tagged_df.schema
    )


def _permute_bucket(
    groups: Sequence[FeatureGroup], seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := list(filter(len, batches))):
        return
    bucket = pa.Table.from_batches(non_empty_batches).combine_chunks()
    columns = dict(zip(bucket.column_names, bucket.columns, strict=True))
    rng = np.random.default_rng([seed, abs(bucket["user_id"][0].as_py())])
    for group_no, group in enumerate(groups):
        permutation = rng.permutation(len(bucket))
        permuted_columns = {name: bucket[name].take(permutation) for name in group}
        permuted_columns["group_no"] = np.full(len(bucket), group_no, np.int32)
        yield from pa.table(
            columns | permuted_columns, schema=bucket.schema
        ).to_batches()


def compute_permutation_importances(
    model_spec: ModelSpec,
    data: TrainingSet,
    groups: Sequence[FeatureGroup],
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in out-of-fold ROC-AUC when each group is permuted, without refitting."""
    models = model_spec.fit_each(data, [~fold for fold in data.folds])
    baseline_group_no = len(groups)
    scored_df = union_all(
        model.score(
            build_permuted_copies(data.rows.where(fold), [*groups, ()], seed)
        ).select("group_no", "fold_no", LABEL, F.col(PROBABILITY).alias("score"))
        for model, fold in zip(models, data.folds, strict=True)
    )
    aucs = collect_metric(scored_df, ["group_no", "fold_no"])
    baseline_aucs = {
        fold_no: auc
        for (group_no, fold_no), auc in aucs.items()
        if group_no == baseline_group_no
    }
    baseline_aucs = {
        fold_no: auc for fold_no, auc in baseline_aucs.items() if auc is not None
    }

    rows = []
    for group_no, group in enumerate(groups):
        auc_drop = FoldScores.of(
            auc - aucs[group_no, fold_no] for fold_no, auc in baseline_aucs.items()
        )
        rows.append((",".join(sorted(group)), len(group), *auc_drop))
    rows.sort(key=lambda row: (-(row[2] or 0.0), row[0]))
    cv_mean = FoldScores.of(baseline_aucs.values()).mean
    return create_local_df(
        data.spark,
        [(*row, cv_mean, rank) for rank, row in enumerate(rows, start=1)],
        "members string, num_features int, importance double, importance_std double, "
        "cv_mean double, place int",
    )
