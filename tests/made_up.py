"""Synthetic course logs for tests, covering every edge case allowed in real logs."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

SECONDS_PER_DAY = 86_400
START_TIMESTAMP = 1_437_000_000


def _log_schema(action_column):
    common_fields = [(name, pa.int64()) for name in ("user_id", "step_id", "timestamp")]
    return pa.schema([*common_fields, (action_column, pa.string())])


ARROW_SCHEMAS = {
    "train_events": _log_schema("action"),
    "train_submissions": _log_schema("submission_status"),
    "score_events": _log_schema("action"),
    "score_submissions": _log_schema("submission_status"),
    "outlier_users": pa.schema([("user_id", pa.int64())]),
}

# Synthetic values that are malformed or belong in a different column.
EDGE_CASE_ACTIONS = [
    "",
    "Viewed",
    "passed ",
    "ｖiewed",
    "😀",
    "x" * 3000,
    "correct",
    "wrong",
]
EDGE_CASE_STATUSES = ["", "Correct", "pending", "viewed", "passed", "started_attempt"]


def write_rows(path, table_name, rows):
    schema = ARROW_SCHEMAS[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Write the input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _generate_split(rng, users, steps, start_ts):
    events, submissions = [], []
    for user in users:
        current_ts = first_ts = start_ts + rng.randrange(40 * SECONDS_PER_DAY)
        max_gap_seconds = rng.choice([0, 40, 2_000, 30_000])
        for step in steps[: rng.choice([1, 2, 5, 20, len(steps)])]:
            current_ts += rng.randint(0, max_gap_seconds)
            is_task = step % 5 != 0
            typical_actions = ["discovered", "viewed", "viewed", "passed"] + [
                "started_attempt"
            ] * is_task
            events += [
                (user, step, current_ts, action)
                for action in typical_actions
                if rng.random() < 0.85
            ]
            if rng.random() < 0.1:
                events.append(
                    (
                        user,
                        step,
                        current_ts,
                        rng.choice([*EDGE_CASE_ACTIONS, "started_attempt"]),
                    )
                )
            if is_task and rng.random() < 0.95:
                statuses = ["wrong"] * rng.randint(0, step % 4) + [
                    "correct"
                ] * rng.choice([1, 2])
                statuses += rng.sample(EDGE_CASE_STATUSES, rng.random() < 0.1)
                submissions += [
                    (user, step, current_ts + rng.randint(0, 2), s) for s in statuses
                ]
        for boundary_offset in rng.sample(
            [
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 1,
                2 * SECONDS_PER_DAY,
                2 * SECONDS_PER_DAY + 1,
            ],
            rng.randint(0, 2),
        ):
            events += [
                (user, steps[0], first_ts, "viewed"),
                (user, steps[0], first_ts + boundary_offset, "viewed"),
            ]
    return events, submissions


def _add_dirty_rows(rng, rows):
    """Return a shuffled copy of `rows` with duplicates and rows containing nulls added."""
    rows_with_nulls = [
        tuple(
            None if col_idx == row_idx % 4 else value
            for col_idx, value in enumerate(row)
        )
        for row_idx, row in enumerate(rng.sample(rows, 12))
    ]
    dirty_rows = (
        rows + rng.sample(rows, len(rows) // 20) + rows_with_nulls + [(None,) * 4]
    )
    rng.shuffle(dirty_rows)
    return dirty_rows


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    events, submissions = _generate_split(
        rng, [-3, 0, 2**62, *range(10, 50)], range(1, 61), START_TIMESTAMP
    )
    score_events, score_submissions = _generate_split(
        rng, range(48, 62), range(3, 64), START_TIMESTAMP + 30 * SECONDS_PER_DAY
    )

    # Hot key: a guest account with a third of the rows. Its submissions cover two hard steps,
    # and half of them are duplicates.
    for i in range(1_100):
        submissions.append((7, 1, START_TIMESTAMP + 50, "wrong"))
        submissions.append(
            (7, 2, START_TIMESTAMP + i * 150, "correct" if i % 9 == 0 else "wrong")
        )
        events.append((7, i % 60 + 1, START_TIMESTAMP + i * 9_000, "viewed"))
    # User 1 has a submission but no events. User 2's event and user 3's submission fall after
    # the observation window.
    submissions += [
        (1, 3, START_TIMESTAMP, "correct"),
        (2, 3, START_TIMESTAMP, "wrong"),
    ]
    submissions += [(3, 3, START_TIMESTAMP + 9 * SECONDS_PER_DAY, "wrong")]
    events += [
        (2, 3, START_TIMESTAMP + 3 * SECONDS_PER_DAY, "viewed"),
        (3, 3, START_TIMESTAMP, "viewed"),
    ]
    score_submissions += [
        (1, 3, START_TIMESTAMP, "correct"),
        (3, 4, START_TIMESTAMP + 9 * SECONDS_PER_DAY, "correct"),
    ]
    score_events += [(3, 1, START_TIMESTAMP, "started_attempt")]
    # User 4 has only an unknown action. User 5's clock was reset to around the Unix epoch.
    events += [
        (4, 5, START_TIMESTAMP, "pending"),
        (5, 5, -SECONDS_PER_DAY - 1, "viewed"),
        (5, 5, -1, "passed"),
    ]
    events += [(5, 10, 0, "viewed")]

    logs = (events, submissions, score_events, score_submissions)
    tables = {
        name: _add_dirty_rows(rng, rows)
        for name, rows in zip(ARROW_SCHEMAS, logs, strict=False)
    }
    return tables | {"outlier_users": [(7,), (7,), (12,), (999,)]}


def make_signal_dataset():
    """Return a dataset whose label correlates positively with `strong` and negatively with `weak`."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {name: rng.normal(size=1_200) for name in ("strong", "weak", "noise")}
    )
    pdf["constant"] = 1
    margin = 2 * pdf.strong - 1.2 * pdf.weak + rng.normal(size=len(pdf))
    return pdf.assign(passed_course=(margin > 2).astype("int32")).reset_index(
        names="user_id"
    )
