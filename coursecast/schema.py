"""Constants, column names and table schemas shared across the library."""

from pyspark.sql import DataFrame

# Actions logged by the course platform, in the column order of the feature tables.
EVENT_ACTIONS = ("discovered", "passed", "started_attempt", "viewed")
SUBMISSION_STATUSES = ("correct", "wrong")
ACTIONS = EVENT_ACTIONS + SUBMISSION_STATUSES

BASE_FEATURES = (*ACTIONS, "num_days")
LABEL = "passed_course"
PROBABILITY = "p_complete"

# The training split has full histories; the scoring split has the first days of later learners.
SPLIT = "split_name"
TRAIN = "train"
SCORE = "score"
SPLITS = (TRAIN, SCORE)

# Values of the `source` column of a unified log.
EVENT = "event"
SUBMISSION = "submission"
EXPECTED_ACTIONS = {EVENT: EVENT_ACTIONS, SUBMISSION: SUBMISSION_STATUSES}

EVENT_SCHEMA = "step_id bigint, timestamp bigint, user_id bigint, action string"
SUBMISSION_SCHEMA = (
    "step_id bigint, timestamp bigint, submission_status string, user_id bigint"
)
ID_LIST_SCHEMA = "user_id bigint"
LOG_COLUMNS = ("user_id", "step_id", "timestamp", "action")


def split_key(df: DataFrame) -> list[str]:
    """Return `[SPLIT]` if the DataFrame has the split column, otherwise an empty list."""
    return [SPLIT] if SPLIT in df.columns else []


def learner_key(df: DataFrame) -> list[str]:
    """Return the key columns of a learner. The same ID in two splits counts as two learners."""
    return [*split_key(df), "user_id"]


def user_first_key(df: DataFrame) -> list[str]:
    """Return `learner_key` with `user_id` first, as a high-cardinality prefix sorts faster."""
    return ["user_id", *split_key(df)]


def table_name(split: str, source: str) -> str:
    """Return the table name of one of the four input logs, such as `train_events`."""
    return f"{split}_{source}s"
