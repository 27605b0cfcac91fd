"""Analysis parameters (`Settings`) and cluster resource limits (`Limit`)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

WINDOW_DAYS = 2
SELECTION_ROUNDS = 100
PARTITION_USERS = 5_000
SEED = 42


@dataclass(frozen=True)
class Settings:
    """Parameters that affect results.

    Attributes:
        window_days: length of the observation window, starting at a learner's first action.
        label_action: action that counts towards course completion.
        label_threshold: number of distinct steps on which `label_action` must occur.
        cohort_cutoff: learners first seen before this UTC date form the initial cohort.
        selection_rounds: maximum feature selection iterations before a feature is left undecided.
        partition_users: target learners per training partition, until there are enough
            partitions for a cluster. Affects results because MLlib samples per partition.
        seed: random seed for all sampling and models.
    """

    window_days: int = WINDOW_DAYS
    label_action: str = "correct"
    label_threshold: int = 40
    cohort_cutoff: date = date(2015, 8, 1)
    selection_rounds: int = SELECTION_ROUNDS
    partition_users: int = PARTITION_USERS
    seed: int = SEED

    def __post_init__(self) -> None:
        for name in (
            "window_days",
            "label_threshold",
            "selection_rounds",
            "partition_users",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def window_hours(self) -> int:
        return 24 * self.window_days


DEFAULT_SETTINGS = Settings()


@dataclass(frozen=True)
class Limit:
    """A Spark config option that tunes execution without affecting results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold. Lookup tables have a few numeric columns, so this is tens of megabytes.
BROADCAST_ROWS = Limit("spark.coursecast.broadcastRows", 500_000)
# Skew threshold. A key with this many rows is always spread across multiple tasks.
HOT_KEY_ROWS = Limit("spark.coursecast.hotKeyRows", 250_000)
# Target number of rows per task when shuffling a log.
TASK_ROWS = Limit("spark.coursecast.taskRows", 1_000_000)
# Number of independent model fits or writes submitted concurrently.
CONCURRENT_JOBS = Limit("spark.coursecast.concurrentJobs", 12)
