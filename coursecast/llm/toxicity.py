"""Compression-based toxicity classifier using toxic and ordinary (non-toxic) Zstandard dictionaries.

Text is split into short windows at word boundaries so that a single toxic term is not diluted by
its context. Each window is compressed with both dictionaries; its *gain* is the number of bytes
saved by the toxic dictionary relative to the ordinary one. For each gain threshold, the classifier
takes the maximum count of qualifying windows in any sliding span. Logistic regression converts
these counts into a probability.

Most of a toxic document is ordinary language, so the toxic dictionary is trained only on the
discriminative windows of toxic documents. The ordinary dictionary is trained on ordinary documents.
"""

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from coursecast.llm.dictionaries import train_dictionary
from coursecast.llm.tables import bounded_sample
from coursecast.llm.workers import (
    BoundedCache,
    map_partitions,
    map_values,
    cache_per_worker,
    to_utf8_bytes,
)
from coursecast.operators.tables import union_all
from coursecast.runtime import checkpoint

TOXICITY_THRESHOLD = 0.7
GAIN_THRESHOLDS = (1, 2, 3, 4, 5, 6)
WINDOWS_PER_SPAN = 500

# A window is one word; longer alphanumeric runs are split into chunks of up to 24 characters.
_WINDOW_PATTERN = re.compile(r"[^\W_]{1,24}")
# A multi-character delimiter around each window favours matches that reach a word boundary.
_WINDOW_DELIMITER = "<|>"
# Without compressible padding, Zstandard would store inputs as short as a window uncompressed.
_TAIL_PADDING = bytes(24)
_COMPRESSION_LEVEL = 6
# The few toxic windows all fit in the dictionary, so use long segments to split fewer of them.
_SEGMENT_BYTES = {"toxic": 4096, "ordinary": 64}

# Criteria for selecting discriminative windows and word stems.
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MIN_OCCURRENCES = 3
_MIN_LIFT = 12.0
_MIN_LIFT_WITHIN_STEM = 3.0
_MIN_LOG_LIKELIHOOD_RATIO = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class compression dictionaries and logistic regression feature weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...]

    def probability(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        get_extractor = cache_per_worker(
            spark,
            _make_feature_extractor,
            self.toxic_dictionary,
            self.ordinary_dictionary,
        )
        weights = np.array(self.weights)
        return map_values(
            lambda data: _sigmoid(weights @ get_extractor()(data)),
            "double",
            to_utf8_bytes(text),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) for each row.

    Requires no shuffle. The score depends only on `text`, which is never truncated. Null and empty
    texts get the intercept-only score. Null ids and duplicate rows are scored normally. Other
    columns are ignored, and empty input produces empty output.
    """
    scored = docs.select(
        "doc_id", model.probability(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows that `score_toxicity` classifies as toxic, preserving all columns."""
    return docs.where(model.probability(docs.sparkSession, "text") < threshold)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    documents_per_class: int = 4000,
    dictionary_bytes: int = 512 << 10,
    seed: int = 42,
) -> ToxicityModel:
    """Train a model on the rows of `docs` whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Args:
        documents_per_class: Maximum number of training documents per class. Documents are sampled
            by a seeded hash and reweighted to match the original class distribution.
        dictionary_bytes: Maximum size of each dictionary.

    Null ids and null labels are excluded, and documents with conflicting labels are treated as
    toxic. With no toxic examples, no text reaches the threshold. With no examples at all, every
    text scores 0.5.
    """
    spark = docs.sparkSession
    examples, class_sizes = _sample_examples(docs, labels, documents_per_class, seed)
    counts = checkpoint(_count_window_occurrences(examples))
    toxic_windows = checkpoint(_select_discriminative_windows(counts))
    ordinary_windows = counts.where(F.col("ordinary") > 0).join(
        toxic_windows, "window", "left_anti"
    )
    dictionaries = (
        _train_class_dictionary(toxic_windows, "toxic", dictionary_bytes, seed),
        _train_class_dictionary(ordinary_windows, "ordinary", dictionary_bytes, seed),
    )

    get_extractor = cache_per_worker(spark, _make_feature_extractor, *dictionaries)
    features = map_values(lambda data: get_extractor()(data), "array<double>", "text")
    rows = sorted(examples.select("toxic", features).collect())
    return ToxicityModel(*dictionaries, _fit_logistic_weights(rows, class_sizes))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Return up to `limit` (`toxic`, `text`) rows per class and the class sizes before sampling."""
    labelled = checkpoint(
        labels.select("doc_id", F.col("toxic").cast("int"))
        .where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_sizes = list(
        labelled.agg(*[F.count_if(F.col("toxic") == label) for label in (0, 1)]).first()
    )
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    sampled_labels = union_all(
        bounded_sample(
            labelled.where(F.col("toxic") == label), size, limit, sample_hash
        )
        for label, size in enumerate(class_sizes)
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return checkpoint(examples.select("toxic", "text")), class_sizes


def _extract_windows(data: bytes) -> list[str]:
    return _WINDOW_PATTERN.findall(data.decode(errors="replace").lower())


def _join_with_delimiters(*windows: str) -> bytes:
    return f"{_WINDOW_DELIMITER}{_WINDOW_DELIMITER.join(windows)}{_WINDOW_DELIMITER}".encode()


def _count_window_occurrences(examples: DataFrame) -> DataFrame:
    """Compute the `toxic` and `ordinary` document frequencies of each `window`.

    Occurrences with the same neighbouring windows count once per class, so duplicate texts do not
    inflate the counts.
    """

    def extract_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for label, data in rows:
            if windows := _extract_windows(data):
                neighbours = dict(zip(windows, zip(["", *windows], [*windows[1:], ""])))
                context_hashes = [
                    xxh32_intdigest(" ".join(pair).encode())
                    for pair in neighbours.values()
                ]
                yield label, " ".join(neighbours), np.array(context_hashes)

    doc_windows = map_partitions(
        examples, extract_contexts, "label int, windows string, contexts array<long>"
    )
    occurrences = doc_windows.select(
        "label", F.inline(F.arrays_zip(F.split("windows", " "), "contexts"))
    )
    toxic_count = F.count_if(F.col("label") == 1)
    ordinary_count = F.count_if(F.col("label") == 0)
    deduplicated = occurrences.toDF("label", "window", "context").distinct()
    return deduplicated.groupBy("window").agg(
        toxic_count.alias("toxic"), ordinary_count.alias("ordinary")
    )


def _select_discriminative_windows(counts: DataFrame) -> DataFrame:
    """Filter `counts` to windows overrepresented in toxic documents, individually or by stem."""
    totals = counts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    total_toxic, total_ordinary = (total or 1 for total in totals)
    toxic_rate = total_toxic / (total_toxic + total_ordinary)
    toxic_count = F.col("toxic")
    ordinary_count = F.col("ordinary")

    def has_min_lift(min_lift: float) -> Column:
        return (toxic_count > 0) & (
            toxic_count / total_toxic >= min_lift * ordinary_count / total_ordinary
        )

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return observed * F.zeroifnull(
            F.log(
                F.try_divide(observed, (toxic_count + ordinary_count) * expected_rate)
            )
        )

    is_significant = (
        (toxic_count >= _MIN_OCCURRENCES)
        & has_min_lift(_MIN_LIFT)
        & (
            llr_term(toxic_count, toxic_rate) + llr_term(ordinary_count, 1 - toxic_rate)
            >= _MIN_LOG_LIKELIHOOD_RATIO
        )
    )
    stems = F.array_distinct(
        F.array(*[F.substring("window", 1, n) for n in _STEM_LENGTHS])
    )
    by_stem = counts.withColumn("stem", F.explode(stems))
    # A stem must stay significant without its most frequent toxic word. Otherwise, a single toxic
    # word would flag unrelated words that share its prefix.
    significant_stems = (
        by_stem.groupBy("stem")
        .agg(
            (F.sum(toxic_count) - F.max(toxic_count)).alias("toxic"),
            F.sum(ordinary_count).alias("ordinary"),
        )
        .where(is_significant)
        .select("stem")
    )
    stem_matches = by_stem.where(has_min_lift(_MIN_LIFT_WITHIN_STEM)).join(
        significant_stems, "stem"
    )
    return (
        counts.where(is_significant).unionByName(stem_matches.drop("stem")).distinct()
    )


def _train_class_dictionary(
    counts: DataFrame, label: str, dictionary_bytes: int, seed: int
) -> bytes:
    """Train a dictionary on the most frequent windows of one class.

    `dictionary_bytes` also limits the number of windows collected to the driver.
    """
    top_windows = counts.orderBy(F.desc(label), "window").limit(dictionary_bytes // 5)
    windows = [
        window
        for window, frequency in top_windows.select("window", label).collect()
        for _ in range(min(frequency + 1, 8))
    ]
    random.Random(seed).shuffle(windows)
    samples = [
        _join_with_delimiters(*windows[i : i + 16]) for i in range(0, len(windows), 16)
    ]
    return train_dictionary(
        samples, dictionary_bytes, _SEGMENT_BYTES[label], _COMPRESSION_LEVEL
    )


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, min_match=4, write_content_size=False, write_dict_id=False
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


def _make_feature_extractor(
    toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> Callable[[bytes], np.ndarray]:
    """Build a function that maps text to a feature vector, caching each window's gain."""
    compress_toxic = _make_compressor(toxic_dictionary)
    compress_ordinary = _make_compressor(ordinary_dictionary)

    def compute_gain(window: str, _: BoundedCache) -> int:
        data = _join_with_delimiters(window) + _TAIL_PADDING
        return max(len(compress_ordinary(data)) - len(compress_toxic(data)), 0)

    get_gain = BoundedCache(compute_gain).__getitem__
    return lambda data: _features_from_gains(
        np.frombuffer(bytes(map(get_gain, _extract_windows(data))), np.uint8)
    )


def _features_from_gains(gains: np.ndarray) -> np.ndarray:
    """Build a feature vector from per-window compression gains.

    The vector holds an intercept, two length features and, for each threshold, the square root of
    the maximum number of windows that reach it in any sliding span.
    """
    num_spans = len(gains) / WINDOWS_PER_SPAN
    features = np.zeros(3 + len(GAIN_THRESHOLDS))
    features[:3] = 1.0, 2 * min(num_spans, 1.0) ** 0.5, np.log(max(num_spans, 1.0))
    for feature_idx, threshold in enumerate(GAIN_THRESHOLDS, 3):
        hits = np.flatnonzero(gains >= threshold)
        if not len(hits):
            break
        hits_per_span = hits.searchsorted(hits + WINDOWS_PER_SPAN) - np.arange(
            len(hits)
        )
        features[feature_idx] = hits_per_span.max() ** 0.5
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def _fit_logistic_weights(
    rows: list, class_sizes: list[int], l2_penalty: float = 0.2
) -> tuple[float, ...]:
    """Fit L2-regularized logistic regression to sampled (label, features) rows by Newton's method."""
    weights = np.zeros(3 + len(GAIN_THRESHOLDS))
    if rows:
        labels, features = (np.array(column) for column in zip(*rows, strict=True))
        sample_weights = np.array(class_sizes)[labels] / np.bincount(labels)[labels]
        sample_weights /= sample_weights.mean()
        for _ in range(50):
            probs = _sigmoid(features @ weights)
            gradient = (
                features.T @ (sample_weights * (probs - labels)) + l2_penalty * weights
            )
            hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
            weights -= np.linalg.solve(
                hessian + l2_penalty * np.eye(len(weights)), gradient
            )
    return tuple(weights.tolist())
