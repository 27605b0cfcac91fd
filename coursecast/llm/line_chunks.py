"""Chunk-level deduplication of repeated line ranges, such as notices, menus and quoted passages.

Content-defined chunking: a rolling hash over a window of line hashes selects *anchors*, and the
text is split before and after each one. The chunks are the anchors and the gaps between them.
Boundaries depend only on the anchor's lines, so a passage is split identically between its first
and last anchors wherever it appears. A short passage may have no anchor, and a long one extends
beyond its outer anchors, so the minimal chunks starting and ending at each line are also included
for full coverage. A paragraph on a single unwrapped line forms an additional chunk.

Chunks are first counted by hash. Only those with a duplicate hash are fetched and compared byte
for byte, so hash collisions never cause a removal.

To avoid skew, no step collects all occurrences of a chunk in one task: aggregations by chunk use
map-side combining, and all joins are on the document key.
"""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.tables import to_keyed_rows, row_key
from coursecast.llm.workers import map_partitions, map_values, to_utf8_bytes
from coursecast.runtime import checkpoint

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1
_SPAN_SCHEMA = "struct<start: int, stop: int>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk boundary settings. Blank lines are excluded from the rolling hash and line counts.

    Attributes:
        window: rolling hash window size in lines; also the minimum lines between two boundaries.
        divisor: a window is an anchor if its hash is divisible by this value.
        max_lines: longer gaps between anchors are split into chunks of this many lines.
        min_bytes: minimum total bytes in a chunk's lines, since shorter text may repeat by chance.
        paragraph_words: a line with more words than this is treated as a paragraph. None disables
            single-line chunks regardless of length.
    """

    window: int = 2
    divisor: int = 2
    max_lines: int = 16
    min_bytes: int = 48
    paragraph_words: int | None = 50

    def __post_init__(self) -> None:
        if self.divisor < 1 or not 2 <= self.window <= self.max_lines:
            raise ValueError("chunks need a divisor and a window of at least two lines")

    def spans(self, lines: list[bytes]) -> list[tuple[int, int]]:
        """Return the half-open line range of each chunk. Chunks may overlap.

        Undersized chunks are extended forward, or backward at the end of the text. Any range of at
        least `window` lines and `min_bytes` is covered by chunks that lie within it and do not
        depend on the surrounding lines.
        """
        line_indices = [
            i for i, line in enumerate(lines) if line and not line.isspace()
        ]
        nonblank_lines = [lines[i] for i in line_indices]
        offsets = list(accumulate(map(len, nonblank_lines), initial=0))

        def earliest_stop(start: int) -> int:
            return max(
                start + self.window,
                bisect_left(offsets, offsets[start] + self.min_bytes),
            )

        def latest_start(stop: int) -> int:
            start_for_min_bytes = (
                bisect_right(offsets, offsets[stop] - self.min_bytes) - 1
            )
            return min(stop - self.window, start_for_min_bytes)

        last_start = latest_start(len(nonblank_lines))
        spans = {(i, i + 1) for i in line_indices if self._is_paragraph(lines[i])}
        if last_start < 0:
            return sorted(spans)
        ranges = {(start, earliest_stop(start)) for start in range(last_start + 1)}
        ranges.update(
            (latest_start(stop), stop) for stop in range(earliest_stop(0), len(offsets))
        )
        for start, stop in self._pieces(nonblank_lines):
            start = min(start, last_start)
            ranges.add((start, max(stop, earliest_stop(start))))
        spans.update(
            (line_indices[start], line_indices[stop - 1] + 1) for start, stop in ranges
        )
        return sorted(spans)

    def _is_paragraph(self, line: bytes) -> bool:
        word_limit = self.paragraph_words
        return (
            word_limit is not None and len(line.split(maxsplit=word_limit)) > word_limit
        )

    def _pieces(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        outgoing_factor = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        hashes = deque([0] * self.window)
        rolling_hash = prev_stop = 0
        for stop, line in enumerate(lines, start=1):
            hashes.append(xxhash.xxh3_64_intdigest(line))
            rolling_hash = (
                rolling_hash * _HASH_BASE
                + hashes[-1]
                - hashes.popleft() * outgoing_factor
            ) % _HASH_MODULUS
            if stop >= self.window and rolling_hash % self.divisor == 0:
                yield from self._stretch(prev_stop, stop - self.window)
                yield stop - self.window, stop
                prev_stop = stop
        yield from self._stretch(prev_stop, len(lines))

    def _stretch(self, start: int, stop: int) -> list[tuple[int, int]]:
        return [
            (i, min(i + self.max_lines, stop))
            for i in range(start, stop, self.max_lines)
        ]

    def digest(self, chunk: bytes) -> int:
        """Return the hash used to count a chunk's occurrences."""
        return xxhash.xxh3_64_intdigest(chunk) >> 1

    def chunks(self, text: bytes) -> list[tuple[tuple[int, int], int]]:
        """Return the span and hash of every chunk."""
        lines = text.split(b"\n")
        return [
            (span, self.digest(b"\n".join(lines[slice(*span)])))
            for span in self.spans(lines)
        ]


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from `text`, keeping the first occurrence and all rows and columns.

    The first occurrence is the earliest in the document with the smallest `doc_id`, nulls last.
    Adds or replaces two columns: `removed_spans`, the zero-based `start` and `stop` of each removed
    line range in the original text, and the `removed_lines` count. A line is removed only if it
    also occurs earlier, so the corpus retains every distinct line.

    Null and empty texts, and texts of any length without duplicate chunks, are returned unchanged.
    A text may become empty. Rows with the same id and text are treated as one document and get the
    same result. Empty input produces empty output.
    """
    keyed_df = to_keyed_rows(docs, row_key("doc_id", "text"))
    text = F.col("row.text")
    chunks = map_values(
        config.chunks,
        f"array<struct<span: {_SPAN_SCHEMA}, hash: long>>",
        to_utf8_bytes(text),
    )
    candidates_df = checkpoint(
        _find_duplicate_candidates(checkpoint(keyed_df.select("key", F.inline(chunks))))
    )

    # Both joins use full rows and the same join key, so Spark shuffles the documents only once.
    first_seen_df = _find_first_occurrences(
        keyed_df.join(candidates_df.hint("shuffle_hash"), "key")
    )
    removals_df = candidates_df.join(first_seen_df, "key", "left").select(
        "key", F.coalesce(F.array_except("spans", "firsts"), "spans").alias("spans")
    )
    joined_df = keyed_df.join(removals_df.hint("shuffle_hash"), "key", "left")

    spans = F.coalesce("spans", F.array())
    deduped_df = joined_df.select(
        "row",
        map_values(
            _remove_spans, "string", F.when(F.size(spans) > 0, text), spans
        ).alias("shortened"),
        map_values(_merge_spans, f"array<{_SPAN_SCHEMA}>", spans).alias("cuts"),
    )
    line_count = F.aggregate(
        "cuts", F.lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    result = (
        F.col("row")
        .withField("text", F.coalesce("shortened", text))
        .withField("removed_spans", F.col("cuts"))
        .withField("removed_lines", line_count)
    )
    return deduped_df.select(result.alias("row")).select("row.*")


def _find_duplicate_candidates(chunks_df: DataFrame) -> DataFrame:
    """Return each document's `spans` whose chunk hash occurs more than once in the corpus."""
    singletons_df = (
        chunks_df.groupBy("hash")
        .agg(
            F.count("*").alias("occurrences"),
            F.first(F.struct("key", "span")).alias("place"),
        )
        .where(F.col("occurrences") == 1)
        .select("place.key", F.col("place.span").alias("single"))
    )
    # Exclude singletons by location to avoid a join on hash, which frequent chunks would skew.
    combined_df = chunks_df.select("key", "span").unionByName(
        singletons_df, allowMissingColumns=True
    )
    repeated_spans = F.sort_array(
        F.array_except(F.collect_set("span"), F.collect_set("single"))
    )
    return (
        combined_df.groupBy("key")
        .agg(repeated_spans.alias("spans"))
        .where(F.size("spans") > 0)
    )


def _find_first_occurrences(candidates_df: DataFrame) -> DataFrame:
    """Return each document's candidate spans with no earlier exact match, as `firsts`."""

    def extract_chunk_bytes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, row, spans in rows:
            lines = row["text"].split("\n")
            for span in spans:
                yield key, span, "\n".join(lines[span["start"] : span["stop"]]).encode()

    schema = f"key {candidates_df.schema['key'].dataType.simpleString()}, span {_SPAN_SCHEMA}, data binary"
    return (
        map_partitions(
            candidates_df.select("key", "row", "spans"), extract_chunk_bytes, schema
        )
        .groupBy("data")
        .agg(F.min(F.struct("key", "span")).alias("place"))
        .groupBy("place.key")
        .agg(F.collect_list("place.span").alias("firsts"))
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted in ascending order."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["stop"])
        else:
            merged.append((span["start"], span["stop"]))
    return merged


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    lines = text.split("\n")
    output_lines = []
    position = 0
    for start, stop in _merge_spans(spans):
        output_lines += lines[position:start]
        position = stop
    return "\n".join(output_lines + lines[position:])
