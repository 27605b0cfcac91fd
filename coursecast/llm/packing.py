"""Cost-balanced packing of tokenized documents into training sequences.

With attention masked between documents, a sequence's cost is the sum of `a * n + b * n^2` over its
pieces of `n` tokens. Pieces are assigned longest first to the lowest-cost sequence with enough
remaining capacity, so sequences are both well filled and balanced in cost.

Each task packs its own rows in batches immediately after tokenizing them. There is no shuffle or
key skew, and each task holds one batch in memory at a time.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.tokenizing import Vocabulary
from coursecast.llm.workers import batch_by_size, map_partitions, to_utf8_bytes

_SEQUENCE_SCHEMA = (
    "n_tokens long, cost double, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A slice of `length` tokens from offset `start` of the document at batch index `document`."""

    document: int
    start: int
    length: int


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Attributes:
        capacity: maximum tokens per sequence.
        linear_cost: cost per token.
        quadratic_cost: cost per token pair within a piece. For a transformer, this is about
            1 / (6 * hidden size) of the per-token cost.
        min_fragment: minimum remaining capacity that a document may be split to fill.
        pool_tokens: tokens per packing batch. Each batch leaves at most one sequence's worth of
            padding, excluding gaps smaller than `min_fragment`.
    """

    capacity: int = 4096
    linear_cost: float = 1.0
    quadratic_cost: float = 1 / (6 * 2048)
    min_fragment: int = 16
    pool_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if min(self.capacity, self.min_fragment, self.pool_tokens) < 1:
            raise ValueError("capacity, min_fragment and pool_tokens must be positive")

    def cost(self, n_tokens: int) -> float:
        return self.linear_cost * n_tokens + self.quadratic_cost * n_tokens * n_tokens


def assign_pieces(lengths: Sequence[int], config: PackingConfig) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths and return the pieces of each sequence.

    Each document first fills as many full sequences as it can. The remainders are then packed
    together, starting with the minimum number of sequences that could hold them. A piece that does
    not fit is split to fill the largest gap, or starts a new sequence if that gap is too small.
    Ties go to the earlier document and the earlier sequence.
    """
    capacity = config.capacity
    full_sequences = [
        [Piece(doc_idx, start, capacity)]
        for doc_idx, length in enumerate(lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    pending = sorted(
        (-remainder, doc_idx, length - remainder)
        for doc_idx, length in enumerate(lengths)
        if (remainder := length % capacity)
    )
    min_sequences = -(-sum(length % capacity for length in lengths) // capacity)
    shared_sequences: list[list[Piece]] = [[] for _ in range(min_sequences)]
    # Piece lengths never increase, so a sequence that fits one piece also fits any later one.
    cost_heap = [(0.0, seq_idx, capacity) for seq_idx in range(min_sequences)]
    space_heap: list[tuple[int, float, int]] = []

    while pending:
        negative_length, doc_idx, start = heapq.heappop(pending)
        length = -negative_length
        while space_heap and -space_heap[0][0] >= length:
            negative_space, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -negative_space))
        if cost_heap:
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
        elif -space_heap[0][0] >= config.min_fragment:
            negative_space, cost, seq_idx = heapq.heappop(space_heap)
            free_space = -negative_space
            heapq.heappush(pending, (free_space - length, doc_idx, start + free_space))
            length = free_space
        else:
            cost, seq_idx, free_space = 0.0, len(shared_sequences), capacity
            shared_sequences.append([])
        shared_sequences[seq_idx].append(Piece(doc_idx, start, length))
        heapq.heappush(
            space_heap, (length - free_space, cost + config.cost(length), seq_idx)
        )
    return full_sequences + shared_sequences


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each row's `text`, append the EOS token, and pack the token ids into sequences.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, `cost`, the unpadded `ids` as
    little-endian unsigned 32-bit integers, and `pieces`, which maps them to their source documents.

    Null or empty texts yield only the EOS token, and long texts span as many sequences as needed.
    Every row is packed, including duplicates and rows with a null `doc_id`. Other columns are
    ignored, and empty input produces no sequences. Only documents in the same input partition can
    share a sequence, so repartition first to mix documents across files.
    """
    get_encoder = vocabulary.on_workers(docs.sparkSession)
    id_bytes = vocabulary.id_bytes

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoded = (
            (doc_id, np.frombuffer(get_encoder()(text), f"<u{id_bytes}"))
            for doc_id, text in rows
        )
        for batch in batch_by_size(
            encoded, lambda document: len(document[1]), config.pool_tokens
        ):
            for pieces in assign_pieces([len(ids) for _, ids in batch], config):
                yield _build_sequence(batch, pieces, config)

    sequences = map_partitions(
        docs.select("doc_id", to_utf8_bytes("text")), pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def _build_sequence(
    batch: list[tuple[int, np.ndarray]], pieces: list[Piece], config: PackingConfig
) -> tuple:
    token_slices, piece_metadata, offset = [], [], 0
    for doc_idx, start, length in pieces:
        doc_id, ids = batch[doc_idx]
        token_slices.append(ids[start : start + length])
        piece_metadata.append((doc_id, start, length, len(ids), offset))
        offset += length
    cost = sum(config.cost(piece.length) for piece in pieces)
    return (
        offset,
        cost,
        np.concatenate(token_slices, dtype="<u4").tobytes(),
        piece_metadata,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode `pack_documents` output into one row per piece, with its `ids` and their CRC-32."""
    piece_token_ids = F.col("ids").substr(4 * F.col("offset") + 1, 4 * F.col("length"))
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_token_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_token_ids.alias("ids"),
    )
