import random
import zlib
from collections import Counter, defaultdict
from statistics import pstdev

from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm.packing import (
    PackingConfig,
    Piece,
    assign_pieces,
    explode_pieces,
    pack_documents,
)
from coursecast.llm.tokenizing import Vocabulary
from tests.llm.made_up import (
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    reference_token_ids,
    prose,
)


@given(st.lists(st.integers(1, 100)), st.integers(1, 40), st.integers(1, 50))
@settings(deadline=None)
def test_assigns_every_token_to_exactly_one_piece(lengths, capacity, min_fragment):
    sequences = assign_pieces(
        lengths, PackingConfig(capacity, min_fragment=min_fragment)
    )
    assigned = [
        (n, start + i)
        for pieces in sequences
        for n, start, length in pieces
        for i in range(length)
    ]
    assert sorted(assigned) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        0 < sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )
    if min_fragment == 1:
        assert len(sequences) == -(-sum(lengths) // capacity)


def test_prefers_lowest_cost_sequence_with_capacity_over_emptiest():
    sequences = assign_pieces(
        [4, 1, 7, 4, 2], PackingConfig(capacity=10, quadratic_cost=1.0)
    )
    assert sequences == [
        [Piece(2, 0, 7), Piece(1, 0, 1)],
        [Piece(0, 0, 4), Piece(3, 0, 4), Piece(4, 0, 2)],
    ]


def test_balances_costs_better_than_first_fit_with_low_padding():
    rng, config = random.Random(0), PackingConfig()
    # Cap the lengths, because no packing can balance a document that fills a whole sequence.
    lengths = [min(1 + int(rng.lognormvariate(6, 1)), 2000) for _ in range(2000)]
    first_fit = [[] for _ in lengths]
    for length in sorted(lengths, reverse=True):
        next(
            sequence
            for sequence in first_fit
            if sum(sequence) + length <= config.capacity
        ).append(length)
    balanced = [
        [piece.length for piece in pieces] for pieces in assign_pieces(lengths, config)
    ]

    def cost_stddev(sequences):
        return pstdev(
            sum(map(config.cost, sequence)) for sequence in sequences if sequence
        )

    assert cost_stddev(balanced) < 0.8 * cost_stddev(first_fit)
    assert sum(lengths) > 0.99 * config.capacity * len(balanced)


def test_pieces_preserve_token_ids_of_all_rows(spark):
    docs = [
        *[(n, prose(n, 3 * n), "a") for n in range(80)],
        *make_edge_case_documents(),
    ]
    config = PackingConfig(capacity=256, pool_tokens=3000)
    pieces_df = explode_pieces(
        pack_documents(
            make_df_with_conflicting_columns(spark, docs), Vocabulary.load(), config
        )
    )
    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text, _ in docs]
    ids_by_doc = {(doc_id, len(ids) // 4): ids for doc_id, ids in encoded}

    token_coverage = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        doc_key = piece.doc_id, piece.doc_tokens
        positions = range(piece.start, piece.start + piece.length)
        assert (
            piece.ids == ids_by_doc[doc_key][4 * positions.start : 4 * positions.stop]
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        token_coverage.update((*doc_key, position) for position in positions)
    assert max(sequence_lengths.values()) == config.capacity
    assert token_coverage == Counter(
        (doc_id, len(ids) // 4, position)
        for doc_id, ids in encoded
        for position in range(len(ids) // 4)
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        make_df_with_conflicting_columns(spark, []), Vocabulary.load()
    ).isEmpty()
