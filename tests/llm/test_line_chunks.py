import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursecast.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tests.support import sort_records


def make_lines(seed, count):
    return [prose(f"{seed}/{n}", 9) for n in range(count)]


PASSAGE = make_lines("passage", 30)


def corpus():
    docs = [
        (n, "\n".join([*make_lines(n, n % 7), *PASSAGE, *make_lines(-n, 3)]), "a")
        for n in range(1, 25)
    ]
    docs += [
        (30, "\n".join(make_lines("own", 20)), "a"),
        (31, "\n\n".join(make_lines("loop", 8) * 4), "b"),
    ]
    docs += [(32, "\n".join([PASSAGE[4], *make_lines("single", 5), "}", "}", ""]), "b")]
    return [
        *docs,
        docs[5],
        (None, docs[0][1], None),
        (3, docs[9][1], "b"),
        *make_edge_case_documents(),
    ]


def reference_deduplicate(docs, config):
    seen, results = set(), {}
    for doc_id, text, _ in sorted(docs, key=lambda doc: (doc[0] is None, doc[0] or 0)):
        if text is None or (doc_id, text) in results:
            continue
        lines, removed_indices = text.encode().split(b"\n"), set()
        for start, stop in config.spans(lines):
            chunk = b"\n".join(lines[start:stop])
            if chunk in seen:
                removed_indices.update(range(start, stop))
            seen.add(chunk)
        deduplicated = b"\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id, text] = deduplicated.decode(), len(removed_indices)
    return [
        (doc_id, *results.get((doc_id, text), (None, 0))) for doc_id, text, _ in docs
    ]


def test_chunk_boundaries_are_shift_invariant():
    def inner_chunk_digests(shift):
        text = "\n".join([*make_lines(shift, shift), *PASSAGE]).encode()
        return {
            digest
            for (start, _), digest in ChunkingConfig().chunks(text)
            if start >= shift + 10
        }

    assert len(inner_chunk_digests(0)) >= 4
    assert all(
        inner_chunk_digests(shift) == inner_chunk_digests(0) for shift in range(1, 30)
    )


@pytest.mark.parametrize("divisor", [1, 2, 50])
def test_chunks_cover_every_line_within_size_limits(divisor):
    spans = ChunkingConfig(divisor=divisor, max_lines=5).spans(
        [line.encode() for line in make_lines(0, 203)]
    )
    assert {line_index for span in spans for line_index in range(*span)} == set(
        range(203)
    )
    assert {stop - start for start, stop in spans} <= {2, 3, 4, 5}


@given(
    st.lists(
        st.sampled_from([b"", b" ", b"}", b"Home", b"About us", b"long line " * 9])
    )
)
def test_chunks_meet_minimum_size(lines):
    for span in ChunkingConfig().spans(lines):
        non_blank = [line for line in lines[slice(*span)] if line.strip()]
        assert (
            len(non_blank) >= 2
            and sum(map(len, non_blank)) >= ChunkingConfig().min_bytes
        )


def test_duplicate_document_is_emptied_regardless_of_line_length(spark):
    menu = "\n".join(f"Item {n}" for n in range(20))
    texts = [
        menu,
        *["\n".join(make_lines(f"copy {count}", count)) for count in range(2, 12)],
    ]
    docs = [(doc_id, text, "a") for doc_id, text in enumerate(texts * 2)]
    result = (
        remove_repeated_chunks(make_df_with_conflicting_columns(spark, docs))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == texts + [""] * len(texts)
    assert result[len(texts)].removed_spans == [(0, 20)]


def test_fully_removes_short_duplicate_passages_between_unique_lines(spark):
    texts, expected = [], []
    for seed in range(60):
        passage = [prose(f"short {seed}/{n}", 26) for n in range(2 + seed % 3)]
        first, second = make_lines(f"first {seed}", 4), make_lines(f"second {seed}", 4)
        texts += [
            "\n".join([*unique_lines[:2], *passage, *unique_lines[2:]])
            for unique_lines in (first, second)
        ]
        expected += [texts[-2], "\n".join(second)]
    docs_df = make_df_with_conflicting_columns(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    result = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in result] == expected


@given(
    st.lists(st.sampled_from(["", "}", "Home", "About us"])),
    st.integers(0, 9),
    st.integers(),
)
def test_shared_chunks_cover_passage_including_short_boundary_lines(
    short_lines, position, seed
):
    passage = [
        "Menu",
        *short_lines[:position],
        prose(seed, 20),
        *short_lines[position:],
        "End",
    ]

    def make_chunks(seed_prefix):
        before, after = make_lines(f"{seed_prefix} {seed}", 2)
        return set(
            ChunkingConfig().chunks("\n".join([before, *passage, after]).encode())
        )

    covered = {
        line_index
        for span, _ in make_chunks("first") & make_chunks("second")
        for line_index in range(*span)
    }
    assert covered == set(range(1, len(passage) + 1))


def test_removes_duplicate_paragraph_but_keeps_duplicate_sentence(spark):
    paragraph = prose("paragraph", 51)
    sentence = prose("sentence", 50)
    lines_per_doc = [
        [*make_lines(n, 2), sentence, *make_lines(-n, 2)] for n in (1, 2, 3)
    ]
    texts = ["\n".join([first, paragraph, *rest]) for first, *rest in lines_per_doc] + [
        paragraph
    ]
    docs_df = make_df_with_conflicting_columns(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    result = remove_repeated_chunks(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        texts[0],
        *map("\n".join, lines_per_doc[1:]),
        "",
    ]
    assert ChunkingConfig(paragraph_words=None).spans([paragraph.encode()]) == []


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("colliding", [False, True])
def test_removes_only_byte_identical_duplicates(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(ChunkingConfig, "digest", lambda _, chunk: len(chunk) % 3)
    result = remove_repeated_chunks(
        make_df_with_conflicting_columns(spark, corpus())
    ).collect()
    actual = [(row.doc_id, row.text, row.removed_lines) for row in result]
    assert sort_records(actual) == sort_records(
        reference_deduplicate(corpus(), ChunkingConfig())
    )

    def distinct_lines(docs):
        return {line for _, text, _ in docs for line in (text or "").split("\n")}

    assert distinct_lines(actual) == distinct_lines(corpus())
    removed_counts = {doc_id: count for doc_id, _, count in actual}
    assert removed_counts[1] == removed_counts[30] == removed_counts[32] == 0
    assert min(removed_counts[n] for n in (*range(2, 25), 31)) >= 20
    assert {row[name] for row in result for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }


def test_documents_are_shuffled_once(spark, sample_dir, capsys):
    result_df = remove_repeated_chunks(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_df_with_conflicting_columns(spark, [])).isEmpty()
