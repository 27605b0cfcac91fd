import shutil
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursecast.llm.token_store import (
    DICTIONARY_FILE,
    read_token_store,
    write_token_store,
)
from coursecast.llm.tokenizing import Vocabulary
from tests.llm.made_up import (
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    reference_token_ids,
    prose,
)
from tests.support import LARGE_SCALE_CONF, sort_records, rows, spark_settings

SHORT_DOCS = [(n, f"{prose(n % 5, 30)} {prose(n, 4)}", "a") for n in range(300, 0, -1)]
DOCS = SHORT_DOCS + make_edge_case_documents()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    with spark_settings(spark, LARGE_SCALE_CONF):
        write_token_store(
            make_df_with_conflicting_columns(spark, DOCS),
            str(store_dir),
            Vocabulary.load(),
        )
    # Simulate an orphaned shard from a failed task; the index does not reference it.
    (store_dir / "shard-000000-lost.ids").write_bytes(b"half a shard")
    return store_dir


def test_token_ids_round_trip_in_doc_id_order(spark, store):
    stored = sorted(
        read_token_store(spark, str(store)).collect(), key=lambda row: row.start
    )
    doc_ids = [row.doc_id for row in stored]
    assert len(list(store.glob("shard-*"))) > 3
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert sort_records((row.doc_id, row.ids) for row in stored) == sort_records(
        (doc_id, reference_token_ids(text)) for doc_id, text, _ in DOCS
    )


def test_single_document_read_skips_other_shards(spark, store, tmp_path):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    target_file = spark.read.parquet(f"{store}/index").where("doc_id = 1").first().file
    for shard in store_copy.glob("shard-*"):
        if shard.name != target_file:
            shard.write_bytes(b"")
    result_df = read_token_store(spark, str(store_copy), only=F.col("doc_id") == 1)
    assert rows(result_df, "start", "ids") == [
        (len(reference_token_ids("one")) // 4, reference_token_ids(SHORT_DOCS[-1][1]))
    ]


def test_dictionary_improves_compression_of_short_documents(spark, store):
    index_df = spark.read.parquet(f"{store}/index").where("doc_id BETWEEN 1 AND 300")
    uint16_ids = [
        np.frombuffer(reference_token_ids(text), "<u4").astype("<u2")
        for _, text, _ in SHORT_DOCS
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(ids.tobytes())) for ids in uint16_ids
    )
    assert index_df.agg(F.sum("frame_bytes")).first()[0] < size_without_dictionary / 2


def test_mismatched_dictionary_raises(spark, store, tmp_path):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    (store_copy / DICTIONARY_FILE).write_bytes(bytes(100))
    with pytest.raises(
        PySparkException, match="not written with the store's dictionary"
    ):
        read_token_store(spark, str(store_copy)).collect()


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_df_with_conflicting_columns(spark, []), str(tmp_path), Vocabulary.load()
    )
    assert read_token_store(spark, str(tmp_path)).isEmpty()
