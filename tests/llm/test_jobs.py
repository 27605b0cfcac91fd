"""Test the corpus jobs and the pipeline against the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from coursecast.llm import jobs
from coursecast.runtime import stash
from tests.llm.made_up import reference_token_ids
from tests.support import assert_same_table, sort_records, pairwise_auc, rows


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archive_pages, jobs.ARCHIVED_PAGES_SQL),
        (jobs.top_inner_products, jobs.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["archive_pages", "top_inner_products"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        for table_name in ("pages", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(job(spark, medium_dir).toArrow(), expected)


def test_page_texts_match_article_content(spark, medium_dir):
    expected = []
    for page_id, url, page in read(medium_dir, "pages").itertuples(index=False):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(jobs.page_texts(spark, medium_dir)) == sort_records(expected)


def test_nearest_neighbours_meet_recall_target(spark, medium_dir):
    embeddings = read(medium_dir, "embeddings")
    ids = embeddings.vec_id.to_numpy()
    matrix = np.stack(embeddings.embedding).astype(float)
    expected = {
        (ids[query_index], neighbour_id)
        for query_index in np.flatnonzero(ids % 100 == 0)
        for neighbour_id in ids[
            np.linalg.norm(matrix - matrix[query_index], axis=1).argsort()[1:11]
        ]
    }
    actual = rows(jobs.nearest_neighbours(spark, medium_dir), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_stored_tokens_match_reference_checksums(spark, sample_dir):
    expected, offset = [], 0
    for doc in read(sample_dir, "documents").sort_values("doc_id").itertuples():
        ids = reference_token_ids(doc.text)
        expected.append((doc.doc_id, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert rows(jobs.stored_tokens(spark, sample_dir)) == sort_records(expected)


def test_detects_toxicity_in_held_out_documents(spark, medium_dir):
    scores = jobs.toxicity_scores(spark, medium_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read(medium_dir, "labels"))
    assert pairwise_auc(held_out.score, held_out.toxic) > 0.9
    rejection_rates = held_out.groupby("toxic").predicted.mean()
    assert rejection_rates[0] < 0.02 and rejection_rates[1] > 0.7


def test_pipeline_applies_every_stage(spark, medium_dir, monkeypatch):
    results = [read(medium_dir, "documents")]

    def stash_and_record(df):
        stored_df = stash(df)
        results.append(stored_df.toPandas())
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "stash", stash_and_record)
    corpus_pipeline.run(spark, medium_dir)
    raw, non_toxic, trimmed, deduplicated, mixed, pieces = results

    assert all(list(stage) == list(raw) for stage in results[:-1])
    labels = read(medium_dir, "labels")
    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.3
    assert sorted(trimmed.doc_id) == sorted(non_toxic.doc_id)
    assert trimmed.n_chars.sum() < non_toxic.n_chars.sum()
    assert trimmed.n_chars.equals(trimmed.text.str.len())
    assert deduplicated.text.is_unique and 0.85 * len(trimmed) < len(
        deduplicated
    ) < len(trimmed)
    assert (
        set(mixed.doc_id) <= set(deduplicated.doc_id)
        and mixed.doc_id.value_counts().max() == 2
    )
    assert mixed.n_chars.sum() == pytest.approx(
        1.5 * deduplicated.n_chars.sum(), rel=0.05
    )
    token_counts = Counter()
    for doc in mixed.itertuples():
        token_counts[doc.doc_id] += len(reference_token_ids(doc.text)) // 4
    assert pieces.groupby("doc_id").length.sum().to_dict() == token_counts
    assert pieces.length.sum() > 0.97 * 4096 * pieces.sequence_id.nunique()
