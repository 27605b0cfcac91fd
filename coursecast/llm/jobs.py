"""Jobs that run the corpus operators with production settings on an input directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.hnsw import build_hnsw, search_hnsw
from coursecast.llm.line_chunks import remove_repeated_chunks
from coursecast.llm.main_text import extract_main_text
from coursecast.llm.mixing import MixConfig, plan_mix
from coursecast.llm.mtree import build_mtree, search_mtree
from coursecast.llm.packing import PackingConfig, explode_pieces, pack_documents
from coursecast.llm.simhash import SimHashConfig, find_near_duplicate_groups
from coursecast.llm.tables import read_table
from coursecast.llm.token_store import read_token_store, write_token_store
from coursecast.llm.tokenizing import Vocabulary
from coursecast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from coursecast.llm.warc import list_payloads, read_warc, write_warc
from coursecast.runtime import new_scratch_path

SIMHASH_CONFIG = SimHashConfig(shingle_words=4, radius=4)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
PACKING_CONFIG = PackingConfig(capacity=4096)

# Unoptimized DuckDB reference queries for `archive_pages` and `top_inner_products`.
ARCHIVED_PAGES_SQL = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    responses AS (
        SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id)
                  AS response_id
        FROM payloads
    )
    SELECT page_id, strlen(payload)::BIGINT AS payload_bytes, sha1(payload) AS payload_digest,
           if(response_id = page_id, 'response', 'revisit') AS record_type,
           nullif(response_id, page_id) AS refers_to
    FROM responses
"""
TOP_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and return each record's payload metadata.

    Without `output_dir`, the files are temporary and last only for the Spark application.
    """
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return list_payloads(read_warc(spark, archive_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout split excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on `docs` with the non-holdout labels in `data_dir`."""
    return train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping first occurrences, and report the removed spans."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    return explode_pieces(
        pack_documents(docs, Vocabulary.load(tokenizer_file), PACKING_CONFIG)
    ).drop("ids")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a token store, read it back, and checksum each document.

    Without `output_dir`, the store is temporary and lasts only for the Spark application.
    """
    store_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, store_dir, Vocabulary.load(tokenizer_file))
    tokens_df = read_token_store(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 other vectors by inner product for every 50th `vec_id`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_mtree(
        build_mtree(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours with HNSW for every 100th `vec_id`."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_hnsw(
        build_hnsw(vectors), vectors.where(F.col("vec_id") % 100 == 0), k=10
    )
