"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last preserve the schema of
`documents`. Each result is materialized as Parquet before the next stage reads it, so losing an
executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.jobs import (
    SIMHASH_CONFIG,
    PACKING_CONFIG,
    MIX_CONFIG,
    build_toxicity_model,
)
from coursecast.llm.line_chunks import remove_repeated_chunks
from coursecast.llm.mixing import mix_sources
from coursecast.llm.packing import explode_pieces, pack_documents
from coursecast.llm.simhash import drop_near_duplicates
from coursecast.llm.tables import read_table
from coursecast.llm.tokenizing import Vocabulary
from coursecast.llm.toxicity import drop_toxic
from coursecast.runtime import stash


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and recompute `n_chars` for the affected documents."""
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        remove_repeated_chunks(docs).withColumn("n_chars", n_chars).select(docs.columns)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Copies keep their original id."""
    return mix_sources(docs, MIX_CONFIG)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence piece, with its token ids and source document."""
    return explode_pieces(pack_documents(docs, Vocabulary.load(), PACKING_CONFIG))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("source_mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
