"""Small synthetic corpora for the tests."""

import os
import random
import struct
from functools import cache

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursecast.operators.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row spans score size copies fingerprint root ids start shard payload _salt".split()


def prose(seed, words):
    rng = random.Random(seed)
    syllables = "ba co de fi gu ha je ki lo mu na pe ri sa to vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def make_edge_case_documents():
    """Return rows covering nulls in every column, empty and long texts, duplicates, and an id with two texts."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c", "b"),
        (9004, "Größe\xa0ΣΟΦΟΣ 漢字 😀 é <|endoftext|> it's", "é"),
        (9005, prose("long", 70_000), "b"),
        (9006, prose("repeated", 40), "a"),
        (9006, prose("repeated", 40), "a"),
        (9007, prose("first of two", 30), "a"),
        (9007, prose("second of two", 35), "a"),
        (None, prose("unnamed", 25), None),
        (None, None, None),
        (-(2**62), "one", "B"),
    ]


def make_df_with_conflicting_columns(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a three-partition DataFrame with extra columns that collide with internal column names."""
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return create_local_df(spark, rows, schema).repartition(3).withColumns(extra_cols)


@cache
def tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(text, name="word_bpe_49k.json"):
    """Encode text directly with the tokenizer and pack its ids plus the EOS id as uint32 values."""
    ids = [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]
    return struct.pack(f"<{len(ids)}I", *ids)
