import pandas as pd
import pytest

from coursecast.llm.__main__ import main
from coursecast.llm.token_store import read_token_store
from tests.support import rows


def test_job_writes_to_given_output_paths(spark, sample_dir, tmp_path, capsys):
    store_dir = f"{tmp_path}/store"
    listing_dir = f"{tmp_path}/listing"
    main(
        [
            "stored_tokens",
            "--data-dir",
            sample_dir,
            "--output-dir",
            store_dir,
            "--save",
            listing_dir,
        ]
    )
    assert "ids_crc32" in capsys.readouterr().out
    stored_rows = rows(read_token_store(spark, store_dir), "doc_id", "n_tokens")
    assert stored_rows == rows(spark.read.parquet(listing_dir), "doc_id", "n_tokens")
    assert len(stored_rows) == len(pd.read_parquet(f"{sample_dir}/documents.parquet"))


def test_job_rejects_unsupported_options():
    with pytest.raises(SystemExit):
        main(["page_texts", "--data-dir", "corpus", "--tokenizer-file", "words.json"])
