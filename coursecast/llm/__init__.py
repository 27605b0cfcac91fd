"""Operators that turn web pages and documents into training data for language models.

| Module | What it does |
| --- | --- |
| `warc` | Writes web archives with revisit records, and reads them in parallel byte ranges |
| `main_text` | Extracts the main content from a page's HTML |
| `toxicity` | Scores texts by how well they compress with toxic and non-toxic dictionaries |
| `line_chunks` | Deduplicates chunks of consecutive lines across the corpus |
| `simhash` | Groups near-duplicate documents |
| `mixing` | Upsamples and downsamples documents to match target source weights |
| `packing` | Packs token ids into sequences with balanced attention cost |
| `token_store` | Stores compressed token ids with random access by document |
| `mtree` | Runs exact maximum inner product search |
| `hnsw` | Runs approximate nearest neighbour search |

`jobs` applies each operator to the tables in an input directory. Executors need `zstandard`,
`xxhash` and `tokenizers`.
"""
