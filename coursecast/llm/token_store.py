"""On-disk token id storage with per-document compression and a shared Zstandard dictionary.

A store is a directory containing:

- `dictionary.zdict`: trained on serialized token ids so that even short documents compress.
- `shard-*.ids`: a header with the id width and the dictionary's SHA-256, then one checksummed
  frame of little-endian ids per document, in ascending `doc_id` order within and across shards.
- `index`: a Parquet table with the file name and byte offset of each frame.

Spark commits the index last and readers open only the files it references, so orphaned files from
failed or duplicate task attempts are never read.
"""

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.llm.dictionaries import train_dictionary
from coursecast.llm.files import create_empty_dir, open_for_reading, writing
from coursecast.llm.tables import bounded_sample
from coursecast.llm.tokenizing import EncodeFn, Vocabulary
from coursecast.llm.workers import map_partitions, map_values, to_utf8_bytes
from coursecast.operators.ranking import with_running_total
from coursecast.sources.folders import Folder

DICTIONARY_FILE = "dictionary.zdict"
SHORT_TEXT_BYTES = 8192

# Shard header: format name and version, bytes per token id, and the dictionary's SHA-256.
_MAGIC = b"TOKENS1"
_HEADER_FORMAT = "<7sB32s"
_INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, frame_bytes long, "
    "n_tokens long, start_in_shard long"
)


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    vocabulary: Vocabulary,
    *,
    dictionary_bytes: int = 112 << 10,
    sample_documents: int = 3000,
    level: int = 3,
) -> None:
    """Tokenize each row's `text`, append the EOS token, and write a store to an empty directory.

    The dictionary is trained on at most `sample_documents` texts of up to `SHORT_TEXT_BYTES`, since
    longer texts benefit little from it. The sample affects only the size of the store.

    Null and empty texts are stored as a single EOS token, and long texts are not truncated. Every
    row is stored: null ids sort last, and rows sharing an id are adjacent in a deterministic order.
    Other columns are ignored. Empty input produces a valid, empty store.
    """
    uri = create_empty_dir(docs.sparkSession, store_dir)
    get_encoder = vocabulary.on_workers(docs.sparkSession)
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    samples = _sample_token_ids(texts, get_encoder, sample_documents)
    dictionary = train_dictionary(
        samples, dictionary_bytes, segment_bytes=64, level=level
    )
    with writing(uri, DICTIONARY_FILE) as stream:
        stream.write(dictionary)
    id_bytes = vocabulary.id_bytes
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, id_bytes, hashlib.sha256(dictionary).digest()
    )

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            encode = get_encoder()
            compressor = zstandard.ZstdCompressor(
                level=level,
                dict_data=zstandard.ZstdCompressionDict(dictionary),
                write_checksum=True,
                write_dict_id=False,
            )
            filename = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.ids"
            with writing(uri, filename) as stream:
                byte_offset, token_offset = stream.write(header), 0
                for _, doc_id, text in shard_rows:
                    ids = encode(text)
                    frame_bytes = stream.write(compressor.compress(ids))
                    yield doc_id, shard, filename, byte_offset, frame_bytes, len(
                        ids
                    ) // id_bytes, token_offset
                    byte_offset += frame_bytes
                    token_offset += len(ids) // id_bytes

    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    partitioned = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
        *sort_keys
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).select(
        F.spark_partition_id(), "doc_id", "text"
    )
    map_partitions(shards, write_shard, _INDEX_SCHEMA).write.parquet(
        f"{store_dir}/index"
    )


def _sample_token_ids(
    texts: DataFrame, get_encoder: Callable[[], EncodeFn], limit: int
) -> list[bytes]:
    short_texts = texts.where(F.length("text") <= SHORT_TEXT_BYTES)
    sample = bounded_sample(
        short_texts, texts.count(), limit, F.xxhash64("doc_id", "text")
    )
    repartitioned = sample.repartition(
        texts.sparkSession.sparkContext.defaultParallelism
    )
    encoded = repartitioned.select(
        map_values(lambda text: get_encoder()(text), "binary", "text")
    )
    return sorted(bytes(row[0]) for row in encoded.collect())


def read_token_store(
    spark: SparkSession, store_dir: str, only: Column | None = None
) -> DataFrame:
    """Read a token store into a DataFrame of `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset within the whole store, and `ids` holds little-endian
    unsigned 32-bit integers. `only` is a predicate on `doc_id` that is pushed down to the index,
    so only matching frames are decompressed. The read fails if a frame is corrupt or a shard was
    written with a different dictionary.
    """
    uri = Folder(spark, store_dir).uri
    with open_for_reading(f"{uri}/{DICTIONARY_FILE}") as stream:
        dictionary = stream.read()
    expected_digest = hashlib.sha256(dictionary).digest()

    def read_frames(rows: Iterator[tuple]) -> Iterator[tuple]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for filename, frames in groupby(rows, itemgetter(0)):
            with open_for_reading(f"{uri}/{filename}") as stream:
                header = stream.read(struct.calcsize(_HEADER_FORMAT))
                magic, id_bytes, header_digest = struct.unpack(_HEADER_FORMAT, header)
                if (magic, header_digest) != (_MAGIC, expected_digest):
                    raise ValueError(
                        f"{filename} was not written with the store's dictionary"
                    )
                for _, byte_offset, frame_bytes, doc_id, token_offset in frames:
                    stream.seek(byte_offset)
                    decompressed = decompressor.decompress(stream.read(frame_bytes))
                    ids = np.frombuffer(decompressed, f"<u{id_bytes}")
                    yield doc_id, token_offset, len(ids), ids.astype("<u4").tobytes()

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")
    shard_sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_offsets = with_running_total(
        shard_sizes, [], ["shard"], F.col("tokens")
    ).select("shard", "before")
    max_shard_id = shard_offsets.agg(F.max("shard")).first()[0] or 0
    token_offset = F.col("before") + F.col("start_in_shard")
    selected_frames = (
        (index if only is None else index.where(only))
        .join(shard_offsets, "shard")
        .repartitionById(max_shard_id + 1, "shard")
        .sortWithinPartitions("offset")
        .select("file", "offset", "frame_bytes", "doc_id", token_offset)
    )
    return map_partitions(
        selected_frames,
        read_frames,
        "doc_id long, start long, n_tokens long, ids binary",
    )
