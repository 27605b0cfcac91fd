"""Encode text as serialized token ids using any Hugging Face `tokenizers` file."""

import os
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coursecast.llm.workers import BoundedCache, cache_per_worker

EncodeFn = Callable[[bytes], bytes]

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
DEFAULT_EOS_ID = 2

# Synthetic text used to detect differences between full-text and per-word encoding.
_PROBE_TEXT = " Plain words,  CAPITALS\tand Ends?!\r\n\nit's 1234 Naïveté... Слово x.y,z (unsayablest) "
# Latin and Cyrillic letters, which Unicode normalization never merges with their neighbours.
_LETTER_CODEPOINT_RANGES = (range(0x41, 0x7B), range(0xC0, 0x180), range(0x400, 0x460))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, EOS token id, and token id width in bytes."""

    definition: str
    end_id: int
    id_bytes: int

    @classmethod
    def load(
        cls, path: str | None = None, end_id: int = DEFAULT_EOS_ID
    ) -> "Vocabulary":
        """Load a tokenizer file on the driver, from `$TOKENIZER_DIR` by default."""
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = tokenizer_path.read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, 2 if max_token_id < 1 << 16 else 4)

    def on_workers(self, spark: SparkSession) -> Callable[[], EncodeFn]:
        """Return a function that tasks call to get their worker's cached `encoder`."""
        return cache_per_worker(
            spark, encoder, self.definition, self.end_id, self.id_bytes
        )


def encoder(definition: str, end_id: int, id_bytes: int) -> EncodeFn:
    """Build a function that encodes UTF-8 text as token ids followed by `end_id`.

    Ids are serialized as little-endian unsigned integers.

    A tokenizer that discards whitespace encodes each word independently of its position. Such
    tokenizers are detected with a probe text and their output is cached per word, which is several
    times faster. All others fall back to encoding the full text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model_tokenize = tokenizer.model.tokenize
    normalization_table = _build_normalization_table(tokenizer)
    letters = frozenset(map(chr, normalization_table))
    added_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(
        char for char in string.punctuation if char not in added_tokens
    )
    format_char = "H" if id_bytes == 2 else "I"

    def serialize(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{format_char}", *ids)

    def encode_full_text(text: bytes) -> bytes:
        encoding = tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return serialize(encoding.ids)

    def encode_word(word: bytes, cache: BoundedCache) -> bytes:
        text = word.decode(errors="replace")
        if letters.issuperset(text):
            return serialize(
                [
                    token.id
                    for token in model_tokenize(text.translate(normalization_table))
                ]
            )
        stripped = text.rstrip(punctuation)
        if (suffix_len := len(text) - len(stripped)) and stripped[-1:] in letters:
            return cache[word[:-suffix_len]] + cache[word[-suffix_len:]]
        return encode_full_text(word)

    encode_word_cached = BoundedCache(encode_word).__getitem__

    def encode_by_word(text: bytes) -> bytes:
        return b"".join(map(encode_word_cached, text.split()))

    probe = (_PROBE_TEXT + added_tokens).encode()
    encode = (
        encode_by_word
        if encode_by_word(probe) == encode_full_text(probe)
        else encode_full_text
    )
    eos_bytes = serialize([end_id])
    return lambda text: encode(text) + eos_bytes


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letter code points to their normalized, pre-tokenized form.

    Normalization and pre-tokenization cost far more than the model itself. Words made up entirely
    of these letters can skip both steps.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    codepoints = (
        cp
        for cp_range in _LETTER_CODEPOINT_RANGES
        for cp in cp_range
        if chr(cp).isalpha()
    )
    pre_tokenized = {cp: pre_tokenize(normalize(chr(cp))) for cp in codepoints}
    return {cp: parts[0][0] for cp, parts in pre_tokenized.items() if len(parts) == 1}
