"""Zstandard compression dictionary training."""

import zstandard

# Prefix that ensures a raw-content dictionary is never empty and never starts with the magic
# number of a trained dictionary.
_RAW_CONTENT_START = bytes(8)


def train_dictionary(
    samples: list[bytes], max_bytes: int, segment_bytes: int, level: int
) -> bytes:
    """Train a dictionary of at most `max_bytes` from the samples' most representative segments.

    Training fails if the samples are too few or too short. In that case, fall back to a
    raw-content dictionary of the concatenated samples.
    """
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, samples, k=segment_bytes, d=6, level=level, split_point=1.0
        )
    except zstandard.ZstdError:
        return (_RAW_CONTENT_START + b"".join(samples))[:max_bytes]
    return dictionary.as_bytes()
