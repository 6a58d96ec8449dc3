"""Executor-side text cleaning for Arrow batches, equivalent to `text.clean_text`.

This module is pickled by value and shipped to the executors with each job, so it must not import
anything else from the package.
"""

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The second alternative captures and preserves text after an unclosed "<", keeping matching linear.
_TAG_OR_UNCLOSED_TAG = re.compile(r"<(?:[^>]++>|([^>]*+)\Z)")
_NEITHER_ASCII_NOR_SPACE = re.compile(r"[^\x00-\x7F](?<!\s)")
_LOWERCASE = bytes(range(256)).lower()
_UNWANTED_ASCII = bytes(
    n for n in range(128) if not (chr(n).isalpha() or chr(n).isspace())
)


def clean(texts: pa.Array) -> pa.Array:
    """Normalize texts to lowercase ASCII letters and whitespace. Input must not contain nulls."""
    # Read as bytes because Spark strings can contain malformed UTF-8.
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pa.array([_clean_text(text) for text in raw_texts], texts.type)


def _clean_text(raw_text: bytes) -> str:
    text = raw_text.decode(errors="replace")
    if "<" in text:
        text = _TAG_OR_UNCLOSED_TAG.sub(r"\1", text)
    if not text.isascii():
        text = _NEITHER_ASCII_NOR_SPACE.sub("", text)
    return text.encode().translate(_LOWERCASE, _UNWANTED_ASCII).decode().strip()
