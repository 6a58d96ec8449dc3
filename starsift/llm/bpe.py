"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer file."""

import heapq
import json
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.pretokens import PreTokenizer
from starsift.llm.support.workers import Columns, decoded, map_texts, map_wrapped

# Memory budget per Python worker for caching the token ids of pre-tokens.
MAX_CACHED_BYTES = 48 * 2**20

_BYTES_PER_CACHE_ENTRY = 150
_PACKED_ID = np.dtype("<u4")
_NO_SYMBOL = -1


class BytePairCodec:
    """BPE encoder and decoder whose output matches the `tokenizers` library.

    No BOS or EOS token is added. Special tokens that appear in the text are encoded as their ids.
    """

    def __init__(self, config: dict):
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("Only plain BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} is not supported")
        self.pre_tokenizer = PreTokenizer.from_config(config)

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = [vocab[character] for character in alphabet]
        self._last_byte_ids = [vocab[character + word_suffix] for character in alphabet]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]

        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        self._separator = b"" if decoder else b" "
        self._strings = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in self._specials
        } | {token_id: special.encode() for special, token_id in self._specials.items()}

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a tokenizer JSON file on the driver. Executors do not need access to the file."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text into token ids, as little-endian unsigned 32-bit integers."""
        packed = map(self._packed_ids.__getitem__, self.pre_tokenizer.split(text))
        return np.frombuffer(b"".join(packed), _PACKED_ID)

    def decode(self, token_ids: Sequence[int]) -> str:
        """Decode token ids into a string, skipping null and unknown ids.

        A tokenizer with a byte-level decoder restores the text. One without a decoder returns the
        raw vocabulary tokens, separated by spaces.
        """
        return decoded(
            self._separator.join(filter(None, map(self._strings.get, token_ids)))
        )

    def merge(self, pre_token: str) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids, in O(n log n) time.

        The symbols form a doubly linked list, and a heap holds every mergeable adjacent pair,
        ordered by rank and then position. An entry is skipped as stale if either of its symbols
        has been merged since it was pushed.
        """
        if pre_token in self._specials:
            return [self._specials[pre_token]]
        data = pre_token.encode()
        get_rank = self._ranks.get
        # A single sentinel terminates both ends of the list, since index -1 also points to it.
        symbols = [self._byte_ids[byte] for byte in data]
        symbols[-1:] = self._last_byte_ids[data[-1]], _NO_SYMBOL
        prev_links = list(range(-1, len(data)))
        next_links = list(range(1, len(data) + 1))
        ranks = map(get_rank, pairwise(symbols))
        heap = [
            (rank, position) for position, rank in enumerate(ranks) if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, position = heapq.heappop(heap)
            left, right, merged = self._merges[rank]
            right_pos = next_links[position]
            if symbols[position] != left or symbols[right_pos] != right:
                continue
            symbols[position], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[position]
            next_pos = next_links[right_pos]
            next_links[position], prev_links[next_pos] = next_pos, position
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heapq.heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heapq.heappush(heap, (rank, position))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank for rank, (left, right, _) in enumerate(self._merges)
        }

    @cached_property
    def _packed_ids(self) -> "_MergeCache":
        return _MergeCache(self)


class _MergeCache(dict):
    """Cache of packed token ids, keyed by pre-token.

    Evicts the newest half when full, since frequent words tend to be cached first.
    """

    def __init__(self, codec: BytePairCodec):
        self._codec = codec
        self._n_bytes = 0

    def __missing__(self, pre_token: str) -> bytes:
        if self._n_bytes > MAX_CACHED_BYTES:
            while self._n_bytes > MAX_CACHED_BYTES // 2:
                self._n_bytes -= _cache_entry_size(*self.popitem())
        ids = self._codec.merge(pre_token)
        packed = self[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        self._n_bytes += _cache_entry_size(pre_token, packed)
        return packed


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning the `keep` columns, `n_tokens` and `token_ids`.

    The ids are an array or, if `packed`, binary that a training data loader can memory-map: four
    bytes per id, little-endian. `round_trip` adds `decoded`, the text decoded from the ids. Null
    or empty text produces no tokens. Does not shuffle.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: list[bytes]) -> Columns:
        ids = [codec_bc.value.encode(decoded(text)) for text in texts]
        columns = [
            list(map(len, ids)),
            [i.tobytes() if packed else i.view("<i4") for i in ids],
        ]
        if round_trip:
            columns.append([codec_bc.value.decode(i.tolist()) for i in ids])
        return columns

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        docs, encode_batch, f"{schema}, decoded string" if round_trip else schema, keep
    )


def decode_documents(
    encoded: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array `token_ids`, returning the `keep` columns and `text`.

    `text` is null where `token_ids` is null.
    """
    codec_bc = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(ids: bytes | list[int] | None) -> str | None:
        if isinstance(ids, bytes):
            ids = np.frombuffer(ids, _PACKED_ID).tolist()
        return None if ids is None else codec_bc.value.decode(ids)

    def decode_batch(sequences: list) -> Columns:
        return [list(map(decode, sequences))]

    return map_wrapped(
        encoded, F.struct(*keep), [F.col("token_ids")], decode_batch, "text string"
    )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 as is, the rest from U+0100 upward."""
    fallbacks = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(0x100))
    ]


def _cache_entry_size(pre_token: str, packed: bytes) -> int:
    return _BYTES_PER_CACHE_ENTRY + len(pre_token) + len(packed)
