"""Tokenize batches of texts, encoding each distinct word only once."""

import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from slotsync.llm.arrays import build_binary_column, lengths_to_offsets, flatten_bytes

CHUNKS_PER_CALL = 500
MAX_PLAIN_CHUNK_LENGTH = 256

# The leading UTF-8 byte of every whitespace character.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class WordwiseTokenizer:
    """Produces the same ids as ``tokenizers`` does on whole texts, without adding special tokens.

    A byte-level tokenizer always starts a new token at the space before a word, so texts can be
    split into chunks there and identical chunks get identical ids. Other tokenizers receive the
    texts unsplit.
    """

    def __init__(self, tokenizer_path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _build_tiktoken_encoding(self._tokenizer)

        added_tokens = self._tokenizer.get_added_tokens_decoder()
        added_tokens = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        starts_added_token = np.isin(
            np.arange(256), [content[0] for content in added_tokens.values()]
        )
        self._begins_word = ~starts_added_token & ~np.isin(
            np.arange(256), WHITESPACE_LEAD_BYTES
        )
        # tiktoken and tokenizers may classify characters of 3+ bytes with different Unicode tables.
        self._is_unusual = starts_added_token | (np.arange(256) >= 0xE0)

        # The vocabulary represents each byte as one character.
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int32)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, offsets = flatten_bytes(texts)
        if not self._merger:
            return self._encode_parts(
                data, offsets, is_plain=np.zeros(len(texts), bool)
            )
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = build_binary_column(data, chunk_offsets).dictionary_encode()
        encoded = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        text_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, offsets)
        ]
        return encoded.values.to_numpy(), text_offsets.astype(np.int64)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == 0x20) & self._begins_word[data[1:]]
        return is_word_start

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Tokenize chunks in concatenated batches for speed, then split the ids by byte offset."""
        data, offsets = flatten_bytes(chunks)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_plain = ~np.logical_or.reduceat(self._is_unusual[data], starts)
        is_plain &= sizes <= MAX_PLAIN_CHUNK_LENGTH
        continues_batch = self._word_starts(data)[starts] & (sizes > 1)
        continues_batch &= is_plain == np.roll(is_plain, 1)
        continues_batch[::CHUNKS_PER_CALL] = False

        batch_offsets = np.append(starts[~continues_batch], len(data))
        ids, _ = self._encode_parts(data, batch_offsets, is_plain[~continues_batch])
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray, is_plain: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded_parts = []
        for start, end, use_tiktoken in zip(offsets, offsets[1:], is_plain):
            text = data[start:end].tobytes().decode()
            if use_tiktoken:
                ids = self._merger.encode_ordinary(text)
            else:
                ids = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            encoded_parts.append(np.array(ids, np.uint32))
        return np.concatenate(
            [np.empty(0, np.uint32), *encoded_parts]
        ), lengths_to_offsets(list(map(len, encoded_parts)))


def _build_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding (five times faster), or None if incompatible.

    Compatible tokenizers are plain byte-level BPE models whose token ids follow the merge order.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    model = json.loads(tokenizer.to_str())["model"]
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and model["type"] == "BPE"
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens.values()
        )
    ):
        return None
    merged_ids = [model["vocab"].get(left + right) for left, right in model["merges"]]
    if None in merged_ids or merged_ids != sorted(set(merged_ids)):
        return None
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in VISIBLE_BYTES), 256)
    )
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token_id not in added_tokens
    }
    return tiktoken.Encoding(
        "", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
