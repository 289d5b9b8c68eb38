"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from logsieve.llm import arrays
from logsieve.llm.texts import text_or_empty

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each task clears its cache of encoded words once it exceeds this size.
CACHE_BYTES = 64 * 2**20
_ENTRY_BYTES = 140

# Latin letters, followed by punctuation that cannot start a contraction or a special token.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
_PROBE_TEXT = "Éclair's TRIAL,  trial?!\n\tÜbermaß. (x) 42"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
    ``token_ids`` as packed ``TOKEN_ID_DTYPE`` bytes. ``by_words`` encodes each distinct word only
    once per task, which is several times faster. It requires a tokenizer that lowercases, drops
    whitespace, splits letters from punctuation and uses an end-of-word suffix; others are rejected.

    Null or empty text produces one chunk containing only ``end_id``. Duplicate rows and rows with a
    null id each produce their own chunks. Other columns are ignored; empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_words and not _WordEncoder(tokenizer_json).is_faithful():
        raise ValueError(f"{tokenizer_path} cannot be applied word by word")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and every extra thread would keep its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = (_WordEncoder if by_words else _TextEncoder)(tokenizer_json)
        for batch in arrays.slice_batches(batches, most_bytes=encoder.slice_bytes):
            ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // capacity)
            text_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = arrays.ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[text_indices] - chunk_indices * capacity, capacity
            )
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "token_ids": arrays.pack(
                        ids_with_eos, arrays.lengths_to_offsets(lengths)
                    ),
                }
            )

    chunk_schema = StructType.fromDDL(
        "piece int, start long, length long, token_ids binary"
    )
    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema["doc_id"], *chunk_schema])
    )


class _TextEncoder:
    slice_bytes = arrays.SLICE_BYTES

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        return arrays.unpack(
            pa.array(self._each(texts.to_pylist()), pa.binary()), TOKEN_ID_DTYPE
        )

    def _each(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


class _WordEncoder(_TextEncoder):
    slice_bytes = 2 * 2**20

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        # The model's own cache would never be hit, and outlives the task in a reused worker.
        if hasattr(self.tokenizer.model, "_resize_cache"):
            self.tokenizer.model._resize_cache(0)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.ends_word[[*vocabulary.values()]] = [
                token.endswith(suffix) for token in vocabulary
            ]

    def is_faithful(self) -> bool:
        """Check for end-of-word tokens, and that word and full-text encoding agree on a probe."""
        expected = self._each([_PROBE_TEXT])[0]
        return (
            self.ends_word.any()
            and self.encode(pa.array([_PROBE_TEXT]))[0].tobytes() == expected
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        encoded = pc.binary_join_element_wise(
            self._recall(pc.utf8_lower(letters), self._together).fill_null(b""),
            self._recall(pc.coalesce(punctuation, words.dictionary), self._each),
            b"",
        )
        ids, offsets = arrays.unpack(encoded.take(words.indices), TOKEN_ID_DTYPE)
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _recall(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
        words = words.dictionary_encode()
        cache = self.known
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        for misses in batched(
            [word for word in distinct_words if word not in cache], 4_096
        ):
            ids = encode(list(misses))
            cache.update(zip(misses, ids))
            self.known_bytes += (
                sum(map(len, misses)) + sum(map(len, ids)) + len(misses) * _ENTRY_BYTES
            )
        return pa.array([cache[word] for word in distinct_words], pa.binary()).take(
            words.indices
        )

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode letter-only words in bulk, then split on each one's single end-of-word token."""
        lines = [" ".join(batch) for batch in batched(words, 128)]
        ids = np.frombuffer(b"".join(self._each(lines)), TOKEN_ID_DTYPE)
        offsets = np.concatenate(([0], np.flatnonzero(self.ends_word[ids]) + 1))
        return arrays.pack(ids, offsets).to_numpy(zero_copy_only=False).tolist()
