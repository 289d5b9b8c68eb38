"""Build word shingle sets and the prefixes used for prefix filtering in similarity joins.

With all shingles globally ordered by ascending frequency, two sets with enough overlap must share a
shingle in their prefixes: see Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (WWW 2008). Most texts have only unique shingles in their prefix and need no comparison.

A shingle is a 64-bit hash. Frequencies are counted by its leading bits, called its token. Token
collisions only overestimate frequencies, which adds comparisons but causes no false negatives.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from logsieve.llm import arrays
from logsieve.llm.texts import integer_divide

# Approximate size of the text blocks used to count tokens and to join the global counts back.
BLOCK_BYTES = 4 * 2**20

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)

# A token consists of its bucket id followed by this many stored bits.
_STORED_BITS = 32
_TOKEN_COUNTS_SCHEMA = "bucket long, block long, tokens binary, counts binary"
_PROFILE_SCHEMA = "text_id long, size long, shared long, commonness double, prefix array<long>, shingles binary"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    words, word_offsets = arrays.hash_words(texts, _NORMALIZATION_TABLE)
    n_words = np.diff(word_offsets)
    padded_lengths = np.maximum(n_words, width)
    starts = arrays.lengths_to_offsets(padded_lengths)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.ranges(starts[:-1], n_words)] = words
    counts = np.where(n_words > 0, padded_lengths - width + 1, 0)
    shingles = arrays.mix64(
        arrays.hash_ngrams(padded, width)[arrays.ranges(starts[:-1], counts)]
    )

    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], arrays.lengths_to_offsets(is_first)[offsets]


def profile_texts(
    texts: DataFrame, width: int, threshold_percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the shingle set ``size`` and prefix for each of the materialized, distinct ``texts``.

    ``shared`` counts the shingles that also occur in other texts. If there are enough to reach
    ``threshold_percent`` similarity, ``prefix`` holds the rarest shared tokens, ``shingles`` the
    full set, and ``commonness`` its mean log frequency. Otherwise the first two are empty.

    Frequencies are counted across all texts. Each block pre-aggregates its counts to emit each
    token once, and receives global counts only for tokens that occur more than once in the corpus.
    """
    n_texts, total_bytes = texts.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    n_blocks = total_bytes // block_bytes + 1
    shift = 64 - _STORED_BITS - (n_blocks - 1).bit_length()
    block = integer_divide(col("text_id"), n_texts // n_blocks + 1).alias("block")

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(arrays.run_offsets(batch["block"].to_numpy())):
                yield _tally(batch.slice(start, end - start), width, shift)

    def profile_block(block_texts: pa.Table, global_counts: pa.Table) -> pa.Table:
        shared_tokens, frequencies = _build_frequency_lookup(global_counts)
        profiles = []
        for batch in arrays.slice_batches(block_texts.to_batches()):
            shingles, offsets = build_shingle_sets(batch["text"], width)
            tokens = (shingles >> shift).view(np.int64)
            indices = np.searchsorted(shared_tokens, tokens)
            counts = np.where(shared_tokens[indices] == tokens, frequencies[indices], 1)
            profiles.append(
                _build_profile_table(
                    batch["text_id"],
                    shingles,
                    offsets,
                    tokens,
                    counts,
                    threshold_percent,
                )
            )
        return pa.concat_tables(profiles)

    partial_counts = texts.select(block, "text").mapInArrow(
        count_tokens, _TOKEN_COUNTS_SCHEMA
    )
    global_counts = partial_counts.groupBy("bucket").applyInArrow(
        _sum_token_counts, _TOKEN_COUNTS_SCHEMA
    )
    blocks = texts.select(block, "text_id", "text").groupBy("block")
    return blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        profile_block, _PROFILE_SCHEMA
    )


def _tally(block: pa.RecordBatch, width: int, shift: int) -> pa.RecordBatch:
    """Count each token's document frequency within a block, packed into one row per bucket."""
    shingle_sets = [
        build_shingle_sets(batch["text"], width)[0]
        for batch in arrays.slice_batches([block])
    ]
    tokens = np.sort(np.concatenate(shingle_sets) >> shift).view(np.int64)
    run_offsets = arrays.run_offsets(tokens)
    tokens = tokens[run_offsets[:-1]]
    buckets = tokens >> _STORED_BITS
    row_offsets = arrays.run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[row_offsets[:-1]],
            "block": np.full(len(row_offsets) - 1, block["block"][0].as_py()),
            "tokens": arrays.pack(tokens.astype(np.uint32), row_offsets),
            "counts": arrays.pack(np.diff(run_offsets).astype(np.uint32), row_offsets),
        }
    )


def _sum_token_counts(bucket: pa.Table) -> pa.Table:
    """Replace each row's partial counts with global counts, dropping tokens that occur once."""
    tokens, offsets = arrays.unpack(bucket["tokens"], np.uint32)
    counts, _ = arrays.unpack(bucket["counts"], np.uint32)
    sorted_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    run_offsets = arrays.run_offsets(sorted_keys >> 32)
    sums = np.minimum(
        np.diff(arrays.lengths_to_offsets(counts[order])[run_offsets]), 2**32 - 1
    )
    global_counts = np.empty_like(counts)
    global_counts[order] = np.repeat(sums, np.diff(run_offsets))
    is_shared = global_counts > 1
    row_offsets = arrays.lengths_to_offsets(is_shared)[offsets]
    columns = {
        "bucket": bucket["bucket"],
        "block": bucket["block"],
        "tokens": arrays.pack(tokens[is_shared], row_offsets),
        "counts": arrays.pack(global_counts[is_shared], row_offsets),
    }
    return pa.table(columns).filter(np.diff(row_offsets) > 0)


def _build_frequency_lookup(global_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a block's global counts into sorted tokens and counts, ending in a max sentinel."""
    low_bits, offsets = arrays.unpack(global_counts["tokens"], np.uint32)
    tokens = (
        np.repeat(global_counts["bucket"].to_numpy() << _STORED_BITS, np.diff(offsets))
        | low_bits
    )
    order = np.argsort(tokens)
    counts = arrays.unpack(global_counts["counts"], np.uint32)[0][order]
    return np.append(tokens[order], np.iinfo(np.int64).max), np.append(counts, 1)


def _build_profile_table(
    text_ids: pa.Array,
    shingles: np.ndarray,
    offsets: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    threshold_percent: int,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_shared = np.diff(arrays.lengths_to_offsets(counts > 1)[offsets])
    min_overlap = np.maximum(-(-sizes * threshold_percent // 100), 1)
    prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0)
    mean_log_frequency = np.zeros(len(sizes))
    prefixes = [tokens[:0]]
    for row in np.flatnonzero(prefix_lengths):
        text_slice = slice(offsets[row], offsets[row + 1])
        rarest_shared = np.argsort(counts[text_slice], kind="stable")[
            sizes[row] - n_shared[row] :
        ]
        prefixes.append(tokens[text_slice][rarest_shared[: prefix_lengths[row]]])
        mean_log_frequency[row] = np.log(counts[text_slice]).mean()
    candidate_sizes = np.where(prefix_lengths > 0, sizes, 0)
    candidate_shingles = shingles[arrays.ranges(offsets[:-1], candidate_sizes)]
    return pa.table(
        {
            "text_id": text_ids,
            "size": sizes,
            "shared": n_shared,
            "commonness": mean_log_frequency,
            "prefix": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(prefix_lengths), np.concat(prefixes)
            ),
            "shingles": arrays.pack(
                candidate_shingles, arrays.lengths_to_offsets(candidate_sizes)
            ),
        }
    )
