import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from logsieve.llm import packing, queries, tokens
from logsieve.llm.packing import EvolutionConfig, Island, assemble_sequences, pack
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import frame, sort_rows, rows

LENGTHS_SCHEMA = {"doc_id": "bigint", "length": "bigint"}


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(
    records: list[tuple], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sort_rows(chunks)


def get_validated_bin_loads(packed, capacity: int) -> list[int]:
    loads = Counter()
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length or 0
    assert all(load <= capacity for load in loads.values())
    return list(loads.values())


def generate_triplet_sizes(num_bins: int) -> list[int]:
    """Generate sizes that exactly fill ``num_bins`` bins of 1,000 but are hard to pack greedily."""
    rng, sizes = random.Random(1), []
    for _ in range(num_bins):
        large = rng.randint(380, 490)
        small = rng.randint(250, (1_000 - large) // 2)
        sizes += [large, small, 1_000 - large - small]
    return sizes


def test_query_packs_token_ids_into_minimum_number_of_sequences(spark, corpus_dir):
    packed = queries.packed_pieces(spark, corpus_dir).toArrow()
    records = read_rows(corpus_dir, "documents", "doc_id", "text")
    chunks = reference_chunks(records, get_tokenizer_path(), 4_096)
    expected = sort_rows((*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks)
    assert rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    loads = get_validated_bin_loads(packed, 4_096)
    assert len(loads) == -(-sum(loads) // 4_096)


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, name, by_words):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 3_000)
    rng = random.Random(1)
    parts = [
        *"It 's 'll ' ΟΔΟΣ İ ß ﬁ 12 ?! 🙂 <|endoftext|> <|ENDOFTEXT|> e".split(),
        "\u0301",
    ]
    parts += [*" " * 4, *"\t\n\v\f\r\x1c\x85\xa0\u2003\u200b\0"]
    records = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for n in range(300)
    ]
    records += [
        (code, f"A{chr(code)} {chr(code)}b. a{chr(code)}!") for code in range(0x250)
    ]
    df = with_conflicting_columns(documents(spark, records))
    chunks_df = tokens.tokenize_and_chunk(
        df, get_tokenizer_path(name), capacity=16, end_id=1, by_words=by_words
    )
    assert rows(chunks_df) == reference_chunks(records, get_tokenizer_path(name), 16)


def test_by_words_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokens.tokenize_and_chunk(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 16, 1, True
        )


def test_crossover_injects_donor_bins_and_unassigns_displaced_items():
    island = Island(np.array([6, 4, 3, 3, 2]), 10, np.random.default_rng(1))
    receiver = np.array([0, 1, 0, 1, 2])
    donor = np.array([0, 0, 1, 1, 1])
    child = island.cross(receiver, donor)
    assert child.tolist() == [3, 3, -1, -1, 2]
    assert island.loads(island.best_fit(child, blur=0)).tolist() == [8, 10]


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(40)
    greedy = Island(np.array(sizes), 1_000, np.random.default_rng(1))
    greedy.found(1)
    df = frame(spark, LENGTHS_SCHEMA, enumerate(sizes))
    loads = get_validated_bin_loads(
        pack(df, 1_000, EvolutionConfig(children_per_epoch=1_000)), 1_000
    )
    assert sum(loads) == 40_000
    assert len(loads) <= 42 < greedy.cost(greedy.packings[0])[0]


def test_ring_migration_copies_only_best_individual_to_next_island(spark):
    schema = {"island": "int", "rank": "int", "name": "string"}
    population_df = frame(spark, schema, [(0, 0, "a"), (0, 1, "b"), (2, 0, "c")])
    migrated = rows(packing._migrate(population_df, islands=3), "island", "name")
    assert migrated == [(0, "a"), (0, "b"), (0, "c"), (1, "a"), (2, "c")]


def test_packs_edge_case_rows_once_and_deterministically_across_partitions(spark):
    records = [(1, 50)] * 40 + [
        (None, 100),
        (2, 0),
        (3, None),
        *enumerate(range(1, 100)),
    ]
    df = with_conflicting_columns(frame(spark, LENGTHS_SCHEMA, records))
    packed_df, rerun_df = (
        pack(
            df.withColumn("offset", lit("old")),
            100,
            EvolutionConfig(district_pieces=40),
        )
        for _ in range(2)
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == rows(df)
    assert rows(packed_df) == rows(rerun_df)
    get_validated_bin_loads(packed_df, 100)


def test_rejects_out_of_range_chunk_lengths(spark):
    with pytest.raises(ValueError, match="2 lengths"):
        pack(frame(spark, LENGTHS_SCHEMA, [(1, 101), (2, -1), (3, 100)]), 100)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    df = documents(
        spark, [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(20)]
    )
    packed_df = pack(
        tokens.tokenize_and_chunk(df, get_tokenizer_path(), 64, end_id=1), 64
    )
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "token_ids"))
    chunks = rows(packed_df, "sequence_id", "offset", "token_ids")
    assert all(
        sequences[seq_id][4 * offset :].startswith(ids)
        for seq_id, offset, ids in chunks
    )
    assert sum(map(len, sequences.values())) == sum(len(ids) for *_, ids in chunks)
