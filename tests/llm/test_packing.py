"""Sequence packing preserves every token in order and chooses minimum-cost cut points."""

import zlib
from dataclasses import replace
from functools import cache
from itertools import accumulate, groupby, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import jobs, tokens
from orderloom.llm.packing import (
    CutPlanner,
    PackingConfig,
    pack_documents,
    pack_sequences,
)
from tests.helpers import dicts, get_final_plan, read_table, collect_tuples
from tests.llm.helpers import documents, generate_text

FRAGMENTS = [*"aZ9 .,!'\n\r\t\x00\x1c\x85é  　😀<", "  ", "\n\n", "'s", "<|endoftext|>"]


@cache
def definition() -> str:
    return Path(jobs.find_tokenizer_file()).read_text("utf-8")


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(definition())


def get_token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = tokens.encoder_for(definition()).encode(pa.array(texts))
    actual = [
        encoded.ids[start:end].tolist() for start, end in pairwise(encoded.text_offsets)
    ]
    assert actual == [get_token_ids(text) for text in texts]


def test_full_word_cache_and_small_batches_do_not_change_token_ids(monkeypatch):
    rng = Random(0)
    texts = [generate_text(rng, 200) for _ in range(5)]
    baseline = tokens.WordEncoder(definition()).encode(pa.array(texts))
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 50)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 3000)
    batched = tokens.WordEncoder(definition()).encode(pa.array(texts))
    assert batched.ids.tolist() == [
        token for text in texts for token in get_token_ids(text)
    ]
    assert batched.text_offsets.tolist() == baseline.text_offsets.tolist()
    assert batched.sentence_starts.tolist() == baseline.sentence_starts.tolist()


def test_rejects_non_byte_level_tokenizer():
    tokenizer_path = Path(jobs.find_tokenizer_file()).with_name("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        tokens.WordEncoder(tokenizer_path.read_text("utf-8"))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_cut_planner_cost_matches_quadratic_dp(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    window = 20
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(start: int, end: int) -> int:
        return window - (end - start) + penalties[end]

    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + cost(start, end)
            for start in min_cost
            if end - start <= window
        )
    batch_planner, incremental_planner, cuts = (
        CutPlanner(window),
        CutPlanner(window),
        [0],
    )
    batch_planner.extend(positions[1:], list(penalties.values())[1:])
    for position in positions[1:]:
        incremental_planner.extend([position], [penalties[position]])
        cuts += incremental_planner.settled(is_done=position == positions[-1])[1:]
    assert cuts == batch_planner.settled(is_done=True)
    assert all(0 < end - start <= window for start, end in pairwise(cuts))
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert sum(cost(*pair) for pair in pairwise(cuts)) == min_cost[positions[-1]]


def test_sequences_preserve_document_and_token_order(spark):
    rng = Random(2)
    texts = [
        (i * 2**40, generate_text(rng, rng.randint(1, 90))) for i in range(-60, 60)
    ]
    texts += [(None, "no id"), (1, None), (2, ""), (3, "b"), (3, "a"), (3, "a")]
    texts += [(4, "endless " * 3000), (5, "x" * 5000), (6, generate_text(rng, 100_000))]
    config = PackingConfig(end_id=1, window=64, shard_bytes=10_000, stretch_bytes=4000)
    result = pack_documents(documents(spark, texts), jobs.find_tokenizer_file(), config)
    pieces = dicts(result.orderBy("sequence_id", "offset"))

    ordered = sorted(
        texts, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected = [
        (doc_id, position, len(ids), token)
        for doc_id, text in ordered
        for ids in [[*get_token_ids(text), 1]]
        for position, token in enumerate(ids)
    ]
    assert expected == [
        (piece["doc_id"], position, piece["doc_tokens"], token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ]
    for _, group in groupby(pieces, lambda piece: piece["sequence_id"]):
        sequence = list(group)
        offsets = [0, *accumulate(piece["length"] for piece in sequence)]
        assert [piece["offset"] for piece in sequence] == offsets[:-1]
        assert offsets[-1] == sequence[0]["sequence_tokens"] <= 64

    repartitioned = documents(spark, texts).repartition(5)
    single_batch_config = replace(config, stretch_bytes=10**9)
    repacked = pack_documents(
        repartitioned, jobs.find_tokenizer_file(), single_batch_config
    )
    assert dicts(repacked.orderBy("sequence_id", "offset")) == pieces


def test_padded_sequences_match_pieces_with_single_shuffle(spark):
    rng, pad_id = Random(3), -100
    texts = [(doc_id, generate_text(rng, rng.randint(1, 60))) for doc_id in range(40)]
    texts += [
        (None, "no id"),
        (41, None),
        (42, ""),
        (42, ""),
        (43, generate_text(rng, 5000)),
    ]
    docs = documents(spark, texts)
    config = PackingConfig(1, window=64, shard_bytes=2000)
    pieces = pack_documents(docs, jobs.find_tokenizer_file(), config).orderBy(
        "sequence_id", "offset"
    )
    expected = {}
    for sequence_id, group in groupby(
        dicts(pieces), lambda piece: piece["sequence_id"]
    ):
        sequence = list(group)
        ids = np.frombuffer(
            b"".join(piece["ids"] for piece in sequence), "<u4"
        ).tolist()
        expected[sequence_id] = {
            "sequence_id": sequence_id,
            "sequence_tokens": len(ids),
            "input_ids": ids + [pad_id] * (64 - len(ids)),
            "pieces": [
                {n: p[n] for n in ("doc_id", "start", "offset", "length")}
                for p in sequence
            ],
        }
    sequences = pack_sequences(docs, jobs.find_tokenizer_file(), config, pad_id)
    assert sorted(dicts(sequences), key=lambda row: row["sequence_id"]) == list(
        expected.values()
    )
    assert {row["input_ids"][-1] == pad_id for row in expected.values()} == {
        True,
        False,
    }
    assert get_final_plan(sequences).count("Exchange") == 1


@pytest.mark.parametrize(("penalty", "lengths"), [(0, [7, 3, 4, 6]), (50, [7, 7, 6])])
def test_sentence_penalty_trades_off_padding_against_splitting(spark, penalty, lengths):
    docs = documents(spark, enumerate(["a b. c d.", "e f. g h.", "i j k l."]))
    config = PackingConfig(end_id=1, window=10, sentence_penalty=penalty)
    pieces = pack_documents(docs, jobs.find_tokenizer_file(), config).orderBy(
        "doc_id", "start"
    )
    assert [length for (length,) in collect_tuples(pieces, "length")] == lengths


def test_job_produces_expected_token_ids_with_little_padding(spark, sample_tables):
    ids = {
        d["doc_id"]: [*get_token_ids(d["text"]), 1]
        for d in read_table(sample_tables, "documents")
    }
    pieces = dicts(jobs.packed_pieces(spark, sample_tables))
    for piece in pieces:
        expected_ids = np.array(
            ids[piece["doc_id"]][piece["start"] :][: piece["length"]], "<u4"
        )
        assert piece["ids_crc32"] == zlib.crc32(expected_ids)
    total_tokens = sum(piece["length"] for piece in pieces)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens > 0.98 * 2048 * len({piece["sequence_id"] for piece in pieces})


def test_short_texts_need_little_padding(spark):
    rng = Random(4)
    docs = documents(
        spark, [(doc_id, generate_text(rng, 9)[:20]) for doc_id in range(30_000)]
    )
    sequences = pack_sequences(
        docs, jobs.find_tokenizer_file(), jobs.PACKING_CONFIG, pad_id=0
    )
    assert np.mean(collect_tuples(sequences, "sequence_tokens")) > 0.98 * 2048


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), jobs.find_tokenizer_file(), jobs.PACKING_CONFIG
        ).count()
        == 0
    )
