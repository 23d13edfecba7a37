"""Test that token IDs round-trip losslessly through the range coder and shard files."""

from __future__ import annotations

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daymark.llm import queries, range_coder, tokenizing, tokens
from daymark.llm.range_coder import BLOCK_IDS, CorruptDataError
from tests.builders import records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

RNG = np.random.default_rng(0)
STREAMS = {
    "none": np.arange(0),
    "one": np.array([0]),
    "constant": np.full(BLOCK_IDS + 1, 7),
    "all different": RNG.permutation(200_000)[: 2 * BLOCK_IDS],
    "skewed": RNG.zipf(1.3, 40 * BLOCK_IDS + 17) % 50_000,
    "calm, then wild": np.r_[np.zeros(3000, int), RNG.integers(0, 65_536, 3000)],
}
TEXT_FRAGMENTS = [*" \t\n\x0b\x85 　́.,'#<|×sA1Σİé字😀\0", "<|endoftext|>", "word"]


def tokenizer_file(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bits_per_id(ids):
    return 8 * sum(map(len, range_coder.encode(ids))) / len(ids)


@pytest.mark.parametrize("name", STREAMS)
def test_range_coder_round_trips_streams(name):
    assert np.array_equal(
        range_coder.decode(range_coder.encode(STREAMS[name])), STREAMS[name]
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 5) | st.integers(0, 70_000), max_size=150))
def test_range_coder_round_trips_short_streams(ids):
    assert (
        range_coder.decode(range_coder.encode(np.array(ids, np.int64))).tolist() == ids
    )


def test_blocks_encode_and_decode_independently():
    ids = STREAMS["skewed"]
    blocks = range_coder.encode(ids)
    assert range_coder.encode(ids[BLOCK_IDS : 2 * BLOCK_IDS]) == [blocks[1]]
    assert np.array_equal(
        range_coder.decode([blocks[-1], blocks[0]]), np.r_[ids[-17:], ids[:BLOCK_IDS]]
    )
    short_blocks = range_coder.encode(ids[:40])
    assert np.array_equal(
        range_coder.decode([*short_blocks, blocks[0]]), np.r_[ids[:40], ids[:BLOCK_IDS]]
    )


def test_each_context_order_improves_compression():
    assert bits_per_id(RNG.choice(8, BLOCK_IDS)) < 3.4
    assert bits_per_id(np.arange(BLOCK_IDS) % 8) < 0.3
    # Each bigram of the four symbols occurs once per cycle, so prediction needs an order-2 context.
    assert (
        bits_per_id(np.tile([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], 256))
        < 0.3
    )


def test_parse_shard_detects_truncation_and_bit_flips():
    content = tokens.serialize_shard(
        np.array([4, 9]), np.array([10, 20]), STREAMS["skewed"][:30]
    )
    for offset in range(len(content)):
        # Simulate corruption by truncating the shard or flipping a bit at this offset.
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :],
        ):
            with pytest.raises(CorruptDataError):
                tokens.parse_shard(corrupted)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.Encoder(tokenizer.to_str())
    assert encoder.by_word == (name == queries.TOKENIZER)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        lengths, ids = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (lengths.tolist(), ids.tolist()) == (
            [*map(len, expected)],
            sum(expected, []),
        )

    assert_encodings_match()


def test_encoder_matches_reference_tokenizer_for_characters_in_any_word_position():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [
        f"{c} {c}{c}. {c}, A{c} Ja{c}, {c}b. x{c}s '{c}"
        for c in map(chr, range(0x2200))
    ]
    expected = [
        n
        for text in texts
        for n in tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert (
        tokenizing.Encoder(tokenizer.to_str()).encode(pa.array(texts))[1].tolist()
        == expected
    )


def test_documents_round_trip_in_id_order(spark, data_dir, tmp_path):
    sample = [
        row.text for row in queries.read_table(spark, data_dir, "documents").head(30)
    ]
    rows = [
        *zip(range(-5, 99, 2), [*EDGE_CASE_TEXTS, *sample]),
        (100, "a"),
        (100, "b c"),
        (100, "b c"),
    ]
    doc_ids, texts = zip(*rows[::-1], (None, "left out"), strict=True)
    docs = documents(spark, texts, doc_ids)
    output_dir = f"{tmp_path}/with space"
    manifest = tokens.write_tokens(
        docs, output_dir, tokenizer_file(), 1, shard_ids=5000, task_bytes=60_000
    )
    assert manifest.count() == len(list(Path(output_dir, "shards").iterdir())) > 3

    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert records(tokens.read_tokens(spark, output_dir)) == expected
    with pytest.raises(FileExistsError):
        tokens.write_tokens(docs, output_dir, tokenizer_file(), 1)
