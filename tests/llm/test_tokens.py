"""Tests for token encoding, wavelet matrix shards and the token store."""

import io
import os
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from aidlens.errors import JobError
from aidlens.llm import token_store, tokens
from aidlens.llm.ragged import Ragged
from aidlens.llm.wavelet import WaveletMatrix, write_shard
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize,
    with_conflicting_columns,
)

FRAGMENTS = [
    *("*", "_", "-", '")', "<|", "|>", "ß", "Ü"),
    *(
        "The",
        "the",
        "IT",
        "'s",
        "'S",
        "'",
        ".",
        ",",
        "!?",
        "...",
        "12",
        "²",
        "é",
        "é",
        "J̌",
        "İ",
        "ΟΣ",
    ),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\xa0",
        "　",
        "漢字",
        "😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 1000)
    tokenizer_json = tokens.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    rng = Random(1)
    for _ in range(8):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(400)
        ] + [generate_text(rng, 900)]
        encoded = encoder.encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert (
                encoded[i].tolist()
                == reference.encode(text, add_special_tokens=False).ids
            ), ascii(text)


def serialize_shard(ids, block_bits=64):
    buffer = io.BytesIO()
    write_shard(
        buffer,
        pa.array([5, None]),
        Ragged(ids, np.array([0, len(ids) // 3, len(ids)])),
        block_bits,
    )
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("n_tokens", "n_ids"),
    [(0, 1), (1, 1), (64, 2), (128, 5), (777, 50_000), (1000, 2**20)],
)
def test_shard_lookups_match_linear_scan(n_tokens, n_ids):
    rng = np.random.default_rng(n_tokens)
    ids = rng.choice(rng.integers(n_ids, size=12), n_tokens).astype(np.uint32)
    shard = WaveletMatrix(io.BytesIO(serialize_shard(ids)))
    assert shard.doc_ids.to_pylist() == [5, None]
    assert shard.documents()[1].tolist() == ids[n_tokens // 3 :].tolist()
    assert shard.access(np.arange(n_tokens)[::-1]).tolist() == ids[::-1].tolist()
    for token in {*ids.tolist(), 0, 3, -1, 2**40}:
        positions = np.flatnonzero(ids == token).tolist()
        assert shard.occurrences(token).tolist() == positions
        assert shard.occurrences(token, slice(2, 3)).tolist() == positions[2:3]
        assert shard.count(token) == len(positions)
        assert shard.count(token, 30, 128) == sum(
            30 <= position < 128 for position in positions
        )
    with pytest.raises(IndexError):
        shard.access([n_tokens])


def test_shard_is_compressed_and_count_avoids_full_read():
    class CountingBytesIO(io.BytesIO):
        n_read = 0

        def read(self, size):
            self.n_read += size
            return super().read(size)

    ids = (np.random.default_rng(0).zipf(1.3, 400_000) % 50_000).astype(np.uint16)
    buffer = CountingBytesIO(serialize_shard(ids, block_bits=8192))
    assert WaveletMatrix(buffer).count(7) == np.count_nonzero(ids == 7)
    assert 10 * buffer.n_read < len(buffer.getvalue()) < 0.7 * ids.nbytes


def test_detects_corrupted_shard():
    # Simulate corruption with a flipped bit and a truncated header.
    shard_bytes = bytearray(serialize_shard(np.arange(500, dtype=np.uint16)))
    shard_bytes[-6] ^= 1
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(io.BytesIO(shard_bytes)).documents()
    with pytest.raises(ValueError, match="not a token shard"):
        WaveletMatrix(io.BytesIO(shard_bytes[1:]))


def test_store_round_trip_and_lookups(spark, tmp_path):
    rng, path = Random(2), str(tmp_path / "a store")
    rows = [
        (doc_id, generate_text(rng, rng.randrange(80)))
        for doc_id in rng.sample(range(500), 90)
    ] + make_edge_case_documents()
    documents_df = with_conflicting_columns(documents(spark, rows))
    manifest_df = token_store.write_token_store(
        documents_df, path, 1, tokens_per_shard=600
    )
    assert (
        manifest_df.count() == len(list((tmp_path / "a store/shards").iterdir())) > 10
    )

    stored = (
        token_store.read_documents(spark, path).toArrow().sort_by("start").to_pylist()
    )
    decoded = [np.frombuffer(row["ids"], "<u4").tolist() for row in stored]
    assert [row["doc_id"] for row in stored] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert Counter(
        (row["doc_id"], *ids) for row, ids in zip(stored, decoded)
    ) == Counter((doc_id, *tokenize(text, 1)) for doc_id, text, *_ in rows)
    assert [row["start"] for row in stored] == list(
        accumulate(map(len, decoded[:-1]), initial=0)
    )

    corpus = np.concatenate(decoded)
    token, last_pos = int(corpus[40]), len(corpus) - 1
    assert dict(
        token_store.count_tokens(spark, path, [1, token, 49_000]).collect()
    ) == {
        token_id: np.count_nonzero(corpus == token_id)
        for token_id in (1, token, 49_000)
    }
    assert dict(
        token_store.lookup_tokens(spark, path, [40, last_pos, last_pos + 1]).collect()
    ) == {40: token, last_pos: 1}
    assert sorted(map(tuple, token_store.find_token(spark, path, token).collect())) == [
        (row["start"] + offset, row["doc_id"], offset)
        for row, ids in zip(stored, decoded)
        for offset, token_id in enumerate(ids)
        if token_id == token
    ]
    with pytest.raises(JobError, match="already"):
        token_store.write_token_store(documents_df, path, 1)


def test_empty_store_ignores_orphaned_shard_files(spark, tmp_path):
    assert token_store.write_token_store(
        documents(spark, []), str(tmp_path), 1
    ).isEmpty()
    (tmp_path / "shards").mkdir(exist_ok=True)
    (tmp_path / "shards/stray.wavelet").write_bytes(b"cut off")
    assert token_store.read_documents(spark, str(tmp_path)).isEmpty()
