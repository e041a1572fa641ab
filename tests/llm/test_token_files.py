import json
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from catalogkit.llm import queries, token_files, varbyte
from catalogkit.llm.token_files import read_tokens, unpack_shard, write_tokens
from catalogkit.llm.tokenizing import Encoder, CachingEncoder, select_encoder_class
from tests.llm.corpora import EDGE_CASE_ROWS, sort_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\0aé1.'🙂à",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def byte_level(tokenizer_dir):
    return CachingEncoder(
        (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    )


def encode_with_reference_tokenizer(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24])
    )
)
def test_varbyte_encoding_round_trips_and_uses_minimal_bytes(numbers):
    control, data = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(control, data, len(numbers)).tolist() == numbers
    assert len(data) == sum(
        max((number.bit_length() + 7) // 8, 1) for number in numbers
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_caching_encoder_matches_reference_tokenizer(byte_level, texts):
    ids, offsets = byte_level.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [
        encode_with_reference_tokenizer(byte_level.tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "kind"),
    [("byte_bpe_50k.json", CachingEncoder), ("word_bpe_49k.json", Encoder)],
)
def test_edge_cases_round_trip(
    spark,
    odd_documents,
    tokenizer_dir,
    tmp_path,
    like_a_cluster,
    monkeypatch,
    name,
    kind,
):
    monkeypatch.setattr(token_files, "BLOCK_ID_BYTES", 500)
    tokenizer_path = tokenizer_dir / name
    assert select_encoder_class(tokenizer_path.read_text(encoding="utf-8")) is kind
    write_tokens(
        odd_documents,
        str(tmp_path),
        str(tokenizer_path),
        end_id=70_000,
        shard_bytes=1_000,
    )
    actual = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (row[0], [*encode_with_reference_tokenizer(tokenizer, row[1]), 70_000])
        for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == sort_rows(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda n: (n is None, n)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    ids_by_rank = json.loads((tmp_path / "ranks.json").read_text())
    counts = Counter(token for _, ids in expected for token in ids)
    assert ids_by_rank == sorted(counts, key=lambda token: (-counts[token], token))
    shards = [shard.read_bytes() for shard in sorted(tmp_path.glob("shards/*.tokens"))]
    unpacked_ids = [
        ids
        for shard in shards
        for _, ids in unpack_shard(shard, np.array(ids_by_rank, "<u4"))
    ]
    assert b"".join(unpacked_ids) == b"".join(row.ids for row in actual)


def test_generated_corpus_round_trips(spark, corpus_dir, stored_rows, byte_level):
    expected, start = [], 0
    for doc_id, text in sorted(stored_rows("documents", "doc_id", "text")):
        ids = np.array(
            [*encode_with_reference_tokenizer(byte_level.tokenizer, text), 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_binary_output(spark, corpus_dir).collect()))
        == expected
    )


def test_rejects_overwrite_and_detects_corrupt_shard(
    spark, odd_documents, tokenizer_dir, tmp_path
):
    write_args = (
        odd_documents,
        str(tmp_path),
        str(tokenizer_dir / "byte_bpe_50k.json"),
        2,
    )
    write_tokens(*write_args)
    with pytest.raises(FileExistsError):
        write_tokens(*write_args)
    next(tmp_path.glob("shards/*.tokens")).write_bytes(b"cut short")
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))


def test_empty_input_writes_no_shards(no_documents):
    assert queries.write_and_verify_tokens(no_documents).collect() == []
