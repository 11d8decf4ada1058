"""Tests that compare token files with the reference tokenizer and read them as a training job would."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from epitally.llm import token_files
from epitally.llm.queries import TOKENIZER_FILENAME, token_file_index
from epitally.llm.token_files import (
    Encoder,
    read_token_files,
    get_tokenizer_path,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer.to_str())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def read_token_ids(spark, token_dir) -> list[tuple[int, list[int]]]:
    rows = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", "\u0301", "'s", "Σ", "<|endoftext|>"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    ids_per_text = [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])]
    assert ids_per_text == [encode_token_ids(tokenizer, text) for text in texts]


def test_encoding_is_correct_when_word_cache_overflows(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 10)
    small_cache_encoder = Encoder(tokenizer.to_str())
    for text in (generate_text(1, 900), generate_text(2, 900), generate_text(1, 900)):
        assert small_cache_encoder.encode(pa.array([text]))[
            0
        ].tolist() == encode_token_ids(tokenizer, text)


@pytest.mark.parametrize(
    ("name", "end_id"), [(TOKENIZER_FILENAME, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_and_long_texts_round_trip(spark, tmp_path, name, end_id):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    tokenizer_path = get_tokenizer_path(name)
    df = with_conflicting_columns(make_documents(spark, texts), "start", "ids", "name")
    write_token_files(df, str(tmp_path), tokenizer_path, end_id)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert read_token_ids(spark, tmp_path) == list(
        enumerate(encode_token_ids(reference_tokenizer, t) + [end_id] for t in texts)
    )


def test_shards_can_be_memory_mapped(spark, tmp_path, tokenizer, many_partitions):
    texts = [generate_text(n, n % 50) for n in range(200)]
    df = make_documents(spark, texts)
    shards_df = write_token_files(
        df, str(tmp_path), get_tokenizer_path(TOKENIZER_FILENAME), 1
    ).orderBy("base")
    tokens, start_offsets = [], []
    assert shards_df.count() > 1
    for shard in shards_df.collect():
        tokens += np.memmap(tmp_path / f"{shard.name}.tokens", "<u2", "r").tolist()
        offsets = np.memmap(tmp_path / f"{shard.name}.offsets", "<u8", "r")
        start_offsets += (shard.base + offsets[:-1]).tolist()
    expected = [encode_token_ids(tokenizer, text) + [1] for text in texts]
    assert [
        tokens[start:end]
        for start, end in zip(start_offsets, [*start_offsets[1:], None])
    ] == expected


def test_keeps_duplicate_doc_ids_and_drops_null_doc_ids(spark, tmp_path, tokenizer):
    df = make_documents(spark, ["b", "a", "a", "c", "d"], ids=[7, 7, 7, None, -2])
    write_token_files(df, str(tmp_path), get_tokenizer_path(TOKENIZER_FILENAME), 1)
    expected = [(-2, "d"), (7, "a"), (7, "a"), (7, "b")]
    assert read_token_ids(spark, tmp_path) == [
        (i, encode_token_ids(tokenizer, text) + [1]) for i, text in expected
    ]


def test_ignores_orphaned_shards_and_refuses_to_overwrite_corpus(spark, tmp_path):
    (tmp_path / "shard-lost.tokens").write_bytes(b"half")
    write_token_files(
        make_documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER_FILENAME),
        1,
    )
    assert read_token_ids(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["a"]),
            str(tmp_path),
            get_tokenizer_path(TOKENIZER_FILENAME),
            1,
        )


def test_query_indexes_sample_corpus(spark, small_tables, tokenizer):
    start, expected = 0, []
    for row in (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(encode_token_ids(tokenizer, row["text"]) + [1], "<u4")
        expected.append((row["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(token_file_index(spark, small_tables).collect()) == expected
