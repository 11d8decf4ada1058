"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

A corpus folder contains shards ordered by ``doc_id``. Each shard consists of three headerless
little-endian files:

- ``<name>.tokens``: token ids, as uint16 if the vocabulary fits, otherwise uint32;
- ``<name>.offsets``: uint64 start offset of each document in the shard, plus the final end offset;
- ``<name>.ids``: int64 ``doc_id`` of each document.

The ``manifest`` Parquet table lists each shard with its ``base``, the total token count of all
preceding shards. The manifest is written last and every task attempt uses unique file names, so
orphaned files from failed or speculative attempts are never read.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from epitally.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    slice_by_weight,
    iter_text_chunks,
)
from epitally.llm.jobs import map_batches, get_shuffle_partitions, sanitize_text
from epitally.storage import Folder

SHARD = (
    "name string, first_doc_id long, n_documents long, n_tokens long, token_bytes int"
)
MANIFEST = f"{SHARD}, base long"
STORED_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"
CHUNK_BYTES = 4 << 20
READ_TOKENS = 1 << 20
REMEMBERED_WORDS = 1_000_000
WORDS_PER_CALL = 500
SPACING_PROBE = " It's  12 o'clock,\tCafé\r\n\x0b\x0cNew York . "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def write_token_files(
    documents_df: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, write the shards and return the manifest.

    Documents are range-partitioned by id with one shard per partition, so the session's shuffle
    settings determine shard size. ``folder`` must be accessible to all executors and must not
    already contain a corpus.

    A null or empty text is stored as a single EOS token. Rows with a null ``doc_id`` cannot be
    ordered and are dropped. Rows with duplicate ids are all stored, sorted by text. Other columns
    are ignored. Empty input produces an empty manifest.
    """
    spark = documents_df.sparkSession
    target = Folder(spark, folder)
    if target.has("manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds a corpus.")
    target.create()
    location = target.absolute_path()
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, CHUNK_BYTES)
        if (first_chunk := next(chunks, None)) is not None:
            encoder = _get_encoder(tokenizer_json.value)
            yield _write_shard(location, chain([first_chunk], chunks), encoder, eos_id)

    sorted_df = (
        documents_df.select(col("doc_id").cast("long"), sanitize_text("text"))
        .filter(col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted(
        map_batches(sorted_df, write_partition, SHARD).collect(),
        key=lambda row: row.first_doc_id,
    )
    base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_df = spark.createDataFrame(
        [(*row, base) for row, base in zip(shards, base_offsets)], MANIFEST
    )
    manifest_df.write.parquet(f"{target.path}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus manifest, which has one row per shard."""
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (corpus-wide offset), ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian uint32 values, regardless of the token width on disk.
    """
    location = Folder(spark, folder).absolute_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                location, shard["name"], shard["token_bytes"], shard["base"]
            )

    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    return map_batches(manifest_df, read_partition, STORED_DOCUMENT)


class Encoder:
    """Batch tokenizer for Arrow string arrays.

    If the tokenizer discards whitespace, encoding a text is equivalent to concatenating the token
    ids of its words. Each distinct word is then encoded once and cached, which is several times
    faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        per_word_ids = [
            token for word in SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._drops_white_space = per_word_ids == self._ids(SPACING_PROBE)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._drops_white_space:
            token_ids = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(token_ids), lengths_to_offsets(
                [len(ids) for ids in token_ids]
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._ids_of_words(words.dictionary).take(words.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        cache_indices = np.full(len(words), -1)
        word_indices = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached)
        )
        batches = (
            uncached[start:][:WORDS_PER_CALL]
            for start in range(0, len(uncached), WORDS_PER_CALL)
        )
        token_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_words, batches)]
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached])[
            :REMEMBERED_WORDS
        ]
        self._known_ids = token_ids[:REMEMBERED_WORDS]
        return token_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition)


@dataclass(frozen=True)
class _ShardFiles:
    store: fs.FileSystem
    stem: str

    @classmethod
    def at(cls, location: str, name: str) -> "_ShardFiles":
        if urlparse(location).scheme == "file":
            filesystem = fs.LocalFileSystem(use_mmap=True)
            path = location.removeprefix("file:")
        else:
            filesystem, path = fs.FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )
        return cls(filesystem, f"{path}/{name}")

    def create(self, kind: str) -> pa.NativeFile:
        return self.store.open_output_stream(f"{self.stem}.{kind}")

    def read(
        self, kind: str, dtype: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Read a range of elements, memory-mapping local files and fetching from remote stores."""
        itemsize = np.dtype(dtype).itemsize
        with self.store.open_input_file(f"{self.stem}.{kind}") as file:
            file.seek(start * itemsize)
            n_bytes = None if stop is None else (stop - start) * itemsize
            return np.frombuffer(file.read_buffer(n_bytes), dtype)


def _write_shard(
    location: str, chunks: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> pa.RecordBatch:
    name = f"shard-{uuid.uuid4().hex}"
    token_bytes = 2 if max(encoder.largest_id, eos_id) < 1 << 16 else 4
    first_doc_id, n_documents, n_tokens = None, 0, 0
    with ExitStack() as stack:
        files = _ShardFiles.at(location, name)
        tokens_file, offsets_file, ids_file = (
            stack.enter_context(files.create(kind))
            for kind in ("tokens", "offsets", "ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chunks:
            token_ids, offsets = encoder.encode(chunk["text"])
            end_offsets = n_tokens + lengths_to_offsets(np.diff(offsets) + 1)[1:]
            tokens_file.write(
                np.insert(token_ids, offsets[1:], eos_id).astype(f"<u{token_bytes}")
            )
            offsets_file.write(end_offsets.astype("<u8"))
            ids_file.write(chunk["doc_id"].to_numpy().astype("<i8"))
            first_doc_id = (
                chunk["doc_id"][0].as_py() if first_doc_id is None else first_doc_id
            )
            n_documents, n_tokens = n_documents + len(chunk), int(end_offsets[-1])
    return pa.record_batch(
        {
            "name": [name],
            "first_doc_id": [first_doc_id],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
            "token_bytes": pa.array([token_bytes], pa.int32()),
        }
    )


def _read_shard(
    location: str, name: str, token_bytes: int, base_offset: int
) -> Iterator[pa.RecordBatch]:
    files = _ShardFiles.at(location, name)
    doc_ids = files.read("ids", "<i8")
    offsets = files.read("offsets", "<u8").astype(np.int64)
    for doc_slice in slice_by_weight(np.diff(offsets), READ_TOKENS):
        batch_offsets = offsets[doc_slice.start : doc_slice.stop + 1]
        token_ids = files.read(
            "tokens", f"<u{token_bytes}", batch_offsets[0], batch_offsets[-1]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_slice],
                "start": base_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": pack_binary(
                    token_ids.astype("<u4"), batch_offsets - batch_offsets[0]
                ),
            }
        )
