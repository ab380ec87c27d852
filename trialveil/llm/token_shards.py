"""Write a corpus as grammar-compressed shards of token ids, and read them back.

Documents are range-partitioned by ``doc_id`` in a single shuffle. Each task tokenizes its partition
and writes its own shards, whose file names sort in document order.
"""

from __future__ import annotations

import codecs
import itertools
from collections.abc import Iterator
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from trialveil.filesystem import FileSystem
from trialveil.functions.logic import total
from trialveil.llm.arrays import lengths_to_offsets
from trialveil.llm.byte_level import PieceEncoder, TokenizerFile, byte_symbols
from trialveil.llm.files import create_output_folder, open_file, published
from trialveil.llm.shard_format import BLOCK_TOKENS, ShardReader, ShardWriter
from trialveil.llm.staging import broadcast, staged
from trialveil.llm.texts import RaggedArray, slice_by_weight

SHARD_TOKENS = 64 << 20
MANIFEST = "manifest.parquet"

SHARD_COUNTS = ("n_documents", "n_tokens", "n_rules", "n_symbols")
SHARD_SCHEMA = ", ".join(["shard string", *(f"{count} long" for count in SHARD_COUNTS)])


class LibraryEncoder:
    """Text encoder backed by the ``tokenizers`` library. Tokenizes each distinct piece only once.

    The encoder is broadcast uninitialized. Each worker loads it lazily and reuses it across tasks.
    """

    def __init__(self, file: TokenizerFile):
        self._definition = file.content
        self._model = self._added = self._lengths = self._pieces = None

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, RaggedArray]]:
        if self._pieces is None:
            self._load()
        return self._pieces.encode(texts)

    def _load(self) -> None:
        tokenizer = Tokenizer.from_str(self._definition)
        added_vocab = {
            t.content.encode(): id_
            for id_, t in tokenizer.get_added_tokens_decoder().items()
        }
        vocab = tokenizer.get_vocab(with_added_tokens=False) | added_vocab
        self._lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        self._lengths[list(vocab.values())] = list(map(len, vocab))
        self._added = {
            _bytes_to_vocab_chars(text): [SimpleNamespace(id=id_)]
            for text, id_ in added_vocab.items()
        }
        self._model, self._pieces = tokenizer.model, PieceEncoder(
            list(added_vocab), self._merge
        )

    def _merge(self, pieces: RaggedArray) -> RaggedArray:
        """Tokenize pieces, consuming tokens lazily and deriving piece offsets from their lengths."""
        vocab_chars = _bytes_to_vocab_chars(pieces.values)
        offsets = pieces.offsets.tolist()
        get_added = self._added.get
        tokenize = self._model.tokenize
        words = map(vocab_chars.__getitem__, map(slice, offsets, offsets[1:]))
        tokens = itertools.chain.from_iterable(
            get_added(word) or tokenize(word) for word in words
        )
        ids = np.fromiter(map(attrgetter("id"), tokens), np.int32)
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._lengths.take(ids)), pieces.offsets
            ),
        )


def _bytes_to_vocab_chars(data: bytes | np.ndarray) -> str:
    """Map bytes to the characters that represent them in a byte-level vocabulary."""
    return codecs.charmap_decode(data, "strict", "".join(byte_symbols()))[0]


def write_token_shards(
    documents_df: DataFrame,
    folder: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Write the token ids of each full ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    ``folder`` must be new or empty. A shard is closed once it reaches ``shard_tokens`` tokens, and
    each block of ``block_tokens`` tokens is compressed with its own grammar. Returns the manifest,
    which is written last and serves as the completion marker. It has one row per ``shard``, with
    the shard's counts and its global token offset, ``start``.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Ties
    on ``doc_id`` are broken by a hash of the text, and null ids sort last. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = documents_df.sparkSession
    encoder = broadcast(spark, LibraryEncoder(TokenizerFile.read(tokenizer_path)))
    root = create_output_folder(spark, folder)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        for batch in batches:
            for row_slice, ids in encoder.value.encode(batch["text"]):
                for chunk in slice_by_weight(
                    ids.lengths + 1, min(block_tokens, shard_tokens)
                ):
                    yield batch["doc_id"][row_slice][chunk], ids.slice(chunk).with_end(
                        end_id
                    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = tokenize_batches(batches)
        for shard_idx, first_chunk in enumerate(chunks):
            name = (
                f"tokens-{TaskContext.get().partitionId():07d}-{shard_idx:05d}.repair"
            )
            with published(f"{root}/{name}") as stream:
                writer = ShardWriter(stream, block_tokens)
                for doc_ids, ids in itertools.chain([first_chunk], chunks):
                    writer.add(doc_ids, ids)
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            counts = {column: [getattr(writer, column)] for column in SHARD_COUNTS}
            yield pa.record_batch({"shard": [name]} | counts)

    input_df = documents_df.select(col("doc_id").cast("long"), "text")
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sanitized_df = sorted_df.withColumn("text", make_valid_utf8("text"))
    shards_df = staged(sanitized_df.mapInArrow(write_partition, SHARD_SCHEMA))

    window = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    manifest_df = shards_df.withColumn(
        "start", coalesce(F.sum("n_tokens").over(window), lit(0))
    )
    manifest_df.write.parquet(f"{root}/{MANIFEST}")
    return spark.read.parquet(f"{root}/{MANIFEST}")


def read_token_shards(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset) and ``token_ids``.

    ``token_ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers.
    """
    root = FileSystem(spark, folder).root
    manifest_df = spark.read.parquet(f"{root}/{MANIFEST}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{root}/{entry['shard']}") as file:
                reader = ShardReader(file)
                documents, lengths = reader.documents(), np.diff(reader.doc_offsets)
                for row_slice in slice_by_weight(lengths, BLOCK_TOKENS):
                    values = np.concatenate(
                        list(itertools.islice(documents, len(lengths[row_slice])))
                    )
                    ids = RaggedArray(
                        values.view(np.int32), lengths_to_offsets(lengths[row_slice])
                    )
                    columns = {
                        "doc_id": reader.doc_ids[row_slice],
                        "start": entry["start"] + reader.doc_offsets[row_slice],
                        "token_ids": ids.to_column(packed),
                    }
                    yield pa.record_batch(columns)

    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    (n_tokens,) = manifest_df.agg(total(col("n_tokens"))).first()
    n_partitions = max(n_tokens // SHARD_TOKENS, spark.sparkContext.defaultParallelism)
    partition_id = (col("start") / max(n_tokens, 1) * n_partitions).cast("int")
    return manifest_df.repartitionById(n_partitions, partition_id).mapInArrow(
        read_partition, schema
    )
