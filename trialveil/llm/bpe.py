"""Byte-level BPE encoding and decoding with a memory-mapped lexicon of frequent words.

Spark counts the pieces (pre-tokens) in the corpus. The most frequent are compiled with their token
IDs into a minimal finite-state transducer, which each executor fetches once and memory-maps. Other
pieces fall back to exact BPE merging, so the IDs match the ``tokenizers`` library for any lexicon.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, make_valid_utf8

from trialveil.filesystem import FileSystem
from trialveil.llm.byte_level import PieceEncoder, PreTokenizer, TokenizerFile
from trialveil.llm.merges import Vocabulary
from trialveil.llm.staging import broadcast
from trialveil.llm.texts import (
    RaggedArray,
    ragged_from_strings,
    concat_ragged,
    split_batches,
    slice_by_weight,
    ragged_from_lists,
)
from trialveil.llm.transducer import Lexicon, compile_lexicon
from trialveil.session import new_run_dir

MAX_LEXICON_WORDS = 50_000
MIN_WORD_COUNT = 4
COUNT_BUFFER_BYTES = 16 << 20
IDS_PER_SLICE = 1 << 18


class Codec:
    """Encodes text columns to token IDs and decodes them, row by row and without a shuffle.

    ``lexicon_url`` points to a lexicon in a shared directory, as written by :func:`build_codec`.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, lexicon_url: str):
        self.lexicon_url = lexicon_url
        self._vocabulary = broadcast(spark, vocabulary)
        spark.sparkContext.addFile(lexicon_url)

    def encode(self, text: Column, *, packed: bool = False) -> Column:
        """Encode each full text as a token ID array, or little-endian int32 bytes if ``packed``.

        Null and empty strings produce no IDs. Special tokens are not added, but any present in the
        text are encoded. Invalid UTF-8 is treated as the Unicode replacement character.
        """
        vocab_bc = self._vocabulary
        lexicon_url = self.lexicon_url

        @arrow_udf(_token_ids_type(packed))
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                ids.to_column(packed)
                for ids in _encode_batches(batches, vocab_bc.value, lexicon_url)
            )

        return encode(make_valid_utf8(text))

    def round_trip(self, text: Column, *, packed: bool = False) -> Column:
        """Encode and decode text in one UDF, returning a struct of ``token_ids`` and ``decoded``.

        Equivalent to chaining :meth:`encode` and :meth:`decode`, which needs two workers per task.
        """
        vocab_bc = self._vocabulary
        lexicon_url = self.lexicon_url

        @arrow_udf(f"token_ids {_token_ids_type(packed)}, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _encode_batches(batches, vocab_bc.value, lexicon_url):
                fields = {
                    "token_ids": ids.to_column(packed),
                    "decoded": vocab_bc.value.decode(ids),
                }
                yield pa.record_batch(fields).to_struct_array()

        return round_trip(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode array or packed token IDs to text, keeping special tokens.

        Null input decodes to an empty string. Null and out-of-vocabulary IDs are skipped, and
        invalid UTF-8 becomes the Unicode replacement character.
        """
        vocab_bc = self._vocabulary

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in map(_read_token_ids, batches):
                for row_slice in slice_by_weight(sequences.lengths + 1, IDS_PER_SLICE):
                    yield pa.array(vocab_bc.value.decode(sequences.slice(row_slice)))

        return decode(ids)


def build_codec(
    documents_df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    max_words: int = MAX_LEXICON_WORDS,
    min_count: int = MIN_WORD_COUNT,
) -> Codec:
    """Build a codec with a lexicon of the ``max_words`` most frequent pieces in column ``text``.

    Pieces are counted over all rows, including duplicates, and ties are broken by ascending byte
    order. Pieces seen fewer than ``min_count`` times are excluded, so empty input yields an empty
    lexicon. Null texts and other columns are ignored. The lexicon is saved in the shared directory.
    """
    spark = documents_df.sparkSession
    vocabulary = Vocabulary.of(TokenizerFile.read(tokenizer_path))
    counts_df = count_pieces(documents_df, list(vocabulary.added))
    frequent_df = counts_df.filter(col("count") >= min_count).orderBy(
        desc("count"), "piece"
    )
    words = frequent_df.limit(max_words).toArrow()["piece"].combine_chunks()
    ids = vocabulary.encode_pieces(ragged_from_strings(words)).to_lists()

    fs = FileSystem(spark, new_run_dir(spark))
    filename = f"lexicon-{uuid.uuid4().hex}.bin"
    fs.create(filename, compile_lexicon(dict(zip(words.to_pylist(), ids.to_pylist()))))
    return Codec(spark, vocabulary, fs.url(filename))


def count_pieces(
    documents_df: DataFrame, added_tokens: list[bytes], max_bytes: int = 64
) -> DataFrame:
    """Return the ``count`` of each ``piece`` of up to ``max_bytes``, using map-side aggregation."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(added_tokens)
        for batch in split_batches(batches, COUNT_BUFFER_BYTES):
            pieces = [
                pre_tokenizer.pieces(ragged_from_strings(chunk["text"]))[0]
                for chunk in split_batches([batch])
            ]
            words, counts = (
                pa.chunked_array(map(RaggedArray.to_binary, pieces))
                .value_counts()
                .flatten()
            )
            counts_batch = pa.record_batch(
                {"piece": words.cast(pa.binary()), "count": counts}
            )
            yield counts_batch.filter(pc.less_equal(pc.binary_length(words), max_bytes))
        pa.default_memory_pool().release_unused()

    texts_df = documents_df.select(make_valid_utf8("text").alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_partition, "piece binary, count long")
    return partial_counts_df.groupBy("piece").agg(F.sum("count").alias("count"))


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary, lexicon_url: str
) -> Iterator[RaggedArray]:
    lexicon = Lexicon(SparkFiles.get(lexicon_url.rpartition("/")[2]))

    def encode_pieces(pieces: RaggedArray) -> RaggedArray:
        hit_indices, hit_ids = lexicon.look_up(pieces)
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        miss_ids = vocabulary.encode_pieces(pieces.take(miss_indices))
        order = np.argsort(np.concatenate([hit_indices, miss_indices]), kind="stable")
        return concat_ragged([hit_ids, miss_ids], np.int32).take(order)

    encoder = PieceEncoder(list(vocabulary.added), encode_pieces)
    return (ids for texts in batches for _, ids in encoder.encode(texts))


def _token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _read_token_ids(column: pa.Array) -> RaggedArray:
    if pa.types.is_nested(column.type):
        return ragged_from_lists(column)
    return ragged_from_strings(column).view("<u4")
