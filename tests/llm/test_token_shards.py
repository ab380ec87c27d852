import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows
from trialveil.llm import jobs
from trialveil.llm.grammar import compress
from trialveil.llm.shard_format import ShardReader
from trialveil.llm.token_shards import read_token_shards, write_token_shards
from trialveil.sources import FolderStore


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=200), st.integers(2, 4), st.data())
def test_grammar_replaces_frequent_pairs_and_supports_random_access(
    ids, min_count, data
):
    grammar, symbols = compress(np.array(ids, np.int32), min_count)
    assert grammar.expand(symbols).tolist() == ids
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(symbols, start, stop).tolist() == ids[start:stop]
    symbol_str = "".join(map(chr, symbols))
    assert all(
        symbol_str.count(a + b) < min_count for a, b in zip(symbol_str, symbol_str[1:])
    )


def test_compresses_repeated_passages_and_long_runs():
    passage = np.random.default_rng(0).integers(50_000, size=2000)
    grammar, symbols = compress(
        np.concatenate([np.tile(passage, 50), np.full(100_000, 7)])
    )
    assert len(symbols) < 60 and len(grammar.left) < 2100


def test_grammar_supports_symbol_ids_beyond_16_bits():
    ids = np.tile(np.random.default_rng(0).integers(1_000_000, size=80_000), 4)
    grammar, symbols = compress(ids)
    assert len(symbols) == 4 and np.array_equal(grammar.expand(symbols), ids)


def test_edge_case_rows_round_trip_in_order_across_blocks_and_shards(
    spark, tokenizer, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        (2**62, "to be or not " * 30_000),
    ]
    rows += enumerate(EDGE_CASE_TEXTS)
    corpus = documents(spark, rows, "start", "shard")
    manifest = write_token_shards(
        corpus, str(tmp_path), end_id=2, shard_tokens=40, block_tokens=5000
    ).collect()

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    ids = [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for _, text in rows
    ]
    expected = zip((id_ for id_, _ in rows), accumulate(map(len, ids), initial=0), ids)
    stored = read_token_shards(spark, str(tmp_path)).collect()
    assert Counter((id_, start, tuple(ids)) for id_, start, ids in stored) == Counter(
        expected
    )

    assert len(manifest) > 3
    largest_shard = max(manifest, key=lambda shard: shard.n_tokens)
    all_ids = sum(ids, ())
    content = (tmp_path / largest_shard.shard).read_bytes()
    assert len(content) < largest_shard.n_tokens / 10
    token_slice = ShardReader(io.BytesIO(content)).read(4990, 10_010)
    assert (
        tuple(token_slice)
        == all_ids[largest_shard.start + 4990 : largest_shard.start + 10_010]
    )
    with pytest.raises(ValueError):
        ShardReader(io.BytesIO(content[:-1]))


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    assert_rows(write_token_shards(documents(spark, []), str(tmp_path), end_id=2))
    assert_rows(read_token_shards(spark, str(tmp_path)))


def test_store_token_ids_matches_reference_tokenizer(spark, tokenizer, small_sample):
    rows = (
        FolderStore(spark, small_sample).read("documents").orderBy("doc_id").collect()
    )
    expected, start = [], 0
    for row in rows:
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(jobs.store_token_ids(spark, small_sample), *expected)
