import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_TEXTS, documents, make_vocabulary
from tests.support import assert_rows, sha256, create_df
from trialveil.errors import ConfigurationError
from trialveil.llm import byte_level, jobs
from trialveil.llm.bpe import build_codec
from trialveil.llm.byte_level import PieceEncoder, TokenizerFile
from trialveil.llm.merges import Vocabulary
from trialveil.llm.texts import ragged_from_strings
from trialveil.llm.transducer import Lexicon, compile_lexicon
from trialveil.sources import FolderStore

FRAGMENTS = [*"  \n\t'!1aslrevdé 漢", "<|endoftext|>", "<|endof", "text|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
)


@pytest.fixture(scope="module")
def encoder():
    vocabulary = Vocabulary.of(TokenizerFile.read())
    return PieceEncoder(list(vocabulary.added), vocabulary.encode_pieces)


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [ids for _, batch in batches for ids in batch.to_lists().to_pylist()]


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        reference_encode(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_level, "REMEMBERED_BITS", 6)
    small_cache_encoder = PieceEncoder(
        [], Vocabulary.of(TokenizerFile.read()).encode_pieces
    )
    words = make_vocabulary(100) + [
        "x" * length + end for length in range(20, 26) for end in "ab"
    ]
    for text in (" ".join(random.Random(seed).sample(words, 30)) for seed in range(60)):
        assert encode_texts(small_cache_encoder, [text]) == [
            reference_encode(tokenizer, text)
        ]


def make_lexicon(entries, output_dir):
    path = output_dir / "lexicon.bin"
    path.write_bytes(compile_lexicon(entries))
    return Lexicon(str(path))


@pytest.mark.parametrize("n_words", [0, 1, 150])
def test_transducer_accepts_only_lexicon_words_and_is_minimal(tmp_path, n_words):
    rng = random.Random(n_words)
    words = sorted(
        {bytes(rng.choices(b"ab\x00", k=rng.randint(1, 6))) for _ in range(600)}
    )
    entries = {
        w: rng.choices([1, 2], k=rng.randint(1, 3)) for w in rng.sample(words, n_words)
    }
    lexicon = make_lexicon(entries, tmp_path)
    matched_indices, ids = lexicon.look_up(ragged_from_strings(pa.array(words)))
    assert (
        dict(zip((words[i] for i in matched_indices), ids.to_lists().to_pylist()))
        == entries
    )

    states = set()
    for prefix in {
        word[:length] for word in entries for length in range(len(word) + 1)
    }:
        residual = {
            w[len(prefix) :]: ids for w, ids in entries.items() if w.startswith(prefix)
        }
        n_emitted = len(os.path.commonprefix(list(residual.values())))
        states.add(
            frozenset(
                (suffix, tuple(ids[n_emitted:])) for suffix, ids in residual.items()
            )
        )
    assert lexicon.n_states == len(states) + 1


@pytest.mark.parametrize("max_words", [0, 20, 10_000])
def test_edge_cases_match_reference_for_any_lexicon_size(spark, tokenizer, max_words):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        "to be or not " * 90_000 + "the end",
    ]
    corpus_df = documents(spark, [(None, text) for text in texts], "piece", "count")
    codec = build_codec(corpus_df, max_words=max_words, min_count=1)
    encoded_df = corpus_df.select("text", codec.encode(col("text")).alias("ids"))
    rows = (
        encoded_df.withColumn("decoded", codec.decode(col("ids"))).toArrow().to_pylist()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == reference_encode(tokenizer, row["text"])
        assert row["decoded"] == (row["text"] or "")


def test_codec_handles_empty_input_and_decodes_arbitrary_ids(spark, tokenizer):
    empty_df = documents(spark, [])
    codec = build_codec(empty_df)
    assert_rows(empty_df.select(codec.encode(col("text"))))

    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(100, 300), 50_256, 60_000], k=12) for _ in range(50)
    ]
    df = create_df(
        spark, "ids array<int>", *((ids,) for ids in [*id_lists, None, [64, None, -1]])
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ] + ["", "a"]
    assert_rows(df.select(codec.decode(col("ids"))), *zip(expected))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ConfigurationError):
        TokenizerFile.read(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_job_output_matches_reference_tokenizer(spark, tokenizer, small_sample):
    expected = []
    for row in FolderStore(spark, small_sample).read("documents").collect():
        ids = np.array(reference_encode(tokenizer, row.text), "<u4")
        expected.append(
            (row.doc_id, len(ids), hashlib.sha256(ids).hexdigest(), sha256(row.text))
        )
    assert_rows(jobs.encode_and_decode(spark, small_sample), *expected)
