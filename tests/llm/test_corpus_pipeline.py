import random

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENTS, sample_words, make_vocabulary
from tests.support import assert_rows, create_df
from trialveil.llm.staging import staged

CORPUS_SCHEMA = f"{DOCUMENTS}, n_chars long, n_removed string, row string, score string"


@pytest.fixture
def folder(spark, tmp_path):
    """Write labels marking even ids below 60 as low quality, and one synthetic benchmark item."""
    labels_df = create_df(
        spark, "doc_id long, quality int", *((i, i % 2) for i in range(60))
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_df(
        spark, "item_id long, text string", (1, "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11")
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus(spark, rows):
    return create_df(
        spark,
        CORPUS_SCHEMA,
        *((id_, t, len(t or ""), "a", "b", None) for id_, t in rows),
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder, tokenizer):
    rng = random.Random(0)
    words = make_vocabulary(3000)

    def make_sentence(n_words=60):
        return " ".join(sample_words(rng, words, n_words)) + "."

    texts = {
        i: make_sentence() if i % 2 else make_sentence().upper() for i in range(60)
    }
    expected = {i: text for i, text in texts.items() if i % 2}
    unique_line = make_sentence()
    texts[100] = texts[1]
    texts[101] = f"{texts[3]}\n{unique_line}"
    texts[102] = "\n".join(" ".join(texts[5].split()[i : i + 20]) for i in (0, 20, 40))
    texts[103] = f"{make_sentence()} q2 q3 q4 q5 q6 q7 q8 q9 q10 q11"

    corpus_df = make_corpus(spark, texts.items())
    ids_to_drop = [100, 102, 103]
    for index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        corpus_df = staged(stage(spark, corpus_df, folder))
        assert corpus_df.dtypes == make_corpus(spark, []).dtypes
        assert_rows(
            corpus_df.select("doc_id"), *zip([*expected, 101, *ids_to_drop[index:]])
        )
    expected[101] = unique_line
    assert_rows(corpus_df, *map(tuple, make_corpus(spark, expected.items()).collect()))

    for row in corpus_pipeline.encode(spark, corpus_df, folder).collect():
        assert (
            row.token_ids
            == tokenizer.encode(expected[row.doc_id], add_special_tokens=False).ids
        )
        assert row.round_trips and row.n_tokens == len(row.token_ids)


def test_pipeline_handles_unlabelled_edge_case_rows(spark, folder):
    rows = [
        (100, None),
        (101, ""),
        (102, "x y"),
        (102, "x y"),
        (None, "z"),
        (103, "w " * 10**5),
    ]
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "n_tokens", "round_trips"
    )
    assert_rows(
        result_df,
        (100, 0, True),
        (102, 2, True),
        (None, 1, True),
        (103, 10**5 + 1, True),
    )


def test_empty_input(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, folder))
