import random
import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, sha256, create_df
from trialveil.llm import jobs
from trialveil.llm.decontamination import drop_contaminated, find_overlaps
from trialveil.sources import FolderStore

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlaps(rows, items, window):
    """Yield (id, word count, matched word positions, matched item ids) for each document."""
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize("window, gram", [(10, 5), (6, 1), (7, 7)])
def test_overlaps_match_brute_force_on_repetitive_texts(spark, window, gram):
    rng = random.Random(window)

    def make_text(n_words):
        return "".join(rng.choice(["a ", "A, ", "b\n", "é_"]) for _ in range(n_words))

    items = [
        (i % 25, make_text(n)) for i, n in enumerate([5, 8, 9, 10, 11] + [30] * 25)
    ]
    items += [
        (None, make_text(30)),
        (90, None),
        (91, "..."),
        (92, "only"),
        (93, "z " * 12),
    ]
    rows = [
        *enumerate([make_text(rng.randint(0, 90)) for _ in range(80)] + EDGE_CASE_TEXTS)
    ]
    rows += [(200 + i, item) for i, (_, item) in enumerate(items)]
    rows += [
        (None, "z " * 40),
        (300, "only"),
        (300, "only"),
        (301, "y " * 600_000 + "ONLY"),
    ]

    corpus_df = documents(spark, rows, "row", "seeds", "item_id")
    overlaps_df = find_overlaps(
        corpus_df, create_df(spark, BENCHMARK_SCHEMA, *items), window=window, gram=gram
    )
    actual = []
    for row in overlaps_df.collect():
        positions = [position for span in row.spans for position in range(*span)]
        assert row.n_hit == len(positions)
        actual.append((row.doc_id, row.n_words, positions, row.item_ids))
    assert sorted(actual, key=str) == sorted(
        brute_force_overlaps(rows, items, window), key=str
    )


def test_short_item_does_not_match_across_document_boundaries(spark):
    corpus_df = create_df(
        spark, "doc_id long, text string", (1, "x red"), (2, "fox y")
    ).coalesce(1)
    overlaps_df = find_overlaps(
        corpus_df, create_df(spark, BENCHMARK_SCHEMA, (1, "red fox"))
    )
    assert_rows(overlaps_df.select("n_hit"), (0,), (0,))


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, "red hen"), (1, "red hen"), (None, None), (2, "")]
    corpus_df = documents(
        spark, [*clean_rows, (1, "a Red fox"), (None, "red fox")], "digest_high"
    )
    clean_df = drop_contaminated(
        corpus_df, create_df(spark, BENCHMARK_SCHEMA, (1, "red fox"))
    )
    assert_rows(clean_df, *((*row, "digest_high") for row in clean_rows))


def test_empty_tables(spark):
    assert_rows(
        drop_contaminated(
            documents(spark, [(1, "a")]), create_df(spark, BENCHMARK_SCHEMA)
        ),
        (1, "a"),
    )
    assert_rows(
        find_overlaps(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, (1, "a"))
        )
    )


def test_job_matches_brute_force_on_sample_data(spark, sample):
    store = FolderStore(spark, sample)
    rows = store.read("documents").select("doc_id", "text").collect()
    expected = [
        (
            id_,
            n_words,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(positions),
        )
        for id_, n_words, positions, item_ids in brute_force_overlaps(
            rows, store.read("benchmark").collect(), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(jobs.find_contamination(spark, sample), *expected)
