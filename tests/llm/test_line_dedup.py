import math
import random
from fractions import Fraction
from functools import partial

import pytest

from tests.llm.support import (
    replace_random_words,
    documents,
    sample_words,
    make_vocabulary,
)
from tests.support import assert_rows
from trialveil.llm import jobs, line_dedup, line_join
from trialveil.llm.line_dedup import remove_repeated_lines
from trialveil.operators import joins


def brute_force_line_dedup(rows, threshold):
    seen = []
    for doc_id, text in sorted(rows):
        retained_lines, n_lines, n_removed = [], 0, 0
        for line in text.split("\n"):
            words = set(line.lower().split())
            if any(
                Fraction(len(words & other), len(words | other)) >= threshold
                for other in seen
            ):
                n_removed += 1
            else:
                retained_lines.append(line)
            if words:
                seen.append(words)
                n_lines += 1
        yield doc_id, "\n".join(retained_lines), n_lines, n_removed


@pytest.fixture(params=[True, False], ids=["native", "numpy"])
def remove(request):
    return partial(remove_repeated_lines, native=request.param)


@pytest.mark.parametrize("threshold, max_broadcast", [("0.8", 10**6), ("0.5", 0)])
def test_deduplication_matches_brute_force(
    spark, monkeypatch, remove, threshold, max_broadcast
):
    monkeypatch.setattr(line_join, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(line_join, "TILE_BYTES", 20_000 if max_broadcast else 500_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast)
    rng = random.Random(0)
    words = make_vocabulary(400)
    lines = [sample_words(rng, words, n) for n in [*range(1, 30), 60, 150, 400] * 3]
    template = rng.sample(words, 18)
    lines += [
        replace_random_words(rng, template, rng.randint(1, 3)) for _ in range(120)
    ]
    for _ in range(500):
        line = rng.choice(lines)
        max_edits = 1 + len(line) // 6
        subset = rng.sample(line, max(len(line) - rng.randint(0, max_edits), 0))
        lines.append(
            subset
            + [
                word.upper()
                for word in sample_words(rng, words, rng.randint(0, max_edits))
            ]
        )
    rng.shuffle(lines)
    texts = ["\n".join(map(" ".join, lines[start::90])) for start in range(90)]
    rows = list(zip(rng.sample(range(1000), 90), texts))

    deduped_df = remove(documents(spark, rows), threshold=float(threshold), min_crowd=5)
    assert_rows(deduped_df, *brute_force_line_dedup(rows, Fraction(threshold)))


def test_edge_case_rows(spark, remove):
    long_line = " ".join(f"w{i}" for i in range(50_000))
    many_lines = "\n".join(f"line{i}" for i in range(20_000))
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a b c d\n\n \t\r\nD\tc b a e\r\nx\n")] * 2,
        (None, "x\ny"),
        (4, long_line),
        (5, f"{many_lines}\n{long_line} more"),
    ]
    deduped_df = remove(documents(spark, rows, "n_lines", "kept", "row", "digest_low"))
    assert deduped_df.columns[2:] == [
        "n_lines",
        "kept",
        "row",
        "digest_low",
        "n_removed",
    ]
    assert_rows(
        deduped_df.filter("kept = 'kept' AND row = 'row'").drop(
            "kept", "row", "digest_low"
        ),
        (1, None, 0, 0),
        (2, "", 0, 0),
        *[(3, "a b c d\n\n \t\r\nx\n", 3, 1)] * 2,
        (None, "y", 2, 1),
        (4, long_line, 1, 0),
        (5, many_lines, 20_001, 1),
    )


def test_empty_input(spark, remove):
    assert_rows(remove(documents(spark, [])))


def test_job_does_not_use_python_udfs(spark, target, monkeypatch):
    corpus_df = target.write(
        "documents", documents(spark, [(1, "a b c d"), (2, "x\nd c b a e")])
    )

    def fail_on_udf(*_args, **_kwargs):
        pytest.fail("the job sends Python code to the executors")

    monkeypatch.setattr("pyspark.sql.udf.UserDefinedFunction.__init__", fail_on_udf)
    assert_rows(
        jobs.deduplicate_lines(spark, target), (1, "a b c d", 1, 0), (2, "x", 2, 1)
    )


def test_texts_are_split_into_words_only_once(spark, target, monkeypatch):
    corpus_df = target.write(
        "documents", documents(spark, [(1, "a b c d"), (2, "x\nD c b a e")])
    )
    original_staged, plans = line_dedup.staged, []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_staged(df)

    monkeypatch.setattr(line_dedup, "staged", record_plan)
    assert_rows(remove_repeated_lines(corpus_df), (1, "a b c d", 1, 0), (2, "x", 2, 1))
    assert sum("split(" in plan for plan in plans) == 1


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_finds_shortest_match_for_each_line_length(spark, threshold):
    rows = []
    for size in range(1, 150):
        words = [f"w{size}x{i}" for i in range(size)]
        min_match_size = math.ceil(size * Fraction(threshold))
        lines = [words, words[:min_match_size], words[size - min_match_size + 1 :]]
        rows.append(
            (size, "\n".join(map(" ".join, lines if size % 2 else reversed(lines))))
        )

    deduped_df = remove_repeated_lines(
        documents(spark, rows), threshold=float(threshold)
    )
    assert_rows(deduped_df, *brute_force_line_dedup(rows, Fraction(threshold)))


def test_merges_exact_duplicates_before_tokenizing_and_sorts_words_once(
    spark, monkeypatch
):
    original_staged, plans = line_dedup.staged, []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_staged(df)

    monkeypatch.setattr(line_dedup, "staged", record_plan)
    corpus_df = documents(spark, [(2, "a b\nx\na b"), (1, "a b")])
    assert_rows(remove_repeated_lines(corpus_df), (1, "a b", 1, 0), (2, "x", 3, 2))
    aggregate_node, child_plan = plans[0].split("Aggregate")[1].split("\n", 1)
    grouping_keys, aggregate_exprs = aggregate_node.split("min(")
    assert (
        "split(lower(" in aggregate_exprs and "lower(" not in grouping_keys + child_plan
    )
    nodes_using_words = [
        node for plan in plans for node in plan.splitlines() if "words#" in node
    ]
    assert sum(node.count("sort_array(") for node in nodes_using_words) == 1


def test_identical_small_word_sets_do_not_cause_join_explosion(spark, monkeypatch):
    original_staged = line_dedup.staged
    row_counts = []

    def record_row_count(df):
        staged_df = original_staged(df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(line_dedup, "staged", record_row_count)
    rows = [(doc_id, " ".join(f"{doc_id:09b}")) for doc_id in range(400)]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert_rows(deduped_df, *brute_force_line_dedup(rows, Fraction("0.8")))
    assert max(row_counts) <= len(rows)
