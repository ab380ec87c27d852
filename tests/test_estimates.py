"""Tests that approximate and hash-sampled results stay within their documented error bounds."""

from collections import Counter

from tests.support import collect_row_counts, run_sql, sha256
from trialveil.plans import audits, cohort, cohort_sql, releases
from trialveil.sources.tables import SUBJECT_TABLES


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, any_tables):
    exact_sql = f"""SELECT studyid, list(date_diff ORDER BY date_diff) AS days
        FROM ({cohort_sql.PARTICIPATION_DAYS}) JOIN demographics USING (dm_id)
        WHERE date_diff IS NOT NULL GROUP BY studyid"""
    days_by_study = {
        row["studyid"]: row["days"]
        for row in run_sql(any_tables, exact_sql).to_pylist()
    }
    quantiles = cohort.participation_quantiles_approx(spark, any_tables).collect()
    assert len(quantiles) == 5 * len(days_by_study)
    for study, pct, n_rows, estimate in quantiles:
        assert n_rows == len(days_by_study[study])
        ranks = [
            rank
            for rank, days in enumerate(days_by_study[study], 1)
            if days == estimate
        ]
        assert min(abs(rank - n_rows * pct / 100) for rank in ranks) <= n_rows / 100 + 1


def test_profiles_are_exact_except_distinct_counts_within_five_percent(
    spark, any_tables
):
    profiles = {
        row[:2]: row
        for row in audits.profile_columns_approx(spark, any_tables).collect()
    }
    for name in SUBJECT_TABLES:
        table = run_sql(any_tables, f"FROM {name}")
        for column in table.column_names:
            profile = profiles.pop((name, column))
            n_distinct = len(table[column].drop_null().unique())
            assert (profile.n_rows, profile.n_null) == (
                table.num_rows,
                table[column].null_count,
            )
            assert abs(profile.approx_distinct - n_distinct) <= max(
                2, 0.05 * n_distinct
            )
            assert n_distinct or not profile.approx_distinct
    assert not profiles


def test_sample_contains_all_rows_for_about_ten_percent_of_subjects(
    spark, any_tables, target
):
    sampled = releases.sample_masked_subjects(spark, any_tables, target).collect()
    row_counts = {}
    for name, column in releases.SAMPLED_TABLES.items():
        ids = run_sql(any_tables, f"SELECT usubjid FROM {name} WHERE usubjid <> ''")[
            "usubjid"
        ]
        row_counts[name] = Counter(map(sha256, ids.to_pylist()))
        expected = Counter(
            {row.pseudonym: row_counts[name][row.pseudonym] for row in sampled}
        )
        assert Counter({row.pseudonym: row[column] for row in sampled}) == expected
        assert Counter(row.usubjid for row in target.read(name).collect()) == expected
    n_subjects = len(row_counts["demographics"])
    assert abs(len(sampled) - n_subjects / 10) <= 1.5 * n_subjects**0.5 + 1


def test_sample_is_determined_by_seed_and_fraction(spark, small_sample):
    def sample_subjects(**options):
        return set(
            collect_row_counts(
                releases.sample_masked_subjects(spark, small_sample, **options)
            )
        )

    baseline = sample_subjects(share=0.1)
    assert baseline < sample_subjects(share=0.3)
    assert baseline != sample_subjects(share=0.1, seed=7)
