"""Evaluate ML and heuristic jobs against held-out labels. Inline test data is synthetic."""

from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import avg, col, count, count_if, reverse

from tests.support import assert_rows, run_sql, create_df, override_tables
from trialveil.functions.text import normalize_id
from trialveil.operators.matching import match_to_register
from trialveil.operators.term_coding import fit_ngram_votes, with_predicted_term
from trialveil.plans import audits, safety, subjects
from trialveil.sources import FolderStore


def fraction_matching(df, condition):
    return df.agg(count_if(condition) / count("*")).first()[0]


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("small_sample", 0.5), ("sample", 0.85)]
)
def test_term_coding_generalizes_to_held_out_source(spark, request, tables, accuracy):
    coded_df = safety.code_event_terms(spark, request.getfixturevalue(tables)).filter(
        "aedecod != ''"
    )
    assert (
        fraction_matching(coded_df, col("predicted_term") == col("aedecod")) >= accuracy
    )


def test_term_coding_handles_typos_unseen_terms_and_missing_labels(spark):
    schema = "aeterm string, aedecod string"
    train_df = create_df(
        spark, schema, *[("headache", "Headache")] * 3, *[("felt sick", "Nausea")] * 2
    )
    expected = {" FELT SICK ": "Nausea", "fellt sick": "Nausea", "??": "Headache"}
    predicted_df = with_predicted_term(
        create_df(spark, "aeterm string", *expected), fit_ngram_votes(train_df)
    )
    assert_rows(predicted_df, *expected.items())

    untrained_df = with_predicted_term(
        train_df, fit_ngram_votes(create_df(spark, schema, ("headache", "")))
    )
    assert_rows(untrained_df.select("predicted_term").distinct(), (None,))


def test_seriousness_model_auc_and_calibration_on_later_reports(spark, sample):
    scored_df = safety.predict_serious_events(spark, sample).filter(
        col("aeser").isin("Y", "N")
    )
    labelled_df = scored_df.withColumn("label", (col("aeser") == "Y").cast("double"))
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="p_serious").evaluate(
            labelled_df
        )
        >= 0.78
    )
    predicted_rate, actual_rate = labelled_df.agg(
        avg("p_serious"), avg("label")
    ).first()
    assert predicted_rate == pytest.approx(actual_rate, abs=0.04)


@pytest.mark.parametrize("year", [1900, 2023])
def test_each_non_training_report_gets_one_probability(spark, odd_tables, year):
    scored_rows = safety.predict_serious_events(
        spark, odd_tables, train_before=year
    ).collect()
    non_training_sql = f"""SELECT DISTINCT ae_id FROM ae_source1
        WHERE (aeser IN ('Y', 'N') AND year(updated_at) < {year}) IS NOT TRUE ORDER BY ae_id"""
    assert (
        sorted(row.ae_id for row in scored_rows)
        == run_sql(odd_tables, non_training_sql)["ae_id"].to_pylist()
    )
    assert all(0 <= row.p_serious <= 1 for row in scored_rows)


def test_records_with_obfuscated_ids_match_correct_subject(spark, sample):
    store = FolderStore(spark, sample)
    register_df = store.read("demographics")
    known_df = store.read("dm_source3").join(
        register_df.filter("usubjid != ''"), "usubjid", "left_semi"
    )
    matches_df = match_to_register(
        known_df.withColumn("usubjid", reverse("usubjid")), register_df
    )
    is_correct = col("matched_usubjid") == reverse("usubjid")
    assert fraction_matching(matches_df, is_correct) >= 0.95
    assert (
        fraction_matching(matches_df.filter("status = 'matched'"), is_correct) >= 0.99
    )


def test_subjects_missing_from_register_are_not_falsely_matched(spark, sample):
    store = FolderStore(spark, sample)
    register_df = store.read("demographics")
    known_df = store.read("dm_source3").join(
        register_df.filter("usubjid != ''"), "usubjid", "left_semi"
    )
    excluded_df = known_df.select(normalize_id(col("usubjid")).alias("gone"))
    remaining_df = register_df.join(
        excluded_df, normalize_id(register_df.usubjid) == excluded_df.gone, "left_anti"
    )
    matches_df = match_to_register(known_df, remaining_df)
    assert fraction_matching(matches_df, col("status") == "matched") < 0.01

    linked_df = subjects.link_rollover_subjects(spark, sample)
    pseudonyms = dict(linked_df.select("usubjid", "person_pseudonym").collect())
    related_rows = matches_df.filter("status = 'other_enrolment'").collect()
    is_same_person = [
        pseudonyms[row.usubjid] == pseudonyms[row.related_usubjid]
        for row in related_rows
    ]
    assert len(related_rows) > 50 and sum(is_same_person) >= 0.95 * len(related_rows)


def test_matching_tolerates_one_mismatch_and_flags_ambiguity(spark):
    birth_date = date(1960, 5, 4)
    attributes = ("F", 7, 60, "PBO")
    people = [("A-1", "Ánn Example"), ("B-1", "Twin Sample"), ("B-2", "Twin Sample")]
    register_df = create_df(
        spark,
        "dm_id int, usubjid string, subjname string, brthdt date, sex string, siteid bigint, "
        "age int, armcd string",
        *(
            (dm_id, *person, birth_date, *attributes)
            for dm_id, person in enumerate(people)
        ),
    )
    records_df = create_df(
        spark,
        "usubjid string, subjname string, brthdtc string, sex string, siteid string, age string, "
        "armcd string",
        ("A-1", "Already Known", None, None, None, None, None),
        ("a1 ", None, "4/5/60", "F", None, None, None),
        (None, "ANN  EXAMPLE", "04-May-1960", "f", "007", "60", "pbo"),
        ("", "Ann Exampel", "1960-05-04", "F", "7", None, None),
        ("?", "Twin Sample", "1960-05-04", "F", "7", "60", "PBO"),
        ("??", "Someone Else", "1999-01-01", "M", "7", "21", "PBO"),
    )
    assert_rows(
        match_to_register(records_df, register_df).select(
            "usubjid", "status", "matched_usubjid"
        ),
        ("a1 ", "matched", "A-1"),
        (None, "matched", "A-1"),
        ("", "matched", "A-1"),
        ("?", "ambiguous", None),
        ("??", "unmatched", None),
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_matching_and_coding_account_for_every_row(spark, request, tables):
    folder = request.getfixturevalue(tables)
    matches = subjects.match_unidentified_subjects(spark, folder).collect()
    known_ids_sql = "SELECT usubjid FROM demographics WHERE usubjid <> ''"
    unidentified = run_sql(
        folder, f"FROM dm_source3 ANTI JOIN ({known_ids_sql}) USING (usubjid)"
    )
    assert sum(row.n_rows for row in matches) == unidentified.num_rows
    events_with_terms = run_sql(
        folder, "SELECT DISTINCT ae_id FROM ae_source3 WHERE trim(aeterm, ' ') <> ''"
    )
    assert safety.code_event_terms(spark, folder).count() == events_with_terms.num_rows


def test_suggestions_recover_held_out_mask_rules(spark, small_sample):
    rules_df = FolderStore(spark, small_sample).read("mask_rules")
    non_lab_rules_df = rules_df.filter(~col("table_name").endswith("lab_results"))
    source = override_tables(spark, small_sample, mask_rules=non_lab_rules_df)
    suggestions_df = audits.suggest_mask_rules(spark, source).filter(
        "table_name = 'lab_results'"
    )
    suggested = {
        row.column_name: row.suggested_mask for row in suggestions_df.collect()
    }
    held_out = {
        "usubjid": "encrypt",
        "siteid": "encrypt",
        "sex": "recode",
        "age": "generalize",
    }
    non_sensitive = dict.fromkeys(
        ["revision", "lbstat", "visitnum", "lbtestcd", "lborresu"]
    )
    assert suggested.items() >= (held_out | {"lbdtc": "skew"} | non_sensitive).items()


def test_suggestions_fall_back_to_column_names_for_empty_tables(spark, empty_tables):
    suggestions_df = audits.suggest_mask_rules(spark, empty_tables).filter(
        "column_name = 'usubjid'"
    )
    assert_rows(suggestions_df.select("suggested_mask").distinct(), ("encrypt",))
