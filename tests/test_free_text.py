"""Tests for detecting and scrubbing identifiers in free text. All test data is synthetic."""

import re

from tests.support import assert_rows, run_sql, sha256, create_df
from trialveil.operators.free_text import count_id_mentions
from trialveil.operators.scrubbing import build_identifier_lookup, scrub
from trialveil.plans.releases import scrub_narratives
from trialveil.sources.tables import SUBJECT_TABLES

REPLACEMENT_PATTERN = re.compile(r"\[name\]|\[date\]|[0-9a-f]{64}")


def test_id_mentions_match_only_whole_tokens_at_any_offset(spark):
    subjects = create_df(
        spark, "usubjid string", "T-1", "t-1", "T-100", "x", "-9", "Ť-2", "", None
    )
    texts = create_df(
        spark,
        "id int, text string",
        *[(1, "T-1,t-1\nT-10 T-1x aT-1 (T-100) éX -9 Ť-2")] * 2,
        (2, "filler " * 50_000 + "T-1"),
        (3, None),
    )
    assert_rows(
        count_id_mentions(texts, subjects, ["id"]),
        (1, "T-1", 2),
        (1, "T-100", 1),
        (1, "X", 1),
        (1, "-9", 1),
        (2, "T-1", 1),
    )


def test_scrub_replaces_only_ids_names_and_dates(spark):
    registered_ids = create_df(
        spark, "id string", "TRL1-01-008", "T-1", "t-1", "2020-01-07", "", None
    )
    other_ids = create_df(spark, "id string", " TRL1-01-008", "X9 ", "X9")
    names = create_df(
        spark, "name string", "Åsa Ex-Ample ", "Ann O'Neil", "Jan van Dam", None
    )
    pseudonym = sha256("TRL1-01-008")
    filler = "The dose, 5 mg, was kept.\r\n" * 2000
    cases = {
        "t-1, T-1": (f"{sha256('t-1')}, {sha256('T-1')}", 2),
        "(ÅSA Ex-Ample's)": ("([name] [name]-[name]'s)", 3),
        "Subject-TRL1-01-008": (f"Subject-{pseudonym}", 1),
        "TRL101008, trl1 01 008.": (f"{pseudonym}, {pseudonym}.", 2),
        "x9 is 2020-01-07": (f"{sha256('X9')} is {sha256('2020-01-07')}", 2),
        "A\u030asa fell on 1/2/21.": ("[name] fell on 06/02/21.", 2),
        "ann said": ("[name] said", 1),
        "Jan van Dam on 01-Jan-2021": ("[name] [name] [name] on 06-Jan-2021", 4),
        "Ann-Marie O'Neil": ("[name]-Marie [name]'[name]", 3),
        "2021-03-01T10:00, 01/03/2021, 01.03.2021": (
            "2021-03-06T10:00, [date], [date]",
            3,
        ),
        "30-Feb-2021, March 3rd, 2021 or 3 May; 2021-03": (
            "[date], [date] or [date]; [date]",
            4,
        ),
        filler + "2021-02-27": (filler + "2021-03-04", 1),
        "T-10 Åsan 120/80 3.5 mg ": ("T-10 Åsan 120/80 3.5 mg ", 0),
        "": ("", 0),
        None: (None, 0),
    }
    texts = create_df(
        spark, "id int, text string", *enumerate(cases), *enumerate(cases)
    )
    scrubbed = scrub(
        texts, ["id"], build_identifier_lookup(registered_ids, other_ids, names)
    )
    assert_rows(
        scrubbed,
        *((row_id, *expected) for row_id, expected in enumerate(cases.values())),
    )


def test_scrubbed_narratives_contain_no_known_ids_or_names(spark, any_tables):
    def get_distinct(column, tables):
        result = run_sql(
            any_tables, " UNION ".join(f"SELECT {column} FROM {t}" for t in tables)
        )
        return set(result[column].drop_null().to_pylist())

    def tokenize(text):
        return re.findall(r"\w+", text.replace("-", "").upper())

    registered_ids = get_distinct("usubjid", ["demographics"])
    identifiers = get_distinct("usubjid", SUBJECT_TABLES) | get_distinct(
        "subjname", ["demographics", "dm_source3"]
    )
    pii_tokens = set(
        tokenize(" ".join(identifiers | get_distinct("invnam", ["demographics"])))
    )
    raw_reports = run_sql(
        any_tables, "SELECT DISTINCT ae_id, narrative FROM ae_source3"
    ).to_pylist()

    scrubbed = scrub_narratives(spark, any_tables).collect()
    assert len(scrubbed) == len(raw_reports)
    narratives = {row.ae_id: row.narrative for row in scrubbed}
    for report in raw_reports:
        before, after = report["narrative"], narratives[report["ae_id"]]
        assert (before is None) == (after is None)
        if before:
            remaining_text = REPLACEMENT_PATTERN.sub(" ", after)
            assert not pii_tokens.intersection(tokenize(remaining_text))
            mentioned_ids = registered_ids.intersection(
                re.findall(r"[\w-]*\d[\w-]*", before)
            )
            assert all(sha256(subject_id) in after for subject_id in mentioned_ids)
            non_pii_tokens = [
                token
                for token in tokenize(before)
                if token.isalpha() and token not in pii_tokens
            ]
            assert len(
                set(non_pii_tokens) - set(tokenize(remaining_text))
            ) <= before.count("-")
