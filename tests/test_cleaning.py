"""Field-level tests for the cleaning rules. All names and malformed values are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from shelfwatch.functions.states import exposed_states
from shelfwatch.layers.cleaning import clean_reports
from shelfwatch.rules import DEFAULT_RULES, STATE_CODES, HazardRule
from tests.support import reports

ALL_STATES = list(STATE_CODES)

FIRM_KEYS = {
    "OAKRIDGE FROZEN FOODS, INC.": "oakridge frozen foods",
    "ELMWIND DAIRY L.L.C.": "elmwind dairy",
    "Elm ll.c l.p. Co.,Ltd.": "elm",
    "A&B Corporation": "a and b",
    "Marsh Entrées": "marsh entr es",
    "Caféco": "caf co",
    "\U0001d400inc Deli": "inc deli",
    "elm_inc": "elm inc",
    "Dale Co-op": "dale op",
    "\tOak Limited ": "oak limited",
    "Unknown": "unknown",
    "Inc.": "UNKNOWN",
    "": "UNKNOWN",
    None: "UNKNOWN",
}
DATES = {
    "20240229": date(2024, 2, 29),
    "2024-01-15": date(2024, 1, 15),
    "+2024 01 15": date(2024, 1, 15),
    "19900101": date(1990, 1, 1),
    "20301231": date(2030, 12, 31),
    **dict.fromkeys(
        ["19891231", "20310101", "02121207", "20230229", "20240431", "20241301"]
    ),
    **dict.fromkeys(
        ["20240100", "20240001", "2024011", "020240115", "2024-1-15", "20240199"]
    ),
    **dict.fromkeys(["01/15/2024", "20240115.0", "9" * 40, "", None]),
}
HAZARD_TAGS = {
    "Possible Salmonella and Listeria": "listeria",
    "Metal shavings; SALMONELLA positive": "salmonella",
    "E.coli O157:H7": "ecoli",
    "E.\N{NO-BREAK SPACE}\n coli": "ecoli",
    "Possible coliform growth": "ecoli",
    "Risk of botulinum toxin": "botulinum",
    "Undeclared milk and soy": "allergen_milk",
    "Peanut allergen not listed": "allergen_peanut",
    "Undeclared eggs": "allergen_egg",
    "Undeclared soy and milk": "allergen_other",
    "No heavy metals": "foreign_metal",
    "Plastic pieces": "foreign_plastic",
    "Visible mold": "mold",
    "Smouldering": "mold",
    "x " * 50_000 + "wrong net weight": "label",
    **dict.fromkeys(
        ["Moldy smell", "émold", "Risk of botulism", "undeclared  milk", ""], "other"
    ),
    None: "unspecified",
}
STATES = {
    "Nationwide": ALL_STATES,
    "Sold throughout the US and Canada": ALL_STATES,
    "TX, not nation-wide": ALL_STATES,
    "NY, NJ and CT": ["NY", "NJ", "CT"],
    "tx; ok; TX.": ["TX", "OK"],
    "Distributed in WA or ID": ["IN", "WA", "OR", "ID"],
    "DC/PR": ["DC", "PR"],
    " ".join(reversed(STATE_CODES)): ALL_STATES[::-1],
    "California and Texas": [],
    "éCA CAé _NY TX1 ZZ": [],
    "throughout the U.S.": [],
    "throughout the USA": [],
    "": [],
    None: [],
}
QUANTITIES = {
    "1,200 cases": 1200.0,
    "12.5 lbs": 12.0,
    "24/12 oz, 500 cases": 24.0,
    ", approx 075,": 75.0,
    **dict.fromkeys(["unknown", "", None]),
}
CLASS_RANKS = {
    "Class I": 1,
    "Class II": 2,
    "Class III": 3,
    **dict.fromkeys(["class i", "Class I ", "Not Yet Classified", "", None]),
}


def clean_and_collect(spark, rows, rules=DEFAULT_RULES):
    cleaned_df = clean_reports(reports(spark, rows), rules).withColumn(
        "states", exposed_states()
    )
    return sorted(cleaned_df.collect(), key=lambda row: row.ingest_seq)


@pytest.mark.parametrize(
    ("field", "column", "cases"),
    [
        ("recalling_firm", "firm_key", FIRM_KEYS),
        ("termination_date", "terminated_on", DATES),
        ("reason_for_recall", "hazard_tag", HAZARD_TAGS),
        ("distribution_pattern", "states", STATES),
        ("product_quantity", "qty_cases", QUANTITIES),
        ("classification", "class_rank", CLASS_RANKS),
        (
            "classification",
            "is_class_i",
            {"Class I": 1, "Class II": 0, "class i": 0, None: 0},
        ),
        ("distribution_pattern", "is_nationwide", {"NATION WIDE": 1, "TX": 0, None: 0}),
    ],
)
def test_field_rules(spark, field, column, cases):
    rows = clean_and_collect(spark, [{field: value} for value in cases])
    assert dict(zip(cases, (row[column] for row in rows))) == cases


def test_swaps_inverted_dates_before_deriving_columns(spark):
    dates = {
        "recall_initiation_date": "20240105",
        "report_date": "20231226",
        "center_classification_date": "20240101",
    }
    [row] = clean_and_collect(spark, [dates])
    assert row.dates_swapped
    assert (row.initiated_year, row.initiated_month) == (2023, 12)
    assert (row.days_to_report, row.days_to_classify) == (10, -4)


def test_missing_initiation_date_is_not_imputed_from_report_date(spark):
    [row] = clean_and_collect(spark, [{"report_date": "20231226"}])
    assert (row.initiated_on, row.reported_on) == (None, date(2023, 12, 26))
    assert row.dates_swapped is False


def test_ongoing_recall_is_stale_only_with_valid_termination_date(spark):
    cases = [
        ("Ongoing", "20240301"),
        ("Ongoing", "02121207"),
        ("Ongoing", None),
        (None, "20240301"),
    ]
    rows = clean_and_collect(
        spark,
        [
            {"status": status, "termination_date": raw_date}
            for status, raw_date in cases
        ],
    )
    assert [row.is_stale_ongoing for row in rows] == [1, 0, 0, 0]


def test_treats_missing_columns_as_null(spark):
    row = clean_reports(spark.sql("SELECT 'F-1-20' AS recall_number")).first()
    assert (row.firm_key, row.hazard_tag, row.listed_states) == (
        "UNKNOWN",
        "unspecified",
        [],
    )


def test_applies_custom_rules(spark):
    rules = replace(
        DEFAULT_RULES,
        legal_forms=("g.m.b.h",),
        last_year=2040,
        hazards=(HazardRule("glass", ("Baker's (glass)",), words=("SHARD",)),),
    )
    report = {"recalling_firm": "Oak GmbH Inc", "report_date": "20400101"}
    reasons = ["baker's (GLASS)", "a shard", "shards and listeria"]
    rows = clean_and_collect(
        spark, [{**report, "reason_for_recall": reason} for reason in reasons], rules
    )
    assert (rows[0].firm_key, rows[0].reported_on) == ("oak inc", date(2040, 1, 1))
    assert [row.hazard_tag for row in rows] == ["glass", "glass", "other"]


def test_rejects_phrases_for_unknown_hazard_tag():
    with pytest.raises(ValueError, match="glass"):
        DEFAULT_RULES.with_hazard_phrases({"glass": ["shard"]})
