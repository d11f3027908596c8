import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import quality_rules, queries
from shelfwatch.llm.quality_rules import (
    RiskSettings,
    Rule,
    calibrate,
    apply_quality_rules,
)
from shelfwatch.llm.text_signals import SIGNALS, with_signals
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_signals_df(spark, rows):
    """Build signals from ``(lang, n_words, n_symbols, n_repeat_words)`` rows, defaulting the rest."""
    signal_rows = [
        (i, lang, n, 5 * n, n_symbols, 0, n_repeats)
        for i, (lang, n, n_symbols, n_repeats) in enumerate(rows)
    ]
    columns = ", ".join(f"{name} long" for name in SIGNALS)
    return spark.createDataFrame(signal_rows, f"doc_id long, lang string, {columns}")


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_signals_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (200, "a b c\n \na b c\n \na b c \n#*$%&|<> a b"),
        (201, "c a a a a"),
    ]
    signals_df = with_signals(
        with_conflicting_columns(make_documents_df(spark, rows), "computed", "n_words")
    )
    expected = Counter((doc_id, *reference_signals(text)) for doc_id, text in rows)
    assert Counter(to_sorted_tuples(signals_df, "doc_id", *SIGNALS)) == expected
    assert_columns_preserved(signals_df, "computed")


def test_sample_corpus_verdicts_agree_with_quality_labels(spark, sample_tables):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_tables).collect()
    }
    for doc_id, text in read_table_rows(sample_tables, "documents", "doc_id", "text"):
        n_words, *_, n_repeats = signals = reference_signals(text)
        assert verdicts[doc_id][1:7] == (
            *signals,
            n_words < 50 or 100 * n_repeats > 50 * n_words,
        )
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labels = read_table_rows(sample_tables, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            verdicts[i].kept
            for i, quality in labels
            if quality == label and not verdicts[i].base_failed
        ]
        assert len(predictions) > 15 and predictions.count(label) >= 0.98 * len(
            predictions
        )


def test_calibration_selects_only_certified_cutoffs_per_stratum(spark, no_broadcasts):
    # Symbols indicate low quality in prose, but are equally frequent in good and bad code.
    groups = [("prose", 0, 1, 200), ("prose", 50, 0, 30), ("code", 50, 1, 200)]
    groups += [
        ("code", 50, 0, 600),
        ("rare", 0, 1, 20),
        (None, 50, 0, 20),
        ("new", 50, None, 5),
    ]
    rows = [
        (lang, n_symbols, label)
        for lang, n_symbols, label, count in groups
        for _ in range(count)
    ]
    signals_df = make_signals_df(
        spark, [(lang, 100, n_symbols, 0) for lang, n_symbols, _ in rows]
    )
    calibration_df = calibrate(
        signals_df, make_labels_df(spark, enumerate(label for *_, label in rows))
    )

    strata = {row.stratum: row for row in calibration_df.collect()}
    good_label_counts = {name: row.good_labels for name, row in strata.items()}
    assert good_label_counts == {"prose": 200, "code": 200, None: 20}
    assert strata["prose"].false_rejection_bound == pytest.approx(
        1 - (0.05 / 3) ** (1 / 200)
    )
    assert strata["prose"].cutoffs["symbols"] < 0.5 <= strata["code"].cutoffs["symbols"]
    assert (strata[None].certified_level, strata[None].cutoffs) == (0, {})
    rejected_df = apply_quality_rules(signals_df, calibration_df).filter("NOT kept")
    actual = to_sorted_tuples(rejected_df, "lang", "n_symbols", "failed_rules")
    assert actual == [("prose", 50, ["symbols"])] * 30


def test_applies_only_base_rules_without_labels(spark):
    rows = [("en", 49, 0, 0), ("en", 50, 500, 25), ("en", 50, 0, 26), (None, 0, 0, 0)]
    conflicting_columns = ("stratum", "cutoffs", "label", "at")
    signals_df = with_conflicting_columns(
        make_signals_df(spark, rows), *conflicting_columns, "kept"
    )
    verdicts_df = apply_quality_rules(
        signals_df, calibrate(signals_df, make_labels_df(spark, [(None, 1), (1, None)]))
    )
    assert to_sorted_tuples(verdicts_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, False),
    ]
    assert_columns_preserved(verdicts_df, *conflicting_columns)


def test_false_rejection_bound_holds_at_stated_confidence():
    # Each level rejects another 0.25% of good documents and far more bad ones, so the strictest
    # certified level is selected. Any level above 20 exceeds the 5% false rejection limit.
    settings = RiskSettings(rules=(Rule("only", "n_symbols", 100, 1),))
    rng = np.random.default_rng(0)
    certified_levels = []
    for _ in range(400):
        good_counts = rng.multinomial(500, [0.0025] * 40 + [0.9])
        histogram = [
            {
                "stratum": "s",
                "good": is_good,
                "rule": rule,
                "level": level + 1,
                "count": count,
            }
            for is_good, counts in ((True, good_counts), (False, [100] * 41))
            for rule in (0, 1)
            for level, count in enumerate(counts)
        ]
        calibration = quality_rules._choose_cutoffs(
            pa.Table.from_pylist(histogram), 0.05, settings
        )
        assert calibration["false_rejection_bound"] <= 0.05 + 1e-8
        certified_levels.append(calibration["certified_level"])
    assert np.mean(np.array(certified_levels) > 20) <= 0.05
    assert np.median(certified_levels) >= 12


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 59), (3, 40), (17, 500), (9, 9)]
)
def test_binomial_cdf_matches_exact_sum(successes, trials):
    terms = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert quality_rules.binomial_cdf(successes, trials, 0.05) == pytest.approx(
        sum(terms)
    )
