"""Column expressions for firm name normalization and risk flags."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import normalize_words, whole_word_pattern
from shelfwatch.rules import FIRM_FLAGS, LEGAL_FORMS, UNKNOWN_FIRM, FlagThresholds


def firm_key(name: Column | str, legal_forms: Sequence[str] = LEGAL_FORMS) -> Column:
    """Normalize a firm name to a key that ignores case, legal form and punctuation.

    Names that are null or empty after normalization map to ``UNKNOWN``.
    """
    text = F.replace(F.lower(name), F.lit("&"), F.lit(" and "))
    if legal_forms:
        forms_pattern = "|".join(
            re.escape(form).replace(r"\.", r"\.?") for form in legal_forms
        )
        # A first-letter lookahead rejects most positions much more cheaply than the full pattern.
        initials = re.escape("".join(sorted({form[0] for form in legal_forms})))
        text = F.regexp_replace(
            text, f"(?=[{initials}]){whole_word_pattern(forms_pattern)}", " "
        )
    return F.coalesce(F.nullif(normalize_words(text), F.lit("")), F.lit(UNKNOWN_FIRM))


def is_known_firm() -> Column:
    """Check that ``firm_key`` is not the placeholder for reports with no firm name."""
    return F.col("firm_key") != UNKNOWN_FIRM


def firm_flag(
    rolling_recalls: Column, class_i_pct: Column, thresholds: FlagThresholds
) -> Column:
    """Derive the risk flag from a rolling recall count and an unrounded Class I percentage."""
    chronic_high_severity, chronic, acute_severe, watch = FIRM_FLAGS
    is_chronic = rolling_recalls >= thresholds.chronic_recalls
    return (
        F.when(
            is_chronic & (class_i_pct >= thresholds.chronic_severe_pct),
            chronic_high_severity,
        )
        .when(is_chronic, chronic)
        .when(class_i_pct >= thresholds.acute_severe_pct, acute_severe)
        .otherwise(watch)
    )


def flag_priority(flag_col: str) -> Column:
    """Return the sort priority of the risk flag in ``flag_col``, where 1 is the most severe."""
    return F.array_position(F.lit(list(FIRM_FLAGS)), F.col(flag_col))
