"""Rule-based hazard tagging of the free-text recall reason.

These functions expect a lowercased reason. Project it into its own column first: Spark does not
reuse subexpressions across ``CASE`` branches and would lowercase the text once per phrase.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import whole_word_pattern
from shelfwatch.rules import (
    HAZARD_RULES,
    UNMATCHED_HAZARD,
    UNSPECIFIED_HAZARD,
    HazardRule,
)


def rule_matches(reason_lower: Column, rule: HazardRule) -> Column:
    """Check whether the reason matches any of the rule's phrases, words or patterns."""
    word_patterns = [
        (word.lower(), whole_word_pattern(re.escape(word.lower())))
        for word in rule.words
    ]
    conditions = [
        F.contains(reason_lower, F.lit(phrase.lower())) for phrase in rule.phrases
    ]
    conditions += [
        reason_lower.contains(substring) & reason_lower.rlike(pattern)
        for substring, pattern in (*word_patterns, *rule.patterns)
    ]
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def hazard_tag(
    reason_lower: Column, rules: Sequence[HazardRule] = HAZARD_RULES
) -> Column:
    """Return the first matching rule's tag, ``other`` if none match, or ``unspecified`` for null."""
    tag = F.when(reason_lower.isNull(), UNSPECIFIED_HAZARD)
    for rule in rules:
        tag = tag.when(rule_matches(reason_lower, rule), rule.tag)
    return tag.otherwise(UNMATCHED_HAZARD)


def matching_tags(
    reason_lower: Column, rules: Sequence[HazardRule] = HAZARD_RULES
) -> Column:
    """Return the distinct tags of all matching rules, in rule order."""
    tags = [F.when(rule_matches(reason_lower, rule), rule.tag) for rule in rules]
    return F.array_distinct(F.array_compact(F.array(*tags)))
