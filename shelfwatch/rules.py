"""Configurable business rules for cleaning, firm risk flags and data quality gates.

Jobs take a :class:`Rules` instance and default to :data:`DEFAULT_RULES`, so keyword lists and
thresholds can be overridden with ``dataclasses.replace`` without editing a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

# Population in thousands for the 50 states (ordered by full name), DC and Puerto Rico.
STATE_POPULATION_K = {
    "AL": 5100,
    "AK": 730,
    "AZ": 7400,
    "AR": 3000,
    "CA": 38900,
    "CO": 5900,
    "CT": 3600,
    "DE": 1000,
    "FL": 22600,
    "GA": 11000,
    "HI": 1400,
    "ID": 1900,
    "IL": 12500,
    "IN": 6800,
    "IA": 3200,
    "KS": 2900,
    "KY": 4500,
    "LA": 4600,
    "ME": 1400,
    "MD": 6200,
    "MA": 7000,
    "MI": 10000,
    "MN": 5700,
    "MS": 2900,
    "MO": 6200,
    "MT": 1100,
    "NE": 2000,
    "NV": 3200,
    "NH": 1400,
    "NJ": 9300,
    "NM": 2100,
    "NY": 19500,
    "NC": 10800,
    "ND": 780,
    "OH": 11700,
    "OK": 4000,
    "OR": 4200,
    "PA": 12900,
    "RI": 1100,
    "SC": 5300,
    "SD": 900,
    "TN": 7100,
    "TX": 30500,
    "UT": 3400,
    "VT": 650,
    "VA": 8700,
    "WA": 7800,
    "WV": 1800,
    "WI": 5900,
    "WY": 580,
    "DC": 680,
    "PR": 3200,
}
STATE_CODES = tuple(STATE_POPULATION_K)

# Values defined by the source data. Classes are ordered from most to least severe.
RECALL_CLASSES = ("Class I", "Class II", "Class III")
CLASS_I = RECALL_CLASSES[0]
ONGOING = "Ongoing"

# Fallback labels assigned to missing or unmatched values during cleaning.
UNKNOWN_FIRM = "UNKNOWN"
UNMATCHED_HAZARD = "other"
UNSPECIFIED_HAZARD = "unspecified"

# Firm risk flags, from highest to lowest risk. The watchlist sorts in this order.
FIRM_FLAGS = ("chronic_high_severity", "chronic", "acute_severe", "watch")

# Lowercase legal forms that are ignored when normalizing firm names. Dots are optional.
LEGAL_FORMS = (
    "incorporated",
    "inc",
    "l.l.c",
    "l.p",
    "corp",
    "corporation",
    "co",
    "company",
    "ltd",
)


@dataclass(frozen=True)
class HazardRule:
    """A hazard tag and its match conditions, applied to the lowercased recall reason.

    ``phrases`` match as substrings, and ``words`` match only as whole words. Each entry in
    ``patterns`` is a (substring, regex) pair. The substring must occur in any match of the
    regex and acts as a prefilter, so most reasons skip the cost of regex evaluation.
    """

    tag: str
    phrases: tuple[str, ...] = ()
    words: tuple[str, ...] = ()
    patterns: tuple[tuple[str, str], ...] = ()


# Hazard rules in order of precedence: the first match determines the tag.
HAZARD_RULES = (
    HazardRule("listeria", ("listeria",)),
    HazardRule("salmonella", ("salmonella",)),
    HazardRule("ecoli", ("o157",), patterns=(("coli", r"e\.?\p{IsWhite_Space}*coli"),)),
    HazardRule("botulinum", ("botulin",)),
    HazardRule("allergen_milk", ("undeclared milk", "milk allergen")),
    HazardRule("allergen_peanut", ("undeclared peanut", "peanut allergen")),
    HazardRule("allergen_egg", ("undeclared egg",)),
    HazardRule(
        "allergen_other",
        patterns=(
            ("undeclared ", "undeclared (?:soy|wheat|tree nut|sulfite|allergen)"),
        ),
    ),
    HazardRule("foreign_metal", ("metal",)),
    HazardRule("foreign_plastic", ("plastic",)),
    HazardRule("mold", ("mould",), words=("mold",)),
    HazardRule("label", ("mislabel", "net weight", "expiration", "color additive")),
)
PATHOGEN_TAGS = ("listeria", "salmonella", "ecoli", "botulinum")


@dataclass(frozen=True)
class QualityGate:
    """An inclusive threshold check on one metric in the quality snapshot.

    If ``is_percentage`` is true, the metric is evaluated as a percentage of all recalls.
    """

    name: str
    measure: str
    comparator: Literal["<=", ">="]
    threshold: float
    note: str
    is_percentage: bool = True

    def __post_init__(self) -> None:
        if self.comparator not in ("<=", ">="):
            raise ValueError(f"gate {self.name}: comparator must be '<=' or '>='")


# Quality gates evaluated on every load, in reporting order.
QUALITY_GATES = (
    QualityGate(
        "pct_missing_init_date",
        "missing_init_date",
        "<=",
        8.0,
        "Recalls without a usable initiation date appear in no mart.",
    ),
    QualityGate(
        "pct_stale_ongoing",
        "stale_ongoing",
        "<=",
        15.0,
        "A terminated recall that still reads Ongoing inflates counts of open recalls.",
    ),
    QualityGate(
        "pct_unparsed_exposure",
        "unparsed_exposure",
        "<=",
        20.0,
        "Recalls that cannot be placed in any state are missing from the state rates.",
    ),
    QualityGate(
        "avg_name_variants",
        "avg_name_variants",
        ">=",
        1.05,
        "One spelling per firm suggests that spellings are not being merged.",
        is_percentage=False,
    ),
    QualityGate(
        "class_i_share",
        "class_i",
        ">=",
        5.0,
        "Too few serious recalls points to a partial load or changed class labels.",
    ),
)


@dataclass(frozen=True)
class FlagThresholds:
    """Thresholds for flagging a firm-year as chronic (recall count) or severe (Class I percentage)."""

    chronic_recalls: int = 12
    chronic_severe_pct: float = 40.0
    acute_severe_pct: float = 50.0


@dataclass(frozen=True)
class Rules:
    """Business rule configuration. Use the same rules for all loads into a given warehouse."""

    legal_forms: tuple[str, ...] = LEGAL_FORMS
    first_year: int = 1990
    last_year: int = 2030
    hazards: tuple[HazardRule, ...] = HAZARD_RULES
    flags: FlagThresholds = FlagThresholds()
    gates: tuple[QualityGate, ...] = QUALITY_GATES

    def with_hazard_phrases(self, phrases_by_tag: Mapping[str, Sequence[str]]) -> Rules:
        """Return a copy with extra phrases for existing hazard tags, preserving rule precedence."""
        unknown_tags = set(phrases_by_tag) - {rule.tag for rule in self.hazards}
        if unknown_tags:
            raise ValueError(
                f"no hazard rule is tagged {', '.join(sorted(unknown_tags))}"
            )
        extended_rules = tuple(
            replace(rule, phrases=(*rule.phrases, *phrases_by_tag.get(rule.tag, ())))
            for rule in self.hazards
        )
        return replace(self, hazards=extended_rules)


DEFAULT_RULES = Rules()
