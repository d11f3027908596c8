"""Column expressions for parsing states from a product's free-text distribution pattern."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import WORD_END, whole_word_pattern
from shelfwatch.rules import STATE_CODES

# Matches phrases that indicate nationwide distribution. Expects uppercased text.
_NATIONWIDE_PATTERN = f"NATION[- ]?WIDE|THROUGHOUT THE (?:UNITED STATES|US){WORD_END}"

# Matches a state code as a whole word. The lookahead rejects most positions before any code is
# tried, and grouping codes by first letter (e.g. A[KLRZ]) reduces 52 alternatives to 19.
_CODES_BY_INITIAL = "|".join(
    f"{initial}[{''.join(code[1] for code in codes)}]"
    for initial, codes in groupby(sorted(STATE_CODES), key=itemgetter(0))
)
_STATE_CODE_PATTERN = f"(?=[A-Z][A-Z](?![A-Z])){whole_word_pattern(_CODES_BY_INITIAL)}"


def all_states() -> Column:
    """Return the 52 state codes as a constant array."""
    return F.split(F.lit(",".join(STATE_CODES)), ",")


def is_nationwide(text_upper: Column) -> Column:
    """Check whether uppercased text indicates nationwide distribution. Negation is ignored."""
    has_keyword = text_upper.contains("WIDE") | text_upper.contains("THROUGHOUT")
    return has_keyword & text_upper.rlike(_NATIONWIDE_PATTERN)


def extract_state_codes(text: Column | str) -> Column:
    """Extract distinct uppercase state codes that appear as whole words, in order of appearance.

    The cleaning step passes uppercased text, so the words "in" and "or" match as states there.
    """
    matches = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_STATE_CODE_PATTERN), 0
    )
    return F.array_distinct(matches)


def exposed_states() -> Column:
    """Return all states if a cleaned report is nationwide, otherwise its listed states."""
    return F.when(F.expr("is_nationwide = 1"), all_states()).otherwise(
        F.col("listed_states")
    )


def is_unparsed() -> Column:
    """Check whether no states could be parsed from a cleaned report's distribution text."""
    return F.expr("is_nationwide = 0 AND size(listed_states) = 0")


def states_to_bitmask(states_col: str) -> Column:
    """Encode an array of state codes as a bitmask, so that sets can be unioned with ``bit_or``."""
    bit_index = f"int(instr('{','.join(STATE_CODES)}', code) DIV 3)"
    return F.expr(
        f"aggregate(`{states_col}`, 0L, (bits, code) -> bits | shiftleft(1L, {bit_index}))"
    )


def bitmask_to_states(bitmask: Column | str) -> Column:
    """Decode a bitmask into an array of state codes."""
    return F.filter(
        all_states(), lambda _, bit_index: F.bit_get(bitmask, bit_index) == 1
    )
