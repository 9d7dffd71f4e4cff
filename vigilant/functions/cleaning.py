"""Column expressions that clean, parse and decode raw report values.

Everything here is a plain ``Column -> Column`` function built from Spark's
own functions, so it runs inside whole-stage code generation and never
leaves the JVM.

The name-cleaning rules are regular-expression chains. They are written for
Java's regex engine but keep the meaning of the original rules, which were
written for an RE2 engine:

* ``\\s`` is spelled ``[ \\t\\n\\f\\r]`` (RE2's ``\\s`` has no vertical tab);
* ``\\b`` is spelled with ASCII look-arounds (Java's ``\\b`` treats accented
  letters as word characters, RE2's does not);
* ``$`` is spelled ``\\z`` (Java's ``$`` also matches before a final newline);
* ``trim`` removes Unicode space separators (``\\p{Zs}``, which includes the
  non-breaking space) from both ends, not only U+0020;
* a literal backslash in a replacement is written as two backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilant.functions.codes import (
    AGE_UNIT_LABELS,
    DOSE_UNIT_LABELS,
    DRUG_ROLE_LABELS,
    OUTCOME_LABELS,
    SEX_LABELS,
    UNKNOWN,
)

WS = r"[ \t\n\f\r]"
NOT_AFTER_WORD = r"(?<![0-9A-Za-z_])"
NOT_BEFORE_WORD = r"(?![0-9A-Za-z_])"
BACKSLASH = "\\\\"  # replacement text for one literal backslash
# Spelled out, since Java tests a set of single characters much faster than ranges.
LETTERS_AND_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"

# Name-cleaning steps, as (pattern, replacement), applied in order.
# Separators (slashes, commas, the word "and") become one backslash.
SEPARATORS = (rf"[\\/]+|{WS}*(,|{NOT_AFTER_WORD}and{NOT_BEFORE_WORD}){WS}*", BACKSLASH)
# One trailing release form or dose suffix is dropped.
TRAILING_SUFFIX = (rf"{WS}+(xr|er|sr|cr|dr|ir|xl|[0-9]+{WS}*mg|[0-9]+{WS}*ml){WS}*\z", "")
# Anything but lower-case letters, digits, spaces, hyphens and backslashes goes.
PRODUCT_PUNCTUATION = (rf"[^{LETTERS_AND_DIGITS} \t\n\f\r\-\\]", "")
# Standalone numbers go; digits inside a word stay.
STANDALONE_NUMBERS = (rf"{NOT_AFTER_WORD}[0-9]+{NOT_BEFORE_WORD}", "")
# Runs of backslashes become one.
REPEATED_BACKSLASHES = (r"\\+", BACKSLASH)
# Runs of white space become one space.
REPEATED_SPACES = (rf"{WS}+", " ")
# Hyphens (with their spaces) at either end go.
EDGE_HYPHENS = (rf"^{WS}*-+{WS}*|{WS}*-+{WS}*\z", "")
# Reaction terms keep only lower-case letters, digits, spaces and hyphens.
REACTION_PUNCTUATION = (rf"[^{LETTERS_AND_DIGITS} \t\n\f\r\-]", "")

PRODUCT_STEPS = [SEPARATORS, TRAILING_SUFFIX, PRODUCT_PUNCTUATION, STANDALONE_NUMBERS,
                 REPEATED_BACKSLASHES, REPEATED_SPACES, EDGE_HYPHENS]
SUBSTANCE_STEPS = [SEPARATORS, STANDALONE_NUMBERS, REPEATED_BACKSLASHES]
REACTION_STEPS = [REACTION_PUNCTUATION, STANDALONE_NUMBERS, REPEATED_SPACES]

# Names of letters and single spaces stay as they are, unless a word stands for a separator or a release form.
CHANGED_WORD = "(?!(and|xr|er|sr|cr|dr|ir|xl)(?![a-z]))"
PLAIN_NAME = rf"^{CHANGED_WORD}[a-z]++( {CHANGED_WORD}[a-z]++)*+\z"

PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
EIGHT_DIGITS = r"^[0-9]{8}\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip Unicode space separators (not tabs or newlines) from both ends."""
    return F.regexp_replace(_as_col(c), r"^\p{Zs}+|\p{Zs}+\z", "")


def _apply_steps(c: Column, steps) -> Column:
    for pattern, replacement in steps:
        c = F.regexp_replace(c, F.lit(pattern), F.lit(replacement))
    return c


def _clean_name(c, steps) -> Column:
    """Lower-case a name and apply ``steps``, which plain names do not need."""
    name = F.lower(trim_spaces(c))
    return F.when(name.rlike(PLAIN_NAME), name).otherwise(trim_spaces(_apply_steps(name, steps)))


def unknown_sentinel(c) -> Column:
    """NULL or empty text becomes 'unknown', so name keys are never NULL."""
    c = _as_col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(UNKNOWN))


def clean_product_raw(c) -> Column:
    """Seven-step clean-up of a brand name, before the 'unknown' sentinel."""
    return _clean_name(c, PRODUCT_STEPS)


def normalize_product(c) -> Column:
    """Cleaned brand name; NULL, empty or emptied names become 'unknown'."""
    return unknown_sentinel(clean_product_raw(c))


def clean_substance_raw(c) -> Column:
    """Three-step clean-up of a substance name; punctuation and inner spacing stay."""
    return _clean_name(c, SUBSTANCE_STEPS)


def normalize_substance(c) -> Column:
    """Cleaned substance name; NULL, empty or emptied names become 'unknown'."""
    return unknown_sentinel(clean_substance_raw(c))


def normalize_reaction(c) -> Column:
    """Cleaned reaction term. NULL stays NULL and there is no sentinel."""
    return _clean_name(c, REACTION_STEPS)


def parse_date(c) -> Column:
    """A strict YYYYMMDD date; anything else, or an impossible date, is NULL."""
    c = _as_col(c)
    return F.when(c.rlike(EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))


def parse_partial_date(c) -> Column:
    """YYYYMMDD as is, YYYYMM as its first day, YYYY as 1 January; else NULL."""
    c = _as_col(c)
    return parse_date(F.when(F.length(c).isin(4, 6, 8), F.rpad(c, 8, "0101")))


def parse_lenient_float(c) -> Column:
    """Float of plain decimal text; commas, letters, exponents, overflow give NULL."""
    c = _as_col(c)
    value = c.try_cast("float")
    return F.when(c.rlike(PLAIN_DECIMAL) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_report_id(c) -> Column:
    """Report id as an integer; leading zeros are ignored, other text is NULL."""
    return _as_col(c).try_cast("int")


def decode_flag(c) -> Column:
    """Seriousness flags: only the text '1' is true; anything else, NULL included, is false."""
    return F.coalesce(_as_col(c) == F.lit("1"), F.lit(False))


def _decode(c, labels: dict, default) -> Column:
    # A look-up takes less generated code than a branch per label; the JVM does not compile very long methods.
    table = F.create_map(*[F.lit(part) for pair in labels.items() for part in pair])
    return F.coalesce(F.try_element_at(table, _as_col(c)), F.lit(default).cast("string"))


def decode_age_unit(c) -> Column:
    return _decode(c, AGE_UNIT_LABELS, None)


def decode_sex(c) -> Column:
    return _decode(c, SEX_LABELS, UNKNOWN)


def decode_drug_role(c) -> Column:
    return _decode(c, DRUG_ROLE_LABELS, UNKNOWN)


def decode_dose_unit(c) -> Column:
    return _decode(c, DOSE_UNIT_LABELS, None)


def outcome_number(c) -> Column:
    """The outcome text read as an integer (surrounding blanks ignored), else NULL."""
    return _as_col(c).try_cast("int")


def decode_outcome(c) -> Column:
    return _decode(outcome_number(c), OUTCOME_LABELS, UNKNOWN)


def truncate_month(c) -> Column:
    """First day of the date's month (stays a date)."""
    return F.trunc(_as_col(c), "month")


def percent_rounded(part, total) -> Column:
    """100 * part / total, rounded half up to one decimal, in exact integer arithmetic.

    Computing ``round(100.0 * part / total, 1)`` in floating point can round
    a value such as 12.45 down; the integer form cannot.
    """
    part, total = _as_col(part).cast("long"), _as_col(total).cast("long")
    tenths = F.floor((part * 2000 + total) / (total * 2))
    return F.when(total > 0, tenths.cast("double") / 10.0)
