"""Column expressions shared by the operators; all are Spark built-ins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed around questionnaire answers: space, tab, line
# feed, carriage return, vertical tab and form feed.
ASCII_SPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"

# A questionnaire answer that counts as a number: optional sign, digits with at
# most one point and at least one digit, optional exponent.
ANSWER_NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# A rating field of an uploaded line: optional sign, digits, optional fraction
# and optional exponent.
RATING_NUMBER_PATTERN = "^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\\z"

# An id field of an uploaded line: optional minus and ASCII digits.
SIGNED_DIGITS_PATTERN = "^-?[0-9]+\\z"

# The half-star scale 0.5, 1.0, ..., 5.0.
HALF_STARS = [x / 2 for x in range(1, 11)]


def pair_hash(user: Column, movie: Column, seed: int = 42) -> Column:
    """Lower-case hex MD5 of 'SEED:USER:MOVIE', the same for every copy of a pair."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), user.cast("string"), movie.cast("string")))


def test_cutoff(test_fraction: float) -> str:
    """First 8 hex digits at and above which a pair is held out.

    For a tenth this is floor(0.9 * 2^32) = e6666666.
    """
    return format(math.floor((1.0 - test_fraction) * 2**32), "08x")


def is_test(user: Column, movie: Column, seed: int = 42, test_fraction: float = 0.1) -> Column:
    """True for pairs on the test side of the seeded hash split."""
    return F.substring(pair_hash(user, movie, seed), 1, 8) >= F.lit(test_cutoff(test_fraction))


def fold_of(user: Column, movie: Column, n_folds: int, seed: int = 42) -> Column:
    """Fold number 0..n_folds-1: the first 8 hex digits of the pair hash, modulo n_folds."""
    head = F.conv(F.substring(pair_hash(user, movie, seed), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n_folds)).cast("int")


def strip_ascii_space(c: Column) -> Column:
    return F.regexp_replace(c, f"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+$", "")


def dot(a: Column, b: Column, rank: int) -> Column:
    """Dot product of two factor arrays of known length, as plain arithmetic.

    Unrolled so the expression stays inside whole-stage code generation.
    """
    total = None
    for i in range(rank):
        term = a.getItem(i).cast("double") * b.getItem(i).cast("double")
        total = term if total is None else total + term
    return total
