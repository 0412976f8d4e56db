"""Numeric cell tests and control-sum formatting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing values when deciding whether a column is
# numeric (the usual CSV-reader NA spellings), compared exactly.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. No spaces, grouping or symbols.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Short numbers are summed as decimals. Longer ones are cut into groups of
# digits around the point, which are summed each for themselves.
SHORT_NUMBER = r"^[+-]?[0-9]{1,18}(\.[0-9]{0,10})?\z"
SHORT_TYPE = "decimal(28,10)"
GROUP_DIGITS = 28
SIDE_GROUPS = 2  # before the point, and as many after it
SIDE_DIGITS = GROUP_DIGITS * SIDE_GROUPS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(cell: str | Column) -> Column:
    c = _col(cell)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_plain_number(cell: str | Column) -> Column:
    return F.coalesce(_col(cell).rlike(PLAIN_NUMBER), F.lit(False))


def is_integer_text(cell: str | Column) -> Column:
    """A plain number written without a point or an exponent."""
    return F.coalesce(_col(cell).rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def short_value(cell: str | Column) -> Column:
    """Exact decimal value of a short plain number, null otherwise."""
    c = _col(cell)
    return F.when(c.rlike(SHORT_NUMBER), c.try_cast(SHORT_TYPE))


def is_long_number(cell: str | Column) -> Column:
    """A plain number that :func:`short_value` does not read."""
    return is_plain_number(cell) & ~_col(cell).rlike(SHORT_NUMBER)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def digit_groups(number: Column) -> Column:
    """A plain number as signed groups of ``GROUP_DIGITS`` digits, highest first:
    ``SIDE_GROUPS`` before the point and as many after it. Null if it has more digits."""
    def groups(n: Column) -> Column:
        whole, fraction = n["digits"].substr(F.lit(1), F.greatest(n["point"], F.lit(0))), \
            n["digits"].substr(F.greatest(n["point"], F.lit(0)) + 1, F.length(n["digits"]))
        whole = F.rpad(whole, F.greatest(n["point"], F.lit(0)), F.lit("0"))
        fraction = F.concat(F.repeat(F.lit("0"), F.greatest(-n["point"], F.lit(0))), fraction)
        text = F.concat(F.lpad(whole, F.lit(SIDE_DIGITS), F.lit("0")), F.rpad(fraction, F.lit(SIDE_DIGITS), F.lit("0")))
        cut = _with(text, lambda t: F.transform(
            F.sequence(F.lit(0), F.lit(2 * SIDE_GROUPS - 1)),
            lambda i: t.substr(i * GROUP_DIGITS + 1, F.lit(GROUP_DIGITS)).cast("decimal(28,0)") * n["sign"]))
        fits = (n["point"] <= SIDE_DIGITS) & (F.length(n["digits"]) - n["point"] <= SIDE_DIGITS)
        zero = F.array_repeat(F.lit(0).cast("decimal(38,0)"), 2 * SIDE_GROUPS)
        return F.when(n["digits"] == "", zero).when(fits, cut.cast("array<decimal(38,0)>"))

    def without_zeros(n: Column) -> Column:
        # The point counts from the first digit that is not zero.
        leading = F.length(n["digits"]) - F.length(F.regexp_replace(n["digits"], "^0+", ""))
        return F.struct(F.regexp_replace(n["digits"], "^0+|0+$", "").alias("digits"),
                        (n["point"] - leading).alias("point"), n["sign"].alias("sign"))

    whole = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
    exponent = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1)
    parts = F.struct(
        F.concat(whole, F.regexp_extract(number, r"\.([0-9]*)", 1)).alias("digits"),
        # An exponent beyond 64 bits counts as one far out of range.
        (F.length(whole) + F.when(exponent == "", 0).otherwise(
            F.coalesce(exponent.try_cast("long"), F.lit(1 << 40)))).alias("point"),
        F.when(number.startswith("-"), -1).otherwise(1).cast("decimal(1,0)").alias("sign"))
    return _with(_with(parts, without_zeros), groups)


def _carried(groups: Column) -> Column:
    """The digits of summed groups, and what is carried beyond the first (negative for a negative number)."""
    base = F.lit(str(10 ** GROUP_DIGITS)).cast("decimal(29,0)")
    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("carry"), F.lit("").alias("digits"))

    def add(done: Column, group: Column) -> Column:
        return _with((group + done["carry"]).cast("decimal(38,0)"), lambda t: F.struct(
            F.floor((t - F.pmod(t, base)) / base).cast("decimal(38,0)").alias("carry"),
            F.concat(F.lpad(F.pmod(t, base).cast("decimal(28,0)").cast("string"), GROUP_DIGITS, "0"), done["digits"])
            .alias("digits")))
    return F.aggregate(F.reverse(groups), start, add)


def long_total(groups: Column) -> Column:
    """Decimal text of summed digit groups, with at least one digit on both sides of the point."""
    def text(up: Column) -> Column:
        down = _carried(F.transform(groups, lambda g: (-g).cast("decimal(38,0)")))
        digits = F.when(up["carry"] < 0, F.concat(down["carry"].cast("string"), down["digits"])) \
            .otherwise(F.concat(up["carry"].cast("string"), up["digits"]))
        plain = F.concat(digits.substr(F.lit(1), F.length(digits) - SIDE_DIGITS), F.lit("."),
                         F.right(digits, F.lit(SIDE_DIGITS)))
        trimmed = F.regexp_replace(F.regexp_replace(plain, r"^0+(?=[0-9])", ""), r"(?<=[0-9])0+$", "")
        return F.concat(F.when(up["carry"] < 0, "-").otherwise(""), trimmed)
    return _with(_carried(groups), text)


def format_sum(total: Column, as_integer: Column) -> Column:
    """Control-sum text from decimal text: an integer, or a decimal with trailing zeros trimmed but
    one fractional digit kept (``3.0``, ``102972088.48``). A null total is ``0.0``."""
    point = F.when(total.contains("."), total).otherwise(F.concat(total, F.lit(".0")))
    trimmed = F.regexp_replace(point, r"(?<=[0-9])0+$", "")
    return F.when(total.isNull(), "0.0").when(as_integer, F.substring_index(total, ".", 1)).otherwise(trimmed)
