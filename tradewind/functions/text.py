"""Text helpers for messages: number formatting, flag parsing and HTML cell cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind.functions.numeric import col_

# Flag text that counts as "on" after trimming and lower-casing; anything else is off.
TRUE_WORDS = ["true", "yes", "y", "1"]


def float_text(x: Column | str) -> Column:
    """The shortest decimal text that reads back as the same double.

    Plain positional notation with at least one digit after the point for
    magnitudes from 1e-4 up to 1e16 (``11.5``, ``13.0``, ``12000000.0``), and
    ``1e-05`` / ``1.5e+16`` style outside that range. Null and NaN are written
    ``nan``; infinities ``inf`` / ``-inf``.
    """
    x = col_(x)
    # a double cast to decimal keeps its shortest round-trip digits
    plain = F.regexp_replace(x.try_cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    # outside the plain range, rewrite the JVM form (``1.5E16``) in the short exponent style
    jvm = x.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(jvm, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(jvm, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    mag = F.abs(x)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(x == F.lit(0.0), F.lit("0.0"))
        .when((mag >= F.lit(1e-4)) & (mag < F.lit(1e16)), plain)
        .otherwise(sci)
    )


def parse_flag(x: Column | str) -> Column:
    """Flag text as typed in a sheet: true only for the words in ``TRUE_WORDS``."""
    return F.coalesce(F.lower(F.trim(col_(x))).isin(TRUE_WORDS), F.lit(False))


def yes_no(x: Column | str) -> Column:
    return F.when(col_(x), F.lit("yes")).otherwise(F.lit("no"))


def clean_number(cell: Column | str) -> Column:
    """Page cell text to a number: tags, commas, '+', spaces and line breaks dropped;
    empty or '-' is 0; other non-numeric text is null."""
    t = F.regexp_replace(col_(cell), r"<[^>]*>", "")
    t = F.regexp_replace(t, r"[,+ \r\n]", "")
    # only written-out numbers: a cast alone would also take "NaN", "Infinity" or "1d"
    number = F.when(t.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]-?[0-9]+)?$"), t.try_cast("double"))
    return F.when((t == F.lit("")) | (t == F.lit("-")), F.lit(0.0)).otherwise(number)
