"""Text rules for names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive substring test, as ``LIKE '%needle%'`` under a case-blind collation.

    Accents are not folded and nothing is trimmed. NULL stays NULL.
    """
    return F.instr(F.lower(c), needle.lower()) > 0


def starts_with_ci(c: Column, prefix: str) -> Column:
    """Case-insensitive prefix test; NULL stays NULL."""
    return F.startswith(F.lower(c), F.lit(prefix.lower()))


def normalise_name(c: Column) -> Column:
    """Trim, collapse inner runs of white space to one space, and lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def normalise_label(c: Column) -> Column:
    """Trim surrounding white space and lower-case a category label."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def plain_number(c: Column, kind: DoubleType | FloatType) -> Column:
    """A floating number with the fewest digits that read back as the same value: no exponent, no point if whole.

    Infinite values and NaN give NULL. A decimal of up to 15 digits (6 for FLOAT) is the only one of that
    length that reads back as its number, so Spark's own text is right if it is that short. Other numbers
    are tried with more and more digits.
    """
    sure, most = (15, 17) if isinstance(kind, DoubleType) else (6, 9)
    own = c.cast("string")
    tried = [F.format_string(f"%.{n - 1}e", c) for n in (1, *range(sure, most + 1))]
    text = F.coalesce(*[F.when(t.cast(kind) == c, t) for t in tried])
    digits = F.rtrim(F.regexp_replace(F.substring_index(text, "e", 1), "[-.]", ""), F.lit("0"))
    point, n = F.substring_index(text, "e", -1).cast("int") + 1, F.length(digits)
    plain = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
             .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n))))
    finite = ~F.isnan(c) & (F.abs(c) != float("inf"))
    short = (F.length(own) <= sure + 1) & ~F.contains(own, F.lit("E"))
    return F.when(finite, F.when(short, F.regexp_replace(own, r"\.0$", "")).otherwise(F.concat(F.when(c < 0, "-").otherwise(""), plain)))
