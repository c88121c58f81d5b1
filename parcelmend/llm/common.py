"""What the corpus operators share: word and line expressions, and packed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: the space and U+0009 to U+000D. Words are the runs between it.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sum of each number and all before it.

    Each step adds the sum that ends twice as far back, so n numbers take log n passes, where adding
    them to a growing list one by one would copy it n times.
    """
    steps = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.size(numbers).cast("double"))).cast("int"), F.lit(0)))
    return F.aggregate(steps, numbers, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), k).cast("int")), F.lit(0))))


def packed(df: DataFrame) -> DataFrame:
    """The rows as one struct column `row`, so that added columns can't clash with theirs."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))


def unpacked(df: DataFrame, replaced: dict[str, Column], columns: list[str]) -> DataFrame:
    """`columns` of the packed rows, with the values of `replaced` in place or at the end."""
    kept = [replaced[c].alias(c) if c in replaced else F.col(f"row.`{c}`").alias(c)
            for c in columns]
    return df.select(*kept, *[v.alias(c) for c, v in replaced.items() if c not in columns])


def where_true(df: DataFrame, column: str) -> DataFrame:
    """The rows whose `column` is true.

    A plain filter on a computed column is pushed below the computation, which then runs twice.
    This one looks at the finished rows.
    """
    rows = F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return df.select(F.inline(F.filter(rows, lambda r: r[column])))
