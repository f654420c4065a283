"""Column expressions for text processing. Lengths and offsets are in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.once import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping empty lines. Null input returns null."""
    return F.split(text, "\n")


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as structs of ``start``, exclusive ``end`` and ``value``.

    ``pattern`` must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values, _prefix_sums(end_deltas, F.size(values)), _match_struct
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _match_struct(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )


def _prefix_sums(numbers: Column, count: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending one element at a time is quadratic."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    levels = index_range(F.length(F.bin(count)))
    return F.aggregate(
        F.transform(levels, lambda level: F.pow(2, level).cast("int")),
        numbers,
        add_shifted,
    )
