"""Removing runs of lines that occur earlier in the corpus, in SQL functions only.

Each line becomes a 64-bit id. A line that occurs once can be in no repeat, so such lines only part
a document into *stretches*, and a suffix array is built over the stretches of all documents. The
suffixes that start with the same run of lines form one interval of that array, which ends where the
common prefix of neighbours gets shorter than the run. In each interval the earliest suffix keeps
the run and the others lose it. Overlapping losses join up to the maximal repeated runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.once import bind
from barflow.llm.ordering import sort_globally, with_running_max
from barflow.llm.rows import row_key, stored, unwrap_docs, wrap_docs
from barflow.llm.skew import salted_join, per_key, with_salt
from barflow.llm.suffix_array import SuffixArray, build_suffix_array
from barflow.llm.text import WORD_PATTERN, index_range, split_lines

MIN_BLANK_CHARS = 40


def dedupe_lines(docs: DataFrame, min_chars: int | None = None) -> DataFrame:
    """``docs`` without the runs of whole lines that also start earlier, in any document or its own.

    Every run that holds a word counts, however short. Blank lines only lay a text out, so a run of
    nothing else counts from ``MIN_BLANK_CHARS`` characters, one line feed per line included. If
    ``min_chars`` is given, a run counts from that many characters instead, whatever it holds.

    ``removed_runs`` holds the ``start`` and exclusive ``end`` line numbers of what went, and
    ``removed_lines`` their total. ``longest_repeat`` is the most lines in a row that the document
    shares with another place, earlier or later, among the stretches that count.

    Earlier means a lower ``doc_id``, with null last. Repeated rows are one document and get the
    same result, while different texts under one id are different documents. A null text stays null,
    and one that loses all its lines becomes empty.
    Texts count whole, an empty table gives no rows, and a result column replaces its namesake.
    """
    if min_chars is not None and min_chars < 1:
        raise ValueError("min_chars must be positive")
    lines = _explode_lines(docs, word_chars=0 if min_chars else MIN_BLANK_CHARS)
    stretches = _find_candidate_segments(lines, min_chars or MIN_BLANK_CHARS)
    array = build_suffix_array(stretches, traits=["fewest", "most"])
    rows = wrap_docs(docs, key=row_key("text")).join(
        _collect_duplicate_runs(array), "key", "left"
    )
    text = F.col("doc.text")
    runs = F.coalesce("runs", F.array())
    total = F.aggregate(
        runs, F.lit(0), lambda so_far, run: so_far + run["end"] - run["start"]
    )
    return unwrap_docs(
        rows,
        text=F.when(F.size(runs) > 0, _remove_line_runs(text, runs)).otherwise(text),
        removed_lines=total.cast("long"),
        removed_runs=runs,
        longest_repeat=F.zeroifnull("longest_repeat"),
    )


def _explode_lines(docs: DataFrame, word_chars: int) -> DataFrame:
    """One row per line, with an ``address`` that rises through the corpus and by one in a text.

    A line that holds a word is reckoned as ``word_chars`` characters at least.
    """

    def described(line: Column) -> Column:
        chars = F.greatest(
            F.length(line) + 1, F.when(line.rlike(WORD_PATTERN), word_chars)
        )
        return F.struct(F.xxhash64(line).alias("symbol"), chars.alias("chars"))

    lines = F.transform(split_lines("text"), described).alias("lines")
    texts = docs.select(row_key("text").alias("key"), lines).distinct()
    ordered = sort_globally(texts, F.asc_nulls_last("key.doc_id"), "key.version")
    rows = ordered.select("key", F.posexplode_outer("lines").alias("line", "value"))
    rows = rows.select(
        "key", "line", "value.*", F.monotonically_increasing_id().alias("address")
    )
    return stored(rows, "lines")


def _find_candidate_segments(lines: DataFrame, min_chars: int) -> DataFrame:
    """The lines of the stretches that are long enough, with the runs to test from each line.

    Any run that counts is covered by runs that would not count without their first line or without
    their last. From a given line, those are the runs of ``fewest`` to ``most`` lines.
    """
    lines = with_salt(lines, "address")
    repeated = (
        per_key(lines, ["symbol"], F.count("*").alias("uses"))
        .filter("uses > 1")
        .drop("uses")
    )
    in_text = Window.partitionBy("first").orderBy("address")
    rows = salted_join(lines, repeated, ["symbol"]).withColumn(
        "first", F.expr("address - line")
    )
    opens = F.lag("address", 1, -2).over(in_text) != F.col("address") - 1
    rows = rows.withColumn("opening", F.when(opens, F.col("address")))
    rows = rows.withColumns(
        {
            "sequence": F.max("opening").over(in_text),
            "end": F.sum("chars").over(in_text),
        }
    ).withColumn("start", F.col("end") - F.col("chars"))

    stretch = Window.partitionBy("first", "sequence")

    def lines_within_reach(offset: str) -> Column:
        return F.count("*").over(stretch.orderBy(offset).rangeBetween(0, min_chars - 1))

    counts = F.max("end").over(stretch) - F.col("start") >= min_chars
    rows = rows.withColumns(
        {
            "fewest": F.when(counts, lines_within_reach("start")),
            "most": F.greatest(lines_within_reach("start"), lines_within_reach("end")),
            "stretch_chars": F.sum("chars").over(stretch),
        }
    )
    rows = rows.filter(F.col("stretch_chars") >= min_chars)
    return rows.select("sequence", "address", "symbol", "key", "line", "fewest", "most")


def _find_suffix_duplicates(entries: DataFrame) -> DataFrame:
    """Per distinct suffix, the lines that its earliest copy has ``lost``, and its ``repeat``."""
    depths = entries.filter(F.col("fewest").isNotNull())
    depths = depths.withColumn("depth", F.explode(F.sequence("fewest", "most")))
    opening = F.when(F.col("lcp") < F.col("depth"), F.col("position"))
    members = with_running_max(depths, "interval", opening, group=["depth"])
    members = with_salt(
        members.select("ranks", "address", "depth", "interval"), "address"
    )
    intervals = per_key(
        members, ["interval", "depth"], F.min("address").alias("earliest")
    )
    later = salted_join(members, intervals, ["interval", "depth"]).filter(
        "earliest < address"
    )

    repeat = F.when(F.col("copies") > 1, F.col("remaining")).otherwise(F.col("lcp"))
    facts = (
        entries.select("ranks", "salts", "address", repeat.alias("repeat"))
        .unionByName(
            entries.selectExpr("previous_ranks AS ranks", "lcp AS repeat"), True
        )
        .unionByName(later.select("ranks", "depth"), True)
    )
    return facts.groupBy("ranks").agg(
        F.max("salts").alias("salts"),
        F.max("address").alias("earliest"),
        F.max("depth").alias("lost"),
        F.max("repeat").alias("repeat"),
    )


def _collect_duplicate_runs(array: SuffixArray) -> DataFrame:
    """For each document's ``key``, the ``runs`` of lines that it loses and its longest repeat."""
    suffixes = salted_join(
        array.suffixes, _find_suffix_duplicates(array.entries), ["ranks"]
    )
    is_later_copy = (F.col("address") > F.col("earliest")) & F.col("fewest").isNotNull()
    lost = F.when(is_later_copy, F.col("remaining")).otherwise(F.col("lost"))
    rows = suffixes.select(
        "key", "line", "repeat", (F.col("line") + lost).cast("int").alias("end")
    )

    in_text = Window.partitionBy("key").orderBy("line")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("end").isNotNull() & (F.col("line") > F.coalesce(reached, F.lit(-1)))
    rows = rows.withColumn("opening", F.when(opens, F.col("line")))
    runs = rows.withColumn("start", F.max("opening").over(in_text)).groupBy(
        "key", "start"
    )
    runs = runs.agg(F.max("end").alias("end"), F.max("repeat").alias("repeat"))
    run = F.when(F.col("start").isNotNull(), F.struct("start", "end"))
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list(run)).alias("runs"),
        F.max("repeat").alias("longest_repeat"),
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    removed = F.flatten(
        F.transform(runs, lambda run: F.sequence(run["start"], run["end"] - 1))
    )

    def rest(lines: Column) -> Column:
        kept = F.array_except(index_range(F.size(lines)), removed)
        return F.array_join(F.transform(kept, lambda at: lines[at]), "\n")

    return bind(split_lines(text), rest)
