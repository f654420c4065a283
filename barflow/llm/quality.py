"""Line-first cleaning, in SQL functions only: remove bad lines, then judge what is left.

Everything happens inside a document's row, so nothing is shuffled.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.once import bind
from barflow.llm.rows import with_struct_fields
from barflow.llm.text import (
    WORD_PATTERN,
    index_range,
    split_lines,
    null_to_empty,
    split_words,
)

# Phrases of legal notices, consent banners and other page furniture.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "copyright (c)",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&<>!?=~^]"
_MENU_SEPARATOR_PATTERN = r"[|•·›▸]|\x20[>»/]\x20"
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*(\s|\z)|[。！？]"""


@dataclass(frozen=True)
class LineRules:
    """When a line fails, and how much a document may lose.

    * ``navigation``: it has two menu separators or more, and at most ``menu_item_words`` words for
      each item between them.
    * ``boilerplate``: it has at most ``boilerplate_chars`` characters and one of ``phrases``.
    * ``punctuation``: no sentence ends in it, or three or more marks such as ``#`` and ``!`` make
      up over ``max_noise`` of it.
    """

    menu_item_words: int = 4
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 200
    max_noise: float = 0.1
    max_loss: float = 0.5

    def failure(self, line: Column) -> Column:
        """The first rule that the line fails, or null. A blank line fails none."""
        separators = F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN))
        item_words = F.regexp_count(line, F.lit(WORD_PATTERN)) - separators
        is_menu = (separators >= 2) & (
            item_words <= self.menu_item_words * (separators + 1)
        )
        phrases = "(?iu)" + ("|".join(map(re.escape, self.phrases)) or "(?!)")
        is_notice = (F.length(line) <= self.boilerplate_chars) & line.rlike(phrases)
        noise = F.regexp_count(line, F.lit(_NOISE_PATTERN))
        is_noisy = noise > F.greatest(F.lit(2), self.max_noise * F.length(line))
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(is_menu, "navigation")
            .when(is_notice, "boilerplate")
            .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with the failing lines taken out of ``text``, and with the verdict.

    ``navigation_lines``, ``boilerplate_lines`` and ``punctuation_lines`` count the removed lines.
    ``lost_share`` is the share of the characters that went. ``kept`` is true if that is at most
    ``rules.max_loss`` and a word is left. Null and empty texts stay as they are, lose nothing and
    are not kept. Every row is judged on its own, so repeated rows get the same result.
    Texts count whole, an empty table gives no rows, and a result column replaces its namesake.
    """
    text = null_to_empty("text")

    def judged(line: Column) -> Column:
        return F.struct(line.alias("line"), rules.failure(line).alias("failure"))

    def cleaned(lines: Column) -> Column:
        left = F.array_join(
            F.filter(lines, lambda each: each["failure"].isNull())["line"], "\n"
        )
        return bind(left, lambda left: verdict(left, lines["failure"]))

    def verdict(left: Column, failures: Column) -> Column:
        lost = (F.length(text) - F.length(left)) / F.greatest(F.length(text), F.lit(1))
        counts = [
            (F.size(failures) - F.size(F.array_remove(failures, rule))).alias(
                f"{rule}_lines"
            )
            for rule in ("navigation", "boilerplate", "punctuation")
        ]
        return F.struct(
            F.when(F.col("text").isNotNull(), left).alias("text"),
            *counts,
            lost.alias("lost_share"),
            ((lost <= rules.max_loss) & left.rlike(WORD_PATTERN)).alias("kept"),
        )

    return with_struct_fields(
        docs, bind(F.transform(split_lines(text), judged), cleaned)
    )


def with_text_statistics(docs: DataFrame, window: int = REPEAT_WINDOW) -> DataFrame:
    """``docs`` with counts over each whole ``text``; all are 0 for a null or empty one.

    * ``n_words``, and ``word_chars``, the characters in them.
    * ``n_symbols``: characters out of ``#*$%&|<>``.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words in a run of ``window`` words that the text holds twice or more.
    """
    text = null_to_empty("text")
    worded_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))

    def counted(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind(worded_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return with_struct_fields(docs, bind(split_words(text), counted))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Runs are compared by 64-bit hashes, and sorted only in a text that repeats one."""

    def run_hash(start: Column) -> Column:
        return F.xxhash64(*[words[start + step] for step in range(window)])

    def covered(hashes: Column) -> Column:
        runs = F.arrays_zip(
            hashes.alias("hash"), index_range(F.size(hashes)).alias("start")
        )
        runs = runs.cast("array<struct<hash: long, start: int>>")
        starts = F.sort_array(bind(F.sort_array(runs), with_twin)["start"])
        return F.when(
            _count_duplicates(hashes) > 0, bind(starts, union_size)
        ).otherwise(0)

    def with_twin(runs: Column) -> Column:
        def has_twin(run: Column, at: Column) -> Column:
            return run["hash"].isin(
                F.get(runs, at - 1)["hash"], F.get(runs, at + 1)["hash"]
            )

        return F.filter(runs, has_twin)

    def union_size(starts: Column) -> Column:
        own = F.transform(
            starts, lambda at, i: F.least(F.get(starts, i + 1) - at, F.lit(window))
        )
        return F.aggregate(own, F.lit(0), lambda total, count: total + count)

    return bind(F.transform(index_range(F.size(words) - window + 1), run_hash), covered)
