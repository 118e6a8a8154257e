"""Deduplication of repeated runs of lines using only built-in Spark functions.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so it only
acts as a separator. In the ``suffix_array`` of the remaining lines, suffixes that share their first d lines
form an interval, bounded where the longest common prefix (LCP) drops below d. The interval's earliest
occurrence is kept as the original, and all others are duplicates.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsift.llm.corpus import stored_result, select_unique_texts, apply_text_changes
from cardsift.llm.suffix_array import SuffixArray, build_suffix_array
from cardsift.operators.history import Preceding, with_history
from cardsift.operators.measures import Max
from cardsift.sources.scratch import materialize

_WHITE_SPACE = " \t\r\v\f"


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds for removing a duplicate run: at least ``min_lines`` lines or ``min_chars`` characters.

    By default every repeated run qualifies, since headers, footers and licence notices are often one short line.
    Increase ``min_lines`` for texts such as source code, where short lines repeat by chance.
    """

    min_lines: int = 1
    min_chars: int = 50


@stored_result
def repeated_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return one row per document containing a line that occurs more than once in the corpus.

    - ``doc_id``.
    - ``deleted_lines``: sorted, zero-based numbers of the lines in runs that satisfy ``rules`` and also
      start earlier, either in a document with a lower id or in the same document.
    - ``longest_repeat``: line count of the longest run that also starts at any other position, earlier or later.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines are skipped:
    they neither break a run nor belong to it. A null or empty text has no lines.
    """
    lines = materialize(_numbered_lines(select_unique_texts(docs)))
    repeated_hashes = (
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    # Sort so that task retries assign the same ids.
    line_ids = repeated_hashes.sortWithinPartitions("high", "low").withColumn(
        "symbol", monotonically_increasing_id()
    )
    symbols = materialize(
        lines.join(materialize(line_ids), ["high", "low"]).drop("high", "low")
    )
    suffix_array = build_suffix_array(symbols)

    line = struct(
        "position",
        "line_number",
        "chars",
        least("copied", lit(rules.min_lines)).alias("copied"),
    )
    return (
        symbols.join(
            _compute_repeat_lengths(suffix_array, rules.min_lines),
            ["doc_id", "position"],
        )
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(line)).alias("lines"),
            F.max("repeat").alias("longest_repeat"),
        )
        .select(
            "doc_id",
            _line_numbers_to_delete(col("lines"), rules).alias("deleted_lines"),
            "longest_repeat",
        )
    )


def remove_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the ``deleted_lines`` reported by ``repeated_lines``, leaving other texts and columns unchanged."""
    changes = repeats.filter(size("deleted_lines") > 0).select(
        "doc_id", col("deleted_lines").alias("change")
    )

    def drop_lines(text: Column, line_numbers: Column) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_numbers = array_except(
                sequence(lit(0), size(lines) - 1), line_numbers
            )
            return array_join(
                transform(remaining_numbers, lambda number: lines[number]), "\n"
            )

        # Bind the split result to a lambda argument so it is evaluated once instead of once per line.
        return transform(array(split(text, "\n")), join_remaining_lines)[0]

    return apply_text_changes(docs, changes, drop_lines)


def _numbered_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's ``position`` (ignoring blanks), ``line_number``, ``chars`` and 128-bit hash."""
    numbered = transform(
        split("text", "\n"),
        lambda line, number: struct(
            _trim_line(line).alias("text"), number.alias("number")
        ),
    )
    non_blank = F.filter(numbered, lambda line: line["text"] != "")
    return texts.select(
        "doc_id", posexplode(non_blank).alias("position", "line")
    ).select(
        "doc_id",
        "position",
        col("line.number").alias("line_number"),
        length("line.text").alias("chars"),
        xxhash64("line.text").alias("high"),
        xxhash64(lit(1), "line.text").alias("low"),
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only where present, because trimming decodes the whole line."""
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITE_SPACE)
    )
    return when(needs_trim, btrim(line, lit(_WHITE_SPACE))).otherwise(line)


def _compute_repeat_lengths(suffix_array: SuffixArray, max_depth: int) -> DataFrame:
    """Compute each suffix's LCP, in lines, with any other suffix (``repeat``) and with an earlier one (``copied``).

    LCP intervals are only expanded to ``max_depth`` lines. This still covers every line of a longer duplicate
    run, since each of its suffixes is also a duplicate.
    """
    entries = suffix_array.entries
    depths = sequence(lit(1), least("length", lit(max_depth)))
    members = entries.select(
        "head", "order", "first", "lcp", explode(depths).alias("depth")
    )
    interval_start = when(col("lcp") < col("depth"), col("order"))
    members = with_history(
        members,
        ["head", "depth"],
        ["order"],
        {"opened": Preceding(Max(interval_start))},
    )
    members = materialize(
        members.select(
            "order",
            "first",
            "depth",
            coalesce(interval_start, "opened").alias("interval"),
        )
    )
    originals = members.groupBy("depth", "interval").agg(
        F.min("first").alias("original"), count("*").alias("size")
    )
    duplicates = members.join(
        materialize(originals.filter("size > 1")), ["depth", "interval"]
    ).filter("original < first")

    # These lengths apply to an entry's first occurrence. At later occurrences, the whole suffix is a duplicate.
    first_occurrence_lengths = (
        duplicates.selectExpr("first.*", "depth AS copied", "depth AS repeat")
        .union(entries.selectExpr("first.*", "0", "lcp"))
        .union(entries.filter("lcp > 0").selectExpr("previous.*", "0", "lcp"))
    )
    identical_suffixes = suffix_array.suffixes.join(
        entries.filter("copies > 1").select("ranks", "first"), "ranks"
    )
    identical_suffix_lengths = identical_suffixes.selectExpr(
        "doc_id",
        "position",
        "if(first < struct(doc_id, position), length, 0)",
        "length",
    )
    max_lengths = [F.max(name).alias(name) for name in ("copied", "repeat")]
    return (
        first_occurrence_lengths.union(identical_suffix_lengths)
        .groupBy("doc_id", "position")
        .agg(*max_lengths)
    )


def _line_numbers_to_delete(lines: Column, rules: LineDedupRules) -> Column:
    """Return the line numbers in duplicate runs that satisfy ``rules``, given a document's sorted repeated lines."""

    def meets_threshold(run: Column) -> Column:
        n_chars = aggregate(run["chars"], lit(0).cast("long"), lambda acc, x: acc + x)
        return (size(run) >= rules.min_lines) | (n_chars >= rules.min_chars)

    runs = transform(
        lines, lambda line, index: F.slice(lines, index + 1, line["copied"])
    )
    return array_distinct(flatten(F.filter(runs, meets_threshold))["line_number"])
