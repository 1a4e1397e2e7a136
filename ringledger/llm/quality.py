"""Quality rules in built-in functions: repetition within a text, and lines that a host repeats.

Menus, footers and notices show up as lines that many documents of one host share. They are counted
by hash, so the counting shuffles no text, and reduced in two steps, so no line or host is too
frequent for a task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import (
    WORD_PATTERN,
    content_hash,
    let,
    null_to_empty,
    split_words,
)
from ringledger.operators.partitioning import join_lookup
from ringledger.storage.workspace import materialize_lookup, scratch

_NGRAM_SIZE = 5
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits.

    A text fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in five-word windows that it holds twice. A line is removed if it
    is in more than ``max_line_documents`` different texts of its host, and in more than
    ``max_line_percent`` of them. In more than ``always_line_documents`` it is removed however large
    the host is. Exact copies count once, as they are for deduplication to remove.
    A text is depleted if that leaves it fewer than ``min_words`` words or ``min_left_percent``.
    """

    host: str = "source"
    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 3
    max_line_percent: float = 1.0
    min_left_percent: int = 50
    always_line_documents: int = 100


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The measures and the verdict of every input row, repeats and null ids included.

    A null text is empty and fails. Documents without a host share the host ''. Lines compare
    without regard to case, spacing or the value of numbers. Texts of any length count whole, other
    columns are ignored, and an empty table gives no rows.
    """
    return _evaluate_rules(documents, rules).select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, with all columns, less the removed lines."""

    def without_removed(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(left, lambda number: lines[number]), "\n")

    text = F.col("row.text")
    cleaned = F.when(F.isnull("removed"), text).otherwise(
        let(_split_lines(text), without_removed)
    )
    kept = _evaluate_rules(documents, rules).filter("kept")
    return kept.select(F.col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _evaluate_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    texts = documents.select(
        "doc_id",
        F.xxhash64(null_to_empty(rules.host)).alias("host"),
        content_hash(null_to_empty("text")).alias("content"),
        null_to_empty("text").alias("text"),
        F.struct("*").alias("row"),
    )
    # As a generator's output, the measures are computed once, also where a filter uses them.
    rows = texts.select(
        "doc_id", "host", "content", "row", F.inline(_compute_metrics(F.col("text")))
    )
    removals = _find_lines_to_remove(texts, rules).hint("shuffle_hash")
    size = F.col("n_words")
    removed = F.coalesce("n_removed_words", F.lit(0))
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * size
    failed = (size < rules.min_words) | repetitive
    left = size - removed
    depleted = (left < rules.min_words) | (100 * left < rules.min_left_percent * size)
    return join_lookup(rows, removals, ["host", "content"]).withColumns(
        {
            "base_failed": failed,
            "kept": ~(failed | depleted),
            "n_removed_lines": F.coalesce(F.array_size("removed"), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": removed,
        }
    )


def _find_lines_to_remove(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Per host and content that loses lines: their numbers as ``removed``, and their words."""
    numbered = F.posexplode(_split_lines(F.col("text"))).alias("number", "raw")
    raw = texts.select("host", "content", numbered)
    spaced = F.trim(F.regexp_replace("raw", r"\s{2,}|[\x09-\x0D]", " "))
    plain = raw.select(
        "host", "content", "number", F.explode(F.array(spaced)).alias("plain")
    )
    spaces = F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" ")))
    hashed = plain.filter("plain <> ''").select(
        "host",
        "content",
        "number",
        F.xxhash64(F.regexp_replace(F.lower("plain"), "[0-9]+", "0")).alias("line"),
        (spaces + 1).alias("words"),
    )
    with scratch(texts.sparkSession, "lines") as keep:
        lines = keep(hashed)
        hosts = lines.groupBy("host").agg(
            F.count_distinct("content").alias("host_texts")
        )
        counts = lines.groupBy("host", "line").agg(
            F.count_distinct("content").alias("texts")
        )
        repeated = counts.filter(F.col("texts") > rules.max_line_documents)
        frequent = join_lookup(repeated, hosts, ["host"], "inner").filter(
            (100 * F.col("texts") > rules.max_line_percent * F.col("host_texts"))
            | (F.col("texts") > rules.always_line_documents)
        )
        hits = join_lookup(
            lines, keep(frequent.select("host", "line")), ["host", "line"], "inner"
        )
        per_text = hits.drop("line").distinct().groupBy("host", "content")
        lost = F.collect_list("number").alias("removed"), F.sum("words").alias(
            "n_removed_words"
        )
        return materialize_lookup(per_text.agg(*lost))


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _compute_metrics(text: Column) -> Column:
    """An array of one struct with the base measures of a text."""
    worded = F.filter(_split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    repeated_lines = let(
        worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )

    def measure(found: Column) -> Column:
        values = (
            F.size(found),
            F.length(F.array_join(found, "")),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            repeated_lines,
            F.when(
                F.size(found) > _NGRAM_SIZE,
                let(_hash_ngrams(found), _count_repeated_words),
            ).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    return F.transform(F.array(split_words(text)), measure)


def _hash_ngrams(found: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(found) - _NGRAM_SIZE)
    return F.transform(
        starts, lambda at: F.xxhash64(*(found[at + n] for n in range(_NGRAM_SIZE)))
    )


def _count_repeated_words(windows: Column) -> Column:
    """The words covered by windows whose hash occurs twice. Sorting keeps this n log n."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["hash"].isin(
                [F.get(ordered, place + side)["hash"] for side in (-1, 1)]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def new_words(start: Column, place: Column) -> Column:
            return F.least(start - F.get(starts, place - 1), F.lit(_NGRAM_SIZE))

        return F.aggregate(
            F.transform(starts, new_words), F.lit(0), lambda total, n: total + n
        )

    placed = F.transform(
        windows, lambda one, at: F.struct(one.alias("hash"), at.alias("start"))
    )
    count = let(let(F.sort_array(placed), repeated_starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )
