"""Quality rules in built-in functions only: frequent lines, and measures of a text.

Menus, notices and footers recur across the documents of a host. Lines are normalised and hashed,
the distinct documents with each are counted per host, and lines above the limits are removed. A
document that has too little left is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.reuse import let
from riskframe.llm.documents import (
    WORD,
    join_results,
    document_key,
    unique_column_name,
    text_or_empty,
    words,
)
from riskframe.operators.skew import join_skewed
from riskframe.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate, and when a document is depleted.

    A line goes if it is in more than ``max_documents`` of a host's documents and in more than
    ``max_share`` of them. A document stays if at least ``min_kept_share`` of it is left.
    """

    max_documents: int = 5
    max_share: float = 0.005
    min_kept_share: float = 0.5


def _count_words_in_repeats(all_words: Column) -> Column:
    """How many words lie in windows that the text has more than once."""
    size = REPEAT_WINDOW_WORDS
    starts = F.sequence(F.lit(1), F.size(all_words) - size + 1)

    def has_equal_hashes(hashes: Column) -> Column:
        windows = F.transform(starts, lambda at: F.xxhash64(F.slice(hashes, at, size)))
        return F.size(F.array_distinct(windows)) <= F.size(all_words) - size

    def window(at: Column) -> Column:
        text = F.array_join(F.slice(all_words, at, size), " ")
        return F.struct(text.alias("text"), at.alias("at"))

    def repeated(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return own["text"].isin(
                *(F.get(ordered, place + step)["text"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["at"])

    def covered(places: Column) -> Column:
        new = F.transform(
            places, lambda at, n: F.least(at - F.get(places, n - 1), F.lit(size))
        )
        return F.aggregate(new, F.lit(0), lambda total, count: total + count)

    # Hashes rule out most texts; the windows themselves are compared only in the others.
    is_suspect = let(
        F.transform(all_words, lambda word: F.xxhash64(word)), has_equal_hashes
    )
    count = let(let(F.sort_array(F.transform(starts, window)), repeated), covered)
    return F.when(F.size(all_words) <= size, 0).when(is_suspect, count).otherwise(0)


def text_metrics(text: Column | str = "text") -> Column:
    """A struct of counts for a whole text; all are zero for a null one.

    It has ``n_words``, the ``word_chars`` in them, ``n_symbols``, the ``n_dup_lines`` that have a
    word and equal an earlier line, and the ``n_repeat_words`` in eight-word windows that recur.
    """
    lines = F.filter(F.split(text_or_empty(text), "\n"), lambda line: line.rlike(WORD))

    def measure(all_words: Column) -> Column:
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text_or_empty(text), F.lit(SYMBOL)),
            "n_dup_lines": let(
                lines, lambda x: F.size(x) - F.size(F.array_distinct(x))
            ),
            "n_repeat_words": _count_words_in_repeats(all_words),
        }
        return F.struct(
            [count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(words(text), measure)


def fails_quality_checks(measures: Column) -> Column:
    """Whether a text with these :func:`text_measures` is too short or too repetitive."""
    n_words = measures["n_words"]
    n_repeat_words = measures["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def normalize_line(line: Column | str) -> Column:
    """A line in lower case with every number as 0, and without white space or punctuation."""
    bare = F.regexp_replace(line, r"[\s\p{Z}\p{P}]+", "")
    return F.lower(F.regexp_replace(bare, r"\p{Nd}+", "0"))


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """The ``host`` and ``hash`` of each line above the limits."""
    documents = F.count_distinct("key")
    hosts = lines.groupBy("host").agg(documents.alias("of_host"))
    counts = (
        lines.filter("size > 0")
        .groupBy("host", "hash")
        .agg(documents.alias("documents"))
    )
    common = materialize(counts.filter(F.col("documents") > limits.max_documents))
    return (
        join_skewed(common, hosts, ["host"], spread_by="hash")
        .filter(F.col("documents") > limits.max_share * F.col("of_host"))
        .select("host", "hash", F.lit(True).alias("frequent"))
    )


def remove_frequent_lines(
    docs: DataFrame, host: Column | str = "host", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Cut boilerplate out of each ``text``, and add ``removed_lines`` and the verdict ``kept``.

    Lines are numbered from 0, and what is left is measured in normalised characters. Lines that
    normalise to nothing are never removed. A text without other lines, or a null one, is left as it
    is and not kept. Null hosts count as one host. Repeated rows count as one document and get the
    same result. Columns that already have the new names are replaced. Only hashes are shuffled for
    the counts, and the texts only if the result's ``text`` is used.
    """
    host = F.xxhash64(host)
    key = document_key(host)
    all_lines = F.split(text_or_empty(), "\n")
    lines = materialize(
        docs.select(key.alias("key"), host.alias("host"), "text")
        .select("key", "host", F.posexplode_outer(all_lines).alias("number", "line"))
        .withColumn("line", normalize_line("line"))
        .withColumns({"hash": F.xxhash64("line"), "size": F.length("line")})
        .drop("line")
    )
    judged = join_skewed(
        lines,
        _find_frequent_lines(lines, limits),
        ["host", "hash"],
        "left",
        spread_by="key",
    )
    left = F.sum(F.when(F.col("frequent"), 0).otherwise(F.col("size")))
    verdicts = judged.groupBy("key").agg(
        F.sort_array(F.collect_set(F.when(F.col("frequent"), F.col("number")))).alias(
            "removed"
        ),
        ((left > 0) & (left >= limits.min_kept_share * F.sum("size"))).alias("kept"),
    )

    joined, name = join_results(docs, key, verdicts)
    removed = F.col(name)["removed"]
    kept = F.col(name)["kept"]

    def without_removed(own: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), removed)
        return F.array_join(F.transform(numbers, lambda number: own[number]), "\n")

    text = F.when(F.size(removed) > 0, let(all_lines, without_removed)).otherwise(
        F.col("text")
    )
    return joined.withColumns(
        {"text": text, "removed_lines": removed, "kept": kept}
    ).drop(name)


def apply_quality_rules(
    docs: DataFrame, host: Column | str = "host", limits: LineLimits = LineLimits()
) -> DataFrame:
    """:func:`remove_frequent_lines`, with the original text's ``measures`` and ``base_failed``.

    A document that fails by its measures is not ``kept``, whatever its lines.
    """
    name = unique_column_name(docs, "measures")
    cleaned = remove_frequent_lines(docs.withColumn(name, text_metrics()), host, limits)
    failed = fails_quality_checks(F.col(name))
    verdict = {
        "measures": F.col(name),
        "base_failed": failed,
        "kept": F.col("kept") & ~failed,
    }
    return cleaned.withColumns(verdict).drop(*{name} - verdict.keys())
