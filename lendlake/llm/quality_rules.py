"""Quality rules: boilerplate detection by line frequency, and repetition within a document.

Menus, footers and notices show up as lines shared by many documents from the same host.
This module uses only the DataFrame API and counts lines by their 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lendlake.llm.corpus import (
    WORD,
    split_on_whitespace,
    doc_id,
    let,
    replace_chars,
    row_key,
    text_or_empty,
    join_doc_results,
)
from lendlake.operators.joins import broadcast_if_small, join_aggregates
from lendlake.sources.scratch import materialize


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for removing boilerplate lines and flagging documents with too little text left.

    A line is removed if it appears in more than `max_documents` of its host's documents, or in more
    than `max_share` of them and at least `min_documents`. A document with removed lines is flagged
    `depleted` if fewer than `min_words` words, or less than `min_share_left` of its words, remain.
    """

    max_documents: int = 10
    max_share: float = 0.1
    min_documents: int = 5
    min_words: int = 10
    min_share_left: float = 0.25


def remove_frequent_lines(
    docs: DataFrame, host_col: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add `clean_text`, `n_removed_lines`, `n_removed_words` and `depleted` to every row.

    Lines are compared after normalising case, whitespace and numbers. Blank lines are always kept,
    and a document with no removed lines, such as an empty one, is never depleted. A line is counted
    once per document, and duplicate rows count as one document and get the same result. Null is
    treated as a regular host.
    """
    lines = materialize(_hash_lines(docs, host_col))
    removals = (
        lines.join(
            broadcast_if_small(_find_frequent_lines(lines, limits)),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("doc_id", "row_key")
        .agg(
            collect_set(struct("number", "n_words")).alias("lines"),
            F.max("doc_words").alias("doc_words"),
        )
        .select(
            "doc_id",
            "row_key",
            "doc_words",
            col("lines.number").alias("numbers"),
            _array_sum(col("lines.n_words")).alias("n_words"),
        )
    )
    joined, result_col = join_doc_results(docs, removals, row_key(host_col), "left")
    removed = col(result_col)
    words_left = removed["doc_words"] - removed["n_words"]
    is_depleted = (words_left < limits.min_words) | (
        words_left < limits.min_share_left * removed["doc_words"]
    )
    clean_text = when(
        removed.isNotNull(), _remove_lines(text_or_empty(), removed["numbers"])
    )
    return joined.withColumns(
        {
            "clean_text": coalesce(clean_text, text_or_empty()),
            "n_removed_lines": zeroifnull(array_size(removed["numbers"])).cast("long"),
            "n_removed_words": zeroifnull(removed["n_words"]),
            "depleted": coalesce(is_depleted, lit(False)),
        }
    ).drop(result_col)


def text_statistics(text: Column, window: int = 5) -> Column:
    """Return a struct of the counts used by document-level quality rules.

    The fields are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`,
    the non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words covered by
    an n-gram of `window` words that occurs more than once in the text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    n_dup_lines = let(lines, lambda arr: size(arr) - size(array_distinct(arr)))

    def build_stats(tokens: Column, words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(text) - (size(tokens) - 1),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    def summarise_tokens(tokens: Column) -> Column:
        return let(array_remove(tokens, ""), lambda words: build_stats(tokens, words))

    return let(split_on_whitespace(text), summarise_tokens)


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, with its hash and word count."""

    def collapse_spaces(line: Column) -> Column:
        collapsed = regexp_replace(line, "  +", " ")
        return trim(when(line.contains("  "), collapsed).otherwise(line))

    def summarise_line(line: Column) -> Column:
        normalised = regexp_replace(lower(line), "[0-9]+", "0")
        n_spaces = octet_length(line) - octet_length(replace_chars(line, " "))
        n_words = when(line == "", 0).otherwise(n_spaces + 1)
        return struct(xxhash64(normalised).alias("line"), n_words.alias("n_words"))

    lines = split(replace_chars(text_or_empty(), "\t\v\f\r", " "), "\n")
    line_summaries = transform(
        lines, lambda line: let(collapse_spaces(line), summarise_line)
    )
    return (
        docs.select(
            doc_id(),
            row_key(host_col).alias("row_key"),
            xxhash64(host_col).alias("host"),
            line_summaries.alias("lines"),
        )
        .withColumn("doc_words", _array_sum(col("lines.n_words")))
        .select("*", posexplode_outer("lines").alias("number", "entry"))
        .select("doc_id", "row_key", "host", "doc_words", "number", "entry.*")
        .filter(col("n_words") > 0)
    )


def _find_frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """Return the `(host, line)` pairs whose document frequency exceeds a threshold.

    The distinct count distributes a hot line's rows by document, which avoids skew.
    """
    n_docs = count_distinct("row_key")
    line_counts = lines.groupBy("host", "line").agg(n_docs.alias("documents"))
    host_counts = lines.groupBy("host").agg(n_docs.alias("host_documents"))
    doc_freq = col("documents")
    exceeds_max = doc_freq > limits.max_documents
    meets_min = doc_freq >= limits.min_documents
    return (
        join_aggregates(
            line_counts.filter(exceeds_max | meets_min), host_counts, "host"
        )
        .filter(exceeds_max | (doc_freq > limits.max_share * col("host_documents")))
        .select("host", "line")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams.

    Only n-grams with a duplicate hash are compared as text.
    """

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        phrase = concat_ws(" ", F.slice(words, start + 1, window))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(window))

        return _array_sum(transform(starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda value, start: shiftleft(value, 32).bitwiseOR(start)
        )
        candidates = _keep_duplicates(packed, lambda x: shiftright(x, 32))
        repeated = _keep_duplicates(
            transform(candidates, unpack_ngram), lambda x: x["phrase"]
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, let(sort_array(repeated["start"]), count_covered)
        ).otherwise(0)

    return let(_window_hashes(words, window), count_from_hashes)


def _window_hashes(words: Column, window: int) -> Column:
    """Hash each n-gram of `window` words from the hashes of two shorter n-grams that cover it."""
    if window == 1:
        return transform(words, lambda word: xxhash64(word))
    subwindow = 1 << (window - 1).bit_length() - 1

    def combine_pairs(hashes: Column) -> Column:
        suffixes = F.slice(hashes, window - subwindow + 1, size(hashes))
        prefixes = F.slice(
            hashes, 1, greatest(size(hashes) - (window - subwindow), lit(0))
        )
        return zip_with(
            prefixes, suffixes, lambda a, b: shiftleft(a, subwindow).bitwiseXOR(b)
        )

    return let(_window_hashes(words, subwindow), combine_pairs)


def _keep_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries with a duplicate key. Their natural sort order must be by key first."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_sorted)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
