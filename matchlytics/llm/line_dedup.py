"""Deduplication of repeated runs of lines, using only DataFrame operations.

Each line is mapped to an id, and a suffix array is built over the documents' id sequences. Unique
lines cannot be part of a repeat, so they only act as sequence separators. Common prefixes in the
suffix array are the repeated runs, and each LCP interval lists all occurrences of one run: the
first is kept and the rest are removed. Texts are shuffled once, to join with the ranges to remove.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.llm.suffix_array import lcp_intervals, ranked, suffix_array
from matchlytics.scaling.joins import lookup
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

MIN_LINES = 2
MIN_CHARS = 50
MIN_WORDS = 2
MIN_DOCS = 3

_DOC_KEY = ["doc", "digest"]
_MAX_ID = 2**63 - 1
_WHITESPACE = " \t\r"


def dedup_lines(
    docs: DataFrame,
    *,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``repeats`` and ``removed`` ranges.

    A run of lines qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, or
    contains a boilerplate line of any length: one with at least ``min_words`` whitespace-separated
    words that occurs in at least ``min_docs`` documents. This excludes incidental repeats such as
    ``The.``. A qualifying run is removed if it also starts earlier, ordered by ``doc_id`` and line,
    in the same or another document. Lines are trimmed before comparison. Blank lines are ignored,
    and are removed only inside a removed range. ``repeats`` lists the maximal repeated runs,
    including first occurrences, as ``(first_line, n_lines)``; ``removed`` lists
    ``(first_line, last_line)``. Line numbers are zero-based.

    Null and empty texts are unchanged. Rows with the same id and text count as one document and
    get the same result. Null ids sort last, and texts that share an id are ordered by hash. Empty
    input produces no rows, and other columns never cause name collisions. Regardless of length, a
    text is held in a single row while it is split and rebuilt, and as one row per line in between.
    """
    deduped = _apply_line_dedup(
        docs.select("doc_id", "text"), min_lines, min_chars, min_words, min_docs
    )
    return deduped.select("row.doc_id", "text", "repeats", "removed")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    min_docs: int = MIN_DOCS,
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, keeping all columns and dropping rows that become blank."""
    is_emptied = (F.size("removed") > 0) & (
        F.btrim("text", F.lit(_WHITESPACE + "\n")) == ""
    )
    deduped = _apply_line_dedup(docs, min_lines, min_chars, min_words, min_docs).filter(
        ~is_emptied
    )
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _apply_line_dedup(
    docs: DataFrame, min_lines: int, min_chars: int, min_words: int, min_docs: int
) -> DataFrame:
    if min_lines < 1 or min_docs < 1:
        raise ValueError("min_lines and min_docs must be positive")
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("digest"),
    )

    def find_repeats() -> DataFrame:
        lines = _repeated_lines(keyed_docs, min_chars, min_words, min_docs)
        symbols = materialize(_build_line_sequences(lines, min_lines, min_chars))
        return _findings(symbols, suffix_array(symbols), min_lines)

    text = F.col("row.text")
    range_cols = {name: F.coalesce(name, F.array()) for name in ("repeats", "removed")}
    return (
        keyed_docs.join(
            materialize_and_cleanup(docs.sparkSession, find_repeats), _DOC_KEY, "left"
        )
        .withColumns(
            {**range_cols, "lines": F.when(F.size("removed") > 0, F.split(text, "\n"))}
        )
        .select("row", F.coalesce(_remaining_text(), text).alias("text"), *range_cols)
    )


def _repeated_lines(
    keyed_docs: DataFrame, min_chars: int, min_words: int, min_docs: int
) -> DataFrame:
    """Return lines that occur more than once; ``slot`` is the index among a text's non-blank lines.

    Short boilerplate lines have ``chars`` set to ``min_chars`` so that they qualify on their own.
    """
    content = F.col("line.content")
    is_phrase = (F.length(content) < min_chars) & (
        F.size(F.split(content, r"\s+")) >= min_words
    )
    numbered_lines = F.transform(
        F.split("row.text", "\n"),
        lambda line, i: F.struct(
            i.alias("no"), F.btrim(line, F.lit(_WHITESPACE)).alias("content")
        ),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line["content"] != "")
    lines = materialize(
        keyed_docs.select(
            *_DOC_KEY, F.posexplode(non_blank_lines).alias("slot", "line")
        ).select(
            *_DOC_KEY,
            "slot",
            F.col("line.no").alias("line_no"),
            F.length("line.content").alias("chars"),
            F.unhex(F.md5("line.content")).alias("line_id"),
            is_phrase.alias("is_phrase"),
        )
    )
    # Count each document once: it may contain a line many times, or appear in duplicate rows.
    phrase_docs = lines.filter("is_phrase").select("line_id", *_DOC_KEY).distinct()
    repeated = (
        lines.select("line_id", F.lit(False).alias("holder"))
        .union(phrase_docs.select("line_id", F.lit(True)))
        .groupBy("line_id")
        .agg(
            F.count_if(~F.col("holder")).alias("n"),
            F.count_if("holder").alias("n_docs"),
        )
        .filter(F.col("n") > 1)
        .select("line_id", (F.col("n_docs") >= min_docs).alias("boilerplate"))
    )
    chars = (
        F.when(F.col("boilerplate"), min_chars).otherwise(F.col("chars")).alias("chars")
    )
    encoded_lines = lines.drop("is_phrase").join(ranked(repeated, "symbol"), "line_id")
    return encoded_lines.select(
        *_DOC_KEY, "slot", "line_no", chars, "symbol"
    ).distinct()


def _build_line_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Build contiguous sequences of repeated lines, in corpus order, for ``suffix_array``.

    ``need`` is the minimum number of lines required for a run starting at that line to qualify.
    """
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("slot")
    sequence_window = Window.partitionBy(*_DOC_KEY, "stretch")
    required_lines = F.lit(min_lines)
    for length in reversed(range(1, min_lines)):
        chars = F.sum("chars").over(doc_window.rowsBetween(0, length - 1))
        required_lines = F.when(chars >= min_chars, length).otherwise(required_lines)
    return (
        lines.repartitionByRange(*_DOC_KEY)
        .withColumns(
            {
                "stretch": F.col("slot") - F.row_number().over(doc_window),
                "need": required_lines,
            }
        )
        .withColumns(
            {
                "size": F.count("*").over(sequence_window),
                "rest": F.max("slot").over(sequence_window) - F.col("slot") + 1,
                "all_chars": F.sum("chars").over(sequence_window),
            }
        )
        .filter((F.col("size") >= min_lines) | (F.col("all_chars") >= min_chars))
        .sortWithinPartitions(*_DOC_KEY, "slot")
        .select(*_DOC_KEY, "line_no", "symbol", "need", "size", "rest")
        .withColumn("at", F.monotonically_increasing_id())
    )


def _find_duplicate_runs(
    symbols: DataFrame, suffixes: DataFrame, min_lines: int
) -> DataFrame:
    """Return the start (``at``) and line count (``copy``) of each run with an earlier occurrence.

    Longer runs are covered by their sub-runs of ``min_lines`` lines, which caps the interval depth.
    """
    max_depth = F.least(F.col("rest"), F.lit(min_lines))
    starts = symbols.filter(F.col("need") <= max_depth).select(
        "at", F.explode(F.sequence("need", max_depth)).alias("depth")
    )
    intervals = lcp_intervals(materialize(suffixes.join(starts, "at")))
    occurrences = materialize(intervals.select("depth", "interval", "at"))
    earliest = occurrences.groupBy("depth", "interval").agg(
        F.min("at").alias("earliest")
    )
    duplicates = lookup(occurrences, earliest, ["depth", "interval"]).filter(
        F.col("at") > F.col("earliest")
    )
    return duplicates.select("at", F.col("depth").alias("copy"))


def _findings(symbols: DataFrame, suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return the ``repeats`` and ``removed`` ranges for each document containing a repeated run."""
    common_prefixes = suffixes.filter(F.col("lcp") > 0).select(
        F.explode(F.array("at", "before")).alias("at"), "lcp"
    )
    run_lengths = (
        common_prefixes.unionByName(
            _find_duplicate_runs(symbols, suffixes, min_lines), allowMissingColumns=True
        )
        .groupBy("at")
        .agg(F.max("lcp").cast("int").alias("n_lines"), F.max("copy").alias("copy"))
    )

    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("at")
    is_removed = F.max(F.col("at") + F.col("copy")).over(doc_window) > F.col("at")
    removal_key = F.col("cut_from")
    n_lines = F.col("n_lines")
    flags = {
        "opens": removal_key.isNotNull()
        & ~removal_key.eqNullSafe(F.lag(removal_key).over(doc_window)),
        "closes": removal_key.isNotNull()
        & ~removal_key.eqNullSafe(F.lead(removal_key).over(doc_window)),
        "maximal": n_lines
        >= F.greatest(F.col("need"), F.lag(n_lines).over(doc_window)),
    }

    def collect_flagged(flag: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col(flag), value)))

    line_no = F.col("line_no")
    return (
        symbols.join(run_lengths, "at", "left")
        .withColumn("cut_from", F.when(is_removed, F.col("at") + F.col("rest")))
        .withColumns(flags)
        .groupBy(*_DOC_KEY)
        .agg(
            collect_flagged(
                "maximal", F.struct(line_no.alias("first_line"), n_lines)
            ).alias("repeats"),
            collect_flagged("opens", line_no).alias("first_line"),
            collect_flagged("closes", line_no).alias("last_line"),
        )
        .filter(F.size("repeats") > 0)
        .select(
            *_DOC_KEY,
            "repeats",
            F.arrays_zip("first_line", "last_line").alias("removed"),
        )
    )


def _remaining_text() -> Column:
    """Rebuild the text from ``lines`` outside the ``removed`` ranges; null if ``lines`` is null."""
    starts = F.array_prepend(
        F.transform("removed.last_line", lambda last_line: last_line + 1), 0
    )
    stops = F.array_append("removed.first_line", F.size("lines"))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")
