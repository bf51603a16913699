"""Document quality filtering with adaptive thresholds per language and source, using built-in Spark functions.

The first pass builds a quantile sketch of each quality signal per language and source. The sketch counts values in
logarithmic buckets (DDSketch), so it has a fixed relative error, merges by adding counts, and is independent of
partitioning. Its quartiles determine the group's thresholds. The second pass joins them to the documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.frames import all_columns, require_columns
from flightlens.llm.corpus import text_or_empty, unique_column_name
from flightlens.primitives.lookup import Lookup
from flightlens.storage.staging import checkpoint

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_UPPERCASE_PATTERN = r"\p{Lu}+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Adjacent buckets differ by 2%. Values at or below the minimum are clamped to the lowest bucket.
_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-4
_QUARTILES = {"low": 0.25, "median": 0.5, "high": 0.75}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two document counts. ``least_spread`` stops thresholds from collapsing in low-variance groups."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self, counts: Column) -> Column:
        return F.coalesce(
            F.try_divide(counts[self.numerator], counts[self.denominator]), F.lit(0.0)
        )


@dataclass(frozen=True)
class QualityRules:
    """Outlier rules: a signal fails if it is more than ``tolerance`` times the spread from its group's median.

    Low-quality text mostly has high values. The upper threshold therefore uses the distance from the lower quartile
    to the median as its spread, which such text cannot inflate. The lower threshold uses the interquartile range, so
    good documents are not rejected when low-quality text dominates a group. Ratios are noisier for short texts, so
    the spread is scaled by ``sqrt(1 + short_words / n_words)``. A source with fewer than ``min_documents`` documents
    falls back to its language's merged sketch, and a language with too few falls back to the corpus-wide sketch.
    """

    signals: Sequence[QualitySignal] = (
        QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.01),
        QualitySignal("capital_share", "n_capitals", "word_chars", 0.02),
        QualitySignal("duplicate_line_share", "n_dup_lines", "n_lines", 0.06),
        QualitySignal(
            "mean_word_length", "word_chars", "n_words", 0.25, two_sided=True
        ),
    )
    tolerance: float = 8.0
    short_words: int = 50
    min_documents: int = 50


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and ``failed_signals`` for each input row.

    A text fails the base rules if it has fewer than 10 words, or if more than 20% of its words are in repeated
    5-grams. Null and empty texts therefore fail. A null language or source forms its own group. Duplicate rows all
    count towards the statistics and get the same result. Other columns are dropped.
    """
    assessed_df, quality_col = _with_quality_assessment(documents, rules)
    return assessed_df.select("doc_id", f"{quality_col}.*")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    assessed_df, quality_col = _with_quality_assessment(documents, rules)
    return assessed_df.where(F.col(quality_col)["kept"]).select(*all_columns(documents))


def build_signal_sketches(
    documents: DataFrame, signals: Sequence[QualitySignal]
) -> DataFrame:
    """Count the documents with at least 10 words by ``lang``, ``source``, ``signal`` and ``bucket``."""
    counts = F.col("counts")
    counts_df = documents.select(
        "lang",
        "source",
        _optimizer_barrier(_text_counts_struct(with_repeats=False)).alias("counts"),
    )
    buckets = [
        F.struct(
            F.lit(signal.name).alias("signal"),
            _log_bucket(signal.value(counts)).alias("bucket"),
        )
        for signal in signals
    ]
    buckets_df = counts_df.where(counts["n_words"] >= MIN_WORDS).select(
        "lang", "source", F.inline(F.array(*buckets))
    )
    return buckets_df.groupBy("lang", "source", "signal", "bucket").count()


def compute_sketch_quartiles(
    sketches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge the sketches by ``group_cols`` and signal, and return the ``documents`` count and three quartiles."""
    merged_df = sketches.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )
    window_spec = Window.partitionBy(*group_cols, "signal")
    ranked_df = merged_df.withColumn(
        "rank",
        F.sum("count").over(window_spec.orderBy("bucket"))
        / F.sum("count").over(window_spec),
    )
    bucket_value = F.pow(_BUCKET_RATIO, F.col("bucket") - 0.5)
    return ranked_df.groupBy(*group_cols, "signal").agg(
        F.sum("count").alias("documents"),
        *(
            F.min(F.when(F.col("rank") >= quantile, bucket_value)).alias(name)
            for name, quantile in _QUARTILES.items()
        ),
    )


def compute_group_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """Map signals to ``quartiles`` per ``lang`` and ``source``, from the most specific sketch with enough documents."""

    def compute_level(
        group_cols: list[str], output_col: str, min_count: int
    ) -> DataFrame:
        quartiles = F.when(
            F.col("documents") >= min_count, F.struct(*_QUARTILES)
        ).alias(output_col)
        return compute_sketch_quartiles(sketches, group_cols).select(
            *group_cols, "signal", quartiles
        )

    language_key = F.struct("lang").alias("language")
    source_df = compute_level(["lang", "source"], "own", min_documents).select(
        "*", language_key
    )
    language_df = compute_level(["lang"], "of_language", min_documents).select(
        language_key, "signal", "of_language"
    )
    levels_df = source_df.join(language_df, ["language", "signal"]).join(
        compute_level([], "of_corpus", 0), "signal"
    )
    entry = F.struct("signal", F.coalesce("own", "of_language", "of_corpus"))
    return levels_df.groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(entry)).alias("quartiles")
    )


def _with_quality_assessment(
    documents: DataFrame, rules: QualityRules
) -> tuple[DataFrame, str]:
    """Add a struct column of text counts and rule results, and return the DataFrame and that column's name."""
    require_columns(documents, ["doc_id", "text", "lang", "source"], "documents")
    group_col, quartiles_col, quality_col = (
        unique_column_name(documents, name)
        for name in ("group", "quartiles", "quality")
    )
    # Use a struct as the join key so that null languages and sources match.
    join_key = F.struct("lang", "source")
    quartiles_df = compute_group_quartiles(
        checkpoint(build_signal_sketches(documents, rules.signals)), rules.min_documents
    )
    lookup = Lookup.build(
        quartiles_df.select(
            join_key.alias(group_col), F.col("quartiles").alias(quartiles_col)
        ),
        [group_col],
    )
    joined_df = lookup.attach(documents.withColumn(group_col, join_key)).withColumn(
        quality_col, _optimizer_barrier(_text_counts_struct(with_repeats=True))
    )

    counts = F.col(quality_col)
    n_words = counts["n_words"]
    tolerance = rules.tolerance * F.sqrt(
        1 + rules.short_words / F.greatest(n_words, F.lit(1))
    )
    failures = [
        F.when(
            _is_outlier(
                signal,
                signal.value(counts),
                F.col(quartiles_col)[signal.name],
                tolerance,
            ),
            signal.name,
        )
        for signal in rules.signals
    ]
    failed_signals = F.concat_ws(",", *failures)
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )
    assessment = F.struct(
        *(
            counts[field].alias(field)
            for field in ("n_words", "word_chars", "n_symbols", "n_dup_lines")
        ),
        counts["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (failed_signals == "")).alias("kept"),
        failed_signals.alias("failed_signals"),
    )
    return joined_df.withColumn(quality_col, assessment), quality_col


def _is_outlier(
    signal: QualitySignal, value: Column, quartiles: Column, tolerance: Column
) -> Column:
    median = quartiles["median"]
    min_spread = F.lit(signal.least_spread)
    too_high = value > median + tolerance * F.greatest(
        median - quartiles["low"], min_spread
    )
    too_low = value < median - tolerance * F.greatest(
        quartiles["high"] - quartiles["low"], min_spread
    )
    return too_high | too_low if signal.two_sided else too_high


def _log_bucket(value: Column) -> Column:
    return F.ceil(F.log(_BUCKET_RATIO, F.greatest(value, F.lit(_MIN_SKETCH_VALUE))))


def _text_counts_struct(with_repeats: bool) -> Column:
    """Build a struct of the text counts used by the quality rules."""
    text = text_or_empty()

    def count_matching_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
            "n_capitals": count_matching_chars(_UPPERCASE_PATTERN),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        } | ({"n_repeat_words": _count_repeated_words(words)} if with_repeats else {})
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, idx - 1)["window"],
                F.get(sorted_ngrams, idx + 1)["window"],
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts, lambda start: F.sequence(start, start + last_offset)
                    )
                )
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates, _let(F.sort_array(indexed_ngrams), count_covered_words)
        ).otherwise(0)

    last_offset = REPEAT_WINDOW - 1
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngrams = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _let(ngrams, count_from_ngrams)
    ).otherwise(0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it repeatedly in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def _optimizer_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so the optimizer cannot inline it at each use."""
    return F.explode(F.array(value))
