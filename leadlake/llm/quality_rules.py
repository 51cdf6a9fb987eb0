"""Rule-based quality filter: one table of thresholds, one Spark projection.

Every measure is a built-in column expression over the whole text, so the
filter runs inside the JVM in a single pass and needs no shuffle.

Defined results for odd rows: a null or empty text has no words and is
dropped by the length rule; repeated rows and ties are judged row by row;
an empty table stays empty; extra input columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.llm.words import SPACE_CLASS
from leadlake.sources.tables import read_raw

# Characters that separate words, besides the space itself.
OTHER_SPACE = "\t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Matched as written, so text all in capitals counts as having none.
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "was", "as", "on", "be", "by", "this", "are",
    "der", "die", "das", "und", "zu", "den", "von", "ein", "mit", "dem", "nicht", "sich", "im", "auf", "des",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur", "pas",
    "el", "los", "las", "y", "en", "de", "que", "se", "del", "con", "una", "su", "para", "al", "lo",
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# (measure, smallest allowed value, largest allowed value); None: no limit.
# The measures are the columns that ``with_measures`` adds.
THRESHOLDS = (
    ("n_words", MIN_WORDS, None),
    ("mean_word_chars", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("n_stop_words", 2, None),
    ("dup_line_ratio", None, 0.5),
)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a three-word run found at least twice in ``words``.

    Each run becomes one long: its hash in the upper bits and its position in
    the lower ones. Sorted, equal runs are neighbours; neighbours that agree in
    the hash are compared word by word, so a hash collision is not counted.
    """
    size = F.size("words")
    # The bits above the largest position.
    bits = F.pow(F.lit(2.0), F.ceil(F.log2(size + F.lit(1)))).cast("long")
    # Never null, which lets Spark sort the runs as plain longs.
    upper = F.coalesce(F.bitwise_not(bits - F.lit(1)), F.lit(0))
    runs = docs.withColumn("upper", upper).withColumn("runs", F.sort_array(F.transform(
        F.slice("words", 1, F.greatest(size - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
        .bitwiseAND(F.col("upper")).bitwiseOR(i.cast("long")),
    )))

    def position(run: Column) -> Column:
        return run.bitwiseAND(F.bitwise_not("upper")).cast("int")

    def repeats(run: Column, k: Column) -> Column:
        before = F.get("runs", k - 1)
        return (run.bitwiseXOR(before).bitwiseAND(F.col("upper")) == 0) & (
            F.slice("words", position(run) + 1, 3) == F.slice("words", position(before) + 1, 3))

    # Places among the sorted runs that equal the run before them.
    again = runs.withColumn("again", F.filter(
        F.transform("runs", lambda run, k: F.when(repeats(run, k), k)), lambda k: k.isNotNull()))
    found = F.flatten(F.transform("again", lambda k: F.array(k, k - 1)))
    covered = F.flatten(F.transform(
        F.transform(found, lambda k: position(F.get("runs", k))), lambda p: F.array(p, p + 1, p + 2)))
    return again.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))


def with_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, measures) of every document."""
    pieces = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        F.split(F.translate("text", OTHER_SPACE, " " * len(OTHER_SPACE)), " ").alias("pieces"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACE_CLASS}]")).alias("lines"),
    ).withColumn("words", F.array_remove("pieces", ""))
    stops = F.array(*[F.lit(w) for w in dict.fromkeys(STOP_WORDS)])
    counts = with_repeated_words(pieces).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        # One piece more than there are separating characters.
        (F.length("text") - F.size("pieces") + 1).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").alias("n_lines"),
        F.size(F.array_intersect("words", stops)).alias("n_stop_words"),
    )
    words = F.col("n_words")
    return counts.select(
        "*",
        _share(F.col("word_chars"), words).alias("mean_word_chars"),
        _share(F.col("n_symbols"), words).alias("symbol_ratio"),
        _share(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_ratio"),
    )


def passes(thresholds=THRESHOLDS) -> Column:
    """The threshold table as one condition."""
    rule = F.lit(True)
    for measure, least, most in thresholds:
        if least is not None:
            rule = rule & (F.col(measure) >= F.lit(least))
        if most is not None:
            rule = rule & (F.col(measure) <= F.lit(most))
    return rule


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Measures of each document, ``base_failed`` (too short or too repetitive) and ``kept``."""
    measured = with_measures(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEATED_PERCENT) * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(thresholds)).alias("kept"),
        "mean_word_chars", "symbol_ratio", "n_stop_words", "dup_line_ratio",
    )


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    return apply_rules(read_raw(spark, root, "documents"))
