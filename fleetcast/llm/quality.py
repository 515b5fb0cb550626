"""Quality rules whose limits adapt to each language and source.

Instead of one fixed cutoff, every rule measures how unusual a document is
among documents of its own language and source. A mergeable quantile sketch
is kept per (language, source); sketches of small groups are merged up to the
language, or to the whole corpus. Junk in over a quarter of a group would raise
the group's own limit. So where its lower quartile is ordinary for the language,
the language's limit holds if lower, and likewise for a language in the corpus;
groups that differ as a whole keep their own. A document fails a rule when its measure
lies above the upper quartile by more than ``SPREADS`` interquartile ranges
and by more than the rule's smallest meaningful distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.common import ASCII_SPACE, n_words, stored, table, words

SYMBOLS = "#*$%&|<>"
SPREADS = 4.0
#: From so many documents on, a group has limits of its own. Below, they blend into those of its language, then of the
#: corpus, which alone count for groups of half the size or less.
SMALLEST_GROUP = 200
#: Measure and the least distance above the upper quartile that counts as unusual.
RULES = {
    "symbol_share": 0.2,
    "repeat_share": 0.45,
    "duplicate_line_share": 0.5,
    "capital_share": 0.3,
    "word_length": 6.0,
}


def repeated_words(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds how many words of ``text`` lie in a 3-word window that the text holds twice or more.

    Windows are hashed and sorted with their places; equal neighbours are the
    repeated ones, and the words they cover are counted from their sorted
    places. The work per text is its length times its logarithm.
    """
    hashes = F.transform(words(F.col(text)), lambda w: F.xxhash64(w))

    def window(h, i):
        return F.struct(F.xxhash64(h, F.get("_h", i + 1), F.get("_h", i + 2)).alias("h"), i.alias("i"))

    def repeated(x, i):
        return (x["h"] == F.get("_w", i - 1)["h"]) | (x["h"] == F.get("_w", i + 1)["h"])

    def covers(p, i):
        return F.least(F.lit(3), F.coalesce(F.get("_p", i + 1) - p, F.lit(3)))

    keep = [c for c in df.columns]
    return (df.select(*keep, hashes.alias("_h"))
            .select(*keep, F.sort_array(F.transform(F.slice("_h", F.lit(1), F.greatest(F.size("_h") - 2, F.lit(0))), window)).alias("_w"))
            .select(*keep, F.sort_array(F.transform(F.filter("_w", repeated), lambda x: x["i"])).alias("_p"))
            .select(*keep, F.aggregate(F.transform("_p", covers), F.lit(0), lambda a, b: a + b).cast("long").alias(name)))


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measures(docs: DataFrame) -> DataFrame:
    """Counts per document: doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_capitals, n_repeat_words.

    A null text counts as empty. Only whole texts are measured.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: without(x, ASCII_SPACE) != "")
    length = F.char_length(text)
    counted = repeated_words(docs.select("doc_id", "lang", "source", "text"), "text", "n_repeat_words")
    return (counted.withColumn("_lines", lines).select(
        "doc_id", "lang", "source", n_words(F.col("text")).alias("n_words"),
        F.char_length(without(text, ASCII_SPACE)).cast("long").alias("word_chars"),
        (length - F.char_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        "n_repeat_words"))


def with_shares(df: DataFrame) -> DataFrame:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return df.withColumns({
        "symbol_share": F.col("n_symbols") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "word_length": F.col("word_chars") / n,
    })


def limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each rule per (lang, source), from merged quantile sketches."""
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RULES])

    def fence(sketch: Column, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return F.struct(low.alias("low"), high.alias("high"),
                        (high + F.greatest(SPREADS * (high - low), F.lit(least))).alias("limit"))

    def merged(*keys: str) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RULES])

    def fences(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, "n", F.struct(*[fence(F.col(r), RULES[r]).alias(r) for r in RULES]).alias("limits"))

    by_lang = fences(merged("lang"), "lang").select(
        F.col("lang").alias("l_lang"), F.col("n").alias("l_n"), F.col("limits").alias("l_limits"))
    overall = fences(merged()).select(F.col("limits").alias("a_limits"))

    def within(n: Column, own: Column, above: Column, limit: Column) -> Column:
        """The limit of a group in a larger one, whose quartiles are ``above`` and whose limit is ``limit``."""
        capped = F.when(own["low"] <= above["high"], F.least(own["limit"], limit)).otherwise(own["limit"])
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * n / SMALLEST_GROUP - 1))
        return share * capped + (1 - share) * limit

    def limit(rule: str) -> Column:
        own, of_lang, of_all = (F.col(c)[rule] for c in ("limits", "l_limits", "a_limits"))
        return within(F.col("n"), own, of_lang, within(F.col("l_n"), of_lang, of_all, of_all["limit"]))

    chosen = F.struct(*[limit(r).alias(r) for r in RULES])
    return (fences(groups, "lang", "source")
            .join(by_lang, F.col("lang").eqNullSafe(F.col("l_lang")))
            .join(F.broadcast(overall))  # one row
            .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), chosen.alias("limits")))


def judge(docs: DataFrame) -> DataFrame:
    """Measures every document and says whether it passes.

    Returns the counts of ``measures``, ``base_failed`` (fewer than 50 words,
    or over half of the words in repeated 3-word windows), ``failed_rules`` and
    ``kept``. Null languages and sources are groups of their own. An empty
    table gives an empty result.
    """
    measured = with_shares(stored(measures(docs), "quality-measures"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = limits(measured.where(~base))
    failed = F.array_compact(F.array(*[F.when(F.col(r) > F.col("limits")[r], F.lit(r)) for r in RULES]))
    return (measured
            .join(rules, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), failed.alias("failed_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
