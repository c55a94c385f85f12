"""Quality rules: drop lines that too many documents of a host share, and documents with little else.

Each line is normalised (lower case, letters only) and hashed together with its
host. A line of some length is boilerplate when more than a hundredth of the
host's documents hold it, and more than 30. Documents with the same text count
once: copies of one text are left for the deduplication step.
A document is rejected when it is too short, repeats itself too much, or loses
most of its words with its boilerplate lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.words import WORD_BREAKS

WINDOW = 5
MIN_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_DOCUMENTS = 30
MOST_SHARE = 0.01
#: Three words, or twenty characters for scripts that do not part words.
LONG_ENOUGH = r"\S \S+ \S|.{20}"
LEAST_SHARE_LEFT = 0.2
SYMBOLS = "#*$%&|<>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WORD_BREAKS), lambda word: word != "")


def window_hashes(words: Column) -> Column:
    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    return F.when(F.size(words) >= WINDOW, bound(F.transform(words, lambda word: F.xxhash64(word)), windows)).otherwise(F.array().cast("array<long>"))


def words_in_repeated_windows(windows: Column) -> Column:
    """How many words lie in a window whose hash occurs more than once."""
    def starts(ordered: Column) -> Column:
        value = lambda i: F.get(ordered, i)["value"]
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: F.coalesce(value(i) == value(i - 1), F.lit(False)) | F.coalesce(value(i) == value(i + 1), F.lit(False)))
        return F.sort_array(F.transform(twice, lambda i: F.get(ordered, i)["at"]))

    ordered = F.sort_array(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    covered = F.aggregate(
        bound(ordered, starts),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
        lambda done, at: F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last")),
        lambda done: done["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered)


def text_measures(text: Column) -> Column:
    """Word, symbol and repetition counts of one text, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bound(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        bound(window_hashes(words), words_in_repeated_windows).alias("n_repeat_words")))


def with_key(docs: DataFrame) -> DataFrame:
    """The columns the rules read; rows equal in id, host and text share a key and so a verdict."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.xxhash64("doc_id", "source", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), text.alias("text"))


def boilerplate(keyed: DataFrame) -> DataFrame:
    """Per document key: the numbers of its boilerplate lines and the words these hold."""
    normal = lambda line: F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}]+", " "))
    line_of_host = lambda line: bound(normal(line), lambda text: F.when(text.rlike(LONG_ENOUGH), F.xxhash64("source", text)))
    split = F.split("text", "\n")
    # The empty line stands for the host: every document holds it once.
    host = F.xxhash64("source", F.lit(""))
    counts = (
        keyed.select(host.alias("host"), F.xxhash64("text").alias("content"), F.explode(F.array_distinct(F.concat(F.array(host), F.transform(split, line_of_host)))).alias("line"))
        .where("line is not null").groupBy("host", "line").agg(F.count_distinct("content").alias("documents")).where(F.col("documents") > MOST_DOCUMENTS))
    hosts = counts.groupBy("host").agg(F.max("documents").alias("host_documents"))
    frequent = counts.join(hosts, "host").where((F.col("line") != F.col("host")) & (F.col("documents") > MOST_SHARE * F.col("host_documents"))).select("line")
    own = F.transform(split, lambda line: F.struct(line_of_host(line).alias("line"), F.size(words_of(line)).alias("words")))
    found = keyed.select("key", F.posexplode(own).alias("at", "own")).where("own.line is not null").select("key", "own.line", F.struct("at", "own.words").alias("found"))
    return found.join(frequent, "line").groupBy("key").agg(F.collect_set("found").alias("found")).select(
        "key", F.col("found.at").alias("boilerplate_lines"), F.aggregate("found.words", F.lit(0), lambda total, words: total + words).alias("boilerplate_words"))


def judged(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    Returns one row per row of ``docs``: key, doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, boilerplate_lines
    (numbers from 0, null if none), boilerplate_words and kept. A null text is
    an empty one and fails; documents without a host form a host of their own.
    """
    keyed = with_key(docs)
    measures = keyed.select("key", "doc_id", F.inline(F.array(text_measures(F.col("text")))))
    left = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return (
        measures.join(boilerplate(keyed), "key", "left")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (left >= MIN_WORDS) & (left >= LEAST_SHARE_LEFT * F.col("n_words"))))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """The accepted documents, with their own columns and without their boilerplate lines.

    ``n_chars`` follows the text where the table has it.
    """
    verdicts = judged(docs).where("kept").groupBy("key").agg(F.first("boilerplate_lines").alias("lines"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.struct("*").alias("own"), F.xxhash64("doc_id", "source", text).alias("key"))
    kept = own.join(verdicts, "key")
    rest = F.array_join(F.filter(F.split("own.text", "\n"), lambda line, at: ~F.array_contains("lines", at)), "\n")
    kept = kept.withColumn("rest", F.when(F.col("lines").isNull(), F.col("own.text")).otherwise(rest))
    changed = {"text": F.col("rest"), "n_chars": F.char_length("rest").cast("long")}
    return kept.select(*[changed.get(name, F.col(f"own.`{name}`")).alias(name) for name in docs.columns])


def document_quality(spark, data_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
