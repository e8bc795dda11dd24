"""Benchmark decontamination with a positional inverted index.

The index stores where the benchmark's words stand in the training texts.  To
find exact phrases it needs only runs of such words as long as the shortest
phrase, because no phrase can lie anywhere else; that leaves a few words in a
hundred.  A phrase is looked up from its rarest word: that word's positions,
less its offset in the phrase, are the candidate starts, and these are
intersected with the offset-adjusted positions of all other words.

Everything is DataFrame expressions and joins.  Only the benchmark's bit table
passes through the driver, and its size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from category_affinity.llm.storage import read_corpus_table, written

WINDOW = 13
# Digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A document counts as contaminated if one in this many of its words is hit.
ONE_HIT_IN = 20

BIT_TABLE_LONGS = 1 << 16


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every ``window`` consecutive words of every item, or all words of a shorter one.

    Returns one row for each word of each phrase: ``item_id, start, length, offset, word``.
    """
    words = F.col("words")
    return (
        items.select("item_id", _words(F.translate("text", UPPER, LOWER)).alias("words"))
        .where(F.size(words) > 0)
        .select(
            "item_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0)))).alias("start")
        )
        .select("item_id", "start", F.slice(words, F.col("start") + 1, window).alias("phrase"))
        .select("item_id", "start", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "word"))
        .distinct()
    )


def _bit(word: Column) -> tuple[Column, Column]:
    """Place of a word in the bit table: which long, which bit."""
    code = F.xxhash64(F.lower(word))
    return F.pmod(F.shiftright(code, 6), F.lit(BIT_TABLE_LONGS)).cast("int"), F.pmod(code, F.lit(64)).cast("int")


def _bit_table(words: DataFrame) -> Column:
    """The words of ``words`` as a constant array of bits, the same size for any number of words."""
    at, bit = _bit(F.col("word"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    rows = words.groupBy(at.alias("at")).agg(F.bit_or(one).alias("bits"))
    longs = dict(map(tuple, rows.collect()))
    return F.split(F.lit(",".join(str(longs.get(i, 0)) for i in range(BIT_TABLE_LONGS))), ",").cast("array<long>")


def word_runs(docs: DataFrame, phrases: DataFrame, shortest_run: int) -> DataFrame:
    """``doc_id, n_words, runs`` of every document of ``docs`` (doc_id, text).

    A run is a stretch of at least ``shortest_run`` words that all occur in
    ``phrases``: where it starts, and its words.
    """
    table = _bit_table(phrases.select("word").distinct())

    def flag(word: Column) -> Column:
        at, bit = _bit(word)
        return F.getbit(table[at], bit).cast("string")

    long_run = f"1{{{shortest_run},}}"
    runs = F.regexp_extract_all("flags", F.lit(long_run), F.lit(0))
    gaps = F.split("flags", long_run)

    def run(text: Column, i: Column) -> Column:
        """Where run ``i`` starts, after the gaps and runs before it, and its words."""
        before = F.length(F.array_join(F.slice("gaps", 1, i + 1), "")) + F.length(
            F.array_join(F.slice("runs", 1, i), "")
        )
        return F.struct(before.alias("start"), F.slice("words", before + 1, F.length(text)).alias("words"))

    return written(
        docs.select("doc_id", _words(F.col("text")).alias("words"))
        .withColumn("flags", F.array_join(F.transform("words", flag), ""))
        .withColumns({"runs": runs, "gaps": gaps})
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.transform("runs", run).alias("runs")),
        "word_runs",
    )


def _postings(runs: DataFrame) -> DataFrame:
    """``word, doc_id, position`` of every word of ``runs`` (doc_id, start, words)."""
    words = runs.select("doc_id", "start", F.posexplode("words").alias("i", "word"))
    word = F.translate("word", UPPER, LOWER).alias("word")
    return written(words.select(word, "doc_id", (F.col("start") + F.col("i")).alias("position")), "postings")


def positional_index(docs: DataFrame, phrases: DataFrame, shortest_run: int) -> tuple[DataFrame, DataFrame]:
    """Index the words of ``phrases`` in ``docs`` (doc_id, text).

    Returns ``doc_id, n_words`` for every document, and the postings
    ``word, doc_id, position`` of words in runs of at least ``shortest_run``.
    """
    scanned = word_runs(docs, phrases, shortest_run)
    runs = scanned.select("doc_id", F.explode("runs").alias("run")).select("doc_id", "run.start", "run.words")
    return scanned.select("doc_id", "n_words"), _postings(runs)


def find_phrases(postings: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: ``item_id, start, length, doc_id, at``, the last being the phrase's first word.

    With ``slack`` 0 the words must follow one another exactly.  Otherwise each
    may stand up to ``slack`` places off its own place, as counted from the
    rarest word (proximity matches); the postings must then hold runs of any
    length.
    """
    phrase = ["item_id", "start"]
    counts = postings.groupBy("word").agg(F.count("*").alias("count")).withColumnRenamed("word", "_word")
    by_rarity = Window.partitionBy(*phrase).orderBy(F.coalesce("count", F.lit(0)), "offset")
    terms = phrases.join(counts, F.col("word") == F.col("_word"), "left").select(
        *phrases.columns, F.row_number().over(by_rarity).alias("rarity")
    )
    rarest = terms.where("rarity = 1").join(postings, "word")
    starts = rarest.select(*phrase, "length", "doc_id", (F.col("position") - F.col("offset")).alias("at"))
    others = terms.select(
        F.col("item_id").alias("_item"), F.col("start").alias("_start"), "offset", F.col("word").alias("_word")
    )
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))
    wanted = (
        starts.join(others, F.col("item_id").eqNullSafe(F.col("_item")) & (F.col("start") == F.col("_start")))
        .select(*starts.columns, "offset", "_word", shifts.alias("shift"))
        .withColumn("_position", F.col("at") + F.col("offset") + F.col("shift"))
    )
    there = postings.withColumnRenamed("doc_id", "_doc")
    met = wanted.join(
        there,
        (F.col("doc_id") == F.col("_doc")) & (F.col("_position") == F.col("position")) & (F.col("_word") == F.col("word")),
    )
    found = met.groupBy(*starts.columns).agg(F.count_distinct("offset").alias("met"))
    return found.where(F.col("met") == F.col("length")).drop("met")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  Returns
    ``doc_id, n_words, n_hit, item_ids, contaminated`` for every document;
    ``n_hit`` counts the words inside any occurrence of a phrase.  Null and
    empty texts have no words, items without words have no phrases, repeated
    items and repeated rows of a document count once, and empty tables are
    allowed.

    Passages that many documents share are indexed and searched once: what is
    found in a run of words holds wherever the same run stands.
    """
    phrases = written(benchmark_phrases(items, window), "benchmark_phrases")
    shortest = phrases.agg(F.min("length")).first()[0] or window
    scanned = word_runs(docs, phrases, shortest)
    places = scanned.select("doc_id", F.explode("runs").alias("run")).select(
        "doc_id", "run.start", "run.words", F.sha2(F.array_join("run.words", " "), 256).alias("passage")
    )
    passages = places.groupBy(F.col("passage").alias("doc_id")).agg(F.any_value("words").alias("words"))
    postings = _postings(passages.select("doc_id", F.lit(0).alias("start"), "words"))
    found = written(find_phrases(postings, phrases), "phrase_matches")

    inside = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1))
    hits = found.select("doc_id", "at", "length").distinct().select("doc_id", inside.alias("position"))
    in_passage = (
        hits.groupBy("doc_id")
        .agg(F.count_distinct("position").alias("n_hit"))
        .join(found.groupBy("doc_id").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")), "doc_id")
        .withColumnRenamed("doc_id", "_passage")
    )
    hit = (
        places.select("doc_id", "start", "passage")
        .join(in_passage, F.col("passage") == F.col("_passage"))
        .dropDuplicates(["doc_id", "start"])
        .groupBy(F.col("doc_id").alias("_hit"))
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return scanned.join(hit, F.col("doc_id") == F.col("_hit"), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * ONE_HIT_IN >= F.col("n_words"))).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    found = contamination(
        read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
