"""Detect benchmark contamination in training documents using a positional inverted index.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null and empty texts have no
words, so such documents are clean and such items never match. Texts are indexed in full. Each document row gets its
own result, even if its doc_id is duplicated or null. Benchmark rows that share an item_id form one item, and a null
item_id is treated as an empty string. No Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    greatest,
    lit,
    md5,
    nullif,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.documents import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    LookupTable,
    ascii_lower,
    with_doc_key,
    split_words,
)
from catalogkit.operators.joins import lookup_join
from catalogkit.scratch import spool, spool_result
from catalogkit.session import session_settings

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW_WORDS = 10

# Sentinel term appended to every document. Its posting list gives all documents and their word counts.
END_MARKER = ""

N_BUCKETS = 8

CANDIDATE_KEY = (*DOC_KEY, "phrase", "start")


def _words(column: str) -> Column:
    return split_words(ascii_lower(column), SEPARATOR_PATTERN)


def _term_hash() -> Column:
    return xxhash64("term").alias("term_hash")


def _bucket(term: Column | str = "term") -> Column:
    return pmod(F.hash(term), lit(N_BUCKETS)).alias("bucket")


def build_index(keyed_docs: DataFrame) -> DataFrame:
    """Write postings (term, doc, variant, position, bucket) for ``with_doc_key`` rows, partitioned by bucket.

    Each task writes its postings directly to the term buckets. This avoids a shuffle or sort, and keeps even the
    most frequent term's posting list as evenly distributed as the documents.
    """
    terms = posexplode(array_append(_words("row.text"), END_MARKER)).alias(
        "position", "term"
    )
    postings = keyed_docs.select(*DOC_KEY, terms).select(
        "term", *DOC_KEY, "position", _bucket()
    )
    with session_settings(
        keyed_docs.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(N_BUCKETS + 1)},
    ):
        return spool(postings, compression="zstd", by="bucket")


def build_benchmark_phrases(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return distinct (item, words, phrase) rows for all n-grams, where ``phrase`` is a 128-bit hash of the words.

    A non-empty item shorter than ``window_words`` yields a single n-gram.
    """
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        benchmark.select(
            string_or_empty(col("item_id").cast("string")).alias("item"),
            _words("text").alias("words"),
        )
        .select("item", explode(ngrams).alias("words"))
        .filter(size("words") > 0)
        .distinct()
        .withColumn("phrase", unhex(md5(array_join("words", " "))))
    )


def _look_up(index: DataFrame, query_terms: DataFrame, *columns: str) -> DataFrame:
    """Return the postings of the materialized ``query_terms``, once per distinct value of their ``columns``.

    The join key is the term hash, which is much faster than text, so hash collisions may add a few false positives.
    """
    buckets = [
        bucket for (bucket,) in query_terms.select("bucket").distinct().collect()
    ]
    postings = index.filter(col("bucket").isin(buckets)).select("*", _term_hash())
    return LookupTable(query_terms.select("term_hash", *columns).distinct()).join_to(
        postings, ["term_hash"]
    )


def _rank_phrase_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term with its ``offset`` and ``rarity`` rank (1 for the shortest posting list)."""
    phrase_terms = spool(
        phrases.select("phrase", "words")
        .distinct()
        .select(
            "phrase",
            size("words").alias("n_slots"),
            posexplode("words").alias("offset", "term"),
        )
        .select("*", _term_hash(), _bucket())
    )
    term_counts = spool(_look_up(index, phrase_terms).groupBy("term_hash").count())
    by_rarity = Window.partitionBy("phrase").orderBy(asc_nulls_first("count"), "offset")
    return spool(
        lookup_join(phrase_terms, term_counts, ["term_hash"], "left")
        .withColumns(
            {
                "rarity": row_number().over(by_rarity),
                "shortest": first("count").over(by_rarity),
            }
        )
        .filter("shortest is not null")
        .select("phrase", "n_slots", "offset", "term", "term_hash", "bucket", "rarity")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Search a materialized index for (phrase, words), returning doc, variant, phrase, first, last and ``is_exact``.

    Candidate start positions come from the posting list of each phrase's rarest term, minus that term's offset.
    They are intersected with the second rarest term's list, then verified by term text against the postings of all
    terms, prefiltered to the candidate documents. Each term may be up to ``slop`` positions from the position
    implied by the rarest term; ``first`` and ``last`` span the nearest matching terms.
    """
    phrase_terms = _rank_phrase_terms(index, phrases)
    shift = explode(sequence(lit(-slop), lit(slop)))

    def find_starts(terms: DataFrame) -> DataFrame:
        start = col("position") - col("offset")
        return _look_up(index, terms, "phrase", "offset").select(
            *DOC_KEY, "phrase", start.alias("start")
        )

    second_rarest = phrase_terms.filter("rarity = least(2, n_slots)").withColumn(
        "shift", shift
    )
    second_rarest = second_rarest.withColumn("offset", col("offset") + col("shift"))
    rarest_starts = find_starts(phrase_terms.filter("rarity = 1"))
    candidates = spool(
        rarest_starts.join(
            find_starts(second_rarest), list(CANDIDATE_KEY), "left_semi"
        ).distinct()
    )

    probes = spool(
        LookupTable(phrase_terms.drop("rarity"))
        .join_to(candidates, ["phrase"])
        .withColumn("shift", shift)
        .withColumn("position", col("start") + col("offset") + col("shift"))
    )
    postings = LookupTable(candidates.select("doc").distinct()).join_to(
        _look_up(index, probes), ["doc"], "left_semi"
    )
    return (
        probes.join(postings, [*DOC_KEY, "position", "term"], "left_semi")
        .groupBy(*CANDIDATE_KEY, "n_slots", "offset")
        .agg(
            F.min(struct(F.abs("shift").alias("distance"), "position")).alias("nearest")
        )
        .groupBy(*CANDIDATE_KEY, "n_slots")
        .agg(
            count("*").alias("n_found"),
            F.min("nearest.position").alias("first"),
            F.max("nearest.position").alias("last"),
            (F.max("nearest.distance") == 0).alias("is_exact"),
        )
        .filter("n_found = n_slots")
        .select(*DOC_KEY, "phrase", "first", "last", "is_exact")
    )


def _find_hits(
    index: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Return the key, ``n_hit`` and sorted ``items`` of each contaminated document."""
    phrases = spool(build_benchmark_phrases(benchmark, window_words))
    phrase_items = LookupTable(phrases.select("phrase", "item"))
    preceding_rows = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = col("last") - greatest(F.max("last").over(preceding_rows), col("first") - 1)
    return (
        phrase_items.join_to(spool(find_phrases(index, phrases, slop)), ["phrase"])
        .withColumn("n_new", greatest(n_new, lit(0)))
        .groupBy(*DOC_KEY)
        .agg(
            F.sum("n_new").alias("n_hit"),
            sort_array(collect_set("item")).alias("items"),
        )
    )


def _build_report(
    keyed_docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Return the key, n_words, n_hit and items of every row. The temporary index is deleted after the search."""

    def build() -> DataFrame:
        index = build_index(keyed_docs)
        end_markers = index.filter(
            (col("bucket") == _bucket(lit(END_MARKER))) & (col("term") == END_MARKER)
        )
        doc_lengths = end_markers.select(
            *DOC_KEY, col("position").cast("bigint").alias("n_words")
        )
        return lookup_join(
            doc_lengths,
            spool(_find_hits(index, benchmark, window_words, slop)),
            DOC_KEY,
            "left",
        ).withColumns(
            {"n_hit": coalesce("n_hit", lit(0)), "items": coalesce("items", array())}
        )

    return spool_result(keyed_docs.sparkSession, build)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return one row per document with doc_id, n_words, n_hit, items and contaminated.

    ``n_hit`` counts the words covered by a match of ``window_words`` consecutive words from a benchmark item.
    ``items`` lists the matching item IDs as sorted strings. With ``slop``, proximity matches also count.
    """
    return _build_report(with_doc_key(docs), benchmark, window_words, slop).select(
        nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_words",
        "n_hit",
        "items",
        (col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match the benchmark, preserving all input columns."""
    keyed_docs = with_doc_key(docs)
    contaminated = LookupTable(
        _build_report(keyed_docs, benchmark, window_words, slop)
        .filter("n_hit > 0")
        .select(*DOC_KEY)
        .distinct()
    )
    return contaminated.join_to(keyed_docs, DOC_KEY, "left_anti").select("row.*")
