"""Matching a table of search terms against a table of titles, without trying every pair."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from catalogkit.functions.lists import array_or_empty
from catalogkit.functions.patterns import (
    LITERAL,
    covers,
    pattern_regex,
    plain_text,
    shortest_match,
    term_pattern,
)
from catalogkit.functions.text import normalize_text, char_ngrams
from catalogkit.operators.frames import (
    MAX_ROWS_PER_TASK,
    push_down_key_filter,
    estimate_partition_count,
)
from catalogkit.operators.joins import (
    PAIRS_PER_TASK,
    fits_broadcast,
    lookup_join,
    materialize_lookup_table,
    salted_many_to_many_join,
)
from catalogkit.operators.ordering import top_n_per_group, with_position
from catalogkit.scratch import materialize, spool
from catalogkit.spec import TITLE_CATALOG, CatalogSpec

# Lengths of the indexed pieces, longest first. A term is looked up by the longest piece it has.
GRAM_SIZES = (8, 5, 3, 2, 1)

# Wanted grams that are too many to broadcast are hashed onto this many slots, and those are broadcast instead.
GRAM_SLOTS = 1 << 21

# A title's number fits into this many bits.
ENTRY_BITS = 40


def _length_gram(length: Column | str) -> Column:
    """The stand-in gram "has at least this many characters". Its capital sets it apart from folded text."""
    return concat(lit("L"), length)


def _top_titles_per_group(titles: DataFrame, group: str, n_first: int) -> DataFrame:
    """Reduce groups of titles that always match together to their first few, with the group's size as ``weight``."""
    if n_first == 1:
        firsts = titles.groupBy(group).agg(
            F.min(struct("text", "key")).alias("first"), count("*").alias("weight")
        )
        return firsts.select("first.*", "weight")
    firsts = top_n_per_group(titles, [group], ["text", "key"], n_first).join(
        titles.groupBy(group).count(), group
    )
    return firsts.select(
        "text",
        "key",
        when(col("place") == 1, col("count")).otherwise(0).alias("weight"),
    )


def _postings(entries: DataFrame) -> DataFrame:
    """One (gram_hash, entry) per distinct gram of an entry, sorted by gram within each partition."""
    text_grams = flatten(array(*(char_ngrams("text", size) for size in GRAM_SIZES)))
    length_grams = transform(sequence(lit(0), F.length("text")), _length_gram)
    held = when(col("by_length"), length_grams).otherwise(text_grams)
    hashes = array_distinct(transform(held, lambda gram: xxhash64(gram)))
    (n_characters,) = entries.agg(F.sum(F.length("text"))).first()
    dealt = entries.repartition(
        estimate_partition_count(
            entries.sparkSession, (n_characters or 0) * len(GRAM_SIZES)
        ),
        "entry",
    )
    return dealt.select(
        explode_outer(hashes).alias("gram_hash"), "entry"
    ).sortWithinPartitions("gram_hash")


def _pattern_grams(pattern: str) -> Column:
    """Grams that every text matching the pattern must have, all of the greatest size possible."""
    options = (
        when(
            col(pattern).rlike(f"{LITERAL}{{{size}}}"),
            char_ngrams(pattern, size, LITERAL),
        )
        for size in GRAM_SIZES
    )
    return array_distinct(
        coalesce(*options, array(_length_gram(shortest_match(pattern))))
    )


def _top_matches_per_partition(matches: DataFrame, n_first: int) -> DataFrame:
    """Reduce each task's (pattern, entry, weight) to the first entries per pattern, as the matches stream by.

    The very first of them takes the weight of all. No match is stored, so their number costs no memory or disk.
    """
    max_held, bits = MAX_ROWS_PER_TASK, ENTRY_BITS

    def reduced(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(batches)
        patterns = rows["pattern"].dictionary_encode()
        codes = patterns.indices.to_numpy().astype(np.int64)
        totals = np.bincount(codes, rows["weight"].to_numpy()).astype(np.int64)
        sizes = np.bincount(codes)
        ordered = np.sort(codes << bits | rows["entry"].to_numpy())
        places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes, entries = np.divmod(ordered[places < n_first], 1 << bits)
        weights = np.where(places[places < n_first] == 0, totals[codes], 0)
        return pa.record_batch(
            [patterns.dictionary.take(codes), entries, weights], schema=rows.schema
        )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in filter(len, batches):
            held.append(batch)
            if sum(map(len, held)) > max_held:
                held = [reduced(held)]
                if len(held[0]) > max_held / 2:
                    yield held.pop()
        if held:
            yield reduced(held)

    narrow = matches.select("pattern", "entry", "weight")
    return narrow.mapInArrow(combine, narrow.schema)


@dataclass(frozen=True)
class TitleIndex:
    """Answers many wildcard terms at once, exactly.

    A title can only match a term if it holds every literal piece of it. So each term is joined with the
    titles that hold its rarest piece, and only those are tested. Terms of nothing but wildcards depend on
    length alone and are joined with one summary per title length. Equal titles and equal terms are
    collapsed beforehand.

    ``entries``, ``postings`` and ``gram_counts`` are plain tables that can be stored and reused while the titles stay.
    """

    entries: DataFrame
    postings: DataFrame
    gram_counts: DataFrame
    n_first: int

    @classmethod
    def build(
        cls, entities: DataFrame, n_first: int = 1, spec: CatalogSpec = TITLE_CATALOG
    ) -> TitleIndex:
        """Index the labels for answers that list the first ``n_first`` matches. ``entry`` follows title order."""
        titles = (
            entities.filter(col(spec.label).isNotNull())
            .select(
                normalize_text(spec.label).alias("text"), col(spec.key).alias("key")
            )
            .withColumn("length", F.length("text"))
        )
        by_text = _top_titles_per_group(titles, "text", n_first).withColumn(
            "by_length", lit(False)
        )
        by_length = _top_titles_per_group(titles, "length", n_first).withColumn(
            "by_length", lit(True)
        )
        return cls._of_entries(
            with_position(by_text.unionByName(by_length), ["text", "key"], "entry"),
            n_first,
        )

    @classmethod
    def of_rows(cls, rows: DataFrame) -> TitleIndex:
        """Index any rows by their folded ``text``, for ``matches`` alone, which then gives each with its columns."""
        entries = rows.withColumn("by_length", explode(lit([False, True])))
        return cls._of_entries(
            entries.withColumn("entry", monotonically_increasing_id()), n_first=0
        )

    @classmethod
    def _of_entries(cls, entries: DataFrame, n_first: int) -> TitleIndex:
        entries = spool(entries)
        postings = spool(_postings(entries))
        return cls(entries, postings, postings.groupBy("gram_hash").count(), n_first)

    def answer(self, requests: DataFrame, term: str) -> DataFrame:
        """Add ``n_matches`` and ``first_show_ids``, in title order, for the term of each row."""
        requests = materialize(requests.withColumn("pattern", term_pattern(term)))
        answers = spool(
            self._summarize(self.matches(requests.select("pattern").distinct()))
        )
        return (
            lookup_join(requests, answers, ["pattern"], "left")
            .fillna(0, "n_matches")
            .withColumn("first_show_ids", array_or_empty("first_show_ids"))
            .drop("pattern")
        )

    def _anchors(self, patterns: DataFrame) -> DataFrame:
        """Each pattern that can match at all, with its rarest gram and the ``n_holders`` of that."""
        rarest = F.min(
            struct(coalesce("count", lit(0)).alias("n_holders"), "gram_hash")
        )
        tests = {
            "plain": plain_text("pattern"),
            "regex": pattern_regex("pattern"),
            "first_piece": regexp_extract("pattern", f"{LITERAL}+", 0),
            "last_piece": reverse(regexp_extract(reverse("pattern"), f"{LITERAL}+", 0)),
        }
        return (
            patterns.withColumn("gram", explode_outer(_pattern_grams("pattern")))
            .withColumn("gram_hash", xxhash64("gram"))
            .join(self.gram_counts, "gram_hash", "left")
            .groupBy(*patterns.columns)
            .agg(rarest.alias("rarest"))
            .select(*patterns.columns, "rarest.*")
            .filter("n_holders > 0")
            .withColumns(tests)
        )

    def matches(
        self, patterns: DataFrame, pairs_per_task: int = PAIRS_PER_TASK
    ) -> DataFrame:
        """A row per distinct ``pattern`` and entry that it covers, with the columns of both.

        Only the postings of the patterns' rarest grams get their text. If the patterns are too many to broadcast,
        postings are sifted before any shuffle, and a gram that many patterns and titles share is dealt over tasks.
        """
        anchors = spool(self._anchors(patterns))
        wanted = spool(
            anchors.groupBy("gram_hash", "n_holders").agg(
                F.sum("n_holders").alias("n_pairs")
            )
        )
        n_tasks = estimate_partition_count(
            patterns.sparkSession, wanted.agg(F.sum("n_holders")).first()[0] or 0
        )
        wanted = wanted.drop("n_holders")
        postings = push_down_key_filter(self.postings, anchors, "gram_hash")

        def with_text(postings: DataFrame) -> DataFrame:
            return (
                postings.repartition(n_tasks, "entry") if n_tasks > 1 else postings
            ).join(self.entries, "entry")

        if fits_broadcast(anchors):
            holders = with_text(
                postings.join(broadcast(wanted), "gram_hash", "left_semi")
            )
            pairs = holders.join(broadcast(anchors), "gram_hash")
        else:
            slot = pmod("gram_hash", lit(GRAM_SLOTS))
            slots = broadcast(wanted.select(slot.alias("slot")).distinct())
            hot = materialize_lookup_table(
                wanted.filter(col("n_pairs") > pairs_per_task)
            )
            holders = with_text(postings.join(slots, slot == col("slot"), "left_semi"))
            holders, seekers = (
                side.join(hot, "gram_hash", "left") for side in (holders, anchors)
            )
            pairs = salted_many_to_many_join(
                holders, seekers, "gram_hash", "n_pairs", pairs_per_task, n_tasks
            )
        # A regex is compiled anew for each pair, so cheaper tests come first.
        has_pieces = contains("text", "first_piece") & contains("text", "last_piece")
        return pairs.filter(
            (isnotnull("plain") | has_pieces) & covers("plain", "regex", "text")
        )

    def _summarize(self, matches: DataFrame) -> DataFrame:
        """Matches can be far more than titles and terms together, so they are never sorted or shuffled."""
        n_matches = F.sum("weight").alias("n_matches")
        if self.n_first == 1:
            firsts = matches.groupBy("pattern").agg(
                n_matches, F.min("entry").alias("entry")
            )
        else:
            kept = spool(_top_matches_per_partition(matches, self.n_first))
            totals = kept.groupBy("pattern").agg(n_matches)
            firsts = top_n_per_group(kept, ["pattern"], ["entry"], self.n_first).join(
                totals, "pattern"
            )
        listed = sort_array(collect_list(struct("entry", "key")))["key"].alias(
            "first_show_ids"
        )
        return (
            firsts.join(self.entries.select("entry", "key"), "entry")
            .groupBy("pattern", "n_matches")
            .agg(listed)
        )
