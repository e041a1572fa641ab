"""Streaming jobs for the catalog change feed, whose events may be duplicated, late or out of order."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from catalogkit.functions.lists import name_keys, array_or_empty
from catalogkit.functions.text import normalize_text, char_ngrams, string_or_empty
from catalogkit.functions.times import window_start
from catalogkit.operators.cleaning import nullify_missing, typed
from catalogkit.operators.constraints import has_unparseable_date
from catalogkit.operators.dimensions import (
    get_max_id,
    build_name_lookup,
    candidate_names,
    explode_tokens,
    assign_surrogate_keys,
    find_unmatched_names,
)
from catalogkit.operators.frames import push_down_key_filter, union_with_label
from catalogkit.operators.nesting import with_name_lists
from catalogkit.operators.substring_index import GRAM_SIZE, search_index
from catalogkit.operators.updates import (
    FEED_ORDER,
    is_delete,
    is_upsert,
    is_usable,
    get_latest_per_key,
    unusable_updates,
    filter_valid_updates,
    get_latest_updates,
)
from catalogkit.plans.incremental import UNUSABLE_UPDATES
from catalogkit.scratch import materialize, spool
from catalogkit.session import run_concurrently
from catalogkit.sources.store import Snapshot, Store
from catalogkit.spec import TITLE_CATALOG, CatalogSpec, ListSpec, Tables
from catalogkit.streaming.feeds import is_late, deduplicate_batch
from catalogkit.streaming.job import Changes, StreamJob


def _initial_feed_position() -> list[Column]:
    """Return null ordering columns so that seed rows sort before every update."""
    return [
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("bigint").alias("update_id"),
    ]


def _filter_newer_than_stored(
    updates_df: DataFrame, stored_df: DataFrame, value_col: str
) -> DataFrame:
    """Return updates newer than their key's stored row, if any, adding the stored value as ``old_<value_col>``."""
    updates_df = spool(updates_df)
    keys_df = updates_df.select("show_key")
    matched_df = push_down_key_filter(stored_df, keys_df, "show_key").join(
        keys_df, "show_key", "left_semi"
    )
    current_df = get_latest_per_key(matched_df, ["show_key"]).select(
        "show_key",
        col(value_col).alias(f"old_{value_col}"),
        struct(*FEED_ORDER).alias("old_order"),
    )
    is_newer = isnull("old_order") | (struct(*FEED_ORDER) > col("old_order"))
    return materialize(updates_df.join(current_df, "show_key", "left").filter(is_newer))


class EntityUpserts(StreamJob):
    """Maintain a copy of the entity table, applying the latest valid update in feed order per normalized key.

    Uses merge-on-read: batches append their latest updates and readers deduplicate by key, so write cost scales
    with batch size rather than table size. Deletes are kept as tombstones so an older upsert cannot undo them.
    """

    def __init__(
        self, store: Store, entities_df: DataFrame, spec: CatalogSpec = TITLE_CATALOG
    ):
        super().__init__(store)
        self.spec = spec
        key = normalize_text(spec.key).alias("show_key")
        is_deleted = lit(False).alias("deleted")
        self.seed(
            lambda: {
                spec.entity: entities_df.select(
                    key, *spec.field_names, is_deleted, *_initial_feed_position()
                )
            }
        )

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        updates_df = nullify_missing(batch_df, self.spec)
        value_cols = (
            when(is_upsert(), typed(field)).alias(field.name)
            for field in self.spec.fields
        )
        latest_df = get_latest_updates(updates_df, self.spec).select(
            "show_key", *value_cols, is_delete().alias("deleted"), *FEED_ORDER
        )
        return Changes(
            append={
                self.spec.entity: latest_df,
                UNUSABLE_UPDATES: unusable_updates(updates_df, self.spec),
            }
        )

    def condense(self, name: str, df: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(df, ["show_key"])
            if name == self.spec.entity
            else df.distinct()
        )

    def result(self) -> DataFrame:
        return (
            self.read(self.spec.entity)
            .drop("changed_at")
            .withColumnRenamed("update_id", "last_update_id")
        )


class NameCounts(StreamJob):
    """Maintain the entity count per name for one list column, as (name_key, n_before, n_after).

    ``memberships`` stores each entity's names and the update that set them. A newer update increments the counts
    of its names and decrements those of the names it replaces. The table's files are sorted by key, so a small
    batch reads only the pages that contain its keys.
    """

    MEMBERSHIPS = "memberships"
    COUNTS = "name_counts"

    def __init__(
        self,
        store: Store,
        catalog: Tables,
        list_spec: ListSpec,
        spec: CatalogSpec = TITLE_CATALOG,
    ):
        super().__init__(store)
        self.item = list_spec
        self.spec = spec
        self.seed(lambda: self._initial_tables(catalog))

    def _initial_tables(self, catalog: Tables) -> Tables:
        key = self.spec.key
        name_lists_df = with_name_lists(
            catalog[self.spec.entity].select(key),
            catalog,
            [self.item],
            key,
            value="name_key",
        )
        memberships_df = materialize(
            name_lists_df.select(
                normalize_text(key).alias("show_key"),
                col(self.item.dimension).alias("names"),
                *_initial_feed_position(),
            )
        )
        grouped_by_name = memberships_df.select(
            explode("names").alias("name_key")
        ).groupBy("name_key")
        return {
            self.MEMBERSHIPS: memberships_df.orderBy("show_key"),
            self.COUNTS: grouped_by_name.agg(
                count("*").alias("n_before"), count("*").alias("n_after")
            ),
        }

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        updates_df = nullify_missing(batch_df, self.spec)
        names = array_or_empty(when(is_upsert(), name_keys(self.item)))
        latest_df = get_latest_updates(updates_df, self.spec).select(
            "show_key", names.alias("names"), *FEED_ORDER
        )
        newer_df = _filter_newer_than_stored(
            latest_df, tables[self.MEMBERSHIPS], "names"
        )

        def build_deltas(column: str, delta: int) -> DataFrame:
            return newer_df.select(explode(column), lit(0), lit(delta))

        counts_df = (
            tables[self.COUNTS]
            .union(build_deltas("names", +1))
            .union(build_deltas("old_names", -1))
            .groupBy("name_key")
            .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
            .filter("n_before > 0 or n_after > 0")
        )
        return Changes(
            append={self.MEMBERSHIPS: newer_df.select(*latest_df.columns)},
            replace={self.COUNTS: counts_df},
        )

    def condense(self, name: str, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, ["show_key"]) if name == self.MEMBERSHIPS else df

    def arrange(self, name: str, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("show_key")

    def result(self) -> DataFrame:
        return self.read(self.COUNTS)


class SearchIndex(StreamJob):
    """Maintain the substring index on labels as entities are inserted, renamed and deleted.

    ``labels`` stores each key's normalized label and the update that set it. A newer update appends added n-grams
    with ``step`` 1 and removed n-grams with -1. These deltas cancel out on read or compaction, so a batch writes
    only what it changes. The files of both tables are sorted for lookups.
    """

    LABELS = "labels"
    ENTRIES = "gram_entries"

    def __init__(
        self, store: Store, entities_df: DataFrame, spec: CatalogSpec = TITLE_CATALOG
    ):
        super().__init__(store)
        self.spec = spec
        self.seed(lambda: self._initial_tables(entities_df))

    @staticmethod
    def _entries(
        labels_df: DataFrame, text_col: str, exclude_col: Column | str, delta: int
    ) -> DataFrame:
        """Return an index entry for each distinct n-gram in ``text_col`` that is not in ``exclude_col``."""
        ngram_diff = array_except(
            *(
                char_ngrams(string_or_empty(column), GRAM_SIZE)
                for column in (text_col, exclude_col)
            )
        )
        return labels_df.select(
            explode(ngram_diff).alias("gram"), "show_key", lit(delta).alias("step")
        )

    def _initial_tables(self, entities_df: DataFrame) -> Tables:
        key = normalize_text(self.spec.key).alias("show_key")
        text = normalize_text(self.spec.label).alias("text")
        labels_df = materialize(
            entities_df.select(key, text, *_initial_feed_position())
        )
        entries_df = self._entries(labels_df, "text", lit(""), +1)
        return {
            self.LABELS: labels_df.orderBy("show_key"),
            self.ENTRIES: entries_df.orderBy("gram", "show_key"),
        }

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        text = when(is_upsert(), normalize_text(self.spec.label)).alias("text")
        updates_df = filter_valid_updates(
            nullify_missing(batch_df, self.spec), self.spec
        ).select("show_key", text, *FEED_ORDER)
        newer_df = _filter_newer_than_stored(
            get_latest_per_key(updates_df, ["show_key"]), tables[self.LABELS], "text"
        )
        added_df = self._entries(newer_df, "text", "old_text", +1)
        removed_df = self._entries(newer_df, "old_text", "text", -1)
        return Changes(
            append={
                self.LABELS: newer_df.select(*updates_df.columns),
                self.ENTRIES: added_df.union(removed_df),
            }
        )

    def condense(self, name: str, df: DataFrame) -> DataFrame:
        if name == self.LABELS:
            return get_latest_per_key(df, ["show_key"])
        return (
            df.groupBy("gram", "show_key")
            .agg(F.sum("step").cast("int").alias("step"))
            .filter("step != 0")
        )

    def arrange(self, name: str, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("show_key" if name == self.LABELS else "gram")

    def search(self, term: str) -> DataFrame:
        """Return the ``show_key`` and normalized ``text`` of entities matching ``term`` in the latest snapshot."""
        snapshot = self.store.snapshot()
        labels_df = (
            self.condense(self.LABELS, snapshot[self.LABELS])
            .filter("text is not null")
            .select("show_key", "text")
        )
        entries_df = self.condense(self.ENTRIES, snapshot[self.ENTRIES])
        return search_index(
            entries_df,
            labels_df,
            term,
            replace(self.spec, key="show_key", label="text"),
        )

    def result(self) -> DataFrame:
        """Diff the initial and current index per n-gram: ``n_before``, ``n_added``, ``n_removed``, ``n_after``."""
        initial_df, current_df = (
            self.store.snapshot(version)[self.ENTRIES] for version in (1, None)
        )
        in_initial = col("before") > 0
        in_current = col("after") > 0
        conditions = {
            "n_before": in_initial,
            "n_added": in_current & ~in_initial,
            "n_removed": in_initial & ~in_current,
            "n_after": in_current,
        }
        return (
            initial_df.selectExpr("gram", "show_key", "step as before", "0 as after")
            .union(current_df.selectExpr("gram", "show_key", "0", "step"))
            .groupBy("gram", "show_key")
            .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
            .filter(in_initial | in_current)
            .groupBy("gram")
            .agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
        )


class DimensionGrowth(StreamJob):
    """Insert new names from valid upserts into copies of the dimension tables, and count the updates per name.

    Surrogate keys continue from the maximum committed ID and are committed with their batch, so a restart cannot
    reuse or reassign one. ``name_keys`` stores the normalized names in files sorted by key, so a small batch reads
    only the pages that contain its names, and stored names are never normalized again.
    """

    SEEN = "seen_updates"
    OFFERS = "name_offers"
    KEYS = "name_keys"

    def __init__(
        self, store: Store, catalog: Tables, spec: CatalogSpec = TITLE_CATALOG
    ):
        super().__init__(store)
        self.spec = spec
        self.seed(lambda: self._initial_tables(catalog))

    def _keys(self, dimensions: Tables) -> DataFrame:
        lookups = {
            list_spec.dimension: build_name_lookup(
                dimensions[list_spec.dimension], list_spec
            )
            for list_spec in self.spec.lists
        }
        return union_with_label(
            "dimension",
            {dimension: df.toDF("name_key", "id") for dimension, df in lookups.items()},
        )

    def _initial_tables(self, catalog: Tables) -> Tables:
        dimensions = {
            list_spec.dimension: catalog[list_spec.dimension]
            for list_spec in self.spec.lists
        }
        return {**dimensions, self.KEYS: self._keys(dimensions).orderBy("name_key")}

    def _additions(
        self, upserts_df: DataFrame, tables: Snapshot, list_spec: ListSpec
    ) -> tuple[DataFrame, int]:
        """Return the rows to insert into one dimension and the resulting maximum ID."""
        candidates_df = spool(
            candidate_names(explode_tokens(upserts_df, list_spec), list_spec)
        )
        existing_df = push_down_key_filter(
            tables[self.KEYS].filter(col("dimension") == list_spec.dimension),
            candidates_df,
            "name_key",
        )
        max_ids = tables.notes.get("highest_ids")
        max_id = (
            max_ids[list_spec.dimension]
            if max_ids
            else get_max_id(tables[list_spec.dimension], list_spec)
        )
        inserts_df = assign_surrogate_keys(
            find_unmatched_names(candidates_df, existing_df), start=max_id + 1
        )
        return inserts_df, max_id + inserts_df.count()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = filter_valid_updates(
            nullify_missing(stream_df, self.spec), self.spec
        ).filter(is_upsert())
        return upserts_df.select(
            "update_id",
            "received_at",
            *(list_spec.column for list_spec in self.spec.lists),
        )

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        upserts_df = materialize(
            deduplicate_batch(batch_df, tables.get(self.SEEN), "update_id")
        )
        list_specs = self.spec.lists
        results = run_concurrently(
            self.store.spark,
            lambda list_spec: self._additions(upserts_df, tables, list_spec),
            list_specs,
        )
        inserts = {
            list_spec.dimension: df for list_spec, (df, _) in zip(list_specs, results)
        }
        referenced_names = {
            list_spec.dimension: upserts_df.select(
                explode(name_keys(list_spec)).alias("name_key")
            )
            for list_spec in list_specs
        }
        references_df = union_with_label("dimension", referenced_names).withColumn(
            "n_updates", lit(1)
        )
        return Changes(
            append={
                **inserts,
                self.KEYS: self._keys(inserts),
                self.OFFERS: self.condense(self.OFFERS, references_df),
                self.SEEN: upserts_df.select("update_id", "received_at"),
            },
            notes={
                "highest_ids": {
                    list_spec.dimension: max_id
                    for list_spec, (_, max_id) in zip(list_specs, results)
                }
            },
        )

    def condense(self, name: str, df: DataFrame) -> DataFrame:
        if name != self.OFFERS:
            return df
        return df.groupBy("dimension", "name_key").agg(
            F.sum("n_updates").alias("n_updates")
        )

    def arrange(self, name: str, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("name_key") if name == self.KEYS else df

    def result(self) -> DataFrame:
        """Return one row per referenced name with its ``id``, initial ID if any (``kept_id``) and ``n_updates``."""
        join_keys = ["dimension", "name_key"]
        snapshot = self.store.snapshot()
        return (
            self.condense(self.OFFERS, snapshot[self.OFFERS])
            .join(snapshot[self.KEYS], join_keys)
            .join(
                self.store.snapshot(version=1)[self.KEYS].withColumnRenamed(
                    "id", "kept_id"
                ),
                join_keys,
                "left",
            )
            .select(
                *join_keys,
                "id",
                "kept_id",
                isnull("kept_id").alias("is_new"),
                "n_updates",
            )
        )


class UpdateQuality(StreamJob):
    """Count deliveries, valid upserts and deletes, invalid and late updates, and unparseable dates per arrival hour.

    The delivery count includes duplicates; all other metrics are deduplicated by ``update_id``. Each batch appends
    partial counts that are summed on read, so rows may arrive in any order.
    """

    HOURS = "hourly_quality"
    SEEN = "seen_updates"

    def __init__(self, store: Store, spec: CatalogSpec = TITLE_CATALOG):
        super().__init__(store)
        self.spec = spec

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_valid = col("usable")
        flags = {
            "n_upserts": is_valid & is_upsert(),
            "n_deletes": is_valid & is_delete(),
            "n_unusable": ~is_valid,
            "n_late": is_late("changed_at"),
            "n_bad_dates": is_valid & is_upsert() & has_unparseable_date(self.spec),
        }
        flagged_df = nullify_missing(stream_df, self.spec).withColumn(
            "usable", is_usable(self.spec)
        )
        return flagged_df.select(
            "update_id",
            "received_at",
            *(flag.cast("int").alias(name) for name, flag in flags.items()),
        )

    def apply(self, batch_df: DataFrame, tables: Snapshot) -> Changes:
        deduplicated_df = materialize(
            deduplicate_batch(batch_df, tables.get(self.SEEN), "update_id")
        )
        metrics_df = (
            batch_df.select("received_at", lit(1).alias("n_deliveries"))
            .unionByName(deduplicated_df.drop("update_id"), allowMissingColumns=True)
            .withColumn("hour_start", window_start("received_at", timedelta(hours=1)))
            .drop("received_at")
        )
        seen_df = deduplicated_df.select("update_id", "received_at")
        return Changes(
            append={
                self.HOURS: self.condense(self.HOURS, metrics_df),
                self.SEEN: seen_df,
            }
        )

    def condense(self, name: str, df: DataFrame) -> DataFrame:
        if name != self.HOURS:
            return df
        metric_cols = df.drop("hour_start").columns
        return df.groupBy("hour_start").agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in metric_cols)
        )

    def result(self) -> DataFrame:
        return self.read(self.HOURS)
