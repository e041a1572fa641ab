"""Map each query that can be expressed in DuckDB to its reference SQL."""

from catalogkit.queries import (
    inspection,
    inspection_sql,
    maintenance,
    maintenance_sql,
    normalization,
    normalization_sql,
    people,
    people_sql,
    reporting,
    reporting_sql,
    searching,
    searching_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    normalization.normalize_directors: normalization_sql.DIRECTOR_LINKS,
    normalization.normalize_categories: normalization_sql.CATEGORY_LINKS,
    normalization.normalize_countries: normalization_sql.COUNTRY_LINKS,
    normalization.normalize_cast: normalization_sql.ACTOR_LINKS,
    normalization.normalize_configured_list: normalization_sql.PART_WORD_LINKS,
    normalization.split_list_tokens: normalization_sql.LIST_TOKENS,
    normalization.nonblank_filter: normalization_sql.NONBLANK_CELLS,
    normalization.distinct_values: normalization_sql.SOURCE_NAMES,
    normalization.people_surrogate_keys: normalization_sql.PEOPLE_IDS,
    normalization.name_key_lookup: normalization_sql.RESOLVED_LINKS,
    normalization.name_spelling_variants: normalization_sql.SPELLING_VARIANTS,
    inspection.csv_scan: inspection_sql.SCANNED_RECORDS,
    inspection.csv_object_audit: inspection_sql.OBJECT_STATUSES,
    inspection.csv_infer_types: inspection_sql.COLUMN_TYPES,
    inspection.load_profile: inspection_sql.EXPORT_SHAPE,
    inspection.export_preview: inspection_sql.FIRST_ROWS,
    inspection.export_column_profile: inspection_sql.COLUMN_PROFILES,
    inspection.export_column_dependencies: inspection_sql.COLUMN_DEPENDENCIES,
    inspection.approx_cell_length_quantiles: inspection_sql.LENGTH_QUANTILES,
    inspection.parse_mixed_dates: inspection_sql.PARSED_DATES,
    inspection.check_unique_keys: inspection_sql.DUPLICATE_KEYS,
    inspection.check_required_values: inspection_sql.MISSING_REQUIRED_VALUES,
    inspection.check_value_limits: inspection_sql.VALUES_OVER_LIMITS,
    inspection.check_foreign_keys: inspection_sql.DANGLING_LINKS,
    searching.catalog_search: searching_sql.SEARCH_RESULTS,
    searching.catalog_database_search: searching_sql.WILDCARD_SEARCH_RESULTS,
    searching.catalog_json_export: searching_sql.JSON_DOCUMENTS,
    searching.catalog_browse_table: searching_sql.DISPLAY_CELLS,
    searching.title_search_wildcards: searching_sql.WILDCARD_MATCHES,
    searching.title_sort: searching_sql.SORT_POSITIONS,
    searching.search_any_field: searching_sql.MATCHES_IN_ANY_FIELD,
    searching.search_facets: searching_sql.FACET_COUNTS,
    searching.search_ranked: searching_sql.BM25_SCORES,
    searching.search_page_index: searching_sql.PAGE_BOUNDARIES,
    searching.title_substring_index: searching_sql.GRAM_SUMMARY,
    searching.title_search_indexed: searching_sql.INDEXED_MATCHES,
    searching.search_batch: searching_sql.LOGGED_TERM_MATCHES,
    searching.search_replay_as_of: searching_sql.SEARCH_STALENESS,
    searching.search_spelling_suggestions: searching_sql.NEAREST_TITLE_WORDS,
    searching.search_autocomplete: searching_sql.TOP_COMPLETIONS,
    searching.search_session_outcomes: searching_sql.SESSION_OUTCOMES,
    maintenance.titles_append: maintenance_sql.TITLES_AFTER_APPEND,
    maintenance.dimension_insert_ignore: maintenance_sql.DIMENSIONS_AFTER_INSERT,
    maintenance.catalog_diff: maintenance_sql.TITLE_CHANGES,
    maintenance.link_sync: maintenance_sql.LINK_CHANGES,
    maintenance.catalog_merge_updates: maintenance_sql.MERGED_CATALOG,
    maintenance.title_history: maintenance_sql.TITLE_REVISIONS,
    maintenance.prune_unused_names: maintenance_sql.UNUSED_NAMES,
    maintenance.director_name_clusters: maintenance_sql.DIRECTOR_CLUSTERS,
    maintenance.duplicate_title_clusters: maintenance_sql.TITLE_CLUSTERS,
    reporting.catalog_flat_join: reporting_sql.LINK_COMBINATIONS,
    reporting.group_concat_distinct: reporting_sql.CONCATENATED_NAMES,
    reporting.list_to_array: reporting_sql.ROUND_TRIP_NAME_LISTS,
    reporting.catalog_flatten_to_csv: reporting_sql.FLAT_RECORDS,
    reporting.director_filmography: reporting_sql.FILMOGRAPHIES,
    reporting.director_filmography_pages: reporting_sql.FILMOGRAPHY_PAGES,
    reporting.category_country_cube: reporting_sql.TITLE_CUBE,
    reporting.catalog_growth_by_month: reporting_sql.MONTHLY_GROWTH,
    reporting.top_directors_by_country: reporting_sql.TOP_DIRECTORS,
    reporting.country_coproductions: reporting_sql.COUNTRY_PAIRS,
    reporting.duration_by_category: reporting_sql.DURATION_STATISTICS,
    reporting.fill_missing_countries: reporting_sql.PROPOSED_COUNTRIES,
    people.director_actor_pairs: people_sql.REPEATED_COLLABORATIONS,
    people.collaboration_components: people_sql.CONNECTED_COMPONENTS,
    people.collaboration_distance: people_sql.DEGREES_OF_SEPARATION,
    people.people_influence_rank: people_sql.PAGERANK_SCORES,
    people.approx_related_titles: people_sql.TITLES_WITH_SIMILAR_CASTS,
    people.same_cast_groups: people_sql.TITLES_WITH_EQUAL_CASTS,
    streams.stream_file_ingest: streams_sql.STAGED_RECORDS,
    streams.stream_catalog_upsert: streams_sql.CURRENT_TITLES,
    streams.stream_update_quality: streams_sql.HOURLY_FEED_QUALITY,
    streams.stream_category_counts: streams_sql.CATEGORY_SIZES,
    streams.stream_search_index: streams_sql.GRAM_CHANGES,
    streams.stream_search_debounce: streams_sql.DEBOUNCED_SEARCHES,
    streams.stream_search_answers: streams_sql.REQUEST_MATCHES,
    streams.stream_trending_terms: streams_sql.TRENDING_TERMS,
    streams.stream_search_visits: streams_sql.VISITS,
}
