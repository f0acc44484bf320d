"""Output columns that each query's consumers depend on. Columns prefixed with `*` together form the unique key."""

COLUMNS = {
    "approx_frequent_words": "*word string, n_estimate bigint",
    "approx_similar_pairs": "*city_a int, *project_a int, *city_b int, *project_b int, jaccard_estimate double",
    "approx_svd_factors": "*city int, *project int, factors array<double>",
    "approx_vector_topn": "*listing_id bigint, *list_rank int, city_id bigint, rec_listing_id bigint, score double",
    "approx_window_visitors": "*city int, *project int, visitors_estimate bigint",
    "catalog_reconciliation": "*city bigint, *project bigint, visitors bigint, n_listings bigint, status string",
    "city_coverage_report": (
        "*city int, n_items bigint, n_lists bigint, n_candidates bigint, full_lists bigint, jaccard_slots bigint, "
        "fill_slots bigint"
    ),
    "city_listing_pages": "*city_id bigint, *page int, n_listings bigint, payload string",
    "city_listings_json": "*city_id bigint, n_listings bigint, payload string",
    "city_overlap_jaccard": "*city_a int, *city_b int, n_a bigint, n_b bigint, n_common bigint, jaccard double",
    "city_popular_items": "*city int, *list_rank int, project int, visitors bigint, reach double",
    "dated_log_window_read": "log_date date, user_id string, city_id string, project_id string",
    "hybrid_ranking": (
        "*city int, *project int, *list_rank int, rec_project int, jaccard double, hybrid_score double, score double"
    ),
    "id_dictionaries": "*kind string, *original_id string, idx bigint",
    "id_dictionary_extension": "*kind string, *original_id string, is_new boolean, idx bigint",
    "implicit_feedback_factors": "*kind string, *original_id string, factors array<double>",
    "incremental_recommendation_job": (
        "*city int, *project int, is_new boolean, recs array<int>, scores array<double>, n_recs int, "
        "jaccard_recs array<int>"
    ),
    "item_graph_components": "*city int, *project int, root_city int, root_project int, component_size bigint",
    "item_graph_pagerank": "*city int, *project int, score double",
    "item_pair_jaccard": (
        "*city_a int, *project_a int, *city_b int, *project_b int, n_a bigint, n_b bigint, n_common bigint, "
        "jaccard double"
    ),
    "items_without_pairs": "*city int, *project int, visitors bigint",
    "jaccard_domain": "*city int, *project int, partners bigint, same_city_partners bigint",
    "jaccard_store_payload": "*store_key string, store_value string, recs array<int>",
    "jaccard_symmetric_matrix": "*row_idx bigint, *col_idx bigint, jaccard double",
    "jaccard_topn": "*city int, *project int, *list_rank int, rec_project int, n_common bigint, jaccard double",
    "jaccard_topn_per_channel": (
        "*channel string, *city int, *project int, *list_rank int, rec_project int, jaccard double"
    ),
    "jaccard_topn_without_heavy_users": "*city int, *project int, *list_rank int, rec_project int, jaccard double",
    "learned_rank_lists": "*city int, *project int, *list_rank int, rec_project int, jaccard_rank int, chance double",
    "learned_rank_weights": "*feature string, weight double",
    "line_letter_counts": "n_lines bigint, lines_with_a bigint, lines_with_b bigint",
    "listing_feature_clusters": "*listing_id bigint, segment int, distance double",
    "log_folder_audit": "*log_date date, days_back int, folder string, n_lines bigint, n_bytes bigint, present boolean",
    "log_folder_catch_up": (
        "*city int, *project int, n_runs int, run_date date, recs array<int>, scores array<double>, n_recs int, "
        "jaccard_recs array<int>"
    ),
    "log_ingest_with_quarantine": "*log_date date, *status string, n_lines bigint",
    "nightly_recommendation_job": "*store_key string, store_value string, n_recs int, jaccard_recs array<int>",
    "normalize_vectors": "*listing_id bigint, vector_length double, unit_features array<double>",
    "origin_house_ids": "*project_id string, house_id string, n_rows bigint",
    "pair_counts_window_slide": (
        "*city_a int, *project_a int, *city_b int, *project_b int, n_before bigint, n_after bigint"
    ),
    "ranking_method_comparison": (
        "*method string, list_length int, n_cases bigint, n_hits bigint, n_slots bigint, hit_rate double, mrr double, "
        "precision double, f1 double, place int"
    ),
    "rating_matrix": "*user_id string, *item_id string, user_idx bigint, item_idx bigint, rating double",
    "recommend_all_items": (
        "*city int, *project int, paired boolean, recs array<int>, scores array<double>, n_recs int, "
        "jaccard_recs array<int>"
    ),
    "recommend_cosine": "*city int, *project int, *list_rank int, rec_project int, jaccard double, score double",
    "recommend_listed_items": "*city int, *project int, recs array<int>, n_recs int, jaccard_recs array<int>",
    "recommend_with_listing_features": (
        "*city bigint, *project bigint, *list_rank int, rec_project bigint, jaccard double, score double"
    ),
    "recommendation_backfill": (
        "*run_date date, *city int, *project int, recs array<int>, n_recs int, jaccard_recs array<int>"
    ),
    "recommendation_exposure": (
        "*city int, *project int, visitors bigint, times_listed bigint, times_first bigint, best_rank int"
    ),
    "recommendation_holdout_eval": (
        "*city int, n_cases bigint, n_covered bigint, n_hits bigint, hit_rate double, mrr double"
    ),
    "recommendation_run_counts": (
        "log_rows bigint, other_rows bigint, visit_rows bigint, rejected_rows bigint, n_user_items bigint, "
        "n_users bigint, n_items bigint, similarity_entries bigint, n_lists bigint"
    ),
    "recommendation_store_upsert": "*store_key string, store_value string, outcome string, n_recs int",
    "recommender_parameter_search": (
        "*window_days int, *factor_rank int, *list_length int, *similarity string, n_cases bigint, n_hits bigint, "
        "n_slots bigint, hit_rate double, mrr double, precision double, f1 double, place int"
    ),
    "rejected_id_report": "*field_name string, *raw_value string, n_rows bigint, first_date date, last_date date",
    "rolling_window_visitors": "*run_date date, *city int, *project int, visitors bigint, active_days int",
    "saved_model_staleness": (
        "*run_date date, n_items bigint, n_new_items bigint, n_user_items bigint, saved_share double, "
        "fresh_share double"
    ),
    "store_audit": "*store_key string, status string, n_recs int",
    "store_delta_publish": (
        "*city int, *project int, old_recs array<int>, new_recs array<int>, n_added int, n_removed int"
    ),
    "store_entries_decode": "*city int, *project int, *list_rank int, rec_city int, rec_project string, score double",
    "store_expire_stale_keys": "*store_key string, outcome string, store_value string",
    "store_follow_through": (
        "*city int, n_moves bigint, n_covered bigint, n_followed bigint, n_first bigint, follow_rate double"
    ),
    "store_lookup_hit_rate": (
        "*log_date date, *city int, n_views bigint, n_missing bigint, n_empty bigint, n_served bigint, "
        "served_share double"
    ),
    "store_sync_job": "*run_date date, *store_key string, action string, store_value string, recs array<int>",
    "stream_distinct_visits": "*user_id string, *city int, *project int",
    "stream_hourly_city_traffic": "*hour_start timestamp, *city int, n_views bigint, n_users bigint, n_items bigint",
    "stream_log_ingest": "log_date date, user_id string, city int, project int",
    "stream_pair_counts": "*city_a int, *project_a int, *city_b int, *project_b int, n_common bigint",
    "stream_store_lookup": (
        "user_id string, event_time timestamp, city int, project int, has_key boolean, top_project string"
    ),
    "stream_store_refresh": "*store_key string, store_value string, recs array<int>",
    "stream_word_count": "*word string, n bigint",
    "svd_fold_in_new_items": "*city int, *project int, known_users bigint, factors array<double>, factor_length double",
    "svd_item_factors": (
        "*city int, *project int, factors array<double>, factor_length double, unit_factors array<double>"
    ),
    "svd_pair_scores": "*city int, *project_a int, *project_b int, jaccard double, dot double",
    "svd_spectrum": "*component int, singular_value double, energy_share double, cumulative_share double",
    "tokenize_lines": "*line_id bigint, *word_no int, word string",
    "two_hop_fill": "*city int, *project int, *list_rank int, rec_project int, score double",
    "user_item_daily_merge": "*user_id string, *city int, *project int, last_date date, outcome string",
    "user_item_visits": "*user_id string, *item_id string, city int, project int",
    "user_pair_load": "*n_items bigint, n_users bigint, n_pairs bigint, share_at_or_above double",
    "user_recommendations": "*user_id string, *list_rank int, city int, project int, score double",
    "user_row_vectors": "*user_id string, item_idxs array<bigint>, n_items bigint, vector_size bigint",
    "vector_topn_cosine": "*listing_id bigint, *list_rank int, rec_listing_id bigint, score double",
    "vector_topn_dot": "*listing_id bigint, *list_rank int, rec_listing_id bigint, score double",
    "visitors_per_item": "*item_id string, city int, project int, visitors bigint, n_views bigint",
    "visits_with_visitor_counts": "*user_id string, *city int, *project int, visitors bigint",
    "word_count_job": "*word string, n bigint, output_line string",
}
