"""Every named job of the library, by name."""

from __future__ import annotations

from tidewatch.plans import (classifiers, detection, drift, executables, flows, lake_upkeep,
                              streams)

JOBS = {
    "builtin_rule_hits": detection.builtin_rule_hits,
    "match_rules": detection.match_rules,
    "rule_verdict_counts": detection.rule_verdict_counts,
    "decide_logged_flows": detection.decide_logged_flows,
    "daily_detection_summary": detection.daily_detection_summary,
    "cascade_quality": detection.cascade_quality,
    "rule_hit_rates": detection.rule_hit_rates,
    "flow_table_overview": flows.flow_table_overview,
    "attack_label_distribution": flows.attack_label_distribution,
    "class_balance": flows.class_balance,
    "missing_value_ratios": flows.missing_value_ratios,
    "derive_flow_features": flows.derive_flow_features,
    "impute_flow_medians": flows.impute_flow_medians,
    "serving_feature_fill": flows.serving_feature_fill,
    "flow_training_profile": flows.flow_training_profile,
    "holdout_last_day": flows.holdout_last_day,
    "stratified_validation_split": flows.stratified_validation_split,
    "sample_flows": flows.sample_flows,
    "cap_flows_per_attack": flows.cap_flows_per_attack,
    "train_test_mean_shift": flows.train_test_mean_shift,
    "flow_lake_day": flows.flow_lake_day,
    "latest_lake_hour": flows.latest_lake_hour,
    "closed_lake_hours": flows.closed_lake_hours,
    "flow_lake_late_arrivals": flows.flow_lake_late_arrivals,
    "backfill_flow_lake": lake_upkeep.backfill_flow_lake,
    "compact_flow_lake": lake_upkeep.compact_flow_lake,
    "capture_lake_skew": lake_upkeep.capture_lake_skew,
    "mean_drift": drift.mean_drift,
    "ks_drift": drift.ks_drift,
    "psi_drift": drift.psi_drift,
    "drift_votes": drift.drift_votes,
    "drift_score": drift.drift_score,
    "health_verdict": drift.health_verdict,
    "pe_labeled_lines": executables.pe_labeled_lines,
    "flatten_pe_features": executables.flatten_pe_features,
    "pe_ordered_split": executables.pe_ordered_split,
    "pe_median_fill": executables.pe_median_fill,
    "standardize_pe_features": executables.standardize_pe_features,
    "undersample_pe_classes": executables.undersample_pe_classes,
    "pe_size_histogram_by_class": executables.pe_size_histogram_by_class,
    "pe_density_by_class": executables.pe_density_by_class,
    "pe_correlation_screen": executables.pe_correlation_screen,
    "pe_label_distribution": executables.pe_label_distribution,
    "ingest_flow_stream": streams.ingest_flow_stream,
    "raw_message_tap": streams.raw_message_tap,
    "stream_rule_hits": streams.stream_rule_hits,
    "encode_flow_messages": streams.encode_flow_messages,
    "knn_pe_classifier": classifiers.knn_pe_classifier,
    "permutation_importance": classifiers.permutation_importance,
    "compare_pe_classifiers": classifiers.compare_pe_classifiers,
}

# The jobs timed as the headline set.
MODEL_JOBS = {
              
               "permutation_importance", "compare_pe_classifiers", "knn_pe_classifier",
              }
BENCH_JOBS = [name for name in JOBS if name not in MODEL_JOBS]
