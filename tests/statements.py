"""Reference SQL for every query that has an exact SQL equivalent."""

from logsieve.queries import (
    learning,
    learning_sql,
    lines,
    lines_sql,
    monitoring,
    monitoring_sql,
    records,
    records_sql,
    scores,
    scores_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    records.resolve_client_identity: records_sql.CLIENT_IDENTITIES,
    records.write_request_log: records_sql.REQUEST_LOG,
    records.validate_contract: records_sql.CONTRACT_RESULTS,
    records.violation_counts: records_sql.VIOLATION_COUNTS,
    records.quarantine_rejected_records: records_sql.QUARANTINED_RECORDS,
    records.replay_quarantine: records_sql.REPLAYED_RECORDS,
    records.dedup_events: records_sql.DEDUPLICATED_RECORDS,
    records.duplicate_events: records_sql.DUPLICATE_RECORDS,
    records.enrich_geo: records_sql.GEO_ENRICHED_RECORDS,
    records.conform_to_schema: records_sql.CONFORMED_RECORDS,
    records.route_lanes: records_sql.RECORD_LANES,
    records.country_traffic: records_sql.COUNTRY_TRAFFIC,
    lines.extract_payloads: lines_sql.PAYLOADS,
    lines.extract_fields: lines_sql.PAYLOAD_FIELDS,
    lines.require_keys: lines_sql.MISSING_KEYS,
    lines.ingest_log_lines: lines_sql.INGESTED_EVENTS,
    lines.ingest_scheduled_loads: lines_sql.LINES_BY_DAILY_LOAD,
    lines.recover_quarantined_lines: lines_sql.RECOVERED_LINES,
    lines.ingest_without_contract: lines_sql.LENIENTLY_INGESTED_EVENTS,
    lines.write_dead_letters: lines_sql.DEAD_LETTERS,
    lines.ingest_funnel_hourly: lines_sql.HOURLY_OUTCOME_COUNTS,
    lines.log_lines_to_alerts: lines_sql.INGESTED_ALERTS,
    traffic.write_raw_hourly: traffic_sql.HOUR_PARTITION_TOTALS,
    traffic.normalize_events: traffic_sql.NORMALIZED_EVENTS,
    traffic.requests_per_minute: traffic_sql.REQUESTS_PER_MINUTE,
    traffic.error_rate_5min: traffic_sql.ERROR_RATES,
    traffic.avg_latency_15min: traffic_sql.MEAN_LATENCIES,
    traffic.attach_window_features: traffic_sql.WINDOW_FEATURES,
    traffic.backfill_scores: traffic_sql.BACKFILLED_SCORES,
    traffic.batch_alert_gap: traffic_sql.BATCH_ALERT_GAP,
    traffic.top_anomalous_clients: traffic_sql.MOST_ANOMALOUS_CLIENTS,
    traffic.heavy_hitter_clients: traffic_sql.HEAVY_HITTERS,
    traffic.session_profiles: traffic_sql.SESSION_PROFILES,
    traffic.linked_client_groups: traffic_sql.LINKED_GROUPS,
    traffic.endpoint_traffic_hourly: traffic_sql.HOURLY_ENDPOINT_STATS,
    traffic.late_arrival_profile: traffic_sql.LANDING_DELAYS,
    learning.index_categories: learning_sql.CATEGORY_INDEXES,
    learning.assemble_features: learning_sql.MODEL_INPUTS,
    scores.write_scored_batches: scores_sql.STORED_BATCH_TOTALS,
    scores.alert_episodes: scores_sql.ALERT_EPISODES,
    scores.precision_by_threshold: scores_sql.PRECISION_BY_THRESHOLD,
    scores.run_expectations: scores_sql.SUITE_RESULTS,
    scores.cap_validation_rows: scores_sql.CAPPED_SUITE_RESULTS,
    scores.dq_summary: scores_sql.BATCH_QUALITY,
    scores.dq_failing_events: scores_sql.FAILING_EVENTS,
    scores.write_quality_reports: scores_sql.QUALITY_REPORTS,
    scores.run_audit: scores_sql.BATCH_AUDIT,
    scores.model_versions: scores_sql.MODEL_CATALOG,
    scores.score_histogram: scores_sql.SCORE_HISTOGRAMS,
    scores.model_decay_history: scores_sql.DECAY_BY_VERSION,
    scores.model_quality_by_version: scores_sql.ACCURACY_BY_VERSION,
    monitoring.ingestion_health: monitoring_sql.INGESTION_HEALTH,
    monitoring.partition_freshness: monitoring_sql.PARTITION_FRESHNESS,
    monitoring.schema_drift: monitoring_sql.SCHEMA_DRIFT,
    monitoring.contract_compliance: monitoring_sql.OBJECT_COMPLIANCE,
    monitoring.batch_latency: monitoring_sql.BATCH_LATENCY,
    monitoring.dq_report_presence: monitoring_sql.REPORT_PRESENCE,
    monitoring.cost_sentinel: monitoring_sql.RAW_FOLDER_SIZE,
    monitoring.model_decay: monitoring_sql.MODEL_DECAY,
    monitoring.anomaly_precision: monitoring_sql.REVIEWED_PRECISION,
    monitoring.record_compliance: monitoring_sql.RECORD_COMPLIANCE,
    monitoring.recent_files: monitoring_sql.RECENT_FILES,
    monitoring.storage_outages: monitoring_sql.STORAGE_OUTAGES,
    monitoring.column_diff: monitoring_sql.COLUMN_CHANGES,
    monitoring.drift_findings: monitoring_sql.DRIFT_FINDINGS,
    monitoring.merge_seen_files: monitoring_sql.SEEN_FILES,
    monitoring.monitor_health_report: monitoring_sql.HEALTH_REPORT,
    monitoring.monitor_slo_status: monitoring_sql.SLO_STATUS_AT_TICKS,
    monitoring.slo_history: monitoring_sql.NEWEST_OBSERVATIONS,
    monitoring.slo_error_budget: monitoring_sql.ERROR_BUDGETS,
    monitoring.slo_burn_alerts: monitoring_sql.BURN_ALERTS,
}
