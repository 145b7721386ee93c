"""Reference SQL queries that define each job's expected result."""

from frostline.plans.alerts import sql as alerts_sql
from frostline.plans.audits import sql as audits_sql
from frostline.plans.conditions import sql as conditions_sql
from frostline.plans.fleet import sql as fleet_sql
from frostline.plans.ingest import sql as ingest_sql
from frostline.plans.models import sql as models_sql
from frostline.plans.prices import sql as prices_sql
from frostline.plans.routing import sql as routing_sql
from frostline.plans.shipments import sql as shipments_sql
from frostline.streaming import sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    "alert_digest": alerts_sql.ALERT_DIGEST,
    "alternative_markets": routing_sql.ALTERNATIVE_MARKETS,
    "approx_chatty_containers": fleet_sql.CHATTY_CONTAINERS,
    "arbitrage_alerts": alerts_sql.ARBITRAGE_ALERTS,
    "arbitrage_margin": models_sql.ARBITRAGE_MARGIN,
    "backfill_missing_readings": ingest_sql.BACKFILL_MISSING_READINGS,
    "best_reachable_market": routing_sql.BEST_REACHABLE_MARKET,
    "cargo_at_risk_daily": shipments_sql.CARGO_BY_STATUS,
    "container_id_variants": audits_sql.CONTAINER_ID_VARIANTS,
    "container_summary": models_sql.CONTAINER_SUMMARY,
    "container_summary_refresh": models_sql.CONTAINER_SUMMARY_REFRESH,
    "container_trips": conditions_sql.CONTAINER_TRIPS,
    "dead_letter_replay": ingest_sql.DEAD_LETTER_REPLAY,
    "dead_letter_triage": ingest_sql.DEAD_LETTER_TRIAGE,
    "deduplicate_raw_telemetry": ingest_sql.DEDUPLICATE_RAW_TELEMETRY,
    "encode_telemetry_messages": ingest_sql.PUBLISHABLE_READINGS,
    "environmental_risk": models_sql.ENVIRONMENTAL_RISK,
    "fastest_multi_hop_routes": routing_sql.FASTEST_TRAVEL_TIMES,
    "fleet_risk_rollup": fleet_sql.FLEET_RISK_ROLLUP,
    "gated_alerts": alerts_sql.GATED_ALERTS,
    "health_status_changes": conditions_sql.HEALTH_STATUS_CHANGES,
    "hourly_container_conditions": conditions_sql.HOURLY_CONTAINER_CONDITIONS,
    "ingest_and_recover_dead_letters": streaming_sql.RECOVERED_DEAD_LETTERS,
    "ingestion_lag_daily": ingest_sql.INGESTION_LAG_DAILY,
    "lane_risk_daily": fleet_sql.LANE_RISK_DAILY,
    "lane_travel_time_audit": shipments_sql.LANE_TRAVEL_TIME_AUDIT,
    "latest_container_status": fleet_sql.LATEST_CONTAINER_STATUS,
    "load_raw_telemetry": ingest_sql.LOADABLE_READINGS,
    "margin_opportunity_daily": fleet_sql.MARGIN_OPPORTUNITY_DAILY,
    "market_price_spread_daily": prices_sql.MARKET_PRICE_SPREAD_DAILY,
    "message_schema_profile": ingest_sql.MESSAGE_SCHEMA_PROFILE,
    "messages_to_recommendations": streaming_sql.RECOMMENDATIONS_WITH_MESSAGES,
    "multi_hop_reroute": routing_sql.MULTI_HOP_REROUTE,
    "normalized_telemetry": models_sql.NORMALIZED_TELEMETRY,
    "price_book_coverage": audits_sql.PRICE_BOOK_COVERAGE,
    "price_history_periods": prices_sql.PRICE_HISTORY_PERIODS,
    "price_updates_merge": prices_sql.CURRENT_PRICES,
    "publish_model_catalog": models_sql.MODEL_COUNTS,
    "quality_quarantine": models_sql.QUALITY_QUARANTINE,
    "quality_report": models_sql.QUALITY_REPORT,
    "readings_priced_at_event_time": prices_sql.READINGS_PRICED_AT_EVENT_TIME,
    "recommendation_changes": alerts_sql.RECOMMENDATION_CHANGES,
    "reference_data_gaps": audits_sql.LOOKUP_GAPS,
    "reference_key_conflicts": audits_sql.DUPLICATE_LOOKUP_KEYS,
    "repair_container_ids": shipments_sql.REPAIRED_IDS,
    "reroute_alert_audit": audits_sql.REROUTE_ALERT_AUDIT,
    "reroute_alerts": alerts_sql.REROUTE_ALERTS,
    "reroute_from_latest_reading": routing_sql.REROUTE_FROM_LATEST_READING,
    "reroute_recommendations": models_sql.REROUTE_RECOMMENDATIONS,
    "resampled_temperature": conditions_sql.RESAMPLED_TEMPERATURE,
    "risk_model_agreement": audits_sql.RISK_MODEL_AGREEMENT,
    "risk_threshold_backtest": shipments_sql.RISK_THRESHOLD_BACKTEST,
    "rolling_temperature": conditions_sql.ROLLING_TEMPERATURE,
    "sensor_silences": conditions_sql.SENSOR_SILENCES,
    "shipment_cold_chain_report": shipments_sql.SHIPMENT_COLD_CHAIN_REPORT,
    "shipment_cumulative_spoilage": shipments_sql.SHIPMENT_CUMULATIVE_SPOILAGE,
    "shipment_reroute_gain": shipments_sql.SHIPMENT_REROUTE_GAIN,
    "spoilage_assessment": models_sql.SPOILAGE_ASSESSMENT,
    "spoilage_risk": models_sql.SPOILAGE_RISK,
    "stranded_containers": routing_sql.STRANDED_CONTAINERS,
    "stream_arbitrage_alerts": alerts_sql.ARBITRAGE_ALERTS,
    "stream_at_risk_readings": streaming_sql.AT_RISK_READINGS,
    "stream_container_summary": models_sql.CONTAINER_SUMMARY,
    "stream_deduplicated_readings": streaming_sql.DISTINCT_READINGS,
    "stream_high_risk_live_quotes": streaming_sql.HIGH_RISK_LIVE_QUOTES,
    "stream_high_risk_sessions": streaming_sql.HIGH_RISK_INCIDENTS,
    "stream_ingest_with_restart": streaming_sql.MESSAGE_OUTCOMES,
    "stream_market_risk_windows": streaming_sql.MARKET_RISK_WINDOWS,
    "stream_messages_to_alerts": streaming_sql.SUMMARY_WITH_ALERTS,
    "stream_reject_rate": streaming_sql.HOURLY_REJECT_RATE,
    "stream_reroute_recommendations": models_sql.REROUTE_RECOMMENDATIONS,
    "stream_silent_containers": streaming_sql.SILENT_CONTAINERS,
    "stuck_sensor_runs": conditions_sql.STUCK_SENSOR_RUNS,
    "temperature_excursions": conditions_sql.TEMPERATURE_EXCURSIONS,
    "top_risk_containers": fleet_sql.TOP_RISK_CONTAINERS,
    "unmonitored_shipments": shipments_sql.UNMONITORED_SHIPMENTS,
    "validate_and_route_messages": ingest_sql.MESSAGE_ROUTES,
    "vibration_shock_aftermath": conditions_sql.VIBRATION_SHOCK_AFTERMATH,
}

# Columns that the reference SQL cannot reproduce. Each is covered by a dedicated test.
IGNORED_COLUMNS = {
    "encode_telemetry_messages": ["payload"],
    "fastest_multi_hop_routes": ["next_stop"],
    "load_raw_telemetry": ["ingested_at"],
    "validate_and_route_messages": ["error"],
}
