"""Every job that can be run.

Each takes a session and the place of its input, and returns a DataFrame. Those that store
something also take `out_dir`; without it they write to a new folder in the shared scratch space.
"""

from frostline.plans.alerts.arbitrage import arbitrage_alerts
from frostline.plans.alerts.reroute import (
    alert_digest,
    recommendation_changes,
    reroute_alerts,
)
from frostline.plans.alerts.scheduled import gated_alerts
from frostline.plans.audits.advice import reroute_alert_audit
from frostline.plans.audits.lookups import (
    price_book_coverage,
    reference_data_gaps,
    reference_key_conflicts,
)
from frostline.plans.audits.readings import container_id_variants, risk_model_agreement
from frostline.plans.conditions.episodes import (
    container_trips,
    health_status_changes,
    sensor_silences,
    stuck_sensor_runs,
    temperature_excursions,
)
from frostline.plans.conditions.hourly import hourly_container_conditions
from frostline.plans.conditions.series import (
    resampled_temperature,
    rolling_temperature,
    vibration_shock_aftermath,
)
from frostline.plans.fleet.estimates import (
    approx_active_containers,
    approx_chatty_containers,
    approx_sensor_percentiles,
)
from frostline.plans.fleet.status import fleet_risk_rollup, latest_container_status
from frostline.plans.fleet.trends import (
    lane_risk_daily,
    margin_opportunity_daily,
    top_risk_containers,
)
from frostline.plans.ingest.dead_letters import dead_letter_replay, dead_letter_triage
from frostline.plans.ingest.history import (
    deduplicate_raw_telemetry,
    ingestion_lag_daily,
)
from frostline.plans.ingest.loading import backfill_missing_readings, load_raw_telemetry
from frostline.plans.ingest.publishing import (
    encode_telemetry_messages,
    message_schema_profile,
    validate_and_route_messages,
)
from frostline.plans.learning.anomalies import sensor_anomaly_scores
from frostline.plans.learning.baselines import robust_temperature_baseline
from frostline.plans.learning.clusters import container_condition_clusters
from frostline.plans.learning.early_warning import high_risk_early_warning
from frostline.plans.learning.spoilage import spoilage_classifier
from frostline.plans.learning.travel_time import travel_time_model
from frostline.plans.models.catalog import publish_model_catalog
from frostline.plans.models.margin import (
    arbitrage_margin,
    normalized_telemetry,
    spoilage_risk,
)
from frostline.plans.models.quality import quality_quarantine, quality_report
from frostline.plans.models.route import (
    environmental_risk,
    reroute_recommendations,
    spoilage_assessment,
)
from frostline.plans.models.summary import container_summary, container_summary_refresh
from frostline.plans.prices.current import price_updates_merge
from frostline.plans.prices.history import (
    market_price_spread_daily,
    price_history_periods,
    readings_priced_at_event_time,
)
from frostline.plans.routing.alternatives import (
    alternative_markets,
    best_reachable_market,
    reroute_from_latest_reading,
    stranded_containers,
)
from frostline.plans.routing.capacity import capacity_limited_reroute_plan
from frostline.plans.routing.network import fastest_multi_hop_routes, multi_hop_reroute
from frostline.plans.shipments.assumptions import (
    lane_travel_time_audit,
    risk_threshold_backtest,
    spoilage_rate_calibration,
)
from frostline.plans.shipments.cargo import cargo_at_risk_daily
from frostline.plans.shipments.coverage import unmonitored_shipments
from frostline.plans.shipments.exposure import (
    shipment_cold_chain_report,
    shipment_cumulative_spoilage,
    shipment_reroute_gain,
)
from frostline.plans.shipments.repair import repair_container_ids
from frostline.streaming.containers import (
    stream_container_summary,
    stream_reroute_recommendations,
    stream_silent_containers,
)
from frostline.streaming.incidents import stream_high_risk_sessions
from frostline.streaming.ingest import (
    ingest_and_recover_dead_letters,
    load_telemetry_topic,
    messages_to_recommendations,
    stream_ingest_with_restart,
    stream_reject_rate,
)
from frostline.streaming.live import stream_messages_to_alerts
from frostline.streaming.markets import (
    stream_high_risk_live_quotes,
    stream_market_risk_windows,
)
from frostline.streaming.readings import (
    stream_arbitrage_alerts,
    stream_at_risk_readings,
    stream_deduplicated_readings,
)

__all__ = sorted(name for name, value in vars().items() if callable(value))
