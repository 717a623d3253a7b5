"""Registry of job entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from farehouse.plans.estimates.sketches import (
    approx_amount_quantiles,
    approx_busiest_routes,
    approx_distinct_routes,
)
from farehouse.plans.estimates.zone_sample import sampled_zone_mart
from farehouse.plans.etl.cleaning import (
    calendar_attributes,
    etl_clean_trips,
    etl_row_accounting,
)
from farehouse.plans.etl.csv_files import (
    csv_quarantine,
    csv_type_inference,
    etl_csv_files,
    green_csv_read,
    handoff_csv_read,
    yellow_csv_read,
)
from farehouse.plans.incremental.corrections import delivery_change_set, star_rollback
from farehouse.plans.incremental.mart_refresh import mart_incremental_refresh
from farehouse.plans.incremental.month_reload import fact_month_reload
from farehouse.plans.incremental.restatements import trip_restatement_upsert
from farehouse.plans.incremental.star_load import (
    grown_star_publish,
    mart_revision_report,
    marts_after_each_delivery,
    star_compaction,
    star_incremental_load,
)
from farehouse.plans.marts.batch import marts_batch, marts_batch_left
from farehouse.plans.marts.comparisons import mart_variant_gap, overnight_bias_per_color
from farehouse.plans.marts.scaling import mart_scaling_benchmark
from farehouse.plans.marts.single import (
    dm1_trips_per_month,
    dm1_trips_per_month_left,
    dm2_mean_total_per_zone,
    dm2_mean_total_per_zone_left,
    dm3_mean_minutes_per_color,
    dm3_mean_minutes_per_color_left,
    dm4_mean_tip_per_payment,
    dm4_mean_tip_per_payment_left,
    dm5_trips_per_dropoff_borough,
    dm5_trips_per_dropoff_borough_left,
    dm6_month_color_payment_zone,
    dm6_month_color_payment_zone_left,
)
from farehouse.plans.models.anomalies import trip_anomaly_scores
from farehouse.plans.models.clusters import pickup_hotspots, zone_profile_clusters
from farehouse.plans.models.forecast import zone_demand_forecast
from farehouse.plans.models.predictions import (
    tip_likelihood_model,
    trip_duration_model,
    trip_type_imputation,
)
from farehouse.plans.models.tariff import fare_tariff_fit
from farehouse.plans.network.zone_graph import (
    zone_communities,
    zone_fastest_paths,
    zone_flow_rank,
)
from farehouse.plans.quality.amounts import (
    fare_total_mismatch,
    refund_netting,
    revenue_reconciliation,
)
from farehouse.plans.quality.duplicates import (
    duplicate_trip_removal,
    near_duplicate_trip_groups,
)
from farehouse.plans.quality.feed_files import feed_file_audit
from farehouse.plans.quality.monitoring import feed_volume_monitor, field_drift_report
from farehouse.plans.quality.profile import (
    calendar_conflicts,
    declared_length_overflow,
    feed_column_profile,
)
from farehouse.plans.quality.timing import (
    late_arrival_report,
    overnight_duration_repair,
)
from farehouse.plans.quality.zones import (
    borough_repair,
    zone_from_coordinates,
    zone_lookup_audit,
)
from farehouse.plans.repaired import repaired_trips_to_marts
from farehouse.plans.reports.fleet import (
    dropoff_to_next_pickup,
    peak_concurrent_trips,
    shareable_trips,
    zone_hourly_net_flow,
)
from farehouse.plans.reports.routes import (
    route_duration_percentiles,
    route_fare_outliers,
    top_routes_per_month,
)
from farehouse.plans.reports.subtotals import (
    borough_flow_matrix,
    payment_mix_per_zone,
    revenue_calendar_rollup,
    trip_cube,
    vendor_scorecard,
    weekday_time_band_demand,
)
from farehouse.plans.reports.trends import zone_month_growth, zone_rolling_demand
from farehouse.plans.star.audit import star_integrity_audit
from farehouse.plans.star.dimensions import (
    dim_data,
    dim_fornitore,
    dim_pagamento,
    dim_taxi,
    dim_tempo_dropoff,
    dim_tempo_pickup,
    dim_zona_dropoff,
    dim_zona_pickup,
)
from farehouse.plans.star.exchange import star_feather_export
from farehouse.plans.star.store import star_build
from farehouse.plans.star.trip_ids import trip_ids_reproducible
from farehouse.plans.star.zone_history import zone_name_history
from farehouse.plans.warehouse import feed_lines_to_marts, feeds_to_marts
from farehouse.streaming.busy_spells import stream_zone_busy_spells
from farehouse.streaming.duplicates import stream_duplicate_removal
from farehouse.streaming.refunds import stream_refund_matching
from farehouse.streaming.routing import stream_etl_routing
from farehouse.streaming.star_load import stream_star_load
from farehouse.streaming.zone_demand import stream_zone_demand

__all__ = [
    "etl_clean_trips",
    "etl_csv_files",
    "star_build",
    "marts_batch",
    "marts_batch_left",
    "dm6_month_color_payment_zone",
    "dm6_month_color_payment_zone_left",
    "feeds_to_marts",
    "mart_scaling_benchmark",
    "dim_data",
    "dim_zona_pickup",
    "dim_zona_dropoff",
    "dim_tempo_pickup",
    "dim_tempo_dropoff",
    "dim_taxi",
    "dim_pagamento",
    "dim_fornitore",
    "trip_ids_reproducible",
    "star_integrity_audit",
    "dm1_trips_per_month",
    "dm2_mean_total_per_zone",
    "dm3_mean_minutes_per_color",
    "dm4_mean_tip_per_payment",
    "dm5_trips_per_dropoff_borough",
    "dm1_trips_per_month_left",
    "dm2_mean_total_per_zone_left",
    "dm3_mean_minutes_per_color_left",
    "dm4_mean_tip_per_payment_left",
    "dm5_trips_per_dropoff_borough_left",
    "green_csv_read",
    "yellow_csv_read",
    "csv_quarantine",
    "csv_type_inference",
    "handoff_csv_read",
    "calendar_attributes",
    "overnight_duration_repair",
    "declared_length_overflow",
    "etl_row_accounting",
    "feed_column_profile",
    "calendar_conflicts",
    "zone_lookup_audit",
    "borough_repair",
    "zone_from_coordinates",
    "fare_total_mismatch",
    "refund_netting",
    "duplicate_trip_removal",
    "late_arrival_report",
    "star_incremental_load",
    "fact_month_reload",
    "mart_incremental_refresh",
    "trip_restatement_upsert",
    "zone_name_history",
    "stream_etl_routing",
    "stream_star_load",
    "stream_zone_demand",
    "stream_duplicate_removal",
    "stream_zone_busy_spells",
    "stream_refund_matching",
    "revenue_calendar_rollup",
    "trip_cube",
    "weekday_time_band_demand",
    "borough_flow_matrix",
    "top_routes_per_month",
    "vendor_scorecard",
    "payment_mix_per_zone",
    "zone_month_growth",
    "zone_rolling_demand",
    "route_duration_percentiles",
    "route_fare_outliers",
    "peak_concurrent_trips",
    "zone_hourly_net_flow",
    "shareable_trips",
    "dropoff_to_next_pickup",
    "zone_flow_rank",
    "zone_fastest_paths",
    "zone_communities",
    "near_duplicate_trip_groups",
    "approx_distinct_routes",
    "approx_amount_quantiles",
    "approx_busiest_routes",
    "sampled_zone_mart",
    "fare_tariff_fit",
    "trip_duration_model",
    "tip_likelihood_model",
    "trip_type_imputation",
    "zone_demand_forecast",
    "pickup_hotspots",
    "zone_profile_clusters",
    "trip_anomaly_scores",
    "feed_lines_to_marts",
    "star_feather_export",
    "mart_variant_gap",
    "overnight_bias_per_color",
    "star_compaction",
    "mart_revision_report",
    "feed_file_audit",
    "feed_volume_monitor",
    "field_drift_report",
    "revenue_reconciliation",
    "marts_after_each_delivery",
    "delivery_change_set",
    "grown_star_publish",
    "repaired_trips_to_marts",
    "star_rollback",
]
