"""Row-wise transforms and lookup joins that turn flight observations into emission records.

No operator here shuffles the flights: lookups are small dimensions joined
by broadcast hash joins (behind a row-count check), and everything else is a
per-row column expression, so tables and streams share the same code.
"""

from contrail.operators.routes import filter_routes, project_routes, route_present, with_airport_codes
from contrail.operators.enrich import (
    estimate_emissions,
    with_airports,
    with_corrected_distance,
    with_distance,
    with_emission_status,
    with_emissions,
    with_fuel_profile,
)
from contrail.operators.log_lines import to_log_lines

__all__ = [
    "filter_routes",
    "project_routes",
    "route_present",
    "with_airport_codes",
    "estimate_emissions",
    "with_airports",
    "with_corrected_distance",
    "with_distance",
    "with_emission_status",
    "with_emissions",
    "with_fuel_profile",
    "to_log_lines",
]
