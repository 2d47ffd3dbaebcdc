"""Constants of the emission model, the log format and the message topics."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EmissionFactors:
    """Parameters of the per-passenger CO2 estimate.

    co2_per_pax = co2_per_kg_fuel * corrected_km * fuel_kg_per_km / 1000
                  * passenger_share / (seats * load_factor)

    The distance correction adds ``short_add_km`` below ``short_limit_km``,
    ``medium_add_km`` below ``medium_limit_km`` and ``long_add_km`` otherwise.
    """

    # kg of CO2 released per kg of jet fuel burnt
    co2_per_kg_fuel: float = 3.16
    # share of the fuel attributed to passengers rather than freight
    passenger_share: float = 0.85
    # share of seats that are occupied
    load_factor: float = 0.80
    # route-length correction tiers, in km
    short_limit_km: int = 550
    short_add_km: int = 50
    medium_limit_km: int = 5500
    medium_add_km: int = 100
    long_add_km: int = 125


DEFAULT_FACTORS = EmissionFactors()

# A degree of great circle is 60 nautical miles; a nautical mile is 1.852 km.
NAUTICAL_MILES_PER_DEGREE = 60.0
KM_PER_NAUTICAL_MILE = 1.852

# Report distance bands, in km: local <= 700 < medium <= 3000 < large.
LOCAL_BAND_MAX_KM = 700
MEDIUM_BAND_MAX_KM = 3000

# The emission log's sixteen header names, in file order.
LOG_HEADER_NAMES = (
    "CallSign", "OperatedBy", "OperatedByICAO", "AirlineCountry", "From", "To",
    "Distance", "AircraftType", "AircraftManufacturer", "NumberOfEngines",
    "AircraftYear", "FromCountry", "ToCountry", "CO2PerPax", "CO2FlightTotal",
    "FlightSeats",
)
LOG_HEADER = ";".join(LOG_HEADER_NAMES)

# Topics of the position feed and of the emission log, and the default message key.
FLIGHT_TOPIC = "flightsRealTime"
EMISSION_TOPIC = "logFlightData"
DEFAULT_MESSAGE_KEY = "raw"

# The in-band marker that ends a batch of position messages.
END_MARKER = "EOF"

# Default micro-batch interval of the enrichment stream.
DEFAULT_TRIGGER = "95 seconds"

# Largest lookup that is shipped whole to every task, in rows and in data bytes.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
