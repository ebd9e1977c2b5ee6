"""Constants shared by the jobs: calendar range, source presets, seeds and widths."""

from __future__ import annotations

import datetime as dt

# Hourly calendar the warehouse ships with: 2020-01-01 00:00 to 2026-12-31 23:00.
CALENDAR_START = dt.datetime(2020, 1, 1, 0, 0)
CALENDAR_END = dt.datetime(2026, 12, 31, 23, 0)

# Files without a time column get synthetic times counted from this instant.
SYNTHETIC_START = dt.datetime(2024, 1, 1, 0, 0)

# The four source systems, in the order the warehouse load registers them.
SOURCE_ORDER = ["AI4I", "SCANIA", "MetroPT3", "Pump"]

# Per source: the registry column holding its natural id, and the equipment
# type and manufacturer given to assets registered by a load.
SOURCE_PRESETS = {
    "AI4I": {"id_column": "ai4i_machine_id", "equipment_type": "CNC_Machine", "manufacturer": "Siemens"},
    "SCANIA": {"id_column": "scania_vehicle_id", "equipment_type": "Truck", "manufacturer": "SCANIA"},
    "MetroPT3": {"id_column": "metropt3_compressor_id", "equipment_type": "AirCompressor",
                 "manufacturer": "Knorr-Bremse"},
    "Pump": {"id_column": "pump_id", "equipment_type": "IndustrialPump", "manufacturer": "Grundfos"},
}

# The milling-machine file comes from a single machine with this natural id.
MILL_MACHINE_ID = "M001"

# Placeholder assets the equipment dimension is seeded with: (source, natural id).
SEED_EQUIPMENT = [("AI4I", "M001"), ("MetroPT3", "COMP_001")]

# Failure-type lookup seed, in key order: code, name, category, severity.
FAILURE_TYPES = [
    ("TWF", "Tool Wear Failure", "Mechanical", 2),
    ("HDF", "Heat Dissipation Failure", "Thermal", 1),
    ("PWF", "Power Failure", "Electrical", 1),
    ("OSF", "Overstrain Failure", "Mechanical", 2),
    ("RNF", "Random Failure", "Unknown", 3),
    ("Air_Leak", "Air Compressor Leak", "Leak", 2),
    ("Pump_Failure", "Pump Malfunction", "Mechanical", 1),
]

# Milling-machine failure modes in priority order: the first true one names
# the failure type of a unified reading.
MILL_MODES = ["twf", "hdf", "pwf", "osf", "rnf"]

# Declared widths (characters) of the warehouse text columns that are checked.
TEXT_WIDTHS = {
    "asset_registry": {
        "ai4i_machine_id": 20, "scania_vehicle_id": 50, "metropt3_compressor_id": 20, "pump_id": 20,
        "equipment_type": 50, "manufacturer": 100, "source_system": 20,
    },
    "mill_readings": {"product_type": 1},
    "unit_incidents": {"failure_kind": 20},
}

# Truck sensor families in file order with their number of histogram bins;
# each bin is one column named sensor_<family>_<bin>.
SENSOR_FAMILIES = [
    ("171", 1), ("666", 1), ("427", 1), ("837", 1), ("167", 10), ("309", 1), ("272", 10),
    ("835", 1), ("370", 1), ("291", 11), ("158", 10), ("100", 1), ("459", 20), ("397", 36),
]

# The fleet load keeps this many sensors of the file order by default.
DEFAULT_SENSOR_LIMIT = 14

# Single-bin truck sensors are cumulative counters.
FLEET_COUNTERS = ["171_0", "666_0", "427_0", "837_0", "309_0", "835_0", "370_0", "100_0"]

# Compressor signal names: raw column -> fact column.
COMPRESSOR_ANALOG = {
    "tp2": "tp2_pressure_bar", "tp3": "tp3_pressure_bar", "h1": "h1_pressure_bar",
    "dv_pressure": "dv_pressure_bar", "reservoirs": "reservoirs_pressure_bar",
    "oil_temperature": "oil_temperature_celsius", "motor_current": "motor_current_amps",
}
COMPRESSOR_DIGITAL = {
    "comp": "comp_signal", "dv_eletric": "dv_electric_signal", "towers": "towers_signal",
    "mpg": "mpg_signal", "lps": "lps_signal", "pressure_switch": "pressure_switch",
    "oil_level": "oil_level_ok", "caudal_impulses": "caudal_impulse",
}

PUMP_MEASURES = ["temperature", "vibration", "pressure", "flow_rate", "rpm", "operational_hours"]
MILL_MEASURES = ["air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm",
                 "tool_wear_min"]


# Truck sensors that are exported as text; all others are doubles.
TEXT_SENSORS = ["459_8"]


def sensor_names() -> list[str]:
    """All 105 truck sensor names (``<family>_<bin>``) in file order."""
    return [f"{family}_{b}" for family, bins in SENSOR_FAMILIES for b in range(bins)]
