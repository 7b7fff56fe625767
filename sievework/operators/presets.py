"""The shipped dataset descriptions: vehicles v1 and crashes v1."""

from __future__ import annotations

from sievework.operators.contract import DATE, INTEGER, TEXT, TIME, Contract, ContractField
from sievework.operators.quality import (
    DISCARD,
    Rule,
    not_null_rule,
    required_keys_rule,
    year_range_rule,
)

VEHICLES = Contract(
    "vehicles",
    "v1",
    (
        ContractField("UNIQUE_ID", "unique_id", INTEGER),
        ContractField("COLLISION_ID", "collision_id", TEXT),
        ContractField("VEHICLE_TYPE", "vehicle_type", TEXT),
        ContractField("VEHICLE_MAKE", "vehicle_make", TEXT),
        ContractField("VEHICLE_YEAR", "vehicle_year", INTEGER),
    ),
)

VEHICLE_RULES: tuple[Rule, ...] = (
    year_range_rule("vehicle_year", "invalid_vehicle_year_range", "No_vehicle_year"),
    required_keys_rule(("unique_id", "collision_id"), "discard_missing_id", DISCARD),
)

CRASHES = Contract(
    "crashes",
    "v1",
    (
        ContractField("COLLISION_ID", "collision_id", INTEGER),
        ContractField("CRASH_DATE", "crash_date", DATE),
        ContractField("CRASH_TIME", "crash_time", TIME),
        ContractField("BOROUGH", "borough", TEXT),
    ),
)

CRASH_RULES: tuple[Rule, ...] = (
    not_null_rule("crash_date", "invalid_crash_date"),
    not_null_rule("crash_time", "invalid_crash_time"),
    required_keys_rule(("collision_id",), "discard_missing_id", DISCARD),
)

PRESETS = {
    ("vehicles", "v1"): (VEHICLES, VEHICLE_RULES),
    ("crashes", "v1"): (CRASHES, CRASH_RULES),
}
