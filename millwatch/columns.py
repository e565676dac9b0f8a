"""Column names and column groups for plant measurements."""

IRON_COL = "pct_iron_concentrate"
SILICA_COL = "pct_silica_concentrate"
PH_COL = "ore_pulp_ph"
DENSITY_COL = "ore_pulp_density"
AMINA_COL = "amina_flow"

_FLOTATION_COLUMNS = range(1, 8)

# Maps the headers in plant CSV exports to canonical column names.
CSV_HEADER_TO_COLUMN = {
    "date": "ts",
    "% Iron Feed": "pct_iron_feed",
    "% Silica Feed": "pct_silica_feed",
    "Starch Flow": "starch_flow",
    "Amina Flow": "amina_flow",
    "Ore Pulp Flow": "ore_pulp_flow",
    "Ore Pulp pH": "ore_pulp_ph",
    "Ore Pulp Density": "ore_pulp_density",
    **{
        f"Flotation Column {n:02d} Air Flow": f"flot_col_{n:02d}_air_flow"
        for n in _FLOTATION_COLUMNS
    },
    **{
        f"Flotation Column {n:02d} Level": f"flot_col_{n:02d}_level"
        for n in _FLOTATION_COLUMNS
    },
    "% Iron Concentrate": "pct_iron_concentrate",
    "% Silica Concentrate": "pct_silica_concentrate",
}

MEASURES = tuple(name for name in CSV_HEADER_TO_COLUMN.values() if name != "ts")
FEEDS = ("pct_iron_feed", "pct_silica_feed")
TARGETS = (IRON_COL, SILICA_COL)
SENSORS = tuple(name for name in MEASURES if name not in FEEDS + TARGETS)
KEY_SENSORS = ("starch_flow", AMINA_COL, PH_COL, DENSITY_COL)
INPUTS = SENSORS + FEEDS

READING_KEYS = ("reading_id", "circuit_id", "ts")

# For each target, the prediction service's output column and the lab-measured ground truth column.
PREDICTED_COLUMNS = {IRON_COL: "predicted_pct_iron", SILICA_COL: "predicted_pct_silica"}
ACTUAL_COLUMNS = {IRON_COL: "actual_pct_iron", SILICA_COL: "actual_pct_silica"}
