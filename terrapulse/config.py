"""Rules, column lists and constant labels shared by every job.

Everything here is plain data: the thresholds of the alert rule, the
columns each raw source must carry, the text tokens that mean "missing",
and the fixed labels written into lineage and the quality report.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AlertRules:
    """Thresholds of the low soil moisture alert.

    low: a day is dry when its rounded mean moisture is strictly below this.
    days: a run of consecutive dry days raises an alert when at least this long.
    critical: an alert is CRITICAL when its unrounded mean is below this.
    """

    low: float = 30.0
    days: int = 3
    critical: float = 20.0


DEFAULT_RULES = AlertRules()

# Cell texts that count as missing values, matched exactly (case-sensitive,
# untrimmed). These are the default missing-value tokens of a pandas CSV read.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Data columns of each source, in their documented order.
FARM_COLUMNS = ("farm_id", "region", "crop_type", "area_hectares", "owner_name", "start_date")
READING_COLUMNS = ("reading_id", "farm_id", "sensor_type", "reading_value", "reading_ts")

# Columns that give a raw line its place in the landed files.
POSITION_COLUMNS = ("src_file", "src_line")

# Source names as recorded in lineage and the run summary.
FARMS_SOURCE_NAME = "farms.csv"
READINGS_SOURCE_NAME = "sensor_readings.csv"

# Whole-value recode of sensor type labels: the truncated soil label.
SENSOR_TYPE_RECODE = {"SoilM": "SoilMoisture"}

SOIL_MOISTURE = "SoilMoisture"
TEMPERATURE = "Temperature"
HUMIDITY = "Humidity"

# Substring repair of a known year typo in reading times.
YEAR_TYPO = ("20023", "2023")

PIPELINE_NAME = "terrapulse"
PIPELINE_VERSION = "1.0.0"

# Ordered step labels recorded in lineage.
TRANSFORMATION_STEPS = (
    "Data Cleaning and Standardization",
    "Daily aggregation by farm and sensor type",
    "Low moisture alert detection",
)

# Constant notes of the quality report.
TIMESTAMP_STANDARDIZATION_NOTE = "Completed"
SENSOR_TYPE_FIXES_NOTE = "SoilM -> SoilMoisture"

# Grid of the alert threshold sweep.
SWEEP_LOW_THRESHOLDS = (25.0, 30.0, 35.0)
SWEEP_MIN_DAYS = (2, 3, 4, 5)
