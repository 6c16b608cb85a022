"""A small hand-built farm registry and reading set with known results.

The rows are made up for the tests. They cover the cleaning rules (first
row wins before validation, the sensor recode, the year repair, padded and
unpadded times), the alert rule (a streak across a month end, a missing day
splitting a run, thresholds exactly at 30 and 20) and the silent loss of
readings whose farm is unknown or has no region.
"""

from __future__ import annotations

FARM_ROWS = [
    # farm_id, region, crop_type, area_hectares, owner_name, start_date
    ("A", "North", "Wheat", 10, "Owner 1", "2020-01-01"),
    ("B", "South", "Oats", 20, "Owner 2", "2020-01-02"),
    ("C", None, "Rye", 30, "Owner 3", "2020-01-03"),
    ("A", "South", "Peas", 99, "Owner 4", "2021-01-01"),
    ("D", "North", "Barley", 40, "Owner 5", "2020-01-04"),
]

READING_ROWS = [
    # reading_id, farm_id, sensor_type, reading_value, reading_ts
    ("1", "A", "SoilMoisture", "20", "30/06/2023 08:00"),
    ("2", "A", "SoilM", "24", "30/06/2023 20:00"),
    ("3", "A", "SoilMoisture", "21.5", "01/07/20023 08:00"),
    ("4", "A", "SoilMoisture", "23.16", " 2/7/2023 8:05 "),
    ("4", "A", "SoilMoisture", "99", "02/07/2023 09:00"),
    ("5", "A", "SoilMoisture", "30", "03/07/2023 08:00"),
    ("6", "B", "SoilMoisture", "10", "01/07/2023 08:00"),
    ("7", "B", "SoilMoisture", "12", "02/07/2023 08:00"),
    ("8", "B", "SoilMoisture", "14", "03/07/2023 08:00"),
    ("9", "B", "SoilMoisture", "11", "05/07/2023 08:00"),
    ("10", "B", "SoilMoisture", "11", "06/07/2023 08:00"),
    ("11", "B", "SoilMoisture", "abc", "04/07/2023 08:00"),
    ("11", "B", "SoilMoisture", "11", "04/07/2023 09:00"),
    ("12", "B", "NA", "", "31/02/2023 08:00"),
    ("13", "C", "SoilMoisture", "5", "01/07/2023 08:00"),
    ("14", "Z", "SoilMoisture", "5", "01/07/2023 08:00"),
    ("15", "A", "Temperature", "15", "01/07/2023 08:00"),
    ("16", "A", "Temperature", "17", "01/07/2023 14:00"),
    ("17", "B", "Temperature", "22", "01/07/2023 08:00"),
    ("18", "A", "Humidity", "70", "01/07/2023 08:00"),
    ("19", "D", "SoilMoisture", "20", "01/07/2023 08:00"),
    ("20", "D", "SoilMoisture", "20", "02/07/2023 08:00"),
    ("21", "D", "SoilMoisture", "20", "03/07/2023 08:00"),
    ("22", "D", "SoilMoisture", "29.996", "04/07/2023 08:00"),
]

FARMS_SCHEMA = (
    "farm_id string, region string, crop_type string, area_hectares bigint, owner_name string, "
    "start_date string, src_file string, src_line bigint"
)
READINGS_SCHEMA = (
    "reading_id string, farm_id string, sensor_type string, reading_value string, "
    "reading_ts string, src_file string, src_line bigint, ingested_at timestamp_ntz"
)


def farms_df(spark, rows=FARM_ROWS, src_file="registry.csv"):
    data = [(*r, src_file, i + 2) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, FARMS_SCHEMA)


def readings_df(spark, rows=READING_ROWS, src_file="readings.csv"):
    import datetime

    arrived = datetime.datetime(2023, 7, 10, 0, 0)
    data = [(*r, src_file, i + 2, arrived) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, READINGS_SCHEMA)


def write_tables(spark, folder, farm_rows=FARM_ROWS, reading_rows=READING_ROWS):
    """Writes the fixture as the raw Parquet tables a job reads."""
    farms_df(spark, farm_rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/farms.parquet")
    readings_df(spark, reading_rows).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/sensor_readings.parquet"
    )
    manifest = spark.createDataFrame(
        [
            ("registry.csv", "farms", ["farm_id", "region", "crop_type", "area_hectares",
                                       "owner_name", "start_date"]),
            ("readings.csv", "sensor_readings", ["reading_id", "farm_id", "sensor_type",
                                                 "reading_value", "reading_ts"]),
        ],
        "file_name string, dataset string, header array<string>",
    ).selectExpr(
        "file_name", "dataset", "timestamp_ntz'2023-07-10 00:00:00' AS landed_at", "header",
        "CAST(100 AS BIGINT) AS byte_size",
    )
    manifest.write.mode("overwrite").parquet(f"{folder}/landing_files.parquet")
    return folder
