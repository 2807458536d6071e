"""Declarative description of the eight raw racing datasets and their loads.

One :class:`Dataset` says how a raw drop is read (schema), how it is shaped
into its processed table (renames, dropped columns, lineage columns) and how
it is stored (full replace for dimensions, keyed upsert for facts).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

#: Drop folders in date order: the cutover with all history, then weekly drops.
DROP_DATES = ("2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11", "2021-04-18")
LAST_DROP = DROP_DATES[-1]


_SIMPLE_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(), "DATE": T.DateType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE"`` with simple column types."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


DRIVER_NAME = T.StructType(
    [T.StructField("forename", T.StringType()), T.StructField("surname", T.StringType())]
)

#: Columns every landed raw row carries besides its data columns.
LANDING_COLUMNS = ("file_date", "landed_at")


@dataclass(frozen=True)
class Dataset:
    """A raw dataset and the processed table loaded from it."""

    name: str                      # processed table name
    raw_name: str                  # landed raw table name
    data_schema: T.StructType      # raw data columns, without landing columns
    renames: dict[str, str]        # raw name -> processed name
    dropped: tuple[str, ...]       # raw columns left out of the processed table
    with_file_date: bool           # whether the processed table keeps file_date
    merge_keys: tuple[str, ...] = ()   # empty for fully replaced dimensions
    partition_by: str | None = None    # processed partition column, if any
    columns: tuple[str, ...] = field(default=())  # processed column order

    @property
    def is_fact(self) -> bool:
        return bool(self.merge_keys)

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType(
            list(self.data_schema.fields)
            + [T.StructField("file_date", T.StringType()), T.StructField("landed_at", T.TimestampType())]
        )


CIRCUITS = Dataset(
    name="circuits",
    raw_name="raw_circuits",
    data_schema=_schema(
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
    with_file_date=True,
    columns=("circuit_id", "circuit_ref", "name", "location", "country", "latitude", "longitude",
             "altitude", "data_source", "file_date", "ingestion_date"),
)

RACES = Dataset(
    name="races",
    raw_name="raw_races",
    data_schema=_schema(
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("url", "date", "time"),
    with_file_date=True,
    partition_by="race_year",
    columns=("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp",
             "ingestion_date", "data_source", "file_date"),
)

CONSTRUCTORS = Dataset(
    name="constructors",
    raw_name="raw_constructors",
    data_schema=_schema(
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
    ),
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
    with_file_date=True,
    columns=("constructor_id", "constructor_ref", "name", "nationality", "ingestion_date",
             "data_source", "file_date"),
)

DRIVERS = Dataset(
    name="drivers",
    raw_name="raw_drivers",
    data_schema=T.StructType(
        [
            T.StructField("driverId", T.LongType()),
            T.StructField("driverRef", T.StringType()),
            T.StructField("number", T.IntegerType()),
            T.StructField("code", T.StringType()),
            T.StructField("name", DRIVER_NAME),
            T.StructField("dob", T.DateType()),
            T.StructField("nationality", T.StringType()),
            T.StructField("url", T.StringType()),
        ]
    ),
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    with_file_date=True,
    columns=("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality",
             "ingestion_date", "data_source", "file_date"),
)

RESULTS = Dataset(
    name="results",
    raw_name="raw_results",
    data_schema=_schema(
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId BIGINT"
    ),
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    dropped=("statusId",),
    with_file_date=True,
    merge_keys=("result_id", "race_id"),
    partition_by="race_id",
    columns=("result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
             "position_text", "position_order", "points", "laps", "time", "milliseconds",
             "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed", "ingestion_date",
             "data_source", "file_date"),
)

PIT_STOPS = Dataset(
    name="pit_stops",
    raw_name="raw_pit_stops",
    data_schema=_schema(
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT"
    ),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    dropped=(),
    with_file_date=False,
    merge_keys=("race_id", "driver_id", "stop"),
    partition_by="race_id",
    columns=("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
             "ingestion_date", "data_source"),
)

LAP_TIMES = Dataset(
    name="lap_times",
    raw_name="raw_lap_times",
    data_schema=_schema(
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    ),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    dropped=(),
    with_file_date=False,
    merge_keys=("race_id", "driver_id", "lap"),
    partition_by="race_id",
    columns=("race_id", "driver_id", "lap", "position", "time", "milliseconds",
             "ingestion_date", "data_source"),
)

QUALIFYING = Dataset(
    name="qualifying",
    raw_name="raw_qualifying",
    data_schema=_schema(
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    dropped=(),
    with_file_date=False,
    merge_keys=("qualify_id", "race_id"),
    partition_by="race_id",
    columns=("qualify_id", "race_id", "driver_id", "constructor_id", "number", "position", "q1",
             "q2", "q3", "ingestion_date", "data_source"),
)

#: Load order of one drop: dimensions first, then facts.
ALL_DATASETS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
BY_NAME = {d.name: d for d in ALL_DATASETS}
BY_RAW_NAME = {d.raw_name: d for d in ALL_DATASETS}
