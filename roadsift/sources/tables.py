"""Declared schemas of the accident exports and readers that enforce them.

Keys are always text: an accident key such as ``201901E100000107`` looks like a number in
exponent form, so letting a reader infer types would silently turn keys into doubles.
"""

from __future__ import annotations

import csv
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_I, _S, _D = IntegerType(), StringType(), DoubleType()

ACCIDENTS_SCHEMA = _schema(
    ("Accident_Index", _S), ("Longitude", _D), ("Latitude", _D), ("Police_Force", _I),
    ("Accident_Severity", _I), ("Number_of_Vehicles", _I), ("Number_of_Casualties", _I),
    ("Date", _S), ("Day_of_Week", _I), ("Time", _S), ("Local_Authority_District", _I),
    ("Local_Authority_Highway", _S), ("First_Road_Class", _I), ("First_Road_Number", _I),
    ("Road_Type", _I), ("Speed_limit", _I), ("Junction_Detail", _I), ("Junction_Control", _I),
    ("Second_Road_Class", _I), ("Light_Conditions", _I), ("Weather_Conditions", _I),
    ("Road_Surface_Conditions", _I), ("Urban_or_Rural_Area", _I),
    ("Did_Police_Officer_Attend_Scene_of_Accident", _I), ("LSOA_of_Accident_Location", _S),
    ("loaded_at", TimestampNTZType()),
)

VEHICLES_SCHEMA = _schema(
    ("Accident_Index", _S), ("Vehicle_Reference", _I), ("Vehicle_Type", _I),
    ("Towing_and_Articulation", _I), ("Vehicle_Manoeuvre", _I), ("Junction_Location", _I),
    ("Skidding_and_Overturning", _I), ("Hit_Object_in_Carriageway", _I),
    ("Vehicle_Leaving_Carriageway", _I), ("Hit_Object_off_Carriageway", _I),
    ("First_Point_of_Impact", _I), ("Sex_of_Driver", _I), ("Age_of_Driver", _I),
    ("Age_Band_of_Driver", _I), ("Engine_Capacity_CC", _I), ("Propulsion_Code", _I),
    ("Age_of_Vehicle", _I), ("make", _S), ("model", _S),
)

CASUALTIES_SCHEMA = _schema(
    ("Accident_Index", _S), ("Vehicle_Reference", _I), ("Casualty_Reference", _I),
    ("Casualty_Class", _I), ("Sex_of_Casualty", _I), ("Age_of_Casualty", _I),
    ("Age_Band_of_Casualty", _I), ("Casualty_Severity", _I), ("Pedestrian_Location", _I),
    ("Pedestrian_Movement", _I), ("Car_Passenger", _I), ("Casualty_Type", _I),
    ("Casualty_Home_Area_Type", _I),
)

CODE_LABELS_SCHEMA = _schema(("field_name", _S), ("code", _I), ("label", _S))

# Column names as the published CSV files spell them.
ORIGINAL_NAMES = {
    "1st_Road_Class": "First_Road_Class", "1st_Road_Number": "First_Road_Number",
    "2nd_Road_Class": "Second_Road_Class", "Local_Authority_(Highway)": "Local_Authority_Highway",
    "Local_Authority_(District)": "Local_Authority_District",
}

EXPORT_SCHEMAS = {
    "accidents": ACCIDENTS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "casualties": CASUALTIES_SCHEMA,
    "code_labels": CODE_LABELS_SCHEMA,
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet`` with its declared schema.

    Declaring the schema keeps keys as text and lets Catalyst prune columns and push filters
    into the Parquet scan without a schema-inference pass.
    """
    reader = spark.read
    if name in EXPORT_SCHEMAS:
        reader = reader.schema(EXPORT_SCHEMAS[name])
    return reader.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def load_exports(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """The three exports, keyed ``accidents``, ``vehicles``, ``casualties``."""
    return {name: read_table(spark, base_path, name)
            for name in ("accidents", "vehicles", "casualties")}


def _headers(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The column names and files of each way in which the CSV files under ``path`` begin."""
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line")).where("start = 0 AND trim(value) != ''")
    first = lines.groupBy("file").agg(F.min_by("value", "line").alias("value"))
    # An odd number of quotes: a name holds a line break, and the rest of it may differ between files.
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    found = []
    for r in first.groupBy("value", F.when(quotes % 2 == 1, F.col("file"))).agg(
            F.collect_list("file").alias("files")).collect():
        names = _csv(spark).csv(path).where(F.col("_metadata.file_path") == r.files[0]).first() \
            if r.value.count('"') % 2 else next(csv.reader([r.value]))
        found.append(([(n or "").strip("\ufeff ") for n in names], r.files))
    return found


def _csv(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("multiLine", "true").option("escape", '"')


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV exports with header rows, matching columns by name in every file.

    ``path`` is a file, a folder of files or a pattern. The files may list their columns in different orders,
    and some may lack columns or have others. Returns the columns of ``schema``, null where a file lacks one,
    and ``unreadable``: the texts that do not fit their column's type, by column name, or null. An empty field
    is null; other text stays as it is, line breaks included.

    The files' first lines are gathered first. Then all files with the same header are read in one go.
    """
    names = [f.name for f in schema.fields]
    texts = spark.createDataFrame([], StructType([StructField(n, StringType()) for n in names]))
    for header, files in _headers(spark, path):
        ours = [ORIGINAL_NAMES.get(h, h) for h in header]
        fields = StructType([StructField(f"c{i}", StringType()) for i in range(len(header))])
        rows = _csv(spark).option("header", "true").schema(fields).csv(path).where(
            F.col("_metadata.file_path").isin(files))
        texts = texts.unionByName(rows.select(*[
            (F.col(f"c{ours.index(n)}") if n in ours else F.lit(None).cast("string")).alias(n) for n in names]))
    raw = {n: F.nullif(F.col(n), F.lit("")) for n in names}
    values = {f.name: raw[f.name].try_cast(f.dataType) for f in schema.fields}
    bad = {n: raw[n].isNotNull() & values[n].isNull() for n in names if schema[n].dataType != StringType()}
    misfits = F.map_from_entries(F.array_compact(F.array(*[
        F.when(b, F.struct(F.lit(n).alias("column"), raw[n].alias("text"))) for n, b in bad.items()])))
    # Nearly all rows fit, so the map is only built for those that do not.
    return texts.select(*[v.alias(n) for n, v in values.items()], F.when(
        reduce(or_, bad.values(), F.lit(False)), misfits).alias("unreadable"))
