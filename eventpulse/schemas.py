"""Column layouts of the news-event feed and of the summary tables.

Every feed field arrives as text; parsing happens in :mod:`eventpulse.functions.parse`
so that one dirty value never fails a whole scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 fields of a historical archive line, in file order.
ARCHIVE_FIELDS = [
    "GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate",
    "Actor1Code", "Actor1Name", "Actor1CountryCode", "Actor1KnownGroupCode",
    "Actor1EthnicCode", "Actor1Religion1Code", "Actor1Religion2Code",
    "Actor1Type1Code", "Actor1Type2Code", "Actor1Type3Code",
    "Actor2Code", "Actor2Name", "Actor2CountryCode", "Actor2KnownGroupCode",
    "Actor2EthnicCode", "Actor2Religion1Code", "Actor2Religion2Code",
    "Actor2Type1Code", "Actor2Type2Code", "Actor2Type3Code",
    "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
    "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone",
    "Actor1Geo_Type", "Actor1Geo_FullName", "Actor1Geo_CountryCode",
    "Actor1Geo_ADM1Code", "Actor1Geo_Lat", "Actor1Geo_Long", "Actor1Geo_FeatureID",
    "Actor2Geo_Type", "Actor2Geo_FullName", "Actor2Geo_CountryCode",
    "Actor2Geo_ADM1Code", "Actor2Geo_Lat", "Actor2Geo_Long", "Actor2Geo_FeatureID",
    "ActionGeo_Type", "ActionGeo_FullName", "ActionGeo_CountryCode",
    "ActionGeo_ADM1Code", "ActionGeo_Lat", "ActionGeo_Long", "ActionGeo_FeatureID",
    "DATEADDED", "SOURCEURL",
]

# The 61 fields of a 15-minute update line: the archive fields plus three unused
# gap columns, gap_1 after Actor1Geo_ADM1Code, gap_2 after Actor2Geo_CountryCode and
# gap_3 after ActionGeo_ADM1Code.
UPDATE_FIELDS = (
    ARCHIVE_FIELDS[:39] + ["gap_1"]
    + ARCHIVE_FIELDS[39:45] + ["gap_2"]
    + ARCHIVE_FIELDS[45:53] + ["gap_3"]
    + ARCHIVE_FIELDS[53:]
)

assert len(ARCHIVE_FIELDS) == 58 and len(UPDATE_FIELDS) == 61


def text_schema(fields: list[str]) -> T.StructType:
    """All-string schema for a headerless text layout."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


ARCHIVE_SCHEMA = text_schema(ARCHIVE_FIELDS)
UPDATE_SCHEMA = text_schema(UPDATE_FIELDS)

# Parsed update rows as they sit in the raw table: the 61 fields, the file they came
# from and when that file landed.
UPDATE_ROW_SCHEMA = T.StructType(
    UPDATE_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

SUMMARY_KEYS = ["action_state", "year", "month_year", "actor_type"]

# Sums are kept as exact decimals in storage; reports cast them to double at the end.
NORM_TYPE = SUM_TYPE = T.DecimalType(38, 12)

SUMMARY_SCHEMA = T.StructType([
    T.StructField("action_state", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month_year", T.IntegerType(), True),
    T.StructField("actor_type", T.StringType(), True),
    T.StructField("events_count", T.LongType(), True),
    T.StructField("norm_scale", SUM_TYPE, True),
])
