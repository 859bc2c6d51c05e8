"""Declared schemas of the inputs and of the conversion mart.

Inputs are read with these schemas instead of inferring them, so a missing
column fails at read time and an empty folder still yields typed DataFrames.
Visit and client ids are unsigned 64-bit values; ``decimal(20,0)`` holds all
of them, including those above the signed 64-bit range.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID_TYPE = T.DecimalType(20, 0)

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("VisitID", ID_TYPE),
        T.StructField("ClientID", ID_TYPE),
        T.StructField("Date", T.DateType()),
        T.StructField("DateTime", T.TimestampNTZType()),
        T.StructField("StartURL", T.StringType()),
        T.StructField("GoalsID", T.ArrayType(T.LongType())),
        T.StructField("LastsignTrafficSource", T.StringType()),
        T.StructField("LastSocialNetwork", T.StringType()),
        T.StructField("LastsignUTMSource", T.StringType()),
        T.StructField("LastsignUTMMedium", T.StringType()),
        T.StructField("LastsignUTMCampaign", T.StringType()),
        T.StructField("LastAdvEngine", T.StringType()),
        T.StructField("PageViews", T.IntegerType()),
        T.StructField("VisitDuration", T.IntegerType()),
    ]
)

HOSTS_SCHEMA = T.StructType(
    [
        T.StructField("Host_type", T.StringType()),
        T.StructField("Region_name", T.StringType()),
        T.StructField("Mrf", T.StringType()),
    ]
)

GOALS_SCHEMA = T.StructType(
    [
        T.StructField("Goal_id", T.LongType()),
        T.StructField("Goal_name", T.StringType()),
    ]
)

CHANNEL_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("traffic", T.StringType()),
        T.StructField("social", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("engine", T.StringType()),
    ]
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("VisitID", ID_TYPE, False),
        T.StructField("Date", T.DateType(), False),
        T.StructField("GoalID", T.LongType(), False),
        T.StructField("sources", T.StringType(), False),
        T.StructField("Region_name", T.StringType(), False),
        T.StructField("Host_type", T.StringType(), False),
        T.StructField("Mrf", T.StringType(), False),
        T.StructField("Goal_name", T.StringType(), False),
    ]
)

MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]

# Partition column of the stored mart: year * 100 + month of Date.
MONTH_COLUMN = "month"

# When a record was delivered. Rows that a delivery brought into the mart keep it.
DELIVERY_COLUMN = "DeliveredAt"

STORED_MART_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in MART_SCHEMA.fields]
    + [T.StructField(DELIVERY_COLUMN, T.TimestampNTZType(), True), T.StructField(MONTH_COLUMN, T.IntegerType(), True)]
)

VISIT_FEED_SCHEMA = T.StructType([*VISITS_SCHEMA.fields, T.StructField(DELIVERY_COLUMN, T.TimestampNTZType())])

# Conversion goals the mart tracks; every other goal id is dropped from a
# visit's goal list before it is expanded into rows.
TRACKED_GOALS = (61240537, 61240611, 248900155, 248901372)

# Rule columns of channel_rules and the visit column each one tests.
RULE_COLUMNS = {
    "traffic": "LastsignTrafficSource",
    "social": "LastSocialNetwork",
    "source": "LastsignUTMSource",
    "medium": "LastsignUTMMedium",
    "engine": "LastAdvEngine",
}
