"""Field names and schemas shared by every job."""

from pyspark.sql import types as T

# The eight numeric counters of a stat record, in the order the consumer cleans them.
COUNTERS = ("assists", "damage_received", "headshots", "traded",
            "kills", "matches", "deaths", "damage")

# The ten CSV export columns, by position.
CSV_COLUMNS = ("player", "assists", "damage_received", "headshots", "tier",
               "traded", "kills", "matches", "deaths", "damage")

# Members of a stats message that have a declared meaning; every other member is "extra".
KNOWN_MEMBERS = CSV_COLUMNS + ("timestamp",)

# Metrics of the guarded (deployed consumer) profile, in output order.
GUARDED_METRICS = ("kd_ratio", "headshot_percentage", "damage_per_kill",
                   "survival_rate", "impact_score")

# The columns of a Kafka source row (and of the file stand-in for a topic).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_ID = ("topic", "partition", "offset")

# Output columns of the streaming job's enriched record.
ENRICHED_COLUMNS = ("player", "kills", "deaths", "assists", "headshots", "damage",
                    "damage_received", "tier", "matches", "traded",
                    "kd_ratio", "damage_per_kill", "headshot_percentage", "processing_time")
