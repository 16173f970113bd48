"""Declared schemas of the topic envelope and the typed inventory tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Every topic record, as a topic consumer sees it.
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Columns that name one record of a topic.
RECORD_ID = ["topic", "partition", "offset"]

PORT = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("privatePort", T.DoubleType()),
        T.StructField("publicPort", T.DoubleType()),
        T.StructField("type", T.StringType()),
    ]
)

NETWORK_ENDPOINT = T.StructType(
    [
        T.StructField("networkID", T.StringType()),
        T.StructField("endpointId", T.StringType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("ipAddress", T.StringType()),
        T.StructField("ipPrefixLen", T.DoubleType()),
        T.StructField("ipV6Gateway", T.StringType()),
        T.StructField("globalIPv6Address", T.StringType()),
        T.StructField("globalIPv6PrefixLen", T.DoubleType()),
        T.StructField("macAddress", T.StringType()),
    ]
)

MOUNT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("rw", T.BooleanType()),
        T.StructField("propagation", T.StringType()),
        T.StructField("driver", T.StringType()),
    ]
)

# The container as declared for the container table; key (macaddress, id).
CONTAINER = T.StructType(
    [
        T.StructField("command", T.StringType()),
        T.StructField("created", T.DoubleType()),
        T.StructField("id", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("imageId", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType())),
        T.StructField("ports", T.ArrayType(PORT)),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("hostConfig", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "networkSettings",
            T.MapType(T.StringType(), T.MapType(T.StringType(), NETWORK_ENDPOINT)),
        ),
        T.StructField("mounts", T.ArrayType(MOUNT)),
        T.StructField("macaddress", T.StringType()),
    ]
)

ATTACHED_CONTAINER = T.StructType(
    [
        T.StructField("endpointId", T.StringType()),
        T.StructField("macAddress", T.StringType()),
        T.StructField("ipv4Address", T.StringType()),
        T.StructField("ipv6Address", T.StringType()),
    ]
)

IPAM = T.StructType(
    [
        T.StructField("driver", T.StringType()),
        T.StructField("config", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("options", T.MapType(T.StringType(), T.StringType())),
    ]
)

# The network as declared for the network table; key (macaddress, id).
NETWORK = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("name", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("enableIPv6", T.BooleanType()),
        T.StructField("internal", T.BooleanType()),
        T.StructField("ipam", IPAM),
        T.StructField("containers", T.MapType(T.StringType(), ATTACHED_CONTAINER)),
        T.StructField("options", T.MapType(T.StringType(), T.StringType())),
        T.StructField("attachable", T.BooleanType()),
        T.StructField("macaddress", T.StringType()),
    ]
)
