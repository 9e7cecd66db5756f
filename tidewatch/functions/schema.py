"""The fixed flow record and the model's feature order."""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 fields of a landed flow, in record order, with their Spark types.
FLOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("flow_id", T.LongType()), ("source_port", T.IntegerType()),
    ("destination_port", T.IntegerType()), ("dur", T.DoubleType()), ("sbytes", T.DoubleType()),
    ("dbytes", T.DoubleType()), ("sttl", T.IntegerType()), ("dttl", T.IntegerType()),
    ("sloss", T.IntegerType()), ("dloss", T.IntegerType()), ("sload", T.DoubleType()),
    ("dload", T.DoubleType()), ("spkts", T.IntegerType()), ("dpkts", T.IntegerType()),
    ("swin", T.IntegerType()), ("dwin", T.IntegerType()), ("stcpb", T.LongType()),
    ("dtcpb", T.LongType()), ("smeansz", T.IntegerType()), ("dmeansz", T.IntegerType()),
    ("trans_depth", T.IntegerType()), ("res_bdy_len", T.IntegerType()), ("sjit", T.DoubleType()),
    ("djit", T.DoubleType()), ("stime", T.LongType()), ("ltime", T.LongType()),
    ("sintpkt", T.DoubleType()), ("dintpkt", T.DoubleType()), ("tcprtt", T.DoubleType()),
    ("synack", T.DoubleType()), ("ackdat", T.DoubleType()), ("is_sm_ips_ports", T.IntegerType()),
    ("ct_state_ttl", T.IntegerType()), ("ct_flw_http_mthd", T.IntegerType()),
    ("is_ftp_login", T.IntegerType()), ("ct_ftp_cmd", T.IntegerType()),
    ("ct_srv_src", T.IntegerType()), ("ct_srv_dst", T.IntegerType()),
    ("ct_dst_ltm", T.IntegerType()), ("ct_src_ltm", T.IntegerType()),
    ("ct_src_dport_ltm", T.IntegerType()), ("ct_dst_sport_ltm", T.IntegerType()),
    ("ct_dst_src_ltm", T.IntegerType()), ("label", T.IntegerType()),
]

FLOW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLOW_FIELDS])
FLOW_FIELD_NAMES = [n for n, _ in FLOW_FIELDS]

# The 40 base model features, from dur to ct_dst_src_ltm, in model order.
BASE_FEATURES = FLOW_FIELD_NAMES[3:43]

# The 8 derived features, appended after the base ones in this order.
DERIVED_FEATURES = [
    "bytes_total", "pkts_total", "byte_ratio", "pkt_ratio",
    "load_ratio", "ttl_diff", "jit_total", "mean_size_total",
]

MODEL_FEATURES = BASE_FEATURES + DERIVED_FEATURES

LAKE_EXTRA = [("processing_time", T.TimestampType()), ("date", T.DateType()),
              ("hour", T.IntegerType())]
