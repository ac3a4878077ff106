"""Schemas of the flow, aggregate, registry and ledger tables."""

from pyspark.sql import types as T

# The 48 capture columns in export order, as the capture tool's CSV header
# names them; every aggregate file starts with exactly this header line.
CAPTURE_COLUMNS = (
    "ts", "te", "td", "sa", "da", "sp", "dp", "pr", "flg", "fwd", "stos",
    "ipkt", "ibyt", "opkt", "obyt", "in", "out", "sas", "das", "smk", "dmk",
    "dtos", "dir", "nh", "nhb", "svln", "dvln", "ismc", "odmc", "idmc", "osmc",
    "mpls1", "mpls2", "mpls3", "mpls4", "mpls5", "mpls6", "mpls7", "mpls8",
    "mpls9", "mpls10", "cl", "sl", "al", "ra", "eng", "exid", "tr",
)

_TS = T.TimestampType()
_DBL = T.DoubleType()
_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()

_CAPTURE_TYPES = {
    "ts": _TS, "te": _TS, "td": _DBL,
    "sp": _INT, "dp": _INT, "fwd": _INT, "stos": _INT,
    "ipkt": _LONG, "ibyt": _LONG, "opkt": _LONG, "obyt": _LONG,
    "in": _LONG, "out": _LONG, "sas": _LONG, "das": _LONG,
    "smk": _INT, "dmk": _INT, "dtos": _INT, "dir": _INT,
    "svln": _INT, "dvln": _INT, "cl": _DBL, "sl": _DBL, "al": _DBL,
    "exid": _LONG,
}

CAPTURE_SCHEMA = T.StructType(
    [T.StructField(c, _CAPTURE_TYPES.get(c, _STR), True) for c in CAPTURE_COLUMNS]
)

# Counters summed by every aggregation of flows or aggregates.
COUNTERS = ("ipkt", "ibyt", "opkt", "obyt")

# Columns of a daily aggregate row as the history stores it.
DAILY_COLUMNS = (
    "flow_day", "router", "sas", "das", "ra", "ts", "te",
    "ipkt", "ibyt", "opkt", "obyt",
)

# All-time pair summary, in the order the summary table lists them.
PAIR_COLUMNS = ("sas", "das", "ibyt", "obyt", "ipkt", "opkt")

# Registry fields read by name from either AS list.
REGISTRY_COLUMNS = ("line_no", "as_number", "as_name", "country_code", "research_flag")

DIMENSION_SCHEMA = T.StructType([
    T.StructField("as_number", _LONG, False),
    T.StructField("as_name", _STR, True),
    T.StructField("country_code", _STR, True),
    T.StructField("research_flag", _STR, True),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("filename", _STR, True),
    T.StructField("date", _STR, True),
    T.StructField("checksum", _STR, True),
])

MATRIX_COLUMNS = ("src_idx", "dst_idx", "src", "dst", "bytes")
