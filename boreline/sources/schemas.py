"""Declared schemas of the eight drilling source tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Sections of a stored performance metric, in report order.
METRIC_SECTIONS = ["all", "surface", "intermediate", "curve", "lateral"]
# Stored performance metrics of one assembly run, in report order.
METRIC_NAMES = ["footageDrilled", "avgRop", "rotatingROP", "slidingROP", "effectiveROP",
                "slidePercentage"]

METRIC = _struct(("section", _struct(*[(s, D) for s in METRIC_SECTIONS])))

BHA_ELEMENT = _struct(
    ("_id", S), ("name", S), ("mdStart", D), ("mdEnd", D), ("sections", T.ArrayType(S, True)),
    *[(m, METRIC) for m in METRIC_NAMES],
)

# Reading channels of the one-second trace view.
TRACE_VALUE_COLUMNS = ["hole_depth", "rop", "diff_press", "pressure", "pump_rate", "ctor",
                       "wt_on_bit", "rotary", "rsup", "rsub"]
TRACE_COLUMNS = ["well_info_id", "timepoint", *TRACE_VALUE_COLUMNS]

SCHEMAS: dict[str, T.StructType] = {
    "well_info": _struct(("api", S), ("well_name", S), ("well_info_id", L), ("spud", TS),
                         ("release", TS)),
    "well_header": _struct(("idwell", S), ("wellida", S), ("wellname", S)),
    "job": _struct(("idrec", S), ("idwell", S), ("jobtyp", S)),
    "job_phase": _struct(("idrec", S), ("idrecparent", S), ("code1", S), ("code2", S),
                         ("code3", S), ("dttmstartactual", TS), ("dttmendactual", TS),
                         ("sysmoddate", TS)),
    "traces": _struct(("well_info_id", L), ("timepoint", TS),
                      *[(c, D) for c in TRACE_VALUE_COLUMNS]),
    "wellbore": _struct(("uidwellbore", S), ("uidwell", S), ("wb_namewell", S),
                        ("updated_at", TS)),
    "bha": _struct(("id", S), ("welluid", S), ("holesize", D)),
    "bha_performance": _struct(("uid", S), ("bha", T.ArrayType(BHA_ELEMENT, True))),
}

SOURCE_TABLES = list(SCHEMAS)

# Read by some jobs only: depths typed into the phase records, and readings kept by the rig's own recorder.
SCHEMAS["phase_depth"] = _struct(("idrec", S), ("depthstart", D), ("depthend", D))
SCHEMAS["traces_recovered"] = SCHEMAS["traces"]
