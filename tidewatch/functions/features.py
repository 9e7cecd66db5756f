"""The derived traffic features of a flow, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.functions.numeric import finite_or_null, safe_div


def derived_feature_columns(get=None) -> dict[str, Column]:
    """The eight derived features, in model order.

    ``get(name)`` returns the input column for a base feature; by default the value as a finite
    double (NaN and infinities as null). Sums and differences are null when an input is; a ratio
    is null when its divisor is 0.
    """
    if get is None:
        def get(name: str) -> Column:
            return finite_or_null(name)
    return {
        "bytes_total": get("sbytes") + get("dbytes"),
        "pkts_total": get("spkts") + get("dpkts"),
        "byte_ratio": safe_div(get("sbytes"), get("dbytes") + F.lit(1.0)),
        "pkt_ratio": safe_div(get("spkts"), get("dpkts") + F.lit(1.0)),
        "load_ratio": safe_div(get("sload"), get("dload") + F.lit(1.0)),
        "ttl_diff": F.abs(get("sttl") - get("dttl")),
        "jit_total": get("sjit") + get("djit"),
        "mean_size_total": get("smeansz") + get("dmeansz"),
    }
