"""Column-level helpers built from Spark SQL functions (no Python UDFs)."""

from fleetcast.functions.text import fold_text, nan_to_null
from fleetcast.functions.timekeys import (
    EPOCH,
    bucket_end,
    bucket_floor,
    bucket_index,
    elapsed_days,
    fold_version,
    from_micros,
    micros,
    next_month_start,
    parse_ntz,
)

__all__ = [
    "EPOCH", "bucket_end", "bucket_floor", "bucket_index", "elapsed_days",
    "fold_text", "fold_version", "from_micros", "micros", "nan_to_null",
    "next_month_start", "parse_ntz",
]
