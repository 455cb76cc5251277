"""Column expressions used across operators; all are JVM-side built-ins."""

from creditcast.functions.columns import (
    decode_amount,
    event_month,
    log_target,
    months_from,
    parse_event_time,
    safe_ratio,
    weekday,
)

__all__ = [
    "decode_amount",
    "event_month",
    "log_target",
    "months_from",
    "parse_event_time",
    "safe_ratio",
    "weekday",
]
