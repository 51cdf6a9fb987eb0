"""Column expressions used by the models and reports."""

from leadlake.functions.columns import (
    UNKNOWN_MANAGER,
    WON_STATUS,
    LOST_STATUS,
    email_key,
    epoch_to_ts,
    fold_text,
    month_of,
    or_unknown,
    outcome_flags,
    phone_key,
    surrogate_key,
)

__all__ = [
    "UNKNOWN_MANAGER",
    "WON_STATUS",
    "LOST_STATUS",
    "email_key",
    "epoch_to_ts",
    "fold_text",
    "month_of",
    "or_unknown",
    "outcome_flags",
    "phone_key",
    "surrogate_key",
]
