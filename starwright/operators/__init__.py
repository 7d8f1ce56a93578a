"""Generic DataFrame -> DataFrame warehouse operators."""

from starwright.operators.checks import (
    apply_defaults,
    duplicate_keys,
    null_counts,
    orphan_references,
    width_violations,
)
from starwright.operators.extract import (
    advance_watermark,
    changed_since,
    empty_log,
    quarantined_rows,
    valid_rows,
    watermark_value,
    watermarks,
)
from starwright.operators.facts import attach_date_key, attach_versions
from starwright.operators.keys import assign_keys
from starwright.operators.scd2 import (
    DeltaConflictError,
    Scd2Spec,
    classify_changes,
    delta_conflicts,
    scd2_history,
    scd2_merge,
)

__all__ = [
    "DeltaConflictError",
    "Scd2Spec",
    "advance_watermark",
    "apply_defaults",
    "assign_keys",
    "attach_date_key",
    "attach_versions",
    "changed_since",
    "classify_changes",
    "delta_conflicts",
    "duplicate_keys",
    "empty_log",
    "null_counts",
    "orphan_references",
    "quarantined_rows",
    "scd2_history",
    "scd2_merge",
    "valid_rows",
    "watermark_value",
    "watermarks",
    "width_violations",
]
