"""Type 2 slowly changing dimensions with soft deletes.

A dimension row is one version of a natural key: its attributes, a validity
range ``[effective_date_from, effective_date_to)`` and an active flag.  A
delta holds the current state of the keys that changed since the last load:
a change time (``last_update``) and a soft-delete time (``deleted``).

The merge rule, per distinct delta key (exact duplicate rows count once):

=============  ==========  =====================================  ==================================
key in dim?    deleted     active version, if any                 row added (if the lookups match)
=============  ==========  =====================================  ==================================
no             NULL        --                                     LOW .. HIGH, active
no             set         --                                     LOW .. deleted, inactive
yes            NULL        closed at last_update, inactive        last_update .. HIGH, active
yes            set         closed at deleted, inactive            none
=============  ==========  =====================================  ==================================

Attributes are never compared: a staged known key always gets a new version.
A key whose lookups miss is skipped while new and closed without a successor
once known.  New surrogate keys continue after the dimension's maximum: new
keys first, then added versions, each in natural-key order.  A key that
occurs in one delta with two different rows rejects the whole merge.

The merge is one pass of joins and a union over the previous state, so the
dimension is rewritten rather than updated in place.  ``scd2_history``
replays any number of loads at once with windows partitioned by natural key.
``scd2_resync`` repairs a dimension from a full snapshot, whatever its stamps.
``version_changes`` tells what a merge or repair did, from the states before and after.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.common import HIGH, LOW, ntz
from starwright.operators.keys import assign_keys
from starwright.session import checkpoint_root

# enrich(delta, how) -> delta with the dimension's attribute columns and a
# boolean ``_found``; how="inner" drops rows whose lookups miss, how="left"
# keeps them with _found false.
Enrich = Callable[[DataFrame, str], DataFrame]


class DeltaConflictError(ValueError):
    """A natural key occurs in one delta with different rows."""


@dataclass(frozen=True)
class Scd2Spec:
    """Column roles of a versioned dimension and of the delta feeding it."""

    key: str
    pk: str
    attributes: tuple[str, ...]
    updated: str = "last_update"
    deleted: str = "deleted"
    valid_from: str = "effective_date_from"
    valid_to: str = "effective_date_to"
    active: str = "is_active"

    @property
    def columns(self) -> list[str]:
        return [self.pk, self.key, *self.attributes, self.valid_from, self.valid_to, self.active]


def distinct_delta(delta: DataFrame) -> DataFrame:
    """A delta with exact duplicate rows collapsed."""
    return delta.dropDuplicates()


def delta_conflicts(delta: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Keys holding two or more different rows: ``*by, key, distinct_rows``."""
    return (
        delta.dropDuplicates()
        .groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") > 1)
    )


def known_keys(dim: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Delta keys that already have a dimension row, active or not.

    The dimension is filtered by the delta's keys (usually the small side,
    which the planner can broadcast) instead of shuffling the dimension's keys.
    """
    return dim.select(key).join(delta.select(key).distinct(), key, "left_semi").distinct()


def classify_changes(dim: DataFrame, delta: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Per distinct delta key: change_class 'new', 'deleted' or 'changed'."""
    d = distinct_delta(delta)
    known = known_keys(dim, d, spec.key).withColumn("_known", F.lit(True))
    return d.join(known, spec.key, "left").select(
        spec.key,
        F.when(F.col("_known").isNull(), "new")
        .when(F.col(spec.deleted).isNotNull(), "deleted")
        .otherwise("changed")
        .alias("change_class"),
    )


def _versions(rows: DataFrame, spec: Scd2Spec, kind: int, opening: bool) -> DataFrame:
    """Rows to insert: kind 0 for first versions, 1 for later versions."""
    if opening:
        valid_from = ntz(LOW)
        valid_to = F.coalesce(F.col(spec.deleted), ntz(HIGH))
        active = F.col(spec.deleted).isNull()
    else:
        valid_from = F.col(spec.updated)
        valid_to = ntz(HIGH)
        active = F.lit(True)
    return rows.select(
        F.lit(kind).alias("_kind"),
        spec.key,
        *spec.attributes,
        valid_from.alias(spec.valid_from),
        valid_to.alias(spec.valid_to),
        active.alias(spec.active),
    )


def max_key(dim: DataFrame, pk: str) -> int:
    """Largest surrogate key of a dimension, 0 when empty (one value)."""
    value = dim.agg(F.max(pk)).first()[0]
    return int(value) if value is not None else 0


def scd2_merge(
    dim: DataFrame,
    delta: DataFrame,
    enrich: Enrich,
    spec: Scd2Spec,
    on_conflict: str = "raise",
) -> DataFrame:
    """The dimension after merging one delta (see the module rule table).

    ``on_conflict`` is "raise" to fail the load when a key holds different
    rows, or "skip" to leave the dimension unchanged.
    """
    d = distinct_delta(delta).select(spec.key, spec.updated, spec.deleted, *_extra(delta, spec))
    conflicts = delta_conflicts(d, spec.key).limit(5).collect()
    if conflicts:
        if on_conflict == "skip":
            return dim.select(*spec.columns)
        keys = ", ".join(str(r[spec.key]) for r in conflicts)
        raise DeltaConflictError(f"delta holds different rows for {spec.key} {keys}")

    known = known_keys(dim, d, spec.key)
    new = d.join(known, spec.key, "left_anti")
    changed = d.join(known, spec.key, "left_semi")
    added = _versions(enrich(new, "inner"), spec, 0, True).unionByName(
        _versions(enrich(changed.where(F.col(spec.deleted).isNull()), "inner"), spec, 1, False)
    )
    keyed = assign_keys(added, spec.pk, ["_kind", spec.key], start_after=max_key(dim, spec.pk))

    close_at = d.join(known, spec.key, "left_semi").select(
        spec.key, F.coalesce(F.col(spec.deleted), F.col(spec.updated)).alias("_close_at")
    )
    hit = F.col("_close_at").isNotNull() & F.col(spec.active).eqNullSafe(True)
    closed = dim.join(close_at, spec.key, "left").select(
        spec.pk,
        spec.key,
        *spec.attributes,
        spec.valid_from,
        F.when(hit, F.col("_close_at")).otherwise(F.col(spec.valid_to)).alias(spec.valid_to),
        F.when(hit, F.lit(False)).otherwise(F.col(spec.active)).alias(spec.active),
    )
    return closed.unionByName(keyed.select(*spec.columns))


def _extra(delta: DataFrame, spec: Scd2Spec) -> list[str]:
    return [c for c in delta.columns if c not in (spec.key, spec.updated, spec.deleted)]


def scd2_history(
    deltas: DataFrame,
    enrich: Enrich,
    spec: Scd2Spec,
    load_col: str = "load_ts",
    start_after: int = 0,
) -> DataFrame:
    """The dimension after merging every load of ``deltas`` in ``load_col`` order.

    Equal to merging the loads one after another from an empty dimension,
    but computed in one job: per natural key the first load whose lookups
    match inserts the first version, every later load closes the open
    version, and later undeleted loads whose lookups match open a new one.
    A load in which a key holds different rows is rejected as a whole, as
    ``scd2_merge(..., on_conflict="skip")`` would.
    """
    events = deltas.dropDuplicates()
    rejected = delta_conflicts(events, spec.key, by=[load_col]).select(load_col).distinct()
    events = events.join(rejected, load_col, "left_anti")
    looked_up = enrich(events, "left")

    by_key = Window.partitionBy(spec.key).orderBy(load_col)
    first_found = F.min(F.when(F.col("_found"), F.col(load_col))).over(
        Window.partitionBy(spec.key)
    )
    live = looked_up.withColumn("_first", first_found).where(
        F.col("_first").isNotNull() & (F.col(load_col) >= F.col("_first"))
    )
    staged = live.select(
        "*",
        (F.col(load_col) == F.col("_first")).alias("_opening"),
        F.lead(F.coalesce(F.col(spec.deleted), F.col(spec.updated))).over(by_key).alias("_next_close"),
    )
    rows = staged.where(
        F.col("_opening") | (F.col(spec.deleted).isNull() & F.col("_found"))
    ).select(
        load_col,
        F.when(F.col("_opening"), 0).otherwise(1).alias("_kind"),
        spec.key,
        *spec.attributes,
        F.when(F.col("_opening"), ntz(LOW)).otherwise(F.col(spec.updated)).alias(spec.valid_from),
        F.when(F.col("_opening"), F.coalesce(F.col(spec.deleted), ntz(HIGH)))
        .otherwise(ntz(HIGH))
        .alias("_open_to"),
        (~F.col("_opening") | F.col(spec.deleted).isNull()).alias("_open_active"),
        "_next_close",
    )
    closes = F.col("_open_active") & F.col("_next_close").isNotNull()
    versions = rows.select(
        load_col,
        "_kind",
        spec.key,
        *spec.attributes,
        spec.valid_from,
        F.when(closes, F.col("_next_close")).otherwise(F.col("_open_to")).alias(spec.valid_to),
        F.when(closes, F.lit(False)).otherwise(F.col("_open_active")).alias(spec.active),
    )
    keyed = assign_keys(versions, spec.pk, [load_col, "_kind", spec.key], start_after=start_after)
    return keyed.select(*spec.columns)


def scd2_resync(dim: DataFrame, snapshot: DataFrame, enrich: Enrich, spec: Scd2Spec, at) -> DataFrame:
    """The dimension repaired to match a full ``snapshot`` taken at ``at``.

    Unlike ``scd2_merge``, this trusts no change stamps: it finds changes that
    were stamped too early to be extracted, and keys that vanished from the
    source.  A key is live if the snapshot holds it undeleted and its lookups
    match.  An active version is closed, at the snapshot's deletion time or
    else at ``at``, if its key is not live or any attribute differs (NULL
    equals NULL).  A live key without an active version gets one from ``at``
    on.  New surrogate keys continue after the maximum in natural-key order.
    A second run changes nothing.

    Only active versions are joined with the snapshot; closed ones, which
    grow with every load, pass through unshuffled.  A key that holds different
    rows in the snapshot rejects the repair.
    """
    current = distinct_delta(snapshot.select(spec.key, spec.deleted, *_extra(snapshot, spec)))
    conflicts = delta_conflicts(current, spec.key).limit(5).collect()
    if conflicts:
        keys = ", ".join(str(r[spec.key]) for r in conflicts)
        raise DeltaConflictError(f"snapshot holds different rows for {spec.key} {keys}")

    now = enrich(current, "left").select(
        F.col(spec.key).alias("_key"),
        F.col(spec.deleted).alias("_deleted"),
        (F.col("_found") & F.col(spec.deleted).isNull()).alias("_live"),
        F.struct(*spec.attributes).alias("_now"),
    )
    is_active = F.col(spec.active).eqNullSafe(True)
    live = F.coalesce(F.col("_live"), F.lit(False))
    same = F.lit(True)
    for name in spec.attributes:
        same = same & F.col(name).eqNullSafe(F.col(f"_now.{name}"))
    checkpoint_root(dim.sparkSession)
    met = (
        dim.where(is_active)
        .join(now, F.col(spec.key) == F.col("_key"), "full")
        .withColumn("_stays", F.col(spec.pk).isNotNull() & live & same)
        .where(F.col(spec.pk).isNotNull() | live)
        .checkpoint()
    )
    closed_at = F.when(F.col("_stays"), F.col(spec.valid_to)).otherwise(F.coalesce(F.col("_deleted"), ntz(at)))
    judged = met.where(F.col(spec.pk).isNotNull()).select(
        spec.pk, spec.key, *spec.attributes, spec.valid_from,
        closed_at.alias(spec.valid_to), F.col("_stays").alias(spec.active),
    )
    opened = met.where(live & ~F.col("_stays")).select(
        F.col("_key").alias(spec.key),
        *[F.col(f"_now.{name}").alias(name) for name in spec.attributes],
        ntz(at).alias(spec.valid_from),
        ntz(HIGH).alias(spec.valid_to),
        F.lit(True).alias(spec.active),
    ).distinct()
    keyed = assign_keys(opened, spec.pk, [spec.key], start_after=max_key(dim, spec.pk))
    unchanged = dim.where(~is_active).select(*spec.columns)
    return unchanged.unionByName(judged).unionByName(keyed.select(*spec.columns))


def version_changes(before: DataFrame, after: DataFrame, spec: Scd2Spec) -> DataFrame:
    """The rows that lead from ``before`` to ``after``, as they are in ``after``, with their ``change``.

    'insert' marks added versions (their surrogate keys exceed all earlier
    ones), also those that were added closed; 'close' marks older versions
    that were active before.  Nothing else about a version ever changes.
    """
    added = F.col(spec.pk) > max_key(before, spec.pk)
    is_active = F.col(spec.active).eqNullSafe(True)
    were_active = before.where(is_active).select(spec.pk)
    closed = after.where(~added & ~is_active).join(were_active, spec.pk, "left_semi")
    return (
        after.where(added)
        .select(F.lit("insert").alias("change"), *spec.columns)
        .unionByName(closed.select(F.lit("close").alias("change"), *spec.columns))
    )
