"""Type-2 slowly changing dimensions as DataFrame transformations.

Plain Parquet tables have no ``MERGE``; every history operator computes the
next state of the dimension as a DataFrame from one input state. Joins are
equi-joins on the natural key (Spark shuffles both sides on it, or
broadcasts a side the planner has measured as small). Change is decided by
timestamp alone: a source row changes a key only when it is strictly newer
than the key's current row.

Two shapes are supported:

- timestamped history (``valid_from``/``valid_to``/``is_current``/
  ``is_active``), merged from a full snapshot (:func:`scd2_merge`);
- versions derived from repeated observations of the same keys
  (:func:`versions`);
- dated history (``effective_date``/``expiry_date``/``is_current``) on a
  composite key, merged from an incremental batch (:func:`scd2_dated`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Column names of the timestamped dimension.
TS_FROM, TS_TO, CURRENT, ACTIVE = "valid_from", "valid_to", "is_current", "is_active"
FAR_FUTURE = "9999-12-31 23:59:59"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (earlier terms first).

    A ``max`` over a struct of the ordering terms and the row: a partial
    aggregate, so repeated keys are combined before the shuffle.
    """
    cols = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols]) \
        .select(*df.columns)


def latest_customer_rows(source: DataFrame, key: str = "customer_id", ts: str = "datetime_updated",
                         tie: str = "email") -> DataFrame:
    """One source row per key: latest time wins, NULL times lose, ties by ``tie``."""
    t = F.col(ts)
    return latest_per_key(source.filter(F.col(key).isNotNull()), [key], [t.isNotNull(), t, F.col(tie)])


def changed_rows(source: DataFrame, dim: DataFrame, key: str = "customer_id",
                 ts: str = "datetime_updated") -> DataFrame:
    """Source rows strictly newer than a current dimension row of their key.

    One row per qualifying (source, current row) pair; NULL keys and times
    never qualify.
    """
    cur = dim.filter(F.col(CURRENT)).select(F.col(key).alias("_k"), F.col(ts).alias("_dts"))
    j = source.join(cur, (source[key] == cur["_k"]) & (cur["_dts"] < source[ts]), "inner")
    return j.select(*[source[c] for c in source.columns])


def stage_merge_source(source: DataFrame, dim: DataFrame, key: str = "customer_id",
                       ts: str = "datetime_updated") -> DataFrame:
    """Merge input: every source row keyed by ``join_key``, plus changed rows with a NULL key.

    A changed key then both matches (to close its current row) and fails to
    match (to insert its new version), as a single ``MERGE`` would need.
    """
    keyed = source.select(F.col(key).alias("join_key"), *source.columns)
    unkeyed = changed_rows(source, dim, key, ts).select(
        F.lit(None).cast(source.schema[key].dataType).alias("join_key"), *source.columns)
    return keyed.unionByName(unkeyed)


def soft_delete_missing(dim: DataFrame, source: DataFrame, key: str = "customer_id") -> DataFrame:
    """Mark every version of a key inactive when the snapshot lacks the key.

    ``is_current`` and ``valid_to`` are left as they are; keys present in
    the snapshot keep their rows unchanged (inactive ones stay inactive).
    """
    present = source.filter(F.col(key).isNotNull()).select(key).distinct() \
        .withColumn("_present", F.lit(True))
    j = dim.join(present, key, "left")
    out = [F.when(F.col("_present").isNull(), F.lit(False)).otherwise(F.col(ACTIVE)).alias(ACTIVE)
           if c == ACTIVE else F.col(c) for c in dim.columns]
    return j.select(*out)


def scd2_merge(dim: DataFrame, source: DataFrame, key: str = "customer_id",
               ts: str = "datetime_updated", attrs: Sequence[str] = ("email", "first_name"),
               close_missing_at: Column | None = None) -> DataFrame:
    """Apply a full snapshot to a timestamped type-2 dimension.

    - a key's current row older than the source is closed at the source time
      and a new current, active version is added;
    - a source key without any dimension row is added;
    - every row of a key missing from the snapshot becomes inactive (its
      ``valid_to`` and ``is_current`` stay, but an open ``valid_to`` becomes
      ``close_missing_at`` if that is given);
    - equal, older or NULL source times change nothing; keys with only
      closed rows gain nothing.

    ``source`` must hold at most one row per non-NULL key (see
    :func:`latest_customer_rows`). One full outer join on the key decides
    every case, so the dimension is read once and shuffled once.
    """
    src = source.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_sk"), *[F.col(c).alias(f"_s_{c}") for c in (ts, *attrs)],
        F.lit(True).alias("_in_src"))
    d = dim.withColumn("_in_dim", F.lit(True))
    j = d.join(src, d[key] == src["_sk"], "full_outer")
    src_ts = F.col(f"_s_{ts}")
    closes = F.col("_in_dim") & F.col(CURRENT) & (F.col(ts) < src_ts)
    missing = F.col("_in_dim") & F.col("_in_src").isNull()

    def dim_col(c: str) -> Column:
        if c == TS_TO:
            end = F.when(closes, src_ts)
            if close_missing_at is not None:
                end = end.when(missing, F.coalesce(F.col(TS_TO), close_missing_at))
            return end.otherwise(F.col(TS_TO)).alias(TS_TO)
        if c == CURRENT:
            return F.when(closes, F.lit(False)).otherwise(F.col(CURRENT)).alias(CURRENT)
        if c == ACTIVE:
            return F.when(missing, F.lit(False)).otherwise(F.col(ACTIVE)).alias(ACTIVE)
        return F.col(c)

    kept = j.filter(F.col("_in_dim")).select(*[dim_col(c) for c in dim.columns])
    new_version = j.filter(F.col("_in_src") & (F.col("_in_dim").isNull() | closes)) \
        .select("_sk", *[f"_s_{c}" for c in (ts, *attrs)]).dropDuplicates(["_sk"])
    typed = dict((f.name, f.dataType) for f in dim.schema.fields)
    inserted = new_version.select(*[
        (F.col("_sk") if c == key else
         F.col(f"_s_{c}") if c in (ts, *attrs) else
         F.col(f"_s_{ts}") if c == TS_FROM else
         F.lit(None) if c == TS_TO else
         F.lit(True)).cast(typed[c]).alias(c)
        for c in dim.columns])
    return kept.unionByName(inserted)


def last_known(keys: Sequence[str], order: str, column: str) -> Column:
    """The column's value, or where it is NULL the key's latest earlier value."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(column, ignorenulls=True).over(so_far)


def versions(states: DataFrame, keys: Sequence[str], start: str, compare: Sequence[Column], end: str,
             current: str = "is_current") -> DataFrame:
    """Collapse each key's run of equal states into one version, in one pass.

    ``states`` has at most one row per key and ``start`` (a date or batch time),
    so a key's window is bounded by the number of dates, however often the
    key was seen. A version is the first row of its run; ``end`` is the next
    version's start, NULL on the last one, which is also the current one.
    States are equal if all ``compare`` columns are; NULL equals NULL.
    """
    by_start = Window.partitionBy(*keys).orderBy(start)
    state = states.withColumn("_state", F.struct(*[c.alias(f"_{i}") for i, c in enumerate(compare)]))
    first_of_run = state.withColumn("_changed", ~F.col("_state").eqNullSafe(F.lag("_state").over(by_start))) \
        .filter("_changed").drop("_state", "_changed")
    return first_of_run.withColumn(end, F.lead(start).over(by_start)).withColumn(current, F.col(end).isNull())


def as_of(dim: DataFrame, instant) -> DataFrame:
    """Versions valid at ``instant``: ``valid_from <= A < valid_to`` (NULL is open)."""
    a = F.lit(instant)
    return dim.filter((F.col(TS_FROM) <= a) & (F.col(TS_TO).isNull() | (a < F.col(TS_TO))))


def integrity_issues(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per (key, issue) for keys that break type-2 history rules.

    Issues: NO_CURRENT, MANY_CURRENT, OPEN_CLOSED, CLOSED_CURRENT,
    BAD_INTERVAL, OVERLAP, MIXED_ACTIVE. Overlap is found by ordering each
    key's versions by start and comparing each start with the latest end
    seen before it; empty intervals share no instant and are skipped.
    """
    end = F.coalesce(F.col(TS_TO), F.to_timestamp(F.lit(FAR_FUTURE)))
    empty = F.col(TS_TO).isNotNull() & (F.col(TS_TO) <= F.col(TS_FROM))
    spans = dim.filter(F.col(TS_FROM).isNotNull() & ~F.coalesce(empty, F.lit(False)))
    w = Window.partitionBy(key).orderBy(TS_FROM, end).rowsBetween(Window.unboundedPreceding, -1)
    overlap_keys = spans.select(key, TS_FROM, F.max(end).over(w).alias("_prev_end")) \
        .filter(F.col("_prev_end") > F.col(TS_FROM)).select(key).distinct() \
        .withColumn("issue", F.lit("OVERLAP"))
    per_key = dim.groupBy(key).agg(
        F.count(F.when(F.col(CURRENT), 1)).alias("_cur"),
        F.max(F.when(~F.col(CURRENT) & F.col(TS_TO).isNull(), 1)).alias("_open_closed"),
        F.max(F.when(F.col(CURRENT) & F.col(TS_TO).isNotNull(), 1)).alias("_closed_current"),
        F.max(F.when(F.coalesce(empty, F.lit(False)), 1)).alias("_bad"),
        F.count_distinct(ACTIVE).alias("_active_values"),
    )
    issues = F.array_compact(F.array(
        F.when(F.col("_cur") == 0, F.lit("NO_CURRENT")),
        F.when(F.col("_cur") > 1, F.lit("MANY_CURRENT")),
        F.when(F.col("_open_closed") == 1, F.lit("OPEN_CLOSED")),
        F.when(F.col("_closed_current") == 1, F.lit("CLOSED_CURRENT")),
        F.when(F.col("_bad") == 1, F.lit("BAD_INTERVAL")),
        F.when(F.col("_active_values") > 1, F.lit("MIXED_ACTIVE")),
    ))
    flat = per_key.select(key, F.explode(issues).alias("issue"))
    return flat.unionByName(overlap_keys)


# ---- dated history on a composite key --------------------------------------

def new_or_changed(source: DataFrame, dim: DataFrame, keys: Sequence[str],
                   ts: str = "created_at") -> DataFrame:
    """Source rows whose key tuple is unseen, or newer than a current row.

    An unseen key gives its row once with ``is_new`` true; a seen key gives
    one row per current dimension row older than the source, ``is_new``
    false. Keys match as whole tuples and NULLs never match.
    """
    d = dim.select(*[F.col(k).alias(f"_d_{k}") for k in keys],
                   F.col(ts).alias("_d_ts"), F.col("is_current").alias("_d_cur"))
    cond = None
    for k in keys:
        c = source[k] == d[f"_d_{k}"]
        cond = c if cond is None else cond & c
    j = source.join(d, cond, "left")
    unseen = F.col(f"_d_{keys[0]}").isNull()
    newer = F.col("_d_cur") & (F.col("_d_ts") < F.col(ts))
    return j.filter(unseen | newer).select(*source.columns, unseen.alias("is_new"))


def expire_current(dim: DataFrame, changed_keys: DataFrame, keys: Sequence[str], run_date) -> DataFrame:
    """Close the current rows of every changed key tuple at ``run_date``."""
    ck = changed_keys.select(*keys).distinct().withColumn("_changed", F.lit(True))
    j = dim.join(ck, list(keys), "left")
    hit = F.coalesce(F.col("_changed"), F.lit(False)) & F.col("is_current")
    out = []
    for c in dim.columns:
        if c == "is_current":
            out.append(F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c == "expiry_date":
            out.append(F.when(hit, F.lit(run_date)).otherwise(F.col(c)).cast(dim.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def scd2_dated(dim: DataFrame, source: DataFrame, keys: Sequence[str], run_date,
               surrogate: str = "company_key", ts: str = "created_at",
               tie: Sequence[str] = ("phone", "website")) -> DataFrame:
    """Apply an incremental batch to a dated type-2 dimension.

    Source rows need a full key and a time; per key the latest time wins
    (ties by ``tie``). Changed keys (current row strictly older) have that
    row expired at ``run_date``; changed and new keys gain a current row
    effective ``run_date`` with a fresh surrogate key above the current
    maximum. Nothing is deleted.
    """
    full = source
    for k in (*keys, ts):
        full = full.filter(F.col(k).isNotNull())
    latest = latest_per_key(full, keys, [F.col(ts), *[F.col(t) for t in tie]])
    hits = new_or_changed(latest, dim, keys, ts)
    changed = hits.filter(~F.col("is_new"))
    expired = expire_current(dim, changed, keys, run_date)
    fresh = hits.select(*latest.columns).dropDuplicates(list(keys))
    max_key = dim.agg(F.max(surrogate)).first()[0] or 0
    typed = dict((f.name, f.dataType) for f in dim.schema.fields)

    def col_for(c: str) -> Column:
        if c == surrogate:
            v = F.lit(max_key + 1) + F.monotonically_increasing_id()
        elif c in latest.columns:
            v = F.col(c)
        elif c == "updated_at":
            v = F.col(ts)
        elif c == "is_current":
            v = F.lit(True)
        elif c == "effective_date":
            v = F.lit(run_date)
        else:
            v = F.lit(None)
        return v.cast(typed[c]).alias(c)

    inserted = fresh.select(*[col_for(c) for c in dim.columns])
    return expired.unionByName(inserted)
