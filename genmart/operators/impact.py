"""What a refresh would change in each region's yearly figures, before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmart.functions.values import is_missing, keeps_detail_level
from genmart.operators.current import current_rows
from genmart.spec import DEFAULT_SPEC, Spec


def _row(region, before, after, added=0, removed=0, changed=0):
    counts = {"n_added": added, "n_removed": removed, "n_changed": changed}
    return F.struct(
        region.alias("region"),
        before.cast("double").alias("before"),
        after.cast("double").alias("after"),
        *[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(k) for k, v in counts.items()],
    )


def refresh_impact(raw: DataFrame, arriving: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Regions and years of the clean table that `arriving` rows would change.

    Both tables have the raw columns. The newest rows of each are joined once per series and
    month, and the newer of the two is what the refreshed cube would hold. A series under a new
    area label is removed from one region and added to the other. Nothing is stored.
    """
    old = current_rows(raw).select("vector", "month", F.struct("landed_at", "delivery_id", "line_no", "geo", "source", "producer_class", "value_mwh").alias("old"))
    # Counting what arrives would read all archives once more; it is dealt out like the rows it is joined with.
    new = current_rows(arriving, counted=raw).select("vector", "month", F.struct("landed_at", "delivery_id", "line_no", "geo", "source", "producer_class", "value_mwh").alias("new"))
    both = old.join(new, ["vector", "month"], "full_outer")
    order = [F.struct(f"{side}.landed_at", f"{side}.delivery_id", f"{side}.line_no") for side in ("old", "new")]
    newer = F.when(F.col("old").isNull() | (F.col("new").isNotNull() & (order[1] > order[0])), F.col("new")).otherwise(F.col("old"))
    both = both.select("month", F.col("old").alias("b"), newer.alias("a"))

    def is_clean(side: str):
        kept = keeps_detail_level(f"{side}.geo", f"{side}.source", f"{side}.producer_class", spec)
        return F.col(side).isNotNull() & kept & ~is_missing(f"{side}.value_mwh")

    both = both.withColumns({"in_b": is_clean("b"), "in_a": is_clean("a")}).where("in_b or in_a")
    b, a, none = F.col("b.value_mwh"), F.col("a.value_mwh"), F.lit(None)
    matched = F.col("in_b") & F.col("in_a") & F.col("b.geo").eqNullSafe(F.col("a.geo"))
    sides = F.when(matched, F.array(_row(F.col("a.geo"), b, a, changed=a != b))).otherwise(
        F.array_compact(F.array(
            F.when(F.col("in_b"), _row(F.col("b.geo"), b, none, removed=1)),
            F.when(F.col("in_a"), _row(F.col("a.geo"), none, a, added=1)),
        ))
    )
    return (
        both.select(F.year("month").alias("year"), F.explode(sides).alias("r"))
        .groupBy(F.col("r.region").alias("region"), "year")
        .agg(
            (F.sum("r.before") / 1000).alias("before_gwh"),
            (F.sum("r.after") / 1000).alias("after_gwh"),
            *[F.sum(f"r.{n}").alias(n) for n in ("n_added", "n_removed", "n_changed")],
        )
        .where("n_added + n_removed + n_changed > 0")
    )
