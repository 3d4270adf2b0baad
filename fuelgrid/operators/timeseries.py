"""Per-vehicle regular time series: bucketing, grid positions and gap filling.

Design
------
* ``resample_mean`` aggregates raw readings by ``(vehicle_id, bucket)`` with
  map-side partial aggregation, so a vehicle with many lines is spread over
  many tasks. After it, a vehicle has at most one row per bucket, which bounds
  its rows by (time span / period) whatever the data volume.
* The grid of a vehicle is the union of each signal's first-to-last bucket
  span. It is never materialised densely (a single stray 1970 timestamp would
  create billions of buckets). Instead the merged spans (at most three) are
  kept as a small array per vehicle, and a bucket's grid position ``pos`` is
  computed arithmetically from them.
* Fills only reach a few positions from an observed bucket, so only those
  empty buckets are generated (the bounded spine), at most ``back + forward``
  per observed bucket. The nearest readings are looked up first, on the observed
  buckets alone; an empty bucket takes them from the observed one before it.
* Long histories are cut into chunks of consecutive grid positions, and every
  window over rows runs within one chunk. The readings before and after a chunk
  come from a small table with one row per vehicle and chunk, so a vehicle of
  any length is spread over many tasks.
* Per-vehicle spans are partial aggregates joined back, not windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.functions.columns import SIGNALS

UNBOUNDED = Window.unboundedPreceding

# Grid positions whose rows share a task.
CHUNK_POSITIONS = 50_000

GRID_COLUMNS = ["vehicle_id", "bucket", "pos", *SIGNALS]


def check_period(period_s: int) -> int:
    """Buckets are anchored at midnight, which equals epoch alignment only
    for periods dividing a day."""
    period_s = int(period_s)
    if period_s <= 0 or 86_400 % period_s != 0:
        raise ValueError(f"period_s must be a positive divisor of 86400, got {period_s}")
    return period_s


def bucket_of(ts: Column, period_s: int) -> Column:
    """floor(epoch seconds / period), left-closed and labelled by its start."""
    return F.floor(F.unix_seconds(ts) / F.lit(period_s)).cast("bigint")


def steady_mean(name: str) -> Column:
    """The mean of a column, the same in whatever order Spark adds the readings up.

    Their parts above 2**-20 have exact sums; the rest is too small to change the result.
    """
    value = F.col(name)
    upper = F.when(F.abs(value) < 2.0**32, F.rint(value * 2.0**20) / 2.0**20).otherwise(value)
    return (F.sum(upper) + F.sum(value - upper)) / F.count(value)


def resample_mean(telemetry: DataFrame, period_s: int) -> DataFrame:
    """Unweighted mean of each signal per vehicle and tumbling bucket.

    The cumulative fuel counter is averaged too. Buckets without any reading
    are not returned.
    """
    period_s = check_period(period_s)
    any_reading = (F.col("gps_speed").isNotNull() | F.col("obd_speed").isNotNull()
                   | F.col("fuel_consumed").isNotNull())
    return (
        telemetry.where(F.col("ts").isNotNull() & any_reading)
        .groupBy("vehicle_id", bucket_of(F.col("ts"), period_s).alias("bucket"))
        .agg(*[steady_mean(s).alias(s) for s in SIGNALS])
    )


# Higher-order expressions over the per-vehicle span array ``ivs``: each
# element is (s, e, off) = first bucket, last bucket, grid positions before it.
_MERGE_SPANS = """
aggregate(
  array_sort(filter(array(
      named_struct('s', gps_s, 'e', gps_e),
      named_struct('s', obd_s, 'e', obd_e),
      named_struct('s', fuel_s, 'e', fuel_e)), x -> x.s IS NOT NULL)),
  cast(array() AS array<struct<s: bigint, e: bigint>>),
  (acc, x) -> CASE
      WHEN size(acc) > 0 AND x.s <= element_at(acc, -1).e + 1
      THEN concat(slice(acc, 1, size(acc) - 1),
                  array(named_struct('s', element_at(acc, -1).s,
                                     'e', greatest(element_at(acc, -1).e, x.e))))
      ELSE concat(acc, array(x)) END)
"""

_WITH_OFFSETS = """
transform(merged, (x, i) -> named_struct(
    's', x.s, 'e', x.e,
    'off', aggregate(slice(merged, 1, i), 0L, (a, y) -> a + y.e - y.s + 1)))
"""

_POS_OF_BUCKET = """
aggregate(ivs, cast(NULL AS bigint),
  (acc, x) -> CASE WHEN bucket BETWEEN x.s AND x.e THEN x.off + bucket - x.s ELSE acc END)
"""

_BUCKET_OF_POS = """
aggregate(ivs, cast(NULL AS bigint),
  (acc, x) -> CASE WHEN cand BETWEEN x.off AND x.off + x.e - x.s
                   THEN x.s + cand - x.off ELSE acc END)
"""


def with_grid_position(buckets: DataFrame) -> DataFrame:
    """Adds ``ivs`` (merged signal spans), ``n_grid`` and ``pos``.

    ``pos`` is the bucket's 0-based rank among all grid buckets of its
    vehicle, empty ones included; buckets between disjoint spans are not in
    the grid and take no position.
    """
    ends = []
    for name, col in (("gps", "gps_speed"), ("obd", "obd_speed"), ("fuel", "fuel_consumed")):
        has = F.when(F.col(col).isNotNull(), F.col("bucket"))
        ends += [F.min(has).alias(f"{name}_s"), F.max(has).alias(f"{name}_e")]
    spans = (
        buckets.groupBy("vehicle_id").agg(*ends)
        .withColumn("merged", F.expr(_MERGE_SPANS))
        .withColumn("ivs", F.expr(_WITH_OFFSETS))
        .select("vehicle_id", "ivs",
                F.expr("aggregate(ivs, 0L, (a, x) -> a + x.e - x.s + 1)").alias("n_grid"))
    )
    return buckets.join(spans, "vehicle_id").withColumn("pos", F.expr(_POS_OF_BUCKET))


def densify_buckets(buckets: DataFrame) -> DataFrame:
    """Observed grid buckets with their grid position."""
    return with_grid_position(buckets).select(*GRID_COLUMNS)


def align_signals(buckets: DataFrame) -> DataFrame:
    """Grid rows with GPS-else-OBD ``speed``, taken before any filling."""
    return densify_buckets(buckets).withColumn(
        "speed", F.coalesce("gps_speed", "obd_speed")
    )


def bounded_spine(buckets: DataFrame, back: int, forward: int, keep=()) -> DataFrame:
    """Observed grid rows, ready for a fill that adds the empty grid buckets it can reach.

    These lie up to ``forward`` positions after an observed bucket or up to ``back``
    before the next one; the fill maps them back to buckets through the span array, so
    holes between disjoint spans are stepped over. ``keep`` names per-vehicle constant
    columns to carry along.
    """
    return with_grid_position(buckets).where(F.col("pos").isNotNull()).select(
        "vehicle_id", *keep, "pos", "bucket", *SIGNALS, "ivs",
        F.lit(back).cast("bigint").alias("n_back"), F.lit(forward).cast("bigint").alias("n_forward"))


# Offsets from an observed row to itself and to the empty buckets within reach before the next, ``step`` on.
_REACHED = """
concat(sequence(0L, greatest(0L, least(n_forward, step - 1))),
       CASE WHEN greatest(n_forward + 1, step - n_back) < step
            THEN sequence(greatest(n_forward + 1, step - n_back), step - 1)
            ELSE cast(array() AS array<bigint>) END)
"""


def _fill(spine: DataFrame, cols, value, chunk_positions: int) -> DataFrame:
    """The spine's rows and the empty buckets in reach, nulls of ``cols`` replaced.

    ``value(pos, previous, next)`` gives the replacement from the nearest readings, each
    a struct of position ``p`` and value ``v``, or null without one.
    """
    near = with_neighbours(spine, {**_readings(cols), "row": F.struct("pos")}, include_row=False,
                           chunk_positions=chunk_positions)
    near = near.withColumns({f"_prev_{c}": F.coalesce(own, F.col(f"_prev_{c}")) for c, own in _readings(cols).items()})
    rows = near.withColumn("step", F.coalesce(F.col("_next_row.pos") - F.col("pos"), F.lit(1))).withColumn(
        "d", F.explode(F.expr(_REACHED))).withColumn("cand", F.col("pos") + F.col("d"))
    observed = F.col("d") == 0
    out = {"pos": F.col("cand"), "bucket": F.when(observed, F.col("bucket")).otherwise(F.expr(_BUCKET_OF_POS))}
    for c in {*SIGNALS, *cols}:
        out[c] = F.when(observed, F.col(c))
        if c in cols:
            out[c] = F.coalesce(out[c], value(F.col("cand"), F.col(f"_prev_{c}"), F.col(f"_next_{c}")))
    return rows.select(*[out.get(c, F.col(c)).alias(c) for c in spine.columns
                         if c not in ("ivs", "n_back", "n_forward")])


def with_neighbours(rows: DataFrame, marks: dict[str, Column], include_row: bool = True,
                    chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Adds ``_prev_<name>`` and ``_next_<name>`` for each mark.

    A mark is a struct that starts with ``pos``, or null where the row has
    nothing to mark. The added columns hold the vehicle's nearest mark at or
    before the row and at or after it; without ``include_row``, strictly so.
    """
    marked = rows.withColumns({f"_mark_{n}": m for n, m in marks.items()}).withColumn(
        "_chunk", F.floor(F.col("pos") / F.lit(chunk_positions)))
    ends = marked.groupBy("vehicle_id", "_chunk").agg(
        *[f(f"_mark_{n}").alias(f"{end}_{n}") for n in marks
          for f, end in ((F.max, "_last"), (F.min, "_first"))])
    chunks = Window.partitionBy("vehicle_id")
    before = chunks.orderBy("_chunk").rowsBetween(UNBOUNDED, -1)
    after = chunks.orderBy(F.desc("_chunk")).rowsBetween(UNBOUNDED, -1)
    around = ends.select(
        "vehicle_id", "_chunk",
        *[F.max(f"_last_{n}").over(before).alias(f"_before_{n}") for n in marks],
        *[F.min(f"_first_{n}").over(after).alias(f"_after_{n}") for n in marks])
    # One order serves both directions, so a chunk is sorted once.
    near = {}
    for side, function, outside in (("_prev", "lag", "_before"), ("_next", "lead", "_after")):
        for n in marks:
            beside = F.expr(f"{function}(_mark_{n}) IGNORE NULLS OVER (PARTITION BY vehicle_id, _chunk ORDER BY pos)")
            own = [F.col(f"_mark_{n}")] if include_row else []
            near[f"{side}_{n}"] = F.coalesce(*own, beside, F.col(f"{outside}_{n}"))
    out = marked.join(around, ["vehicle_id", "_chunk"]).withColumns(near)
    return out.select(*rows.columns, *near)


def _readings(cols) -> dict[str, Column]:
    return {c: F.when(F.col(c).isNotNull(), F.struct(F.col("pos").alias("p"), F.col(c).alias("v")))
            for c in cols}


def _any_not_null(cols) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return cond


def interpolate_linear(spine: DataFrame, cols, limit: int = 5,
                       chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Linear gap filling in grid positions, at most ``limit`` past a reading.

    A null at ``i`` with previous reading (p, a) and next (q, b) becomes
    ``a + (b - a)(i - p)/(q - p)`` when ``i - p <= limit``, however far ``q``
    is; with no next reading it becomes ``a``. Leading nulls stay null.
    """
    def value(pos, p, n):
        line = p["v"] + (n["v"] - p["v"]) * (pos - p["p"]) / (n["p"] - p["p"])
        return F.when(p.isNotNull() & (pos - p["p"] <= limit), F.when(n.isNotNull(), line).otherwise(p["v"]))

    return _fill(spine, cols, value, chunk_positions)


def carry_fill(spine: DataFrame, cols, limit: int = 3,
               chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Forward fill up to ``limit`` positions, then backward fill up to ``limit``.

    After the forward pass the nearest later value is always the next
    reading itself, so both passes come from one pair of windows.
    """
    def value(pos, p, n):
        return F.when(p.isNotNull() & (pos - p["p"] <= limit), p["v"]).when(
            n.isNotNull() & (n["p"] - pos <= limit), n["v"])

    return _fill(spine, cols, value, chunk_positions)


def forward_fill(spine: DataFrame, cols, limit: int = 3,
                 chunk_positions: int = CHUNK_POSITIONS) -> DataFrame:
    """Carry the last reading forward up to ``limit`` grid positions."""
    return _fill(spine, cols, lambda pos, p, n: F.when(p.isNotNull() & (pos - p["p"] <= limit), p["v"]),
                 chunk_positions)


def with_speed(spine: DataFrame) -> DataFrame:
    """GPS-else-OBD speed of each bucket, before filling."""
    return spine.withColumn("speed", F.coalesce("gps_speed", "obd_speed"))


def linear_grid(buckets: DataFrame, limit: int = 5) -> DataFrame:
    """Grid rows after linear filling of every signal and speed."""
    spine = with_speed(bounded_spine(buckets, back=0, forward=limit))
    filled = interpolate_linear(spine, [*SIGNALS, "speed"], limit)
    return filled.where(_any_not_null([*SIGNALS, "speed"])).select(*GRID_COLUMNS, "speed")


def carry_grid(buckets: DataFrame, limit: int = 3) -> DataFrame:
    """Grid rows after forward then backward carrying of speed and fuel counter."""
    spine = with_speed(bounded_spine(buckets, back=limit, forward=limit))
    filled = carry_fill(spine, ["speed", "fuel_consumed"], limit)
    return filled.where(_any_not_null([*SIGNALS, "speed"])).select(*GRID_COLUMNS, "speed")


def forward_grid(buckets: DataFrame, limit: int = 3) -> DataFrame:
    """Grid rows after forward carrying only of speed and fuel counter."""
    spine = with_speed(bounded_spine(buckets, back=0, forward=limit))
    filled = forward_fill(spine, ["speed", "fuel_consumed"], limit)
    return filled.where(_any_not_null([*SIGNALS, "speed"])).select(*GRID_COLUMNS, "speed")
