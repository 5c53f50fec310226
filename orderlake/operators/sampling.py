"""Reproducible synthetic orders: points in areas, dimension keys, order rows.

Work is spread by index, never by request: a request for n rows becomes
ceil(n / CHUNK) chunk rows, which are repartitioned and only then expanded,
so one large request is generated by many tasks.

Areas are cut into trapezoids once.  A point picks one of them by size, in
constant time, and then a place inside it, so narrow areas and those with many
vertices cost no more than others.  The few draws that rounding puts on an edge
are repeated.

Dimension keys are drawn uniformly over table rows, with replacement: the
rows are numbered 0..N-1 without a global sort (hash buckets sized from the
row count, numbered within each, plus bucket offsets), and each draw joins on
floor(u * N).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.geometry import between_sides, point_in_trapezoid, strictly_inside, trapezoid_slots
from orderlake.functions.random import uniform, uniform_int, uuid4
from orderlake.workspace import materialize

CHUNK = 4096
# Dimension numbering: hash buckets of about this many rows, at least MIN_BUCKETS.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64
# So many trapezoids, some 200 bytes each, may be sent to every task; more are joined by key.
SENT_SLOTS = 200_000
# Draws for a point until it is strictly inside; one is enough but for rounding.
DRAWS = 4


def expand_indexes(requests: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """One row per (request, index 0..count-1), generated chunk by chunk."""
    chunk = F.lit(CHUNK)
    chunks = requests.where(F.col(count_col) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count_col) - 1) / chunk).cast("bigint")))
    )
    spread = chunks.repartition("request_id", "_chunk")
    start = F.col("_chunk") * chunk
    end = F.least(start + chunk, F.col(count_col)) - 1
    return spread.withColumn(index_col, F.explode(F.sequence(start, end))).drop("_chunk")


def _trapezoid_table(usable: DataFrame) -> DataFrame:
    """One row per area and slot: the slot's own trapezoid, its share, the other one and the area's number of slots."""
    cut = usable.select("area_id", trapezoid_slots(F.col("edges")).alias("slots"))
    own = materialize(cut.select("area_id", F.size("slots").alias("n_slots"), F.posexplode("slots").alias("slot", "own")))
    others = own.select("area_id", F.col("slot").alias("number"), F.col("own").alias("other"))
    return materialize(own.withColumn("number", F.col("own.other")).join(others, ["area_id", "number"]).drop("number"))


def _draw(seed: Column, index: Column, j: int) -> Column:
    """Draw number j for a place in the trapezoid of row `index`."""
    return point_in_trapezoid(F.col("trapezoid"), uniform(seed, "point_y", index, j), uniform(seed, "point_x", index, j))


def _inside_or_again(point: Column, seed: Column, index: Column) -> Column:
    """The first draw, or a later one if that isn't strictly inside the trapezoid, else its middle."""
    inside = lambda p: between_sides(F.col("trapezoid"), p["x"], p["y"])
    # Lambda variables hold later draws, so that each is computed once; hardly any row needs them.
    again = [F.get(F.filter(F.array(_draw(seed, index, j)), inside), 0) for j in range(1, DRAWS)]
    middle = point_in_trapezoid(F.col("trapezoid"), F.lit(0.5), F.lit(0.5))
    return F.when(inside(point), point).otherwise(F.coalesce(*again, middle))


def unusable_requests(requests: DataFrame, areas: DataFrame, reasons: DataFrame) -> DataFrame:
    """Requests that generate nothing, with the reason: `no_area` or its area's problem."""
    known = areas.select("area_id").distinct().join(reasons, "area_id", "left").withColumn("known", F.lit(True))
    reason = F.when(F.col("known").isNull(), "no_area").otherwise(F.col("reason"))
    return (
        requests.join(known, "area_id", "left")
        .select("request_id", "area_id", "n_orders", "requested_by", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def sample_area_points(requests: DataFrame, usable: DataFrame) -> DataFrame:
    """Exactly n_orders points per usable request, uniform and strictly inside its area.

    Points travel without shapes.  Each draws a slot of its area's alias table
    and joins with it, so its cost doesn't depend on the number of vertices.
    """
    table = _trapezoid_table(usable)
    slots = table.groupBy("area_id").agg(F.max("n_slots").alias("n_slots"))
    work = requests.select("request_id", "area_id", "n_orders", "replay_key").join(slots, "area_id")
    rows = expand_indexes(work, "n_orders", "point_index")
    seed, index = F.col("replay_key"), F.col("point_index")
    rows = rows.withColumn("slot", F.floor(uniform(seed, "slot", index) * F.col("n_slots")).cast("int")).drop("n_slots")
    if table.count() <= SENT_SLOTS:
        table = F.broadcast(table)
    chosen = F.when(uniform(seed, "share", index) < F.col("own.share"), F.col("own")).otherwise(F.col("other"))
    placed = rows.join(table, ["area_id", "slot"]).select("request_id", "replay_key", "point_index", chosen.alias("trapezoid"))
    drawn = placed.withColumn("p", _draw(seed, index, 0)).withColumn("p", _inside_or_again(F.col("p"), seed, index))
    return drawn.select("request_id", "point_index", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def number_rows(dimension: DataFrame, order_cols: list[str],
                rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, int]:
    """Number dimension rows 0..N-1 without a global sort.

    Rows hash into about N / rows_per_bucket buckets by their content (at
    least MIN_BUCKETS); each bucket is numbered by a window over its own rows,
    and bucket offsets come from a running sum over the per-bucket counts
    (one row per bucket).  Returns (rows with `row_index`, N).
    """
    total = dimension.count()
    buckets = max(MIN_BUCKETS, -(-total // rows_per_bucket))
    bucketed = dimension.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within) - 1)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    # One row per bucket: the bucket count bounds the broadcast side.
    indexed = numbered.join(F.broadcast(offsets), "_bucket").withColumn("row_index", F.col("_offset") + F.col("_rn"))
    return indexed.drop("_bucket", "_rn", "_n", "_offset"), total


def draw_rows(draws: DataFrame, dimension: DataFrame, key: str, order_cols: list[str], seed: Column, tag: str,
              draw_index: str) -> DataFrame:
    """Attach to each draw the `key` of a uniformly chosen dimension row."""
    indexed, n = number_rows(dimension, order_cols)
    if n == 0:
        raise ValueError(f"cannot draw {key}: the dimension has no rows")
    pick = F.floor(uniform(seed, tag, F.col(draw_index)) * F.lit(n)).cast("bigint")
    return draws.withColumn("_pick", pick).join(
        indexed.select(F.col("row_index").alias("_pick"), F.col(key).alias(key)), "_pick"
    ).drop("_pick")


def sample_dimension_keys(customers: DataFrame, n: int = 100_000, seed: int = 42) -> DataFrame:
    """n draws of a customer_id, uniform over customer table rows, with replacement."""
    spark = customers.sparkSession
    draws = spark.range(0, n).withColumnRenamed("id", "draw_index")
    cols = customers.columns
    return draw_rows(draws, customers, "customer_id", cols, F.lit(seed), "customer_key", "draw_index").select(
        "draw_index", "customer_id"
    )


def generate_orders(requests: DataFrame, usable: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Synthetic orders per usable request: point, keys, quantity, id and time."""
    points = sample_area_points(requests, usable).withColumnRenamed("point_index", "order_index")
    base = points.join(requests.select("request_id", "replay_key", "start_at"), "request_id")
    seed = F.col("replay_key")
    with_customer = draw_rows(base, customers, "customer_id", customers.columns, seed, "customer_id", "order_index")
    with_employee = draw_rows(with_customer, employees, "employee_id", employees.columns, seed, "employee_id", "order_index")
    date = F.date_format(F.timestamp_add("SECOND", F.col("order_index"), F.col("start_at")), "yyyy-MM-dd HH:mm:ss")
    return with_employee.select(
        "request_id",
        "order_index",
        F.col("y").alias("latitude"),
        F.col("x").alias("longitude"),
        date.alias("Date"),
        "customer_id",
        "employee_id",
        uniform_int(seed, "quantity_products", 0, 50, F.col("order_index")).alias("quantity_products"),
        uuid4(seed, "order_id", F.col("request_id"), F.col("order_index")).alias("order_id"),
    )


def feed_audit(requests: DataFrame, usable: DataFrame, feed: DataFrame, customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Per request: usable, rows, inside, known keys, quantity range, distinct ids."""
    known_c = customers.select("customer_id").distinct().withColumn("_kc", F.lit(1))
    known_e = employees.select("employee_id").distinct().withColumn("_ke", F.lit(1))
    checked = (
        feed.join(requests.select("request_id", "area_id"), "request_id")
        .join(usable.select("area_id", "edges"), "area_id", "left")
        .join(known_c, "customer_id", "left")
        .join(known_e, "employee_id", "left")
    )
    per_request = checked.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(strictly_inside(F.col("edges"), F.col("longitude"), F.col("latitude")), 1)).alias("inside"),
        F.count("_kc").alias("known_customers"),
        F.count("_ke").alias("known_employees"),
        F.count(F.when(F.col("quantity_products").between(0, 50), 1)).alias("quantity_ok"),
        F.count_distinct("order_id").alias("distinct_ids"),
    )
    flags = requests.join(usable.select("area_id", F.lit(True).alias("_usable")), "area_id", "left").select(
        "request_id", F.coalesce("_usable", F.lit(False)).alias("usable")
    )
    zero = F.lit(0).cast("bigint")
    out = flags.join(per_request, "request_id", "left")
    return out.select(
        "request_id",
        "usable",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["rows", "inside", "known_customers", "known_employees", "quantity_ok", "distinct_ids"]],
    )
