"""How long deliveries take: a typed log of delivered orders, and reports over it.

Runners type distances and durations by hand ("12.4 km", "32mins"), so the log turns them into
numbers once and every report works on the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealstats.functions.delivery import is_delivered, measured, measured_pattern

OID = "order_id"
DISTANCE_UNITS = ["km"]
DURATION_UNITS = ["minutes", "minute", "mins", "min"]


def minutes_between(start: str, end: str) -> Column:
    """Minutes from one wall-clock time to a later one, with fractions."""
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / 60


def delivery_log(
    runner_orders: DataFrame, customer_orders: DataFrame, runner_pickups: DataFrame
) -> DataFrame:
    """One row per delivered order, with its size, times, distance and duration as numbers.

    `lines` counts the order's pizzas (0 with none) and `order_time` is the earliest time among
    them. Distances and durations that are zero or cannot be read are null. `prep_min` is null
    when the pickup is earlier than the order.
    """
    sizes = customer_orders.groupBy(OID).agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_time").alias("order_time")
    )
    orders = (
        runner_orders.where(is_delivered("distance"))
        .join(sizes, OID, "left")
        .join(runner_pickups, OID, "left")
        .withColumns({
            "distance_km": measured("distance", DISTANCE_UNITS),
            "duration_min": measured("duration", DURATION_UNITS),
        })
    )
    prep = F.when(
        F.col("pickup_time") >= F.col("order_time"), minutes_between("order_time", "pickup_time")
    )
    return orders.select(
        OID, "runner_id", F.coalesce("lines", F.lit(0)).alias("lines"), "order_time", "pickup_time",
        "distance_km", "duration_min", prep.alias("prep_min"),
        (F.col("distance_km") * 60 / F.col("duration_min")).alias("speed_kmh"),
    )


DELIVERY_LOG_SQL = r"""
WITH sizes AS (
    SELECT order_id, COUNT(*) AS lines, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id
), typed AS (
    SELECT r.order_id, r.runner_id, COALESCE(s.lines, 0) AS lines, s.order_time, p.pickup_time,
           NULLIF(TRY_CAST(regexp_extract(lower(r.distance),
               '\A *([0-9]+(\.[0-9]+)?) *(km)? *\z', 1) AS DOUBLE), 0) AS distance_km,
           NULLIF(TRY_CAST(regexp_extract(lower(p.duration),
               '\A *([0-9]+(\.[0-9]+)?) *(min|mins|minute|minutes)? *\z', 1) AS DOUBLE), 0) AS duration_min
    FROM runner_orders r LEFT JOIN sizes s USING (order_id) LEFT JOIN runner_pickups p USING (order_id)
    WHERE rtrim(r.distance, ' ') <> '0'
)
SELECT *, CASE WHEN pickup_time >= order_time
               THEN (epoch_us(pickup_time) - epoch_us(order_time)) / 60e6 END AS prep_min,
       distance_km * 60 / duration_min AS speed_kmh
FROM typed
"""


def unreadable_deliveries(runner_orders: DataFrame, runner_pickups: DataFrame) -> DataFrame:
    """Delivered orders whose distance or duration text is no number, with both texts as typed.

    A missing text is not an unreadable one.
    """
    unreadable = ~F.col("distance").rlike(measured_pattern(DISTANCE_UNITS)) | F.coalesce(
        ~F.col("duration").rlike(measured_pattern(DURATION_UNITS)), F.lit(False)
    )
    return (
        runner_orders.where(is_delivered("distance"))
        .join(runner_pickups.select(OID, "duration"), OID, "left")
        .where(unreadable)
        .select(OID, "runner_id", "distance", "duration")
    )


def runner_speed(log: DataFrame) -> DataFrame:
    """Per runner: deliveries, average speed over the timed ones, and average wait for pickup.

    The speed is all kilometres over all hours on the road, so long rides weigh more.
    """
    timed = F.col("speed_kmh").isNotNull()
    hours = F.sum(F.when(timed, F.col("duration_min"))) / 60
    return log.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("speed_kmh").alias("timed_deliveries"),
        (F.sum(F.when(timed, F.col("distance_km"))) / hours).alias("avg_speed_kmh"),
        F.avg("prep_min").alias("avg_prep_min"),
    )


RUNNER_SPEED_SQL = f"""
WITH log AS ({DELIVERY_LOG_SQL})
SELECT runner_id, COUNT(*) AS deliveries, COUNT(speed_kmh) AS timed_deliveries,
       SUM(distance_km) FILTER (speed_kmh IS NOT NULL) * 60
           / SUM(duration_min) FILTER (speed_kmh IS NOT NULL) AS avg_speed_kmh,
       AVG(prep_min) AS avg_prep_min
FROM log GROUP BY runner_id
"""


def exact_percentile(rows: DataFrame, key: str, value: str, percent: int) -> DataFrame:
    """Per `key`, the smallest `value` that at least `percent` % of the group do not exceed.

    Values are counted per whole unit first, which tells in which unit the answer lies. Only that
    unit's distinct values are then put in order, so a group may be of any size.
    """
    rows = rows.select(key, value, F.floor(value).alias("__unit"))
    units = rows.groupBy(key, "__unit").agg(F.count(F.lit(1)).alias("__n"))
    group = Window.partitionBy(key)
    up_to = F.sum("__n").over(group.orderBy("__unit"))
    needed = F.ceil(F.sum("__n").over(group) * percent / F.lit(100))
    target = (
        units.select(key, "__unit", "__n", up_to.alias("__up_to"), needed.alias("__needed"))
        .where("__up_to >= __needed AND __up_to - __n < __needed")
        .select(key, "__unit", F.expr("__needed - (__up_to - __n)").alias("__rank"))
    )
    inside = rows.join(target, [key, "__unit"]).groupBy(key, value, "__rank").agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        inside.withColumn("__up_to", F.sum("__n").over(group.orderBy(value)))
        .where("__up_to >= __rank")
        .groupBy(key)
        .agg(F.min(value).alias(value))
    )


def delivery_time_by_order_size(log: DataFrame) -> DataFrame:
    """Per number of pizzas in an order: how long customers wait, on average and at worst.

    `p90_total_min` is the wait that nine in ten orders do not exceed. Orders without a known
    preparation time and duration count in `orders` only.
    """
    total = F.col("prep_min") + F.col("duration_min")
    orders = log.where("lines > 0").select("lines", "prep_min", total.alias("total_min"))
    timed = F.col("total_min").isNotNull()
    averages = orders.groupBy("lines").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("total_min").alias("timed_orders"),
        F.avg(F.when(timed, F.col("prep_min"))).alias("avg_prep_min"),
        F.avg("total_min").alias("avg_total_min"),
    )
    p90 = exact_percentile(orders.where(timed), "lines", "total_min", 90)
    return averages.join(p90.withColumnRenamed("total_min", "p90_total_min"), "lines", "left")


DELIVERY_TIME_BY_ORDER_SIZE_SQL = f"""
WITH log AS ({DELIVERY_LOG_SQL}), orders AS (
    SELECT lines, prep_min, prep_min + duration_min AS total_min FROM log WHERE lines > 0
)
SELECT lines, COUNT(*) AS orders, COUNT(total_min) AS timed_orders,
       AVG(prep_min) FILTER (total_min IS NOT NULL) AS avg_prep_min, AVG(total_min) AS avg_total_min,
       quantile_disc(total_min, 0.9) AS p90_total_min
FROM orders GROUP BY lines
"""


def peak_runners(log: DataFrame) -> DataFrame:
    """The most runners on the road at one moment of each day, and the earliest such moment.

    `log` is that of `delivery_log`. A runner is on the road from a pickup until its duration is over, and
    counts once however many trips overlap. Trips are cut at midnight. Within a day the changes in the number of
    runners are summed up hour by hour, and each hour starts from the total of those before it.
    """
    ends = F.col("pickup_time") + F.make_dt_interval(secs=(F.col("duration_min") * 60).cast("decimal(18,6)"))
    moment = F.make_dt_interval(secs=F.lit(0.000001).cast("decimal(18,6)"))
    trips = log.where("runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration_min > 0").select(
        "runner_id", F.col("pickup_time").alias("start"), ends.alias("end")
    )
    day = F.col("day").cast("timestamp_ntz")
    parts = trips.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - moment)))).select(
        "runner_id", "day", F.greatest("start", day).alias("start"),
        F.least("end", day + F.make_dt_interval(days=F.lit(1))).alias("end"),
    )
    earlier = Window.partitionBy("runner_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # What an earlier trip of the runner covers already is left out.
    alone = parts.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    changes = (
        alone.select("day", F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
        )))
        .where(F.to_date("at") == F.col("day"))
        .groupBy("day", F.hour("at").alias("hour"), "at").agg(F.sum("change").alias("change"))
    )
    before = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("day", "hour").agg(F.sum("change").alias("total")).select(
        "day", "hour", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")
    )
    running = F.sum("change").over(Window.partitionBy("day", "hour").orderBy("at"))
    counted = changes.withColumn("running", running).join(hours, ["day", "hour"])
    most = F.min(F.struct((-F.col("before") - F.col("running")).alias("fewer"), "at"))
    return counted.groupBy("day").agg(most.alias("most")).select(
        "day", (-F.col("most.fewer")).alias("peak_runners"), F.col("most.at").alias("peak_start")
    )


PEAK_RUNNERS_SQL = f"""
WITH log AS ({DELIVERY_LOG_SQL}), trips AS (
    SELECT runner_id, pickup_time AS s, pickup_time + to_microseconds(CAST(duration_min * 60e6 AS BIGINT)) AS e
    FROM log WHERE runner_id IS NOT NULL AND pickup_time IS NOT NULL AND duration_min > 0
), parts AS (
    SELECT runner_id, CAST(d AS DATE) AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
    FROM trips, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) t(d)
), counts AS (
    SELECT m.day, m.s AS moment, COUNT(DISTINCT runner_id) AS runners
    FROM (SELECT DISTINCT day, s FROM parts) m JOIN parts p ON p.day = m.day AND p.s <= m.s AND m.s < p.e
    GROUP BY ALL
)
SELECT day, MAX(runners) AS peak_runners, arg_min(moment, (-runners, moment)) AS peak_start FROM counts GROUP BY day
"""


def late_pickups(pickups: DataFrame, minutes: int = 60) -> DataFrame:
    """Orders (`order_id`, `order_time`, `pickup_time`) not picked up within `minutes` minutes, or not at all.

    A pickup before the order comes from a wrong clock and is in time.
    """
    limit = F.col("order_time") + F.make_dt_interval(mins=F.lit(minutes))
    late = F.col("pickup_time").isNull() | (F.col("pickup_time") > limit)
    return pickups.where(F.col("order_time").isNotNull() & late).select(OID, "order_time")


LATE_PICKUPS_SQL = """
SELECT order_id, MIN(order_time) AS order_time FROM customer_orders
WHERE order_id NOT IN (
    SELECT order_id FROM runner_pickups JOIN (SELECT order_id, MIN(order_time) AS t FROM customer_orders GROUP BY ALL)
    USING (order_id) WHERE pickup_time <= t + INTERVAL 60 MINUTE)
GROUP BY order_id HAVING MIN(order_time) IS NOT NULL
"""
