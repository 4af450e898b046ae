"""Repeatable sampling, assignment and fleet generation.

Draws use ``h(seed, key)`` from ``functions.hashing`` and never Spark's
``rand``, whose values depend on partitioning: the same seed gives the same
result on any cluster. Ties in hash order are broken on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerodeck.functions.hashing import h, key_text, unit
from aerodeck.operators.numbering import number_rows

# Status weights a producer uses when it labels a simulated flight.
STATUS_WEIGHTS = {"Cancelled": 0.05, "Delayed": 0.10, "Boarding": 0.175, "Landed": 0.175, "En Route": 0.50}

FLEET_FIRST_DAY = "1995-01-01"
FLEET_LAST_DAY = "2022-12-31"
FLEET_CHUNK = 10_000


def sample_n(df: DataFrame, n: int, key: list[str], seed) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniform without replacement.

    Rows are ordered by their hash and the first ``n`` kept: a distributed
    top-k, where each task keeps only its own best ``n`` rows.
    """
    k = key_text(*[F.col(c) for c in key])
    ranked = df.withColumn("_h", h(seed, k)).withColumn("_k", k)
    return ranked.orderBy("_h", "_k").limit(n).drop("_h", "_k")


def weighted_assign(df: DataFrame, key: str, weights: dict[str, float], seed, out: str = "status") -> DataFrame:
    """Label each row with a category drawn by weight, independently per row.

    Negative weights count as 0 and the rest are scaled to sum to 1; when all
    are 0 every category is equally likely.
    """
    clean = {k: max(0.0, float(w)) for k, w in weights.items()}
    total = sum(clean.values())
    if total <= 0:
        clean = {k: 1.0 for k in clean}
        total = float(len(clean))
    u = unit(seed, F.col(key))
    expr = None
    acc = 0.0
    names = list(clean)
    for i, name in enumerate(names):
        acc += clean[name] / total
        if clean[name] == 0:
            continue
        bound = 1.0 if i == len(names) - 1 else acc
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    last = [n for n in names if clean[n] > 0][-1]
    return df.withColumn(out, expr.otherwise(F.lit(last)))


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def expand_by_count(df: DataFrame, count_col: str, out: str = "ordinal", chunk: int = FLEET_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times with ordinals 1..count; 0 or null gives none.

    Large counts are first split into chunks of ``chunk`` ordinals that are
    spread over the cluster, so one huge count does not run in one task.
    """
    c = F.col(count_col)
    chunks = df.filter(c > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((c - 1) / chunk).cast("int"))))
    spread = chunks.repartition("_chunk", *[x for x in df.columns if x != count_col][:1])
    lo = F.col("_chunk") * chunk + 1
    hi = F.least((F.col("_chunk") + 1) * chunk, c)
    return spread.withColumn(out, F.explode(F.sequence(lo.cast("int"), hi.cast("int")))).drop("_chunk")


def generate_fleet(airlines: DataFrame, models: DataFrame, seed) -> DataFrame:
    """One aircraft per unit of each airline's fleet size, with gap-free ids.

    Airlines are ordered by name; each gets a contiguous run of numbers after
    the fleets before it (a running sum over the airline list, one row per
    airline). Ids are ``AC`` plus the number padded to at least five digits.
    Each aircraft's model is drawn uniformly from the model rows and its build
    date uniformly from 1995-01-01..2022-12-31, both by hash of the id.
    """
    from pyspark.sql import Window

    fleets = airlines.filter(F.col("Aircraft_Count") > 0).select("Airline_Name", "Aircraft_Count")
    w = Window.orderBy("Airline_Name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = fleets.withColumn("_offset", F.coalesce(F.sum("Aircraft_Count").over(w), F.lit(0)))
    rows = expand_by_count(offsets, "Aircraft_Count", out="fleet_ordinal")
    numbered = rows.withColumn("_n", F.col("_offset") + F.col("fleet_ordinal"))
    ids = numbered.withColumn("Aircraft_ID", F.format_string("AC%05d", F.col("_n")))
    model_list = models.select("Model_ID")
    indexed = number_rows(model_list, [], ["Model_ID"], out="_m", partitions=1)
    m = indexed.count()
    if m == 0:
        indexed = indexed.withColumn("Model_ID", F.lit(None).cast("string"))
        m = 1
    days = F.datediff(F.lit(FLEET_LAST_DAY).cast("date"), F.lit(FLEET_FIRST_DAY).cast("date")) + 1
    drawn = ids.withColumn("_m", (h(f"{seed}:model", F.col("Aircraft_ID")) % F.lit(m)) + 1)
    with_model = drawn.join(indexed, "_m", "left")
    return with_model.select(
        "Aircraft_ID", "Airline_Name", F.col("fleet_ordinal").cast("int").alias("fleet_ordinal"), "Model_ID",
        F.date_add(F.lit(FLEET_FIRST_DAY).cast("date"), (h(f"{seed}:built", F.col("Aircraft_ID")) % days).cast("int")).alias("Manufactured_Date"),
    )


def fill_flights(flights: DataFrame, capacity_col: str, pool: DataFrame, pool_key: list[str], seed) -> DataFrame:
    """Seat ``min(capacity, P)`` distinct people from the pool of ``P`` on every flight.

    The pool is numbered 0..P-1 in hash order. A flight takes the people at
    positions ``(h(seed, flight) + i) mod P`` for seats ``i + 1``; the slots
    are exploded and equi-joined to the numbered pool, so the work is one
    join of output size, with no cross join.
    """
    k = key_text(*[F.col(c) for c in pool_key])
    hashed = pool.withColumn("_h", h(seed, k)).withColumn("_k", k)
    numbered = number_rows(hashed, [], ["_h", "_k"], out="_pos").withColumn("_pos", F.col("_pos") - 1)
    size = numbered.count()
    if size == 0:
        return flights.select("Flight_ID").limit(0).select(
            "Flight_ID", F.lit(None).cast("int").alias("Seat_No"), *[F.lit(None).cast("string").alias(c) for c in pool_key]
        )
    cap = F.least(F.col(capacity_col), F.lit(size))
    slots = (
        flights.filter(F.col(capacity_col) > 0)
        .withColumn("_start", h(f"{seed}:flight", F.col("Flight_ID")) % F.lit(size))
        .withColumn("_i", F.explode(F.sequence(F.lit(0), (cap - 1).cast("int"))))
        .withColumn("_pos", (F.col("_start") + F.col("_i")) % F.lit(size))
    )
    seated = slots.join(numbered.select("_pos", *pool_key), "_pos")
    return seated.select("Flight_ID", (F.col("_i") + 1).cast("int").alias("Seat_No"), *pool_key)
