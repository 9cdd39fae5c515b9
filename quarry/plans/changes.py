"""Change history: capture the difference of two snapshots, rebuild a table as of a
change sequence number, validate a history, and keep attribute validity intervals.

Change rows carry ``seq`` and ``op_code`` (1 delete, 2 insert, 3 update before image,
4 update after image) followed by the table's columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position
from quarry.sources import storage

DELETE, INSERT, BEFORE, AFTER = 1, 2, 3, 4


def capture_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Change rows turning ``old`` into ``new`` (compared on all columns, nulls equal).

    One full outer join on the key; each differing pair emits its images through one
    ``explode``; ``seq`` follows (key, op_code) and is assigned from a range-partitioned
    global order, so a before image and its after image take consecutive numbers."""
    cols = old.columns
    o = old.select(F.col(key).alias("__k"), F.struct(*cols).alias("__old"))
    n = new.select(F.col(key).alias("__k"), F.struct(*cols).alias("__new"))
    joined = o.join(n, "__k", "full")
    same = reduce(lambda a, b: a & b, [F.col(f"__old.{c}").eqNullSafe(F.col(f"__new.{c}")) for c in cols])
    image_type = o.schema["__old"].dataType.simpleString()
    empty = F.array().cast(f"array<struct<op_code:int,image:{image_type}>>")
    images = (F.when(F.col("__new").isNull(), F.array(F.struct(F.lit(DELETE).alias("op_code"),
                                                               F.col("__old").alias("image"))))
              .when(F.col("__old").isNull(), F.array(F.struct(F.lit(INSERT).alias("op_code"),
                                                              F.col("__new").alias("image"))))
              .when(~same, F.array(F.struct(F.lit(BEFORE).alias("op_code"), F.col("__old").alias("image")),
                                   F.struct(F.lit(AFTER).alias("op_code"), F.col("__new").alias("image"))))
              .otherwise(empty))
    rows = joined.select(F.explode(images).alias("c")).select("c.op_code", "c.image.*")
    numbered = with_position(rows, [F.col(key).asc(), F.col("op_code").asc()], "seq")
    return numbered.select(F.col("seq").cast("long"), F.col("op_code").cast("int"), *cols)


def append_changes(spark: SparkSession, rows: DataFrame, history_dir: str, capture: str) -> DataFrame:
    """Add the change rows of one ``capture`` (any unique label, such as the date of the new
    snapshot) to the stored history and return those rows as stored. A capture that is
    already there stays as it is, so a repeated run adds nothing twice."""
    target = f"{history_dir.rstrip('/')}/capture={capture}"
    if not storage.exists(spark, target):
        staging = storage.version_path(f"{history_dir.rstrip('/')}/_staging")
        rows.write.mode("errorifexists").parquet(staging)
        if not storage.rename(spark, staging, target):
            raise RuntimeError(f"could not publish {target}")
    return spark.read.schema(rows.schema).parquet(target)


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str, as_of_seq: int | None = None) -> DataFrame:
    """The table after applying ``changes`` with seq <= ``as_of_seq`` (all when None):
    per key the last change among codes 1, 2 and 4 decides (1 removes the row)."""
    cols = snapshot.columns
    relevant = changes.where(F.col("op_code").isin(DELETE, INSERT, AFTER))
    if as_of_seq is not None:
        relevant = relevant.where(F.col("seq") <= as_of_seq)
    last = relevant.groupBy(F.col(key).alias("__k")).agg(
        F.max_by(F.struct("op_code", *cols), "seq").alias("__last"))
    untouched = snapshot.join(last.select(F.col("__k").alias(key)), key, "left_anti")
    changed = last.where(F.col("__last.op_code") != DELETE).select(*[F.col(f"__last.{c}").alias(c) for c in cols])
    return untouched.unionByName(changed)


def validate_changes(changes: DataFrame) -> DataFrame:
    """Offending-row counts per rule: illegal codes, repeated seq, before images not
    directly followed by their after image, and after images not directly preceded by
    their before image (neighbours in seq order, found through global positions)."""
    key_cols = [c for c in changes.columns if c not in ("seq", "op_code")]
    key = key_cols[0]
    rows = changes.select("seq", "op_code", F.col(key).alias("__key"))
    pos = with_position(rows, [F.col("seq").asc(), F.col("op_code").asc(), F.col("__key").asc()], "__pos")
    nxt = pos.select((F.col("__pos") - 1).alias("__pos"), F.col("op_code").alias("__next_code"),
                     F.col("__key").alias("__next_key"))
    prv = pos.select((F.col("__pos") + 1).alias("__pos"), F.col("op_code").alias("__prev_code"),
                     F.col("__key").alias("__prev_key"))
    linked = pos.join(nxt, "__pos", "left").join(prv, "__pos", "left")
    before_ok = (F.col("__next_code") == AFTER) & (F.col("__next_key") == F.col("__key"))
    after_ok = (F.col("__prev_code") == BEFORE) & (F.col("__prev_key") == F.col("__key"))
    distinct_seq = changes.select("seq").distinct().select(F.count(F.lit(1))).scalar()
    counts = linked.agg(
        F.count_if(~F.coalesce(F.col("op_code").isin(1, 2, 3, 4), F.lit(False))).alias("illegal_code"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("op_code") == BEFORE) & ~F.coalesce(before_ok, F.lit(False))).alias("before_without_after"),
        F.count_if((F.col("op_code") == AFTER) & ~F.coalesce(after_ok, F.lit(False))).alias("after_without_before"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("illegal_code").alias("rule"), F.col("illegal_code").alias("violations")),
        F.struct(F.lit("duplicate_seq").alias("rule"), (F.col("rows") - distinct_seq).alias("violations")),
        F.struct(F.lit("before_without_after").alias("rule"), F.col("before_without_after").alias("violations")),
        F.struct(F.lit("after_without_before").alias("rule"), F.col("after_without_before").alias("violations")),
    )).alias("r")).select("r.rule", F.col("r.violations").cast("long").alias("violations"))


ORDER_EVENTS = (("created", "order_purchase_timestamp"), ("approved", "order_approved_at"),
                ("shipped", "order_delivered_carrier_date"), ("delivered", "order_delivered_customer_date"))


def status_history(orders: DataFrame) -> DataFrame:
    """Validity intervals of each order's status, built per order from its timestamps.

    Everything happens inside one row (array build, sort, explode), so there is no
    shuffle: an order's events never leave its row."""
    events = F.array(*[F.struct(F.col(ts).alias("t"), F.lit(i).alias("o"), F.lit(s).alias("status"))
                       for i, (s, ts) in enumerate(ORDER_EVENTS, start=1)])
    present = F.filter(events, lambda e: e["t"].isNotNull())
    latest = F.array_max(F.transform(present, lambda e: e["t"]))
    known = [s for s, _ in ORDER_EVENTS]
    final = F.when(~F.col("order_status").isin(*known) & latest.isNotNull(), F.array(F.struct(
        (latest + F.expr("INTERVAL 1 SECOND")).alias("t"), F.lit(len(known) + 1).alias("o"),
        F.col("order_status").alias("status")))).otherwise(
        F.array().cast("array<struct<t:timestamp_ntz,o:int,status:string>>"))
    timeline = F.array_sort(F.concat(present, final))
    exploded = orders.select("order_id", timeline.alias("tl")).select(
        "order_id", "tl", F.posexplode("tl").alias("i", "e"))
    valid_to = F.try_element_at(F.col("tl"), F.col("i") + 2)["t"]
    return exploded.select("order_id", F.col("e.status").alias("status"), F.col("e.t").alias("valid_from"),
                           valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def status_as_of(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Each review with the order status valid at its creation time (an as-of join: key
    equality plus valid_from <= t < valid_to)."""
    h = history.select(F.col("order_id").alias("__o"), "status", "valid_from", "valid_to")
    t = F.col("review_creation_date")
    cond = ((F.col("order_id") == F.col("__o")) & (F.col("valid_from") <= t)
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return reviews.select("review_id", "order_id", "review_creation_date").join(h, cond, "left").select(
        "review_id", "order_id", "review_creation_date", F.col("status").alias("status_at_review"))
