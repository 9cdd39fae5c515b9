"""Type inference, samples, linked groups, list partitions, pages, order sheets and case files
on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.jobs import service
from quarry.operators import pages
from quarry.operators.graphs import shared_item_groups
from quarry.operators.inference import infer_types, typed_table
from quarry.operators.list_partitions import ListPartitions, UnlistedValues
from quarry.operators.sampling import sample_per_group
from quarry.plans import order_sheets
from quarry.sources import storage
from quarry.sources.files import read_orc, write_orc

COLUMNS = {  # values, inferred type, what rules out the next narrower type, type to load with
    "small": (["1", "-7", "", "0"], "int", None, "int"),
    "large": (["1", "2147483648", "", "3"], "bigint", "2147483648", "bigint"),
    "money": (["12.50", "3", "-0.125", None], "decimal", "-0.125", "decimal(5,3)"),
    "huge": (["9" * 38, "1", "", ""], "decimal", "9" * 38, "decimal(38,0)"),
    "too_huge": (["9" * 39, "1", "", ""], "string", "9" * 39, "string"),
    "zip": (["01234", "12345", "", "1"], "string", "01234", "string"),
    "spaced": ([" 1", "2", "3", "4"], "string", " 1", "string"),
    "at": (["2024-02-29 10:00:00", "", "", ""], "timestamp", None, "timestamp_ntz"),
    "no_date": (["2023-02-29 10:00:00", "", "", ""], "string", "2023-02-29 10:00:00", "string"),
    "mixed": (["2024-02-29 10:00:00", "5", "", ""], "string", "2024-02-29 10:00:00", "string"),
    "line": (["1\n", "2", "", ""], "string", "1\n", "string"),
    "odd.name": (["", None, "", ""], None, None, "string"),
}


def test_types_fit_every_value_and_lose_none(spark):
    rows = list(zip(*(values for values, *_ in COLUMNS.values())))
    raw = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in COLUMNS))
    found = infer_types(raw.repartition(4), "t")
    for r in found.collect():
        values, kind, example, loaded = COLUMNS[r.column_name]
        assert (r.table_name, r.blank, r.inferred_type, r.counterexample, r.sql_type) == ("t", sum(not v for v in values), kind, example, loaded)
    typed = typed_table(raw, found)
    assert dict(typed.dtypes)["money"] == "decimal(5,3)"
    # Every value that was there still is.
    assert typed.agg(*[F.count(f"`{c}`").alias(c) for c in COLUMNS]).first().asDict() == {c: sum(bool(v) for v in values) for c, (values, *_) in COLUMNS.items()}
    assert {r.inferred_type for r in infer_types(raw.limit(0), "t").collect()} == {None}


def test_samples_are_repeatable_fair_and_mergeable(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "a").when(F.col("id") < 997, "b").alias("g"), F.lit("x").alias("draw"))
    pick = lambda df, seed=42, n=5: sample_per_group(df, ["g"], n, ["id"], seed)
    sample = pick(rows).collect()
    assert Counter(r.g for r in sample) == {"a": 5, "b": 5, None: 3}
    shuffled = rows.repartition(7, F.rand(3)).unionByName(rows.where("id % 3 = 0"))
    assert set(pick(shuffled).collect()) == set(sample) and len(pick(shuffled).collect()) == 13
    halves = pick(rows.where("id % 2 = 0")).unionByName(pick(rows.where("id % 2 = 1")))
    assert set(pick(halves).collect()) == set(sample)
    assert set(sample) < set(pick(rows, n=8).collect())
    # Over many seeds, each tenth of the ids is drawn about equally often.
    seeds = spark.range(200).select(F.col("id").alias("seed"))
    drawn = rows.where("id < 100").crossJoin(seeds).groupBy("seed").agg(F.min_by("id", F.xxhash64("seed", "id")).alias("id"))
    assert drawn.groupBy(F.floor(F.col("id") / 10)).count().agg(F.max("count")).first()[0] < 45
    assert pick(rows.limit(0)).count() == 0


def test_linked_groups_equal_a_plain_loop(spark):
    rng = random.Random(8)
    pairs = [(f"s{i:03}", f"p{i}") for i in range(60)] + [(f"s{i + 1:03}", f"p{i}") for i in range(59)]  # one long chain
    pairs += [(f"t{rng.randrange(80)}", f"q{rng.randrange(120)}") for _ in range(110)] + [("u1", None), ("u2", None), (None, "p1"), ("s000", "p0")]
    groups = {s: {s} for s, _ in pairs if s}
    for item in {p for _, p in pairs if p}:
        members = [s for s, p in pairs if p == item and s]
        joint = set().union(*(groups[s] for s in members))
        for s in joint:
            groups[s] = joint
    items = lambda group: len({p for s, p in pairs if s in group and p})
    found = shared_item_groups(spark.createDataFrame(pairs, "seller string, product string"), "seller", "product").collect()
    assert {r.seller: tuple(r)[1:] for r in found} == {s: (min(g), len(g), items(g)) for s, g in groups.items()}
    assert len(found) == len(groups)


def test_a_delivery_replaces_only_the_partitions_it_touches(spark, workdir):
    rows = spark.createDataFrame([(i, "abcd"[i % 4]) for i in range(40)], "id long, kind string")
    table = ListPartitions(spark, workdir, rows.schema, "kind", {"first": ["a", "b"], "second": ["c"], "third": ["d"], "none": ["z"]})
    assert table.read().count() == 0
    assert table.replace(rows) == ["first", "second", "third"]
    before = table.folders()
    assert table.replace(rows.where("kind = 'c' AND id < 20").withColumn("id", -F.col("id"))) == ["second"]
    after = table.folders()
    assert {name for name in after if after[name] != before[name]} == {"second"}
    assert sorted(r.id for r in table.read("second").collect()) == [-18, -14, -10, -6, -2]
    for bad, named in ((spark.createDataFrame([(1, "d"), (2, "x"), (3, "y")], rows.schema), ["x", "y"]), (spark.createDataFrame([(1, None)], rows.schema), [None])):
        with pytest.raises(UnlistedValues) as refused:
            table.replace(bad)
        assert refused.value.values == named and table.folders() == after
    assert {r.partition_name: r.n for r in table.totals(F.count(F.lit(1)).alias("n")).collect()} == {"first": 20, "second": 5, "third": 10, "none": 0}


def test_a_page_reads_only_its_files(spark, workdir):
    rows = spark.createDataFrame([(i * 7919 % 1000, f"r{i}") for i in range(1000)], "n long, name string").repartition(5)
    pages.store_pages(rows, [F.desc("n"), F.asc("name")], f"{workdir}/p", rows_in_file=90)
    files = len([s for s in storage.data_file_sizes(spark, f"{workdir}/p/rows")])
    expected = sorted(((r.n, r.name) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    seen = []
    for page in range(1, 16):
        found = pages.read_page(spark, f"{workdir}/p", 70, page)
        assert len(found.inputFiles()) <= 2 < files
        seen += [(r.position, r.n, r.name) for r in found.orderBy("position").collect()]
    assert seen == [(i + 1, *r) for i, r in enumerate(expected)]
    assert pages.read_page(spark, f"{workdir}/p", 70).count() == 1000 - 14 * 70
    assert [pages.read_page(spark, f"{workdir}/p", 70, p).count() for p in (-1, 0, 16)] == [0, 0, 0]
    pages.store_pages(rows.limit(0), [F.asc("n")], f"{workdir}/empty")
    assert pages.read_page(spark, f"{workdir}/empty", 70).count() == 0


def test_order_sheets_keep_pairs_and_set_bad_rows_aside(spark):
    rows = [(1, "x", ["a", "b", "a"], ["A", None, "A"], [1, 2, 3]), (2, "x", ["b", "c"], ["B", "C"], [4]), (3, "y", ["c"], ["C"], [0]),
            (3, "z", ["c"], ["C"], [5]), (4, "y", [], [], []), (5, "y", None, ["C"], [1]), (None, "y", ["d"], [None], [-1])]
    tables = order_sheets.normalized_orders(spark.createDataFrame(
        rows, "order_id long, customer_id string, skus array<string>, names array<string>, quantities array<int>"))
    assert {tuple(r) for r in tables["order_lines"].collect()} == {(1, "a", 4), (1, "b", 2), (None, "d", -1)}
    assert {tuple(r) for r in tables["orders"].collect()} == {(1, "x"), (4, "y"), (None, "y")}
    assert {tuple(r) for r in tables["products"].collect()} == {("a", "A"), ("b", None), ("d", None)}
    assert Counter((r.order_id, r.reason) for r in tables["bad_rows"].collect()) == {
        (2, order_sheets.UNEQUAL): 1, (5, order_sheets.UNEQUAL): 1, (3, order_sheets.REPEATED): 2}


def test_orc_lookup_equals_parquet_and_skips_stripes(spark, workdir):
    rows = spark.range(50_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), "id")
    write_orc(rows.sort("k"), f"{workdir}/orc", bloom_filter=["k"])
    rows.write.parquet(f"{workdir}/parquet")
    key = rows.where("id = 777").first().k
    found = read_orc(spark, f"{workdir}/orc").where(F.col("k") == key)
    assert found.collect() == spark.read.parquet(f"{workdir}/parquet").where(F.col("k") == key).collect()
    assert "EqualTo(k," in found._jdf.queryExecution().executedPlan().toString()


def test_case_files_store_a_query_and_keep_unknown_people(spark, workdir):
    at = "cast('2024-01-0{}' as timestamp_ntz)"
    orders = spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"('o{i}', 'c{i}', 'delivered', {at.format(9 - i)})" for i in range(1, 6)) + " AS t(order_id, customer_id, order_status, order_purchase_timestamp)")
    customers = spark.createDataFrame([("c1", "ann"), ("c2", "ann"), ("c3", "bob"), ("c4", "o'neil `x`")], "customer_id string, customer_unique_id string")
    reviews = spark.createDataFrame([("r1", "o1", 1), ("r2", "o3", 5), ("r3", "o5", 1), ("r4", "o9", 1), ("r5", "o4", 1)], "review_id string, order_id string, review_score int")
    for name, df in (("mkt_orders", orders), ("mkt_customers", customers), ("mkt_reviews", reviews)):
        df.write.parquet(f"{workdir}/{name}.parquet")
    found = service.complaint_case_files(spark, workdir, f"{workdir}/out")
    assert {(r.review_id, r.order_id) for r in found.collect()} == {("r1", "o1"), ("r1", "o2"), ("r5", "o4")}
    assert {r.review_id for r in spark.read.parquet(f"{workdir}/out/unknown_person").collect()} == {"r3", "r4"}
    by_date = spark.sql("SELECT * FROM person_orders(:person)", args={"person": "ann"})
    assert [r.order_id for r in by_date.collect()] == ["o2", "o1"]
