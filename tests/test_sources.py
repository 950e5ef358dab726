"""Sources and sinks: delimited round trips, line splitting, single-file reports, text sinks."""

import glob
import os

from pyspark.sql import functions as F

from troika.operators.relational import first_match_join, union_tagged
from troika.sources.files import write_lines, write_report


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_first_match_join_uses_explicit_order(spark):
    products = spark.createDataFrame([(2, "rope"), (5, "lamp"), (6, "nail")], "product_id int, name string")
    prices = spark.createDataFrame([(2, 8.5), (2, 3.25), (5, 41.0), (5, 64.0), (8, 1.0)], "product_id int, price double")
    got = _rows(first_match_join(products, prices, "product_id", [F.col("name")], [F.col("price")]))
    assert got == [(2, "rope", 3.25), (5, "lamp", 41.0)]


def test_union_tagged_keeps_repeats(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "key string, value string")
    b = spark.createDataFrame([("2", "y")], "key string, value string")
    got = _rows(union_tagged([("name", a), ("price", b)]).select("key", "tag", "value"))
    assert got == [("1", "name", "x"), ("1", "name", "x"), ("2", "price", "y")]


def test_report_is_one_sorted_file_and_overwrites(spark, work_dir):
    df = spark.createDataFrame([(i % 7, f"n{i}") for i in range(100)], "v int, name string").repartition(5)
    path = os.path.join(work_dir, "report")
    for _ in range(2):
        write_report(df, path, [F.col("v").desc(), F.col("name")], sep="\t")
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "v\tname"
    body = [tuple(line.split("\t")) for line in lines[1:]]
    assert len(body) == 100
    assert body == sorted(body, key=lambda r: (-int(r[0]), r[1]))


def test_text_sink_writes_plain_lines(spark, work_dir):
    df = spark.createDataFrame([("ab", 3), ("ц", 1)], "k string, cnt long")
    path = os.path.join(work_dir, "lines")
    write_lines(F.concat("k", F.lit("-"), F.col("cnt").cast("string")), df, path, single_file=True)
    parts = glob.glob(os.path.join(path, "part-*"))
    with open(parts[0], encoding="utf-8") as fh:
        assert sorted(fh.read().splitlines()) == ["ab-3", "ц-1"]


def test_report_quotes_fields_like_rfc4180(spark, work_dir):
    import csv

    # Made-up names with the separator, quotes and Cyrillic text.
    rows = [("Хлеб; «ржаной»", 1), ('Сыр "Российский", 1 кг', 2), ("plain", 3)]
    df = spark.createDataFrame(rows, "name string, n int")
    path = os.path.join(work_dir, "quoted")
    write_report(df, path, [F.col("n")])
    part = glob.glob(os.path.join(path, "part-*"))[0]
    with open(part, encoding="utf-8", newline="") as fh:
        got = list(csv.reader(fh, delimiter=";"))
    assert got == [["name", "n"]] + [[name, str(n)] for name, n in rows]


def test_sql_over_registered_views(spark, data_root):
    from troika.plans import prices
    from troika.sources.tables import load_tables, register_views

    tables = f"{data_root}/odd"
    register_views(spark, tables, ("prices", "watchlist"))
    got = spark.sql(
        "SELECT product_id, count(*) AS n FROM prices WHERE product_id IN (SELECT product_id FROM watchlist) GROUP BY product_id"
    )
    t = load_tables(spark, tables, ("prices", "watchlist"))
    exp = prices.watchlisted(t["prices"], t["watchlist"]).groupBy("product_id").count()
    assert _rows(got) == _rows(exp)
