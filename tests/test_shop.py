"""Shop jobs on a small made-up product and price list."""

import glob
import os

from troika import jobs
from troika.plans import shop
from troika.session import checkpoint_root, local_path


def _tables(spark):
    products = spark.createDataFrame(
        [(1, "Хлеб, ржаной"), (7, " tea\t"), (9, "salt"), (3, None)], "product_id long, description string"
    )
    prices = spark.createDataFrame(
        [(1, 20.0), (1, 18.25), (7, 64.5), (7, 71.0), (12, 4.0), (3, None), (1, 18.25)],
        "product_id long, price double",
    )
    return products, prices


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_joins(spark):
    products, prices = _tables(spark)
    assert len(shop.price_list(products, prices).collect()) == 6  # 1 three times, 7 twice, 3 once
    assert _rows(shop.first_price_join(products, prices)) == _rows(
        spark.createDataFrame(
            [(1, "Хлеб, ржаной", 18.25), (7, " tea\t", 64.5), (3, None, None)],
            "product_id long, description string, price double",
        )
    )
    counts = shop.join_row_counts(products, prices).first()
    assert (counts.product_rows, counts.price_rows, counts.joined_rows) == (4, 7, 6)
    filtered = shop.filtered_count(products, prices).first()
    assert (filtered.id_a, filtered.id_b, filtered.matched_rows) == (1, 3, 4)


def test_tagged_union_drops_malformed(spark):
    products, prices = _tables(spark)
    got = _rows(shop.tagged_union(products, prices))
    assert ("7", "name", "tea") in got and ("1", "price", "18.25") in got and ("12", "price", "4.00") in got
    assert not any(r[0] == "3" for r in got)
    assert len(got) == 3 + 6


def test_summary_and_normalised(spark):
    products, prices = _tables(spark)
    summary = {r.product_id: r for r in shop.price_summary(products, prices).collect()}
    assert set(summary) == {1, 7, 3}
    assert summary[1].price_cnt == 3 and summary[1].min_price == 18.25 and summary[3].price_cnt == 0
    norm = {r.description_upper for r in shop.normalised(products, prices).collect()}
    assert "ХЛЕБ, РЖАНОЙ" in norm


def test_price_list_file_is_one_sorted_tsv(spark, work_dir):
    products, prices = _tables(spark)
    tables = os.path.join(work_dir, "tables")
    products.write.parquet(os.path.join(tables, "shop_products.parquet"))
    prices.write.parquet(os.path.join(tables, "shop_prices.parquet"))
    root = local_path(checkpoint_root(spark))
    before = set(glob.glob(os.path.join(root, "troika", "shop_price_list", "*")))
    jobs.shop_price_list(spark, tables).collect()
    (out,) = set(glob.glob(os.path.join(root, "troika", "shop_price_list", "*"))) - before
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "product_id\tdescription\tprice"
    prices_in_order = [line.rsplit("\t", 1)[1] for line in lines[1:]]
    assert prices_in_order[0] == ""  # the NULL price sorts first
    assert [float(p) for p in prices_in_order[1:]] == sorted(float(p) for p in prices_in_order[1:])
