"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs whose purpose includes writing (reports, text sinks, stages,
quarantines) write under a fresh folder below the session's checkpoint root
(``spark.checkpoint.dir``). Report and text-sink jobs return what they
wrote, read back, so collecting the result never recomputes the job;
validation jobs return their counts, with the failing rows in the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troika.plans import catalog, demographics, price_series, prices, quality, regional, reports, shop, text
from troika.streaming import jobs as streaming
from troika.streaming.core import exact_glob
from troika.session import join_path, materialize, new_work_dir
from troika.sources.files import read_stage, write_lines, write_report, write_stage
from troika.sources.tables import load_tables, read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ---- price reports ----------------------------------------------------------


def price_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report price_stat, written as ';' text by max_price descending; returns the typed rows."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    out = new_work_dir(spark, "price_stat")
    stat = prices.price_stat(p, w)
    write_stage(stat, join_path(out, "data"))
    typed = read_stage(spark, join_path(out, "data"))
    write_report(typed, join_path(out, "report"), reports.price_stat_order(), columns=reports.price_stat_columns())
    return typed


def above_average_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped city pairs whose price-side city has watchlisted prices above the product mean."""
    p, w, m = _t(spark, tables_dir, "prices", "watchlist", "city_map")
    return prices.above_average_cities(p, w, m)


def _tables(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir, ("prices", "watchlist", "city_map", "demography", "cities", "products"))


def city_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ok_dem, written as one ';' file by user_cnt descending; returns its rows."""
    t = _tables(spark, tables_dir)
    out = new_work_dir(spark, "ok_dem")
    rows = reports.city_demographics(reports.keyed_demographics(t), t["cities"])
    write_stage(rows, join_path(out, "data"))
    typed = read_stage(spark, join_path(out, "data"))
    write_report(typed, join_path(out, "report"), reports.ok_dem_order(), columns=reports.ok_dem_columns())
    return typed


def city_demographics_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ok_dem as first computed: gender codes swapped and the mean age floored."""
    t = _tables(spark, tables_dir)
    return reports.city_demographics(reports.keyed_demographics(t, as_coded=True), t["cities"])


def extreme_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ok_dem cities with the extreme mean age or the highest men or women share."""
    return reports.extreme_cities(materialize(reports.keyed_demographics(_tables(spark, tables_dir))))


def extreme_cities_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extreme cities chosen from the as-coded ok_dem."""
    return reports.extreme_cities(materialize(reports.keyed_demographics(_tables(spark, tables_dir), as_coded=True)))


def product_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report product_stat, written as ';' text by price_difference descending; returns the typed rows."""
    out = new_work_dir(spark, "product_stat")
    rows = reports.product_stat_from_tables(_tables(spark, tables_dir))
    write_stage(rows, join_path(out, "data"))
    typed = read_stage(spark, join_path(out, "data"))
    write_report(typed, join_path(out, "report"), reports.product_stat_order(), columns=reports.product_stat_columns())
    return typed


def product_stat_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """product_stat for the extreme cities of the as-coded ok_dem."""
    return reports.product_stat_from_tables(_tables(spark, tables_dir), as_coded=True)


def build_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: str = "2023-03-01") -> DataFrame:
    """Stage the inputs and write the three reports, resuming any earlier run in ``out_dir``."""
    raw = load_tables(spark, tables_dir, tuple(reports.STAGERS))
    out = out_dir or new_work_dir(spark, "build_reports")
    return reports.build_reports(spark, raw, out, as_of)


def ingest_raw_datasets(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Stage the raw inputs as typed Parquet; returns the staged prices."""
    raw = load_tables(spark, tables_dir, tuple(reports.STAGERS))
    out = stage_dir or new_work_dir(spark, "ingest")
    paths = reports.ingest(raw, out)
    return read_stage(spark, paths["prices"])


# ---- more price jobs --------------------------------------------------------


def product_price_stat_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean price of every product over all its rows, watchlisted or not."""
    (p,) = _t(spark, tables_dir, "prices")
    return prices.product_price_stat_all(p)


def city_product_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mean readable price per (city, product)."""
    (p,) = _t(spark, tables_dir, "prices")
    return prices.city_product_mean_price(p)


def city_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest and dearest watchlisted price, and their row count, per price-side city."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return prices.city_price_range(p, w)


def city_price_extremes_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (cheapest, dearest) watchlisted product pair of each city, ties kept, with the gap."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return prices.city_price_extremes_all(p, w)


def city_price_gap_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten price-side cities with the widest watchlisted price gap."""
    p, w, c = _t(spark, tables_dir, "prices", "watchlist", "cities")
    return prices.city_price_gap_top10(p, w, c)


def above_mean_rows_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlisted product, its rows strictly above the rounded mean price."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return prices.above_mean_rows_per_product(p, w)


def price_rows_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price rows and readable ones per city."""
    (p,) = _t(spark, tables_dir, "prices")
    return prices.price_rows_per_city(p)


def distinct_price_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows with exact repeats removed."""
    (p,) = _t(spark, tables_dir, "prices")
    return prices.distinct_price_rows(p)


def prices_by_city_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlisted price rows and their mean per named price-side city."""
    p, w, c = _t(spark, tables_dir, "prices", "watchlist", "cities")
    return prices.prices_by_city_name(p, w, c)


def price_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city parse counts; rejected rows and their raw text go to a quarantine dataset."""
    (p,) = _t(spark, tables_dir, "prices")
    out = new_work_dir(spark, "price_parse_quality")
    write_stage(prices.rejected_prices(p), join_path(out, "quarantine"))
    return prices.price_parse_quality(p)


def watchlist_price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlisted product: named or not, readable price rows and cities pricing it."""
    w, pr, p = _t(spark, tables_dir, "watchlist", "products", "prices")
    return prices.watchlist_price_coverage(w, pr, p)


def product_price_spread_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten watchlisted products with the widest price spread."""
    p, w, pr = _t(spark, tables_dir, "prices", "watchlist", "products")
    return prices.product_price_spread_top10(p, w, pr)


def approx_price_median_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median price of each watchlisted product."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return prices.approx_price_median_per_product(p, w)


# ---- demography -------------------------------------------------------------


def birthdays_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per calendar month of birth, with a NULL bucket."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.birthdays_by_month(d)


def birthdays_by_month_wrap32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-month histogram with birth seconds wrapped to 32 bits, as older jobs computed it."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.birthdays_by_month(d, wrap32=True)


def birthdays_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-month histogram as SQL over an external table declared on tab-separated files."""
    (d,) = _t(spark, tables_dir, "demography")
    name = "birthdays_" + uuid.uuid4().hex[:12]
    return catalog.birthdays_external_table(spark, d, new_work_dir(spark, "birthdays_external_table"), name)


def youngest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three latest-born user rows."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.youngest_users(d)


def youngest_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three latest-born user rows of each user-side city."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.youngest_users_per_city(d)


def users_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per gender code."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.users_by_gender(d)


def users_by_gender_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per gender, labelled through a literal code table."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.users_by_gender_named(spark, d)


def users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per listed country, with its name."""
    d, c = _t(spark, tables_dir, "demography", "countries")
    return demographics.users_by_country(d, c)


def users_per_price_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demography rows per price-side city through the city map."""
    d, m = _t(spark, tables_dir, "demography", "city_map")
    return demographics.users_per_price_city(d, m)


def age_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User count and mean age per user-side city."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.age_by_city(d)


def city_demographics_all_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ok_dem statistics for every mapped user-side city."""
    d, m, c = _t(spark, tables_dir, "demography", "city_map", "cities")
    return demographics.city_demographics_all_cities(d, m, c)


def demographics_by_price_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User count, mean age and gender split per price-side city."""
    d, m, c = _t(spark, tables_dir, "demography", "city_map", "cities")
    return demographics.demographics_by_price_city(d, m, c)


def registrations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles created per UTC calendar month."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.registrations_by_month(d)


def demography_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demography with exact repeated rows removed."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.demography_distinct(d)


def users_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age histogram of all user rows."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.users_by_age(d)


def gender_shares_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men and women counts and shares per login region."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.gender_shares_by_region(d)


def approx_distinct_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct user ids per user-side city."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.approx_distinct_users_per_city(d)


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles of all users."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.approx_age_quantiles(d)


# ---- validation -------------------------------------------------------------


def demography_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of demography; failing rows with reasons go to a quarantine dataset."""
    d, m, c = _t(spark, tables_dir, "demography", "city_map", "countries")
    out = new_work_dir(spark, "demography_quality")
    write_stage(quality.demography_quarantine(d, m, c), join_path(out, "quarantine"))
    return quality.demography_quality(d, m, c)


def city_map_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-side cities mapped to several or to unlisted price-side cities."""
    m, c = _t(spark, tables_dir, "city_map", "cities")
    return quality.city_map_conflicts(m, c)


def product_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids carrying more than one name."""
    p, w = _t(spark, tables_dir, "products", "watchlist")
    return quality.product_name_conflicts(p, w)


# ---- text -------------------------------------------------------------------


def _count_job(spark: SparkSession, counts: DataFrame, key: str, name: str, sep: str) -> DataFrame:
    """Write counts as ``key<sep>count`` lines and return them parsed back."""
    out = new_work_dir(spark, name)
    write_lines(text.count_lines(counts, key, sep), counts, out)
    back = spark.read.option("lineSep", "\n").text(out)
    # Keys never contain the separator, so the last separator splits key from count.
    pos = F.length("value") - F.locate(sep, F.reverse("value")) + 1
    return back.select(
        F.substring("value", F.lit(1), pos - 1).alias(key),
        F.substring("value", pos + 1, F.lit(1 << 30)).cast("long").alias("cnt"),
    )


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, written as ``word<TAB>count`` lines; returns the lines parsed back."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return _count_job(spark, text.word_count(lines), "word", "word_count", "\t")


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.top_words(lines)


def letter_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigrams seen more than 300 times, written as ``ngram-count`` lines; returns them parsed back."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return _count_job(spark, text.letter_ngrams(lines, 3, 300), "ngram", "letter_trigrams", "-")


def letter_trigrams_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-word letter trigram with its count."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.letter_ngrams(lines, 3, 0)


def top_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent letter trigrams."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.top_ngrams(lines, 10, 3)


def word_count_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per book file."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.word_count_per_book(lines)


def top_words_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of each book file."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.top_words_per_book(lines)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct words."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.approx_distinct_words(lines)


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least one percent of all occurrences, from bounded per-task summaries."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.approx_frequent_words(lines)


def key_value_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key sums of tab-separated lines, written as ``key<TAB>total`` lines; returns them read back."""
    (lines,) = _t(spark, tables_dir, "pair_lines")
    sums = text.key_value_sum(lines)
    out = new_work_dir(spark, "key_value_sum")
    line = F.concat(F.col("pair_key"), F.lit("\t"), F.coalesce(F.col("total").cast("string"), F.lit("")))
    write_lines(line, sums, out)
    # Keys hold no tab (they end at the first one), so the first tab splits the line back.
    parts = F.split(F.col("value"), "\t", 2)
    # Lines end with LF only, so a stray CR inside a key stays part of it.
    back = spark.read.option("lineSep", "\n").text(out)
    return back.select(F.get(parts, 0).alias("pair_key"), F.get(parts, 1).try_cast("long").alias("total"))


def top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the largest summed values in key/value lines."""
    (lines,) = _t(spark, tables_dir, "pair_lines")
    return text.top_keys(lines)


# ---- shop -------------------------------------------------------------------


def shop_price_list(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    """The shop price list, written as one tab-separated file with header, sorted by price."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    # The join runs once; the report and the caller read its written rows.
    staged = new_work_dir(spark, "shop_price_rows")
    write_stage(shop.price_list(pr, pc), staged)
    rows = read_stage(spark, staged)
    out = new_work_dir(spark, "shop_price_list")
    order = F.col("price").asc_nulls_first() if ascending else F.col("price").desc_nulls_last()
    write_report(rows, out, [order, F.col("product_id")], sep="\t")
    return rows


def shop_first_price_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop product paired with its lowest price."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    return shop.first_price_join(pr, pc)


def shop_tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop names and prices as one tagged key/tag/value record set."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    return shop.tagged_union(pr, pc)


def shop_price_filtered_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined product/price rows for the two smallest product ids."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    return shop.filtered_count(pr, pc)


def shop_join_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the shop tables and their inner join."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    return shop.join_row_counts(pr, pc)


def shop_products_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined shop rows with case-mapped descriptions and price in hundreds."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    return shop.normalised(pr, pc)


def shop_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop product with prices: count, cheapest, dearest and mean price."""
    pr, pc = _t(spark, tables_dir, "shop_products", "shop_prices")
    return shop.price_summary(pr, pc)


# ---- streaming --------------------------------------------------------------


def _source(tables_dir: str, name: str) -> str:
    return exact_glob(join_path(tables_dir, f"{name}.parquet"))


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts maintained by a stream over the text lines."""
    return streaming.streaming_word_count(spark, _source(tables_dir, "book_lines"), new_work_dir(spark, "streaming_word_count"))


def streaming_letter_trigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigram totals above 300 maintained by a stream over the text lines."""
    return streaming.streaming_letter_trigrams(
        spark, _source(tables_dir, "book_lines"), new_work_dir(spark, "streaming_letter_trigrams")
    )


def streaming_birthdays_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-month histogram maintained by a stream over demography."""
    return streaming.streaming_birthdays_by_month(
        spark, _source(tables_dir, "demography"), new_work_dir(spark, "streaming_birthdays_by_month")
    )


def streaming_price_stat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """price_stat maintained by a stream over prices, with the static watchlist."""
    (w,) = _t(spark, tables_dir, "watchlist")
    return streaming.streaming_price_stat(
        spark, _source(tables_dir, "prices"), w, new_work_dir(spark, "streaming_price_stat")
    )


def incremental_price_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staged prices appended exactly once by a stream over price files."""
    return streaming.incremental_price_ingest(
        spark, _source(tables_dir, "prices"), new_work_dir(spark, "incremental_price_ingest")
    )


def streaming_registrations_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly registrations by event time over a demography stream, with a lateness allowance."""
    return streaming.streaming_registrations_windowed(
        spark, _source(tables_dir, "demography"), new_work_dir(spark, "streaming_registrations_windowed")
    )


# ---- further price and demography views -------------------------------------


def city_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each price-side city's average ratio of its mean prices to the national product means."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return prices.city_price_level(p, w)


def age_bands_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows per user-side city and five-year age band."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.age_bands_by_city(d)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlisted price rows outside their product's interquartile fences (1.5 x IQR)."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return quality.price_outliers(p, w)


def trigram_share_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: trigram occurrences and the share belonging to the corpus-frequent trigrams."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.trigram_share_by_book(lines)


# ---- price levels of cities -------------------------------------------------


def city_basket_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of the whole watchlist basket in each price-side city relative to the mean over cities."""
    p, w, c = _t(spark, tables_dir, "prices", "watchlist", "cities")
    return regional.city_basket_index(p, w, c)


def city_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-side cities in five segments alike in price level and in the age and gender of their users."""
    p, w, c, m, d = _t(spark, tables_dir, "prices", "watchlist", "cities", "city_map", "demography")
    return regional.city_segments(p, w, c, m, d)


def missing_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated prices of watchlisted products in the cities that don't report them."""
    p, w = _t(spark, tables_dir, "prices", "watchlist")
    return regional.missing_city_prices(p, w)


def price_demographics_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each watchlisted product's price goes with the age and gender of the cities' users."""
    p, w, m, d = _t(spark, tables_dir, "prices", "watchlist", "city_map", "demography")
    return regional.price_demographics_correlation(p, w, m, d)


# ---- dated prices -----------------------------------------------------------


def latest_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest price of each product in each city, kept by a stream over dated observations."""
    return streaming.latest_prices(spark, _source(tables_dir, "dated_prices"), out_dir or new_work_dir(spark, "latest_prices"))


def monthly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chained monthly price index of the watchlisted products."""
    d, w = _t(spark, tables_dir, "dated_prices", "watchlist")
    return price_series.monthly_price_index(d, w)


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monthly prices of the watchlisted products in each city for the next three months."""
    d, w = _t(spark, tables_dir, "dated_prices", "watchlist")
    return price_series.price_forecast(d, w)


def product_comovement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the monthly price changes of every two watchlisted products go together."""
    d, w = _t(spark, tables_dir, "dated_prices", "watchlist")
    return price_series.product_comovement(d, w)


def price_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every price with its period of validity, written as a table; returns its rows."""
    (d,) = _t(spark, tables_dir, "dated_prices")
    out = out_dir or new_work_dir(spark, "price_history")
    write_stage(price_series.price_history(d), out)
    return read_stage(spark, out)


# ---- user profiles and books ------------------------------------------------


def current_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest profile of every user."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.current_user_profiles(d)


def publishable_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User counts by city, age and gender with no group of fewer than ten."""
    (d,) = _t(spark, tables_dir, "demography")
    return demographics.publishable_user_counts(d)


def book_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each book apart from the others."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    return text.book_keywords(lines)


def word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where every word stands, by book and line, written as a table; returns its rows."""
    (lines,) = _t(spark, tables_dir, "book_lines")
    out = out_dir or new_work_dir(spark, "word_index")
    write_stage(text.word_index(lines), out)
    return read_stage(spark, out)
