"""SQL through the catalog over an external table on delimited files.

The demography rows are written as headerless tab-separated files; a
database and an external table with a declared schema are created over that
folder, and the birthday histogram runs as SQL against the catalog table.
Dropping the table keeps the files, since the table does not own them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from troika.plans.demographics import DEMOGRAPHY_COLUMNS
from troika.session import join_path

# Declared schema of the external demography table, in file column order.
DEMOGRAPHY_DDL = (
    "user_id BIGINT, create_date BIGINT, birth_days INT, gender INT, "
    "country_id BIGINT, city_id INT, login_region INT"
)

BIRTHDAYS_SQL = """
SELECT month(date_add(DATE'1970-01-01', birth_days)) AS month, count(*) AS cnt
FROM {table}
GROUP BY month(date_add(DATE'1970-01-01', birth_days))
ORDER BY month NULLS FIRST
"""


def write_tsv(df: DataFrame, path: str) -> None:
    """Headerless tab-separated files in column order, NULL as an empty field."""
    df.select(*DEMOGRAPHY_COLUMNS).write.mode("overwrite").option("sep", "\t").option("header", False).csv(path)


def register_external(spark: SparkSession, database: str, table: str, path: str, location: str) -> str:
    """Create ``database`` at ``location`` and an external tab-separated table over ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    qualified = f"`{database}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({DEMOGRAPHY_DDL}) "
        f"USING csv OPTIONS (sep '\\t', header 'false') LOCATION '{path}'"
    )
    return qualified


def birthdays_external_table(spark: SparkSession, demography: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Write demography as TSV, declare it as an external table, and run the birthday SQL on it."""
    files = join_path(work_dir, "demography_tsv")
    write_tsv(demography, files)
    table = register_external(spark, f"{name}_db", "demography", files, join_path(work_dir, "warehouse"))
    return spark.sql(BIRTHDAYS_SQL.format(table=table))
