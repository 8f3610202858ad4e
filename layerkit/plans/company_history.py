"""The dated company dimension, built from the history of usable profile lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.times import local_date
from layerkit.functions.values import is_numeric_text
from layerkit.operators import history, numbering, sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.plans.companies import DIM_COLUMNS, DIM_DDL
from layerkit.plans.profiles import ok_lookups
from layerkit.workspace import new_namespace, new_run_dir

# Payload field behind each attribute of the dimension.
FIELDS = {"company_shortname": "shortName", "company_fullname": "longName", "business_description": "longBusinessSummary",
          "phone": "phone", "website": "website", "currency_key": "currency", "first_trade": "firstTradeDateEpochUtc",
          "industry": "industry", "exchange": "exchange", "country": "country"}
# Attributes whose texts are kept in tables of their own and appear as integer keys.
KEYED_TEXTS = ["industry", "exchange", "country"]


def _epoch_date(seconds: Column) -> Column:
    """UTC date of a whole number of seconds since 1970; NULL for anything else, or dates beyond the years 1 to 9999."""
    value = F.when(is_numeric_text(seconds), seconds.try_cast("double"))
    days = F.floor(value / 86400)
    return F.when((value == F.floor(value)) & days.between(-719162, 2932896), F.date_from_unix_date(days.cast("int")))


def daily_states(lookups: DataFrame) -> DataFrame:
    """Each symbol's attributes as known after its last lookup of every UTC date.

    A day's value is that of the day's last lookup that has one: a partial
    aggregate, so a symbol with very many lookups is reduced before the shuffle.
    What a day lacks comes from earlier days, over one row per symbol and date.
    """
    order = F.struct("first_requested_at", "lookup_id")
    attributes = lookups.select("symbol", "first_requested_at", "lookup_id", local_date("first_requested_at").alias("day"),
                                *[F.col("record")[field].alias(name) for name, field in FIELDS.items()])
    days = attributes.groupBy("symbol", "day").agg(
        F.max("first_requested_at").alias("seen_at"),
        *[F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name) for name in FIELDS])
    return days.select("symbol", "day", "seen_at", *[history.last_known(["symbol"], "day", n).alias(n) for n in FIELDS]) \
        .withColumn("ipo_date", _epoch_date(F.col("first_trade"))).drop("first_trade")


def company_versions(lookups: DataFrame) -> DataFrame:
    """One version per symbol and run of dates with equal attributes, with the name it replaced."""
    states = daily_states(lookups)
    compare = [F.col(c) for c in states.columns if c not in ("symbol", "day", "seen_at")]
    found = history.versions(states, ["symbol"], "day", compare, "expiry_date")
    by_day = Window.partitionBy("symbol").orderBy("day")
    before = F.lag("company_fullname").over(by_day)
    renamed = found.withColumn("_rename", F.when(before != F.col("company_fullname"), F.struct(
        before.alias("previous_name"), F.col("day").alias("name_change_date"))))
    return renamed.withColumn("_rename", history.last_known(["symbol"], "day", "_rename")) \
        .select(*found.columns, "_rename.previous_name", "_rename.name_change_date")


def build_company_dimension(lookups: DataFrame, lake: Lakehouse) -> str:
    """Write the dimension by effective date, and the texts behind its keys as lasting tables."""
    spark = lookups.sparkSession
    found = sinks.staged(company_versions(lookups), new_run_dir(spark, "company-versions"))
    for name in KEYED_TEXTS:
        texts = numbering.text_keys(found.select(name), lake.path("gold", f"{name}_texts"))
        found = found.join(texts.withColumnsRenamed({"text": name, "text_key": f"{name}_key"}), name, "left")
    named = numbering.unique_ids(found, "company_key", 1).withColumnsRenamed({"symbol": "company_symbol", "day": "effective_date"}) \
        .withColumns({"created_at": F.col("seen_at"), "updated_at": F.col("seen_at"),
                      "company_display": F.coalesce("company_shortname", "company_fullname", "company_symbol"),
                      "location_key": F.lit(None).cast("int"), "fax_number": F.lit(None).cast("string")})
    table, path = lake.table("gold", "dim_company"), lake.path("gold", "dim_company")
    sinks.declare_table(spark, table, DIM_DDL, path, ["effective_date"])
    sinks.insert_by_position(named.select(*spark.table(table).columns), table, "effective_date")
    return table


def company_dimension_from_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the dated company dimension from all usable lookups: one version per change."""
    lake = Lakehouse(spark, new_run_dir(spark, "company_dimension_from_profiles"), new_namespace("lk"))
    return spark.table(build_company_dimension(ok_lookups(spark, base_dir), lake)).select(*DIM_COLUMNS)
