"""One master record per current company, merged from all that is known of it.

Profile lookups come first, the newest one leading, then the company dimension,
then the records of another provider. Every value is taken on its own, so a
lookup without a phone number does not hide an older one that has it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import strip_ws
from layerkit.operators import sinks
from layerkit.operators.sinks import Lakehouse
from layerkit.plans.companies import dimension, identified_companies, identified_lookups, match_companies
from layerkit.plans.partners import identified_partners, link_companies
from layerkit.plans.profiles import fetches
from layerkit.sources import records
from layerkit.sources.tables import read_table
from layerkit.workspace import new_namespace, new_run_dir

# The master's values, and where each source keeps them.
VALUES = ("name", "website", "phone")
LOOKUP_FIELDS = ("longName", "website", "phone")
COMPANY_COLUMNS = ("company_fullname", "website", "phone")
PARTNER_COLUMNS = ("long_name", "website", "phone")


def _present(text: Column) -> Column:
    """The text as it is, or NULL if it holds white space only."""
    return F.when(strip_ws(text) != "", text)


def _first_present(linked: DataFrame, order: Column, count: str) -> DataFrame:
    """Per company, the number of linked records and the first of each value in ``order``.

    Everything merges before the shuffle, so a company with very many records
    costs one row per task.
    """
    firsts = [F.min_by(v, F.when(F.col(v).isNotNull(), order)).alias(v) for v in VALUES]
    return linked.groupBy("company_key").agg(F.struct(*firsts).alias(f"from_{count}"), F.count("*").alias(count))


def matched_lookups(attempts: DataFrame, companies: DataFrame) -> DataFrame:
    """Usable lookups with the company that each describes and the texts it states."""
    usable = records.lookup_outcomes(attempts, ["payload"]).filter("status = 'OK'")
    stated = [_present(t).alias(v) for v, t in zip(VALUES, records.text_fields("payload", LOOKUP_FIELDS))]
    lookups = usable.select("lookup_id", "first_requested_at", records.payload_record("payload").alias("record"),
                            F.struct(*stated).alias("stated"))
    known = identified_companies(companies, "company_key", "company_symbol")
    return match_companies(identified_lookups(lookups, "lookup_id", "first_requested_at", "stated"), known) \
        .select("company_key", "lookup_id", "first_requested_at", "stated.*")


def linked_partners(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Partner records with the company that each is linked to."""
    links = link_companies(identified_partners(partners), identified_companies(companies, "company_key"))
    return links.filter("company_key is not null").join(partners, "profile_id").select(
        "company_key", "profile_id", *[_present(F.col(c)).alias(v) for v, c in zip(VALUES, PARTNER_COLUMNS)])


def merge_masters(companies: DataFrame, attempts: DataFrame, partners: DataFrame) -> DataFrame:
    """One row per row of ``companies`` with its name, website and phone and the number of records behind it."""
    newest = F.struct((-F.unix_micros("first_requested_at")).alias("age"), (-F.col("lookup_id")).alias("id"))
    lookups = _first_present(matched_lookups(attempts, companies), newest, "lookups")
    others = _first_present(linked_partners(partners, companies), F.col("profile_id"), "partners")
    merged = companies.join(lookups, "company_key", "left").join(others, "company_key", "left")
    values = [F.coalesce(F.col("from_lookups")[v], _present(companies[c]), F.col("from_partners")[v]).alias(v)
              for v, c in zip(VALUES, COMPANY_COLUMNS)]
    counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("lookups", "partners")]
    return merged.select("company_key", "company_symbol", *values, *counts)


def company_master_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the master table of all current companies and read it back."""
    lake = Lakehouse(spark, new_run_dir(spark, "company_master_records"), new_namespace("lk"))
    masters = merge_masters(dimension(spark, base_dir).filter("is_current"), fetches(spark, base_dir),
                            read_table(spark, base_dir, "partner_profiles"))
    table = lake.table("gold", "master_company")
    sinks.replace_table(masters, table, lake.path("gold", "master_company"))
    return spark.table(table)
