"""Company records of another provider, linked to the company dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.similarity import similar_texts
from layerkit.plans.companies import dimension, identified_companies, identity_columns
from layerkit.sources.tables import read_table


def link_companies(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """The company whose name is most similar to a name of each partner record.

    Both inputs have ``names`` (an array), ``phone`` and ``website`` in comparable
    form; partners have ``profile_id``, companies ``company_key``. Companies whose
    website differs from the record's are no candidates. Ties prefer an equal
    website, then an equal phone, then the smallest key. Records without a
    candidate have NULLs.

    Companies that agree in name, phone and website are one candidate, so a
    value that very many of them share does not multiply rows.
    """
    named = partners.select("profile_id", F.explode("names").alias("left"), "phone", "website")
    known = companies.select("company_key", F.explode("names").alias("right"), F.col("phone").alias("known_phone"),
                             F.col("website").alias("known_website")) \
        .groupBy("right", "known_phone", "known_website").agg(F.min("company_key").alias("company_key"))
    similar = similar_texts(named.select(F.col("left").alias("text")), known.select(F.col("right").alias("text")))
    agrees = F.coalesce(F.col("website") == F.col("known_website"), F.lit(False))
    either_missing = F.col("website").isNull() | F.col("known_website").isNull()
    candidates = named.join(similar, "left").join(known, "right").filter(agrees | either_missing)
    order = F.struct(F.col("distance"), ~agrees, ~F.coalesce(F.col("phone") == F.col("known_phone"), F.lit(False)),
                     F.col("company_key"))
    best = candidates.groupBy("profile_id").agg(F.min_by(F.struct("company_key", "distance"), order).alias("best"))
    return partners.select("profile_id").join(best, "profile_id", "left").select("profile_id", "best.*")


def identified_partners(partners: DataFrame) -> DataFrame:
    """Names, phone and website of partner records, in comparable form."""
    return partners.select("profile_id", *identity_columns([F.col("short_name"), F.col("long_name")], F.col("phone"), F.col("website")))


def partner_company_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link every partner record to the current company with the most similar name."""
    return link_companies(identified_partners(read_table(spark, base_dir, "partner_profiles")),
                          identified_companies(dimension(spark, base_dir).filter("is_current"), "company_key"))
