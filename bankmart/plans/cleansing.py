"""Cleansing pipelines for the customer, churn and channel extracts, and the
portfolio reports built on them.

Each pipeline is one lazy plan (filter, one shuffle to deduplicate, project)
followed by a full refresh of its clean table in the versioned store.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.bands import age_group, balance_segment, credit_score_segment, int_flag, salary_segment, text_flag
from bankmart.functions.coerce import strict_date
from bankmart.functions.money import exact_mean, percent
from bankmart.operators.graph import connected_components
from bankmart.operators.versions import first_by_columns
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, checkpointed, source_tag, workspace

AS_OF = date(2026, 1, 1)

# Source headers of the churn extract and their snake_case names, in file order.
CHURN_RENAMES = {
    "RowNumber": "row_number",
    "CustomerId": "customer_id",
    "Surname": "surname",
    "CreditScore": "credit_score",
    "Geography": "geography",
    "Gender": "gender",
    "Age": "age",
    "Tenure": "tenure",
    "Balance": "balance",
    "NumOfProducts": "num_of_products",
    "HasCrCard": "has_cr_card",
    "IsActiveMember": "is_active_member",
    "EstimatedSalary": "estimated_salary",
    "Exited": "exited",
}


def load_time(at: datetime | None = None):
    """One load stamp for every row written by a run."""
    return F.lit(at or datetime.now()).cast("timestamp_ntz")


def age_years(birth, as_of: date):
    """Completed years from ``birth`` to ``as_of`` (a 29 February birthday counts on 1 March)."""
    return F.timestamp_diff("YEAR", birth.cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))


def customer_profile(holders: DataFrame, as_of: date = AS_OF, at: datetime | None = None) -> DataFrame:
    """One clean row per customer with typed dates and flag, age, credit and salary bands."""
    cust = E.customers(holders)
    birth = strict_date(F.col("birth_date"))
    return cust.select(
        "customer_id", "customer_code", "full_name", "gender", birth.alias("birth_date"), "email", "phone", "segment",
        "job_segment", "city", "province", strict_date(F.col("registration_date")).alias("registration_date"), "branch_id",
        text_flag(F.col("is_active")).alias("is_active"), "credit_score", "estimated_salary",
        age_years(birth, as_of).cast("smallint").alias("age"),
        credit_score_segment(F.col("credit_score")).alias("credit_score_segment"),
        salary_segment(F.col("estimated_salary")).alias("salary_segment"),
        load_time(at).alias("etl_loaded_at"),
    )


def churn_staging(churn_records: DataFrame) -> DataFrame:
    """The churn extract with snake_case column names, values untouched."""
    return churn_records.withColumnsRenamed(CHURN_RENAMES)


def churn_clean(staging: DataFrame, at: datetime | None = None) -> DataFrame:
    """One row per customer with boolean flags and age, balance and credit bands."""
    rows = staging.drop("row_number").where(F.col("customer_id").isNotNull())
    one = first_by_columns(rows, ["customer_id"])
    return one.select(
        "customer_id", "surname", "credit_score", "geography", "gender", "age", "tenure", "balance", "num_of_products",
        int_flag(F.col("has_cr_card")).alias("has_cr_card"),
        int_flag(F.col("is_active_member")).alias("is_active_member"),
        "estimated_salary",
        int_flag(F.col("exited")).alias("exited"),
        age_group(F.col("age")).alias("age_group"),
        balance_segment(F.col("balance")).alias("balance_segment"),
        credit_score_segment(F.col("credit_score")).alias("credit_score_segment"),
        load_time(at).alias("etl_loaded_at"),
    )


def channel_catalog(service_channels: DataFrame, at: datetime | None = None) -> DataFrame:
    """One row per non-NULL channel id, values unchanged, with the load stamp."""
    one = first_by_columns(service_channels.where(F.col("channel_id").isNotNull()), ["channel_id"])
    return one.select(*service_channels.columns, load_time(at).alias("etl_loaded_at"))


def customer_band_matrix(holders: DataFrame) -> DataFrame:
    """Customers per credit-score band and salary band with their mean score."""
    cust = E.customers(holders)
    g = cust.groupBy(
        credit_score_segment(F.col("credit_score")).alias("credit_score_segment"), salary_segment(F.col("estimated_salary")).alias("salary_segment")
    ).agg(F.count(F.lit(1)).alias("customer_count"), F.sum("credit_score").alias("_s"), F.count("credit_score").alias("_c"))
    return g.select("credit_score_segment", "salary_segment", "customer_count", exact_mean(F.col("_s"), F.col("_c"), 0, 2).alias("avg_credit_score"))


def churn_rate_by_segment(churn_records: DataFrame) -> DataFrame:
    """Exit rate and mean balance per geography and age group."""
    clean = churn_clean(churn_staging(churn_records))
    g = clean.groupBy("geography", "age_group").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count(F.when(F.col("exited"), 1)).alias("exited_count"),
        F.sum("balance").alias("_s"),
        F.count("balance").alias("_c"),
    )
    return g.select(
        "geography", "age_group", "customer_count", "exited_count",
        percent(F.col("exited_count"), F.col("customer_count")).alias("exit_rate_pct"),
        exact_mean(F.col("_s"), F.col("_c")).alias("avg_balance"),
    )


def normalized_email(col):
    e = F.lower(F.trim(col))
    return F.when(e != "", e)


def normalized_phone(col):
    digits = F.regexp_replace(col, "[^0-9]", "")
    local = F.when(digits.startswith("62"), F.concat(F.lit("0"), digits.substr(F.lit(3), F.length(digits)))).otherwise(digits)
    return F.when(F.length(local) >= 8, local)


def duplicate_customer_candidates(holders: DataFrame) -> DataFrame:
    """Pairs of customer ids sharing a normalized email or phone (an equi-join per contact key)."""
    cust = E.customers(holders).select(
        "customer_id", normalized_email(F.col("email")).alias("email_key"), normalized_phone(F.col("phone")).alias("phone_key")
    )

    def pairs(key: str) -> DataFrame:
        a = cust.where(F.col(key).isNotNull()).select(F.col("customer_id").alias("customer_id_a"), F.col(key).alias("_k"))
        b = cust.where(F.col(key).isNotNull()).select(F.col("customer_id").alias("customer_id_b"), F.col(key).alias("_k"))
        return a.join(b, "_k").where(F.col("customer_id_a") < F.col("customer_id_b")).select(
            "customer_id_a", "customer_id_b", F.lit(key).alias("_on")
        )

    both = pairs("email_key").unionByName(pairs("phone_key"))
    g = both.groupBy("customer_id_a", "customer_id_b").agg(F.collect_set("_on").alias("_on"))
    match = F.when(F.size("_on") == 2, "both").when(F.array_contains("_on", "email_key"), "email").otherwise("phone")
    return g.select("customer_id_a", "customer_id_b", match.alias("match_on"))


def shared_contact_clusters(holders: DataFrame) -> DataFrame:
    """Every customer with its cluster of customers connected through shared emails or phones.

    Each customer is linked to the smallest id with the same contact, one link per
    contact, so a number that many customers share gives no pairs among them.
    """
    cust = checkpointed(E.customers(holders).select(
        "customer_id", normalized_email(F.col("email")).alias("email"), normalized_phone(F.col("phone")).alias("phone")
    ))
    kinds = [cust.select("customer_id", F.lit(k).alias("kind"), F.col(k).alias("contact")) for k in ("email", "phone")]
    contacts = kinds[0].unionByName(kinds[1]).where(F.col("contact").isNotNull())
    shared = contacts.groupBy("kind", "contact").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
    links = contacts.join(shared.where(F.col("first") < F.col("last")), ["kind", "contact"])
    found = connected_components(links.select("customer_id", "first"), "customer_id", "first")
    size = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    out = cust.join(found.join(size, "component"), F.col("customer_id") == F.col("node"), "left")
    return out.select(
        "customer_id", F.coalesce("component", "customer_id").alias("cluster_id"), F.coalesce("size", F.lit(1).cast("long")).alias("cluster_size")
    )


def shared_contact_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``shared_contact_clusters`` on the source tables under ``source_dir``."""
    return shared_contact_clusters(Sources(spark, source_dir).account_holders)


def product_mix_summary(deposit_accounts: DataFrame) -> DataFrame:
    """Accounts per type, product, status and currency with their mean interest rate."""
    acc = E.accounts(deposit_accounts)
    g = acc.groupBy("account_type", "product_name", "status", "currency").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count(F.when((F.col("status") == "CLOSED") & F.col("close_date").isNull(), 1)).alias("closed_without_date"),
        F.sum("interest_rate").alias("_s"),
        F.count("interest_rate").alias("_c"),
    )
    return g.select(
        "account_type", "product_name", "status", "currency", "account_count", "closed_without_date",
        exact_mean(F.col("_s"), F.col("_c")).alias("avg_interest_rate"),
    )


def _refresh(spark: SparkSession, name: str, df: DataFrame, source_dir: str) -> DataFrame:
    store = TableStore(spark, workspace(spark, f"clean/{source_tag(source_dir)}"))
    store.write({name: df})
    return store.read(name)


def customer_profile_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of customer_profile from the customer extract; returns the written table."""
    return _refresh(spark, "customer_profile", customer_profile(Sources(spark, source_dir).account_holders), source_dir)


def churn_clean_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the churn extract in churn_staging, then fully refresh churn_clean from it."""
    store = TableStore(spark, workspace(spark, f"clean/{source_tag(source_dir)}"))
    store.write({"churn_staging": churn_staging(Sources(spark, source_dir).churn_records)})
    return _refresh(spark, "churn_clean", churn_clean(store.read("churn_staging")), source_dir)


def channel_catalog_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``channel_catalog_etl`` on the source tables under ``source_dir``."""
    return _refresh(spark, "channel_catalog", channel_catalog(Sources(spark, source_dir).service_channels), source_dir)


def customer_band_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``customer_band_matrix`` on the source tables under ``source_dir``."""
    return customer_band_matrix(Sources(spark, source_dir).account_holders)


def churn_rate_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``churn_rate_by_segment`` on the source tables under ``source_dir``."""
    return churn_rate_by_segment(Sources(spark, source_dir).churn_records)


def duplicate_customer_candidates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``duplicate_customer_candidates`` on the source tables under ``source_dir``."""
    return duplicate_customer_candidates(Sources(spark, source_dir).account_holders)


def product_mix_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``product_mix_summary`` on the source tables under ``source_dir``."""
    return product_mix_summary(Sources(spark, source_dir).deposit_accounts)
