"""The source tables as delivered, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = (
    "txn_feed",
    "account_holders",
    "deposit_accounts",
    "branch_offices",
    "service_channels",
    "public_holidays",
    "fraud_flags",
    "churn_records",
    "txn_raw_feed",
)


# Declared types of the tables that the star schema is loaded from.
SCHEMAS = {
    "txn_feed": """transaction_id bigint, transaction_code string, account_id bigint, customer_id bigint, branch_id int, channel_id int,
        transaction_date date, transaction_at timestamp_ntz, transaction_type string, amount decimal(15,2), balance_before decimal(15,2),
        balance_after decimal(15,2), status string, reference_no string, landed_at timestamp_ntz""",
    "account_holders": """customer_id bigint, customer_code string, full_name string, gender string, birth_date string, email string,
        phone string, segment string, job_segment string, city string, province string, registration_date string, branch_id int,
        is_active string, credit_score smallint, estimated_salary decimal(18,2)""",
    "deposit_accounts": """account_id bigint, account_no string, account_type string, product_name string, currency string, open_date date,
        close_date date, status string, interest_rate decimal(5,2), customer_id bigint, branch_id int""",
    "branch_offices": """branch_id int, branch_code string, branch_name string, city string, province string, region string,
        branch_type string, open_date date, is_active boolean""",
    "service_channels": """channel_id int, channel_code string, channel_name string, channel_category string, is_digital boolean,
        description string""",
    "fraud_flags": """transaction_id bigint, transaction_code string, is_fraud boolean, fraud_type string, fraud_score decimal(5,4),
        flagged_at timestamp_ntz""",
    "public_holidays": "holiday_date date, holiday_name string",
    "calendar_dimension": """date_key int, full_date date, year int, quarter int, month int, month_name string, week_of_year int,
        day_of_month int, day_of_week int, day_name string, is_weekend boolean, is_holiday boolean""",
}

CATALOG_PREFIX = "catalog:"


class Sources:
    """Lazy access to the source tables.

    ``base`` is a folder holding ``<name>.parquet`` datasets, or ``catalog:<database>``
    for tables registered in the session catalog.  Catalog tables keep their
    bucketing: a feed saved with ``bucketBy(n, "transaction_id")`` lets the
    current-version aggregation run without a shuffle.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    @property
    def in_catalog(self) -> bool:
        return self.base.startswith(CATALOG_PREFIX)

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if self.in_catalog:
            return self.spark.table(f"{self.base[len(CATALOG_PREFIX):]}.{name}")
        return self.spark.read.parquet(self.path(name))

    def with_position(self, name: str) -> DataFrame:
        """The table with its row position in the file: ``_file`` and ``_row``."""
        df = self.table(name)
        return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return self.table(name)
        raise AttributeError(name)
