"""Personal data in the warehouse: erasure of customers who have left, and extracts without identities."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.bands import age_group
from bankmart.functions.money import as_money
from bankmart.plans import entities as E
from bankmart.plans.cleansing import customer_profile
from bankmart.plans.warehouse import StarSources, load_star
from bankmart.sources.catalog import Sources
from bankmart.sources.store import TableStore, checkpointed, source_tag, workspace

#: Session setting with the secret of pseudonymous extracts.
SECRET = "bankmart.extract.secret"

def erase_left_customers(store: TableStore) -> DataFrame:
    """Erase the personal data of customers who own accounts, all of them closed, and return all erased ids.

    Works on a loaded star.  Ids, keys and segments stay, so no total changes.  The ids are
    recorded in the same switch, and later loads leave those customers blank.  Earlier
    versions of the dimension still hold the data: delete the folders that
    ``store.superseded("dim_customers")`` lists, once no reader uses them.
    """
    customers, known = store.read("dim_customers"), store.read(E.ERASED)
    owners = store.read("dim_accounts").groupBy("customer_id").agg(F.bool_and(F.coalesce(F.col("status") == "CLOSED", F.lit(False))).alias("closed"))
    left = customers.select("customer_id").join(owners.where("closed"), "customer_id", "left_semi")
    erased = checkpointed((left if known is None else left.union(known)).distinct())
    if known is None or erased.count() > known.count():
        store.write({"dim_customers": E.without_erased(customers, erased).select(*customers.columns), E.ERASED: erased})
    return store.read(E.ERASED)


def customers_after_erasure(star: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """Every customer of the star, whether erased, with the number and value of their transactions of any status."""
    totals = star["fact_transactions"].groupBy("customer_key").agg(F.count(F.lit(1)).alias("txn_count"), as_money(F.sum("amount")).alias("total_value"))
    marked = star["dim_customers"].join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left").join(totals, "customer_key", "left")
    return marked.select(
        "customer_id", "full_name", "segment", "city", "job_segment", F.col("_erased").isNotNull().alias("is_erased"),
        F.coalesce("txn_count", F.lit(0)).alias("txn_count"), "total_value",
    )


def customer_erasure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, erase the customers who have left, and load the same sources again."""
    store = TableStore(spark, workspace(spark, f"erasure/{source_tag(source_dir)}"))
    load_star(spark, StarSources.read(spark, source_dir), store)
    erased = erase_left_customers(store)
    return customers_after_erasure(load_star(spark, StarSources.read(spark, source_dir), store), erased)


def keyed_token(secret: bytes, kind: str, value: Column) -> Column:
    """HMAC-SHA-256 of ``kind`` and ``value``; NULL for NULL.  Without the secret no token can be computed from an id."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:".encode()), value.cast("string").cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymous_extract(
    feed: DataFrame, holders: DataFrame, service_channels: DataFrame, flags: DataFrame, secret: bytes
) -> DataFrame:
    """Every current transaction with traits of its customer and tokens in place of ids.

    Equal ids have equal tokens in all extracts with the same ``secret``, and an account and a
    customer with the same number have different ones.  The secret is part of the query plan,
    so keep event logs of the run as safe as the secret itself.
    """
    columns = ["account_id", "customer_id", "channel_id", "transaction_date", "transaction_type", "status", "amount"]
    txn = E.attach_fraud_labels(E.current_transactions(feed, columns), flags)
    traits = customer_profile(holders).select("customer_id", "segment", "province", age_group(F.col("age")).alias("age_group"))
    txn = txn.join(E.channels(service_channels).select("channel_id", "channel_name"), "channel_id", "left").join(traits, "customer_id", "left")
    tokens = [keyed_token(secret, kind, F.col(f"{kind}_id")).alias(f"{kind}_token") for kind in ("account", "customer")]
    return txn.select(
        *tokens, "transaction_date", "transaction_type", "status", "amount", "channel_name", "is_fraud", "segment", "province", "age_group"
    )


def pseudonymous_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the extract and return it.

    The secret is the session setting ``bankmart.extract.secret``.  Without one, a new
    secret is made and forgotten, so that the extract can be linked with no other.
    """
    secret = (spark.conf.get(SECRET, None) or secrets.token_hex(32)).encode()
    s = Sources(spark, source_dir)
    store = TableStore(spark, workspace(spark, f"extracts/{source_tag(source_dir)}"))
    store.write({"transactions": pseudonymous_extract(s.txn_feed, s.account_holders, s.service_channels, s.fraud_flags, secret)})
    return store.read("transactions")
