"""How long incoming money stays in an account, to find accounts that money only passes through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.money import as_money
from bankmart.operators.sequence import running_best, running_total
from bankmart.operators.skew import heavy_keys, lookup
from bankmart.plans import entities as E
from bankmart.sources.catalog import Sources
from bankmart.sources.store import checkpointed

#: Rows of one account that a task should order by amount.
BLOCK_ROWS = 50_000


def incoming_money_trace(feed: DataFrame, hours: int = 24) -> DataFrame:
    """One row per successful inflow: how much of it was spent, how much within ``hours``, and when the last of it left.

    Outflows take the oldest money first and never money that comes later; what they need
    beyond that comes from older balances.  All money that an account has received lies on one line,
    and up to each moment outflows have taken it up to some point.  That point is what was
    sent, less the most that was ever missing, so running sums and a running maximum give
    it for every row, and each inflow looks up when the point reached it.  Transactions
    without an account, a time, a type or a positive amount are left out.
    """
    txn = E.successful(feed, ["account_id", "transaction_at", "amount", "transaction_type"])
    txn = txn.where("account_id IS NOT NULL AND transaction_at IS NOT NULL AND transaction_type IS NOT NULL AND amount > 0")
    side = lambda of: F.when(of(F.col("transaction_type")), F.col("amount")).otherwise(0).cast("decimal(15,2)")
    flows = txn.select("transaction_id", "account_id", "transaction_at", side(E.is_inflow).alias("amount"), side(E.is_outflow).alias("out"))
    in_time, day = ["transaction_at", "transaction_id"], F.date_trunc("day", "transaction_at")
    flows = running_total(flows, "account_id", in_time, "amount", day, "received")
    flows = running_total(flows, "account_id", in_time, "out", day, "sent")
    flows = running_best(flows.withColumn("missing", F.col("sent") - F.col("received")), "account_id", in_time, "missing", day, "most_missing")
    taken = F.col("sent") - F.greatest("most_missing", F.lit(0))
    flows = checkpointed(flows.select("transaction_id", "account_id", "transaction_at", "amount", "received", taken.alias("taken")))

    accounts = flows.groupBy("account_id").agg(
        F.max("taken").alias("taken_in_all"), (F.max("received") / F.ceil(F.count(F.lit(1)) / BLOCK_ROWS)).cast("double").alias("block")
    )
    flows = lookup(flows, accounts, "account_id", heavy_keys(flows, ["account_id"])["account_id"])
    inflows, outflows = flows.where("amount > 0"), flows.where("amount = 0")

    def looked_up(rows: DataFrame, events: DataFrame, at: Column, event_at: Column, value: str, bucket: Column, out: str, largest: bool) -> DataFrame:
        """``rows`` with the best ``value`` of the account's ``events`` up to and including the place ``at``."""
        asked = rows.withColumns({"_at": at, "_asks": F.lit(True), "_value": F.lit(None)})
        told = events.withColumns({"_at": event_at, "_asks": F.lit(False), "_value": F.col(value)})
        both = asked.unionByName(told, allowMissingColumns=True)
        return running_best(both, "account_id", ["_at", "_asks"], "_value", bucket, out, largest).where("_asks").drop("_at", "_asks", "_value")

    # from the highest point down, the earliest outflow that reached an inflow's end emptied it
    blocks = F.when(F.col("block") > 0, F.floor(F.col("_at").cast("double") / F.col("block"))).otherwise(0)
    inflows = looked_up(inflows, outflows, -F.col("received"), -F.col("taken"), "transaction_at", blocks, "emptied_at", False)
    later = F.col("transaction_at") + F.expr(f"INTERVAL {int(hours)} HOURS")
    inflows = looked_up(inflows, outflows, later, F.col("transaction_at"), "taken", F.date_trunc("day", "_at"), "taken_soon", True)
    spent = lambda point: as_money(F.greatest(F.lit(0), F.least(F.col("amount"), F.coalesce(point, F.lit(0)) - F.col("received") + F.col("amount"))))
    return inflows.select(
        "transaction_id", "account_id", F.col("transaction_at").alias("received_at"), "amount",
        spent(F.col("taken_in_all")).alias("spent_value"), spent(F.col("taken_soon")).alias(f"spent_{int(hours)}h_value"), "emptied_at",
    )


def incoming_money_trace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run ``incoming_money_trace`` on the source tables under ``source_dir``."""
    return incoming_money_trace(Sources(spark, source_dir).txn_feed)
