"""Replace a relational database table with a DataFrame over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

REQUIRED = ("url", "dbtable")


def write_jdbc(df: DataFrame, options: dict[str, str], batch_size: int = 1000) -> None:
    """Truncate the target table and insert ``df`` in batches of ``batch_size`` rows.

    ``options`` are Spark JDBC options (``url``, ``dbtable``, ``user``, ``password``,
    ``driver``...).  Missing required settings are named in the error before any
    connection is made.  Truncation keeps the table definition and grants.
    """
    missing = [k for k in REQUIRED if not options.get(k)]
    if missing:
        raise ValueError(f"missing JDBC settings: {', '.join(missing)}")
    (
        df.write.format("jdbc")
        .options(**options)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .mode("overwrite")
        .save()
    )
