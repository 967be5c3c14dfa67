"""What became of every record of every request when the whole history is loaded into empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR
from ..session import materialize
from ..sources.tables import COUNTRY_DIM
from .load import BATCH, batch_pairs, decide_batches, load_rows
from .upkeep import history_records

COUNTS = ("unpublished", "known", "rejected", "loaded")


def request_ledger(fetch_log: DataFrame, api_pages: DataFrame, landed: DataFrame,
                   indicator: str = HEADLINE_INDICATOR) -> DataFrame:
    """One row for each request of ``indicator``: its outcome, and how many of its records met which fate.

    A record is ``unpublished`` if it has no value, ``known`` if an earlier
    request had stored its code, and otherwise ``rejected`` or ``loaded`` with
    its request. A request whose raw pages cannot be used has ``failed`` and
    has no records; one without any record is ``empty``.
    """
    history, failing = history_records(fetch_log, api_pages, landed)
    own = history.where(F.col("indicator_id") == indicator)
    no_entities = fetch_log.sparkSession.createDataFrame([], COUNTRY_DIM)
    pairs = materialize(batch_pairs(load_rows(history, indicator), no_entities))
    decided = materialize(pairs.join(decide_batches(pairs), list(BATCH)).select(*BATCH, "countryiso3code", "_rows", "accepted"))
    # A code is stored by the first accepted request that has it.
    stored = decided.where(F.col("accepted") & F.col("countryiso3code").isNotNull()).groupBy("countryiso3code").agg(
        F.min(F.struct(*BATCH)).alias("_stored"))
    fate = (F.when(F.col("_stored") < F.struct(*BATCH), "known").when(F.col("accepted"), "loaded").otherwise("rejected"))
    fates = decided.join(stored, "countryiso3code", "left").select("run_date", "fetch_id", fate.alias("fate"), F.col("_rows").alias("rows"))
    unpublished = (own.where(F.col("value").isNull()).groupBy("run_date", "fetch_id").agg(F.count(F.lit(1)).alias("rows"))
                   .select("run_date", "fetch_id", F.lit("unpublished").alias("fate"), "rows"))
    counted = fates.unionByName(unpublished).groupBy("fetch_id").agg(
        F.min("run_date").alias("_landed_date"),
        *[F.sum(F.when(F.col("fate") == name, F.col("rows")).otherwise(0)).alias(name) for name in COUNTS])

    requests = fetch_log.select("fetch_id", F.col("run_date").alias("_log_date"), (F.col("indicator_id") == indicator).alias("_listed"))
    counts = {name: F.coalesce(name, F.lit(0)).cast("long") for name in COUNTS}
    outcome = F.when(F.col("_failed"), "failed")
    for name in ("rejected", "loaded", "known", "unpublished"):
        outcome = outcome.when(counts[name] > 0, name)
    return (requests.join(counted, "fetch_id", "full_outer")
            .where(F.col("_listed") | F.col("_landed_date").isNotNull())
            .join(failing.select("fetch_id", F.lit(True).alias("_failed")), "fetch_id", "left")
            .select("fetch_id", F.coalesce("_log_date", "_landed_date").alias("run_date"), outcome.otherwise("empty").alias("outcome"),
                    sum(counts.values(), F.lit(0)).cast("long").alias("records"), *[c.alias(name) for name, c in counts.items()]))
