"""Loading headline records into the star tables, one validated batch per request.

Semantics. Requests are batches taken in ``(run_date, fetch_id)`` order,
each judged against the tables as earlier batches left them:

* ``skip`` mode: rows whose code is already stored are skipped; the other
  codes are new entities (a batch's null-code rows form one), each named by
  its first row. A batch is rejected, adding nothing, when a remaining row
  has a bad year, or a new entity's code exceeds 3 or its name 255
  characters.
* ``append_new`` mode: rows of stored codes take the stored id and name and
  are loaded too, but only for ``(entity, year)`` pairs not yet stored; any
  bad year rejects the batch.

New entity ids continue the dimension's maximum id in first-row order; fact
ids continue the fact table's maximum id in row order.

Execution. The per-request walk is not replayed row by row. Every batch is
reduced to ``(batch, code)`` pairs with their rule violations. A batch
without violations is accepted whatever came before it; a violation that
does not depend on earlier batches rejects it outright. Only a violation on
a code that an earlier batch might have introduced depends on history, and
those few batches are resolved in rounds: each round decides at least the
earliest undecided batch and usually all of them, using per-code minima
over small tables. Everything else is set-wise joins and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MAX_CODE_LENGTH, MAX_NAME_LENGTH
from ..functions.periods import load_year
from ..operators.keys import assign_ordered_ids, next_id
from ..session import materialize

SKIP = "skip"
APPEND_NEW = "append_new"

BATCH = ("run_date", "fetch_id")
LOAD_COLUMNS = ("fact_id", "fetch_id", "country_id", "iso3_code", "name", "year", "value")


@dataclass
class LoadPlan:
    """What one load adds: facts (with their batch), new entities and rejected batches."""
    facts: DataFrame       # run_date, fact_id, fetch_id, country_id, iso3_code, name, year, value, page, pos
    entities: DataFrame    # id, name, iso3_code
    rejected: DataFrame    # run_date, fetch_id, bad_year, long_code, long_name
    decisions: DataFrame   # run_date, fetch_id, accepted

    def output(self, with_run_date: bool = False) -> DataFrame:
        cols = (["run_date"] if with_run_date else []) + list(LOAD_COLUMNS)
        return self.facts.select(*cols)


def _batch_key():
    return F.struct(*[F.col(c) for c in BATCH])


def batch_pairs(rows: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per (batch, code): row count, bad years, first row and whether the code is stored."""
    stored = (dim.where(F.col("iso3_code").isNotNull())
              .select(F.col("iso3_code").alias("countryiso3code")).distinct()
              .withColumn("_stored", F.lit(True)))
    pairs = (rows.groupBy(*BATCH, "countryiso3code")
             .agg(F.count(F.lit(1)).alias("_rows"),
                  F.count_if(load_year("date").isNull()).alias("_bad_year"),
                  F.min_by(F.struct("page", "pos", "country_name"), F.struct("page", "pos")).alias("_first")))
    return (pairs.join(stored, "countryiso3code", "left")
            .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
            .withColumn("_new_bad", (F.length("countryiso3code") > MAX_CODE_LENGTH)
                        | F.coalesce(F.length("_first.country_name") > MAX_NAME_LENGTH, F.lit(False))))


def _classify_pairs(pairs: DataFrame, mode: str) -> DataFrame:
    code_null = F.col("countryiso3code").isNull()
    year_bad = F.col("_bad_year") > 0
    fresh = ~code_null & ~F.col("_stored")
    # No load ever stores a long code, so no earlier batch can excuse it.
    long_code = fresh & (F.length("countryiso3code") > MAX_CODE_LENGTH)
    if mode == SKIP:
        definite = long_code | (code_null & (year_bad | F.col("_new_bad")))
        conditional = fresh & ~long_code & (year_bad | F.col("_new_bad"))
    else:
        definite = year_bad | long_code | (code_null & F.col("_new_bad"))
        conditional = fresh & ~long_code & F.col("_new_bad") & ~year_bad
    return pairs.withColumn("_definite", F.coalesce(definite, F.lit(False))).withColumn(
        "_conditional", F.coalesce(conditional, F.lit(False)))


def decide_batches(pairs: DataFrame, mode: str = SKIP) -> DataFrame:
    """Accept or reject every batch exactly as a sequential load would. Returns run_date, fetch_id, accepted."""
    pairs = _classify_pairs(pairs, mode)
    flags = pairs.groupBy(*BATCH).agg(F.max("_definite").alias("_def"),
                                      F.max("_conditional").alias("_cond"))
    status = flags.select(*BATCH, F.when(F.col("_def"), F.lit("rejected"))
                          .when(F.col("_cond"), F.lit("unknown"))
                          .otherwise(F.lit("accepted")).alias("_status"))
    status = materialize(status)
    if status.where(F.col("_status") == "unknown").limit(1).count() == 0:
        return status.select(*BATCH, (F.col("_status") == "accepted").alias("accepted"))

    # Codes whose conditional violations depend on earlier batches.
    suspect = status.where(F.col("_status") == "unknown").select(*BATCH)
    cond = (pairs.where(F.col("_conditional")).join(suspect, list(BATCH), "left_semi")
            .select(*BATCH, "countryiso3code"))
    codes = cond.select("countryiso3code").distinct()
    code_pairs = pairs.select(*BATCH, "countryiso3code", "_conditional").join(codes, "countryiso3code", "left_semi")
    fixed_first_accepted = (code_pairs.join(status.where(F.col("_status") == "accepted"), list(BATCH))
                            .groupBy("countryiso3code").agg(F.min(_batch_key()).alias("_fa_fixed")))
    # Pairs of suspect batches for those codes: the only rows that change between rounds.
    suspect_pairs = materialize(code_pairs.join(suspect, list(BATCH), "left_semi")
                                .join(fixed_first_accepted, "countryiso3code", "left"))
    cond = materialize(cond)
    decided = status.where(F.col("_status") != "unknown")
    pending = materialize(suspect.withColumn("_status", F.lit("unknown")))
    while True:
        sp = suspect_pairs.join(pending, list(BATCH))
        per_code = sp.groupBy("countryiso3code").agg(
            F.min(F.when(F.col("_status") == "accepted", _batch_key())).alias("_fa_round"),
            # Only a batch without a violation on the code can introduce it.
            F.min(F.when((F.col("_status") == "unknown") & ~F.col("_conditional"), _batch_key())).alias("_fu"),
            F.first("_fa_fixed", ignorenulls=True).alias("_fa_fixed"))
        fa = F.least(F.col("_fa_fixed"), F.col("_fa_round"))
        judged = (cond.join(pending.where(F.col("_status") == "unknown"), list(BATCH))
                  .join(per_code, "countryiso3code")
                  .withColumn("_b", _batch_key())
                  .select(*BATCH,
                          (fa.isNotNull() & (fa < F.col("_b"))).alias("_harmless"),
                          ((fa.isNull() | (fa > F.col("_b"))) & (F.col("_fu").isNull() | (F.col("_fu") > F.col("_b"))))
                          .alias("_harmful")))
        verdict = judged.groupBy(*BATCH).agg(
            F.when(F.max("_harmful"), F.lit("rejected"))
            .when(F.min("_harmless"), F.lit("accepted"))
            .otherwise(F.lit("unknown")).alias("_new"))
        nxt = materialize(pending.join(verdict, list(BATCH), "left")
                          .select(*BATCH, F.coalesce("_new", "_status").alias("_status")))
        if nxt.where(F.col("_status") == "unknown").limit(1).count() == 0:
            pending = nxt
            break
        pending = nxt
    final = decided.unionByName(pending)
    return final.select(*BATCH, (F.col("_status") == "accepted").alias("accepted"))


def plan_load(rows: DataFrame, dim: DataFrame, fact: DataFrame, mode: str = SKIP) -> LoadPlan:
    """Plan one load of ``rows`` (run_date, fetch_id, page, pos, countryiso3code,
    country_name, date, value; already restricted to one indicator and non-null values)."""
    rows = rows.select("run_date", "fetch_id", "page", "pos", "countryiso3code",
                       "country_name", "date", "value")
    pairs = materialize(batch_pairs(rows, dim))
    decisions = materialize(decide_batches(pairs, mode))
    accepted = decisions.where("accepted").select(*BATCH)

    apairs = pairs.join(accepted, list(BATCH), "left_semi")
    fresh = F.col("countryiso3code").isNotNull() & ~F.col("_stored")
    intro = (apairs.where(fresh).groupBy("countryiso3code")
             .agg(F.min(_batch_key()).alias("_intro")))
    # New entities: a fresh code in the first accepted batch that has it; a batch's null-code rows.
    new_entities = (apairs.join(intro, "countryiso3code", "left")
                    .where(F.col("countryiso3code").isNull() | (F.col("_intro") == _batch_key()))
                    .select(*BATCH, "countryiso3code", F.col("_first.page").alias("_page"),
                            F.col("_first.pos").alias("_pos"),
                            F.col("_first.country_name").alias("name")))
    dim_start = next_id(dim)
    entities = materialize(assign_ordered_ids(
        new_entities, ["run_date", "fetch_id", "_page", "_pos"], dim_start, "id"))
    ent_key = entities.select(F.col("id").alias("country_id"), F.col("name"),
                              F.col("countryiso3code").alias("_code"),
                              F.when(F.col("countryiso3code").isNull(), F.col("fetch_id")).alias("_batch"))

    arows = rows.join(accepted, list(BATCH), "left_semi")
    on_new = [arows["countryiso3code"].eqNullSafe(ent_key["_code"]),
              F.when(arows["countryiso3code"].isNull(), arows["fetch_id"]).eqNullSafe(ent_key["_batch"])]
    if mode == SKIP:
        loaded = arows.join(ent_key, on_new, "inner").select(arows["*"], "country_id", "name")
        loaded = loaded.join(intro, "countryiso3code", "left").where(
            F.col("countryiso3code").isNull() | (F.col("_intro") == _batch_key())).drop("_intro")
    else:
        stored = dim.where(F.col("iso3_code").isNotNull()).select(
            F.col("id").alias("_sid"), F.col("iso3_code").alias("countryiso3code"),
            F.col("name").alias("_sname"))
        # A fresh code keeps its new id in every later accepted batch.
        code_ids = ent_key.where(F.col("_code").isNotNull()).select(
            F.col("_code").alias("countryiso3code"), F.col("country_id").alias("_nid"),
            F.col("name").alias("_nname"))
        null_ids = ent_key.where(F.col("_code").isNull()).select(
            F.col("_batch").alias("fetch_id"), F.col("country_id").alias("_bid"),
            F.col("name").alias("_bname"))
        cand = (arows.join(stored, "countryiso3code", "left")
                .join(code_ids, "countryiso3code", "left")
                .join(null_ids, "fetch_id", "left")
                .select(arows["*"],
                        F.when(F.col("countryiso3code").isNull(), F.col("_bid"))
                        .otherwise(F.coalesce("_sid", "_nid")).alias("country_id"),
                        F.when(F.col("countryiso3code").isNull(), F.col("_bname"))
                        .otherwise(F.when(F.col("_sid").isNotNull(), F.col("_sname"))
                                   .otherwise(F.col("_nname"))).alias("name"))
                .withColumn("year", load_year("date")))
        have = fact.select("country_id", "year").distinct()
        first_batch = cand.groupBy("country_id", "year").agg(F.min(_batch_key()).alias("_fb"))
        loaded = (cand.join(have, ["country_id", "year"], "left_anti")
                  .join(first_batch, ["country_id", "year"])
                  .where(F.col("_fb") == _batch_key()).drop("_fb", "year"))

    fact_start = next_id(fact)
    facts = assign_ordered_ids(loaded.withColumn("year", load_year("date")),
                               ["run_date", "fetch_id", "page", "pos"], fact_start, "fact_id")
    facts = materialize(facts.select("run_date", "fact_id", "fetch_id", "country_id",
                                     F.col("countryiso3code").alias("iso3_code"), "name",
                                     F.col("year").cast("int"), "value", "page", "pos"))
    rejected = _rejections(pairs, decisions, intro, mode)
    return LoadPlan(facts=facts,
                    entities=entities.select("id", "name", F.col("countryiso3code").alias("iso3_code")),
                    rejected=rejected, decisions=decisions)


def _rejections(pairs: DataFrame, decisions: DataFrame, intro: DataFrame, mode: str) -> DataFrame:
    """The violations of each rejected batch, without those on codes that an earlier batch had stored by then."""
    p = (_classify_pairs(pairs, mode).where(F.col("_definite") | F.col("_conditional"))
         .join(intro, "countryiso3code", "left"))
    by_then = F.coalesce(F.col("_intro") < _batch_key(), F.lit(False))
    p = p.where(~by_then | (F.lit(mode == APPEND_NEW) & (F.col("_bad_year") > 0)))
    counts = p.groupBy(*BATCH).agg(
        F.sum("_bad_year").cast("bigint").alias("bad_year"),
        F.count_if(F.length("countryiso3code") > MAX_CODE_LENGTH).alias("long_code"),
        F.count_if(F.coalesce(F.length("_first.country_name") > MAX_NAME_LENGTH, F.lit(False))).alias("long_name"))
    return decisions.where(~F.col("accepted")).select(*BATCH).join(counts, list(BATCH), "left")


def load_rows(records: DataFrame, indicator: str) -> DataFrame:
    """The rows a load of ``indicator`` reads: that indicator's records with a value."""
    return records.where((F.col("indicator_id") == F.lit(indicator)) & F.col("value").isNotNull())
