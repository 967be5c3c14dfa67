"""Entities whose yearly growth was most alike.

Each entity is reduced to one short vector of growth rates. Vectors are
grouped into blocks of bounded size, and every block is compared with every
other in a task of its own, which returns only the nearest few of each entity.
Work thus grows with the square of the number of entities, but no task and no
result does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import HEADLINE_INDICATOR
from ..functions.text import codepoint_key
from ..session import materialize
from .records import current_values
from .vintage import CURRENT_VALUES_SQL

BLOCK = 1024


def yearly_growth(records: DataFrame, indicator: str, first_year: int, last_year: int) -> DataFrame:
    """``iso3_code, growth``: per entity an array with one growth rate a year, null where a value is missing or was 0."""
    own = records.where((F.col("indicator_id") == indicator) & F.col("countryiso3code").isNotNull())
    values = current_values(own, range(first_year - 1, last_year + 1)).where(F.col("value").isNotNull())
    by_year = values.groupBy(F.col("countryiso3code").alias("iso3_code")).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("_values"))

    def growth(year):
        return F.try_divide(F.try_element_at("_values", year), F.try_element_at("_values", year - 1)) - 1

    return by_year.select("iso3_code", F.transform(F.sequence(F.lit(first_year), F.lit(last_year)), growth).alias("growth"))


def _in_code_order(entities: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Codes, and a row of growth rates for each, with NaN for null."""
    codes = np.array(entities.field("iso3_code").to_pylist(), object)
    growth = entities.field("growth").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(codes), -1)
    order = np.argsort(codes)
    return codes[order], growth[order]


def growth_distances(mine: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common years and mean absolute difference over them, of each row of ``mine`` to each of ``others``."""
    common, total = np.zeros((2, len(mine), len(others)))
    for year in range(mine.shape[1]):
        difference = np.abs(mine[:, year, None] - others[None, :, year])
        known = ~np.isnan(difference)
        common += known
        total += np.where(known, difference, 0)
    distance = total / np.maximum(common, 1)
    # Beyond a million, a double has no ninth decimal to round.
    return common, np.where(distance < 1e6, np.round(np.minimum(distance, 1e6), 9), distance)


def peer_entities(records: DataFrame, indicator: str = HEADLINE_INDICATOR, first_year: int = 2001, last_year: int = 2024,
                  k: int = 5, least_years: int = 15) -> DataFrame:
    """The ``k`` nearest others of each entity, by the mean absolute difference of their growth in common years.

    Entities with fewer than ``least_years`` common years are not compared.
    Equal distances are ranked by code. Records without a code take no part.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                codes, mine = _in_code_order(batch["entities"][i].values)
                peers, others = _in_code_order(batch["others"][i].values)
                common, distance = growth_distances(mine, others)
                ranked = np.where(common >= least_years, distance, np.inf)
                if batch["block"][i] == batch["other"][i]:
                    np.fill_diagonal(ranked, np.inf)
                best = np.argsort(ranked, axis=1, kind="stable")[:, :k]
                row, place = np.nonzero(np.isfinite(np.take_along_axis(ranked, best, 1)))
                peer = best[row, place]
                yield pa.record_batch({"iso3_code": pa.array(codes[row], pa.string()), "peer_code": pa.array(peers[peer], pa.string()),
                                       "common_years": common[row, peer].astype(np.int64), "distance": distance[row, peer]})

    growth = yearly_growth(records, indicator, first_year, last_year)
    enough = materialize(growth.where(F.size(F.array_compact("growth")) >= least_years))
    count = max(1, -(-enough.count() // BLOCK))
    blocks = materialize(enough.groupBy(F.pmod(F.xxhash64("iso3_code"), F.lit(count)).alias("block"))
                         .agg(F.collect_list(F.struct("iso3_code", "growth")).alias("entities")))
    pairs = (blocks.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("other"))
             .join(blocks.toDF("other", "others"), "other"))
    found = pairs.mapInArrow(nearest, "iso3_code string, peer_code string, common_years long, distance double")
    by_distance = Window.partitionBy("iso3_code").orderBy("distance", codepoint_key("peer_code"))
    return (found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
            .select("iso3_code", "rank", "peer_code", "common_years", "distance"))


PEER_ENTITIES_SQL = "WITH " + CURRENT_VALUES_SQL + """,
g AS (SELECT a.countryiso3code AS code, a.year, a.value / b.value - 1 AS growth
      FROM cur a JOIN cur b ON a.indicator_id = b.indicator_id AND a.countryiso3code = b.countryiso3code AND a.year = b.year + 1
      WHERE a.indicator_id = 'XP.OUT.MKTP.CU' AND a.year BETWEEN 2001 AND 2024 AND a.value IS NOT NULL AND b.value <> 0),
p AS (SELECT a.code AS iso3_code, b.code AS peer_code, count(*) AS common_years, round(avg(abs(a.growth - b.growth)), 9) AS distance
      FROM g a JOIN g b ON a.year = b.year AND a.code <> b.code GROUP BY ALL HAVING count(*) >= 15)
SELECT iso3_code, rank, peer_code, common_years, distance
FROM (SELECT *, row_number() OVER (PARTITION BY iso3_code ORDER BY distance, peer_code) AS rank FROM p)
WHERE rank <= 5
"""
