"""Deal documents to shards of near equal size, keeping equal texts together.

Longest processing time first: groups go, largest first, to the shard that
holds least, which a heap finds. A group counts as large above a fixed share
of a shard, so there is a bounded number of them. All smaller groups are dealt
by hash to a fixed number of parcels, and a parcel is scheduled like a group.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import number_within

PARCELS_PER_SHARD = 500


def least_loaded(sizes: dict, shards: int) -> dict:
    """Give each item of ``sizes``, largest first, to the shard with the least load: {item: shard}."""
    loads = [(0, shard) for shard in range(shards)]
    given = {}
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        load, given[item] = loads[0]
        heapq.heapreplace(loads, (load + sizes[item], given[item]))
    return given


def balanced_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's place: ``doc_id, size, text_crc32, shard, slot``, one row per row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8; null texts count as empty. A
    shard's slots run from 0 without gaps. Documents with equal texts share a
    shard, so a group larger than an even share makes its shard larger, too.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same")))
    parcels = shards * PARCELS_PER_SHARD
    total = rows.agg(F.sum("size")).first()[0] or 0
    parcel = F.pmod("same", F.lit(parcels))
    units = (rows.groupBy("same").agg(F.sum("size").alias("size"))
             .groupBy(F.when(F.col("size") > total / parcels, F.col("same")).alias("large"),
                      F.when(F.col("size") <= total / parcels, parcel).alias("parcel")).agg(F.sum("size").alias("size")))
    # At most one parcel and one large group for each share of total / parcels.
    sizes = {(u.large is not None, u.parcel if u.large is None else u.large): u.size for u in units.collect()}
    given = [(large, unit, shard) for (large, unit), shard in least_loaded(sizes, shards).items()]
    table = rows.sparkSession.createDataFrame(given, "large boolean, unit long, to int")
    of_large = table.where("large").select(F.col("unit").alias("same"), F.col("to").alias("large_to"))
    of_parcel = table.where("not large").select(F.col("unit").alias("parcel"), F.col("to").alias("parcel_to"))
    dealt = (rows.join(F.broadcast(of_large), "same", "left")
             .join(F.broadcast(of_parcel), parcel == F.col("parcel"), "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("large_to", "parcel_to").alias("shard")))
    return number_within(dealt, "shard", ["doc_id", "text_crc32", "size"], "slot")
