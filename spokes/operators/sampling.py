"""Exact-size stratified random samples without sorting whole strata.

Every row gets a repeatable uniform key from a hash of (seed, row id), so a rerun or
a recomputed partition draws the same rows, and another seed draws other rows.  Per
stratum the k rows with the smallest keys are the sample: uniform, without
replacement.  To avoid ordering a whole stratum in one task, rows are first narrowed
to a key range that holds k rows with overwhelming probability (checked, and widened
if not), the range is cut into buckets, and only rows inside a bucket are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.lineage import materialize

TWO_53 = float(1 << 53)


def uniform_key(seed: int, row_id: Column) -> Column:
    """A repeatable pseudo-random double in [0, 1) per row id."""
    return F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(1 << 53)).cast("double") / TWO_53


def stratified_sample(df: DataFrame, stratum: str, row_id: str, sizes: DataFrame,
                      seed: int, buckets: int = 256) -> DataFrame:
    """Draw ``k`` rows per stratum; ``sizes`` has (stratum, n, k) with k <= n.

    The draw works on the ids and strata alone, written once; whole rows are read only
    for the drawn ids.
    """
    keyed = materialize(df.select(row_id, stratum, uniform_key(seed, F.col(row_id)).alias("__u")))
    sizes = sizes.withColumn(
        "__hi", F.least(F.lit(1.0), (F.col("k") + 10 * F.sqrt("k") + 20) / F.col("n")))
    widen = 1.0
    while True:
        limits = sizes.select(stratum, "k", (F.least(F.lit(1.0), F.col("__hi") * widen)).alias("__hi"))
        cand = keyed.join(limits, stratum).where(F.col("__u") < F.col("__hi"))
        short = (cand.groupBy(stratum).agg(F.count(F.lit(1)).alias("__c"), F.first("k").alias("k"))
                 .where(F.col("__c") < F.col("k")))
        missing = sizes.join(cand.select(stratum).distinct(), stratum, "left_anti").where(F.col("k") > 0)
        if widen >= 1e12 or (short.limit(1).count() == 0 and missing.limit(1).count() == 0):
            break
        widen *= 8.0
    cand = cand.withColumn("__b", F.least(F.floor(F.col("__u") / F.col("__hi") * buckets),
                                          F.lit(buckets - 1)).cast("int"))
    hist = cand.groupBy(stratum, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    # One row per stratum and bucket: a small table.
    before = hist.withColumn("__before", F.coalesce(F.sum("__nb").over(
        Window.partitionBy(stratum).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    cand = cand.join(before.drop("__nb"), [stratum, "__b"])
    within = Window.partitionBy(stratum, "__b").orderBy("__u", row_id)
    ranked = cand.withColumn("__rank", F.col("__before") + F.row_number().over(within))
    return df.join(ranked.where(F.col("__rank") <= F.col("k")).select(row_id), row_id, "left_semi")
