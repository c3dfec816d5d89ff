"""Exact nearest-rank quantiles per group without sorting a whole group in one task.

The nearest-rank q-quantile is the smallest value with at least q of the
group at or below it, i.e. the value of rank ceil(q * n).  Values are first
counted per (group, bin) with map-side combining; running counts over the
bins of each group locate the bin holding the wanted rank; only the rows of
that bin are ranked.  A bin whose values are all equal needs no ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: dict[str, float],
    bin_width: float,
) -> DataFrame:
    """One row per group: ``n`` and one column per entry of ``probs`` (name -> q).

    ``value`` must be numeric and non-NULL, and so must the group columns
    (they are join keys); ``bin_width`` sets the bin size in
    the value's unit (finer bins mean fewer rows ranked in the last step).
    """
    groups = list(groups)
    rows = df.select(*groups, F.col(value).alias("_v")).withColumn(
        "_bin", F.floor(F.col("_v") / F.lit(bin_width))
    )
    bins = rows.groupBy(*groups, "_bin").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    running = Window.partitionBy(*groups).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*groups)
    cum = bins.select(
        "*",
        F.sum("_c").over(running).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    targets = []
    for name, q in probs.items():
        k = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
        t = cum.filter((F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum"))).select(
            *groups,
            "_bin",
            "_n",
            "_lo",
            "_hi",
            (k - (F.col("_cum") - F.col("_c"))).cast("long").alias("_r"),
            F.lit(name).alias("_q"),
        )
        targets.append(t)
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    flat = target.filter(F.col("_lo") == F.col("_hi")).select(
        *groups, "_n", "_q", F.col("_lo").alias("_answer")
    )
    ranked_bins = target.filter(F.col("_lo") != F.col("_hi"))
    inside = rows.join(ranked_bins.select(*groups, "_bin", "_r", "_q", "_n"), on=[*groups, "_bin"])
    order = Window.partitionBy(*groups, "_bin", "_q").orderBy("_v")
    picked = (
        inside.withColumn("_rn", F.row_number().over(order))
        .filter(F.col("_rn") == F.col("_r"))
        .select(*groups, "_n", "_q", F.col("_v").alias("_answer"))
    )
    answers = flat.unionByName(picked)
    return (
        answers.groupBy(*groups, "_n")
        .pivot("_q", list(probs))
        .agg(F.first("_answer"))
        .withColumnRenamed("_n", "n")
    )
