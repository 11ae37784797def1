"""Running sums over ordered rows, split into blocks so one long group never lands in one task.

Transcripts are sequences: speaker runs, utterance numbers and speaker flips are all
running sums of a flag that compares a row with the row before it. The direct form is
a window partitioned by recording, but one recording can hold a large share of the
corpus, and a window puts a whole partition into one task.

``running_sums`` computes the same values in two levels:

1. Rows are windowed per ``(group, block)``, where ``block`` is a coarse bucket of the
   order key (for example ``word_idx >> 15``). Each row sees its predecessor inside the
   block and gets block-local running sums.
2. A small table with one row per block (first row, last row and flag total) is
   windowed per group to find each block's predecessor row and the sums of all earlier
   blocks. Joined back on ``(group, block)``, it turns local sums into global ones.

Only step 2 is per group, and it has one row per block, not per input row. The big
input is shuffled once, by ``(group, block)``.

The per-block table has at least one row per group. It is merged with the rows, which the
windows have already sorted by ``(group, block)``; otherwise Spark would collect it on the
driver, once for every scan of a job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# flag(prev, cur) -> integer Column. ``prev`` and ``cur`` are structs of the carried
# columns of the previous and current row; ``prev`` is null at a group's first row.
Flag = Callable[[Column, Column], Column]


def running_sums(
    df: DataFrame,
    group: str,
    order: str,
    block: str,
    carry: Sequence[str],
    flags: Mapping[str, Flag],
) -> DataFrame:
    """Add, per row, the running sum of each flag over its group in ``order``.

    ``order`` must be unique within a group and ``block`` must be non-decreasing in
    ``order`` (a bucket of it); rows without a group or block are left out. For each ``name`` in ``flags`` the result has ``name``,
    the sum of the flag over the group's rows up to and including this row, and
    ``name + "_flag"``, the flag of this row.

    The rows with their block-local sums feed two branches (the per-block table and
    the final join). Spark shuffles them once for both when the result needs no further
    columns; otherwise the per-block table comes from a second read of ``group``,
    ``order`` and the carried columns alone.
    """
    cur = F.struct(*[F.col(c).alias(c) for c in carry])
    local = Window.partitionBy(group, block).orderBy(order)
    local_upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Said here, the join's own condition holds in both branches, so their shuffles are equal.
    x = df.where(F.col(group).isNotNull() & F.col(block).isNotNull())
    x = x.withColumn("_rs_cur", cur).withColumn("_rs_lprev", F.lag("_rs_cur").over(local))
    for name, fn in flags.items():
        x = x.withColumn(
            f"_rs_lf_{name}",
            F.when(F.col("_rs_lprev").isNull(), F.lit(0))
            .otherwise(fn(F.col("_rs_lprev"), F.col("_rs_cur")))
            .cast("long"),
        )
    x = x.select("*", *[F.sum(f"_rs_lf_{n}").over(local_upto).alias(f"_rs_lc_{n}") for n in flags])

    blocks = x.groupBy(group, block).agg(
        F.min_by("_rs_cur", order).alias("_rs_first"),
        F.max_by("_rs_cur", order).alias("_rs_last"),
        *[F.sum(f"_rs_lf_{n}").alias(f"_rs_in_{n}") for n in flags],
    )
    across = Window.partitionBy(group).orderBy(block)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_rs_bprev", F.lag("_rs_last").over(across))
    for name, fn in flags.items():
        blocks = blocks.withColumn(f"_rs_ff_{name}", fn(F.col("_rs_bprev"), F.col("_rs_first")).cast("long"))
    blocks = blocks.select(
        group,
        block,
        *[F.col(f"_rs_ff_{n}") for n in flags],
        *[
            F.coalesce(F.sum(F.col(f"_rs_ff_{n}") + F.col(f"_rs_in_{n}")).over(before), F.lit(0)).alias(f"_rs_off_{n}")
            for n in flags
        ],
    )

    out = x.join(blocks.hint("merge"), [group, block])
    first_in_block = F.col("_rs_lprev").isNull()
    for name in flags:
        out = out.withColumn(name, F.col(f"_rs_off_{name}") + F.col(f"_rs_ff_{name}") + F.col(f"_rs_lc_{name}"))
        out = out.withColumn(
            f"{name}_flag", F.when(first_in_block, F.col(f"_rs_ff_{name}")).otherwise(F.col(f"_rs_lf_{name}"))
        )
    return out.drop(*[c for c in out.columns if c.startswith("_rs_")])


def prefix_max_before(df: DataFrame, group: str, order: str, block: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the group's rows strictly before this one.

    Null for a group's first row. Blocks work as in ``running_sums``: a window inside
    each block and a small per-block table for everything earlier.
    """
    local = Window.partitionBy(group, block).orderBy(order)
    x = df.withColumn("_pm_local", F.max(value).over(local.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = x.groupBy(group, block).agg(F.max(value).alias("_pm_bmax"))
    across = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, block, F.max("_pm_bmax").over(across).alias("_pm_before"))
    out = x.join(blocks.hint("merge"), [group, block])
    best = F.greatest(F.col("_pm_local"), F.col("_pm_before"))
    return out.withColumn(name, best).drop("_pm_local", "_pm_before")
