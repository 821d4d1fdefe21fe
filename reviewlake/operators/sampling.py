"""Every-n-th record of each file, numbering only the accepted lines.

Numbering lines within a file needs a running position.  A single window over
a whole file would put that file into one task, so the position is computed in
two levels: lines are cut into fixed-size blocks of ``line_no``; the per-block
counts (one row per block) are turned into block offsets by a window over each
file's blocks; a window over each bounded block numbers its lines, and the
position is offset plus number.  No window ever holds more than one block of
lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_file(lines: DataFrame, block_lines: int = 1_000_000) -> DataFrame:
    """Add ``position``: 1, 2, 3, ... over the rows of each ``file_name`` in
    ``line_no`` order.

    ``lines`` is read twice (per-block counts, and the rows themselves), so an
    expensive input should be checkpointed or written out first."""
    blocked = lines.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    per_block = blocked.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "file_name", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("file_name", "_block").orderBy("line_no")
    return (
        blocked.join(offsets, ["file_name", "_block"])
        .withColumn("position", F.col("_offset") + F.row_number().over(within))
        .drop("_block", "_offset")
    )


def every_nth(lines: DataFrame, n: int = 100, block_lines: int = 1_000_000) -> DataFrame:
    """Rows whose position within their file is a multiple of ``n``."""
    return number_within_file(lines, block_lines).where(F.col("position") % n == 0)
