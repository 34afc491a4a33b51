"""Tables laid out so that filters on any of several columns skip most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.sources.tables import qualified

#: Rows from which the value ranges of the columns are taken.  They shape the layout only.
SAMPLE = 20_000
#: Each column is cut into 2**BITS ranges of about as many rows.
BITS = 6


def save_clustered(df: DataFrame, db: str, table: str, by: Sequence[str], files: int | None = None, spread: Sequence[str] = ()) -> None:
    """Stores ``df`` as a new Parquet table whose files each hold a small range of every column ``by``.

    Rows follow a space-filling curve: the ranges that their values fall in are numbered,
    and the bits of these numbers interleaved.  Neighbours on the curve have similar values
    in all columns, so the least and greatest values that Parquet keeps per file rule out
    most files for a filter on one column alone.

    Rows are dealt to ``files`` tasks (default: the session's shuffle partitions) of similar
    size, one file each; ``spread`` names columns that tell apart rows with equal ``by``, so
    that frequent values are split over several files.  Nulls and repeated rows are kept."""
    names = [F.col(f"`{c}`") for c in by]
    # The lowest hashes are a sample that a rerun takes again.
    drawn = df.select(*names).orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).limit(SAMPLE).toArrow()
    bits = []
    for place, (name, column) in enumerate(zip(names, by)):
        values = sorted(v for v in drawn[column].to_pylist() if v is not None)
        edges = sorted({values[len(values) * i >> BITS] for i in range(1, 1 << BITS)}) if values else []
        kind = df.schema[column].dataType
        limits = F.array(*[F.lit(e).cast(kind) for e in edges]) if edges else F.array().cast(f"array<{kind.simpleString()}>")
        number = F.coalesce(F.size(F.filter(limits, lambda edge: edge <= name)), F.lit(0)).cast("long")
        bits += [F.shiftleft(F.shiftright(number, i).bitwiseAND(1), i * len(by) + place) for i in range(BITS)]
    curve = sum(bits[1:], bits[0])
    order = [F.col("`_curve`"), *names, *[F.col(f"`{c}`") for c in spread]]
    placed = df.withColumn("_curve", curve)
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).drop("_curve").write.format("parquet").saveAsTable(qualified(db, table))
