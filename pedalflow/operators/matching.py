"""Greedy choices over large tables, made in parallel rounds instead of one after another.

Taken in order, a greedy choice only depends on earlier ones that share
something with it.  Whatever comes first among all it shares something with is
therefore final at once.  Each round settles all such choices of the whole
table; the result equals that of the plain sequential version.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.session import scratch_tables

LAST_PAIRS = 200_000    # so few are settled one after another by a single task


def move_in_order(pairs: DataFrame, giver: list[str], taker: list[str], order: list[str],
                  spare: str = "spare", lack: str = "lack") -> DataFrame:
    """Go through ``pairs`` by ``order``; each moves as much as its giver still spares and its taker still lacks.

    ``giver`` and ``taker`` name the key columns of either side, ``spare`` and
    ``lack`` the columns with the side's initial amount, the same in all its
    rows.  ``order`` must tell apart the pairs of a giver and those of a taker.
    Returns the pairs that move anything, with the amount as ``moved``.

    A pair is settled once it comes first for both its giver and its taker.
    That uses up one of the two, whose other pairs go.  Pairs that wait for each
    other in long chains would take a round each, so the last ones are settled in one go.
    """
    rest = [x for x in pairs.columns if x not in order]
    first = lambda rows, side: (rows.groupBy(*side).agg(F.min(F.struct(*order, *rest)).alias("_first"))
                                .select("_first.*"))
    keys = list(dict.fromkeys([*giver, *taker]))
    given, taken = F.coalesce("_given", F.lit(0)), F.coalesce("_taken", F.lit(0))
    with scratch_tables(pairs.sparkSession, "moves") as save:
        left = save(pairs.where((F.col(spare) > 0) & (F.col(lack) > 0)))
        settled = [left.limit(0).withColumn("moved", F.col(spare))]
        while left.count() > LAST_PAIRS:
            moves = save(first(left, giver).join(first(left, taker).select(*keys), keys)
                         .withColumn("moved", F.least(spare, lack)))
            settled.append(moves)
            left = save(left.join(moves.select(*giver, F.col("moved").alias("_given")), giver, "left")
                        .join(moves.select(*taker, F.col("moved").alias("_taken")), taker, "left")
                        .where((F.col(spare) > given) & (F.col(lack) > taken))
                        .withColumns({spare: F.col(spare) - given, lack: F.col(lack) - taken}).select(*pairs.columns))
        settled.append(_move_one_by_one(left, giver, taker, order, spare, lack))
        return reduce(DataFrame.unionByName, settled).select(*pairs.columns, "moved").checkpoint()


def _move_one_by_one(pairs: DataFrame, giver: list[str], taker: list[str], order: list[str],
                     spare: str, lack: str) -> DataFrame:
    """What :func:`move_in_order` does, for as many pairs as a single task can hold."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spares, lacks = {}, {}
        for batch in batches:
            givers, takers = (zip(*(batch.column(x).to_pylist() for x in side)) for side in (giver, taker))
            moves = []
            for row, (a, b, s, n) in enumerate(zip(givers, takers, *(batch.column(x).to_pylist() for x in (spare, lack)))):
                s, n = spares.get(a, s), lacks.get(b, n)
                moved = min(s, n)
                spares[a], lacks[b] = s - moved, n - moved
                if moved > 0:
                    moves.append((row, s, n, moved))
            rows, s, n, moved = zip(*moves) if moves else ((),) * 4
            now = {**dict(zip(batch.schema.names, batch.take(pa.array(rows, pa.int64())).columns)),
                   spare: pa.array(s, batch.column(spare).type), lack: pa.array(n, batch.column(lack).type),
                   "moved": pa.array(moved, batch.column(spare).type)}
            yield pa.RecordBatch.from_arrays([*now.values()], [*now])

    schema = T.StructType([*pairs.schema.fields, T.StructField("moved", pairs.schema[spare].dataType)])
    return pairs.coalesce(1).sortWithinPartitions(*order).mapInArrow(settle, schema)


def cover_in_order(near: DataFrame, site: str, point: str) -> DataFrame:
    """Choose sites until every point is covered, each time the one that covers most points not covered yet.

    ``near`` holds one row for each ``site`` and ``point`` that it covers.  Ties
    go to the smallest site.  Returns the chosen sites with their ``gain``, the
    number of points that each newly covers.  Gains never rise from one choice to
    the next, so the order of the choices is that of falling gain, then of sites.

    A site is final once it is the best one for all points that it would newly
    cover: no other choice can change its gain any more.
    """
    with scratch_tables(near.sparkSession, "cover") as save:
        left = save(near.select(site, point).distinct())
        chosen = [left.limit(0).select(site, F.lit(0).cast("bigint").alias("gain"))]
        while not left.isEmpty():
            gains = left.groupBy(site).agg(F.count("*").alias("gain"))
            best = left.join(gains, site).groupBy(point).agg(F.min(F.struct(-F.col("gain"), site)).alias("_best"))
            wins = save(best.groupBy(F.col(f"_best.{site}").alias(site)).agg(F.count("*").alias("_wins"))
                        .join(gains, site).where("_wins = gain").select(site, "gain"))
            chosen.append(wins)
            covered = left.join(wins, site, "left_semi").select(point).distinct()
            left = save(left.join(covered, point, "left_anti").select(site, point))
        return reduce(DataFrame.unionByName, chosen).checkpoint()
