"""Exact search for the vectors with the largest inner products, by a pivot-distance index.

One more component makes all vectors equally long, so the largest inner product is the
least distance.  Each vector is filed under its nearest pivot and its distance from it;
neighbours in that order form a block, which is a ring around the pivot.  A query looks
at rings in the order of their least possible distance, more in every pass, and stops at
the first ring that the triangle inequality puts beyond its k-th best find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.sources.tables import stored

#: Vectors of which pivots are made; taken by hash, so about as many.
SAMPLE = 4096
PIVOTS = 32
#: Rings in the index at most, so their bounds fit in every task; a ring grows beyond BLOCK_ROWS if it must.
MAX_BLOCKS = 50_000
BLOCK_ROWS = 2048
QUERY_ROWS = 1024
#: Rings whose queries are sent at once, which bounds the memory of a task.
SENT_RINGS = 32
#: Rings that a query may have seen after each pass; the last pass sees all that its bound leaves.
PASSES = (2, 16, None)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Add the component that makes every vector ``longest`` long (squared)."""
    return np.hstack([x, np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))[:, None]])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    square = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(sample: np.ndarray, count: int, rounds: int = 4) -> np.ndarray:
    """Centres of the sample, by a few rounds of k-means."""
    centres = np.unique(sample, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(count, len(centres))).astype(int)]
    for _ in range(rounds):
        near = _distances(sample, centres).argmin(axis=1)
        centres = np.stack([sample[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))])
    return centres


def top_vectors(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vector_col`` holds arrays of whole numbers; ``is_query`` marks the queries among the
    rows.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.  A query with fewer than ``k`` others gets all of them.

    Null ids and null vectors take no part, rows that are equal in both count once, and a
    shorter vector counts as if it ended in zeros.  Scores must be below 2**53.
    """
    spark = df.sparkSession
    result = "query_id long, vec_id long, score long"
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("q"))
    rows = stored(rows.where("id is not null and v is not null").groupBy("id", "v").agg(F.max("q").alias("q")), "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    about = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max(square).alias("longest")).first()
    if not about["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, longest = about["width"], about["longest"]
    share = int(min(1.0, SAMPLE / about["n"]) * (1 << 20)) + 1
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share).select("v").toPandas()
    sample = sample if len(sample) else rows.select("v").limit(SAMPLE).toPandas()
    pivots = choose_pivots(_lift(_matrix(sample["v"], width), longest), PIVOTS)
    block_rows = max(BLOCK_ROWS, about["n"] // (MAX_BLOCKS // 2))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            away = _distances(_lift(x := _matrix(pdf["v"], width), longest), pivots)
            yield pd.DataFrame(
                {"id": pdf["id"], "q": pdf["q"].fillna(False), "pivot": away.argmin(axis=1), "away": away.min(axis=1), "v": [r.tobytes() for r in x]}
            )

    def gather(size: int, by_pivot: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            number, rest = TaskContext.get().partitionId() << 32, None
            for last, pdf in _with_end(batches):
                rest = pdf if rest is None else rest if pdf is None else pd.concat([rest, pdf], ignore_index=True)
                while rest is not None and len(rest):
                    same = rest["pivot"].ne(rest["pivot"].iloc[0]).to_numpy() if by_pivot else np.zeros(len(rest), bool)
                    end = int(same.argmax()) if same.any() else len(rest)
                    if end == len(rest) < size and not last:
                        break
                    own = rest.iloc[: min(end, size)].sort_values("id")
                    yield pd.DataFrame(
                        {
                            "block": [number],
                            "pivot": [own["pivot"].iloc[0]],
                            "low": [own["away"].min()],
                            "high": [own["away"].max()],
                            "ids": [own["id"].to_numpy(np.int64).tobytes()],
                            "matrix": [b"".join(own["v"])],
                        }
                    )
                    number, rest = number + 1, rest.iloc[min(end, size) :]

        return run

    kind = "block long, pivot int, low double, high double, ids binary, matrix binary"
    placed = rows.mapInPandas(place, "id long, q boolean, pivot int, away double, v binary")
    order = ("pivot", "away", "id")
    blocks = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(gather(block_rows, True), kind), "rings")
    asked = placed.where("q").repartitionByRange(*order).sortWithinPartitions(*order)
    asked = stored(asked.mapInPandas(gather(QUERY_ROWS, False), kind).select(F.col("block").alias("batch"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix")), "queries")
    # At most MAX_BLOCKS rows and one for each pivot and task, of a few numbers each.
    rings = spark.sparkContext.broadcast(blocks.select("block", "pivot", "low", "high").toPandas())

    def expand(first: int, last: int | None):
        """For each ring the queries of a batch that still need it, and no others."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            table = rings.value
            pivot, low, high = (table[c].to_numpy() for c in ("pivot", "low", "high"))
            for pdf in batches:
                for batch, ids, matrix, bound in zip(pdf["batch"], pdf["q_ids"], pdf["q_matrix"], pdf["bound"]):
                    x, ids = np.frombuffer(matrix).reshape(-1, width), np.frombuffer(ids, np.int64)
                    best = np.full(len(x), -np.inf)
                    for one in bound if bound is not None else ():
                        best[one["row"]] = one["score"]
                    away = _distances(np.hstack([x, np.zeros((len(x), 1))]), pivots)
                    reach = np.sqrt(np.maximum((x * x).sum(axis=1) + longest - 2 * best, 0))
                    needs: dict[int, list[int]] = {}
                    for i in range(len(x)):
                        to_ring = away[i][pivot]
                        least = np.maximum(np.maximum(to_ring - high, low - to_ring), 0)
                        nearest = np.argsort(least, kind="stable")[first:last]
                        # A little room for rounding.
                        for ring in nearest[least[nearest] <= reach[i] * (1 + 1e-9) + 1e-3]:
                            needs.setdefault(int(ring), []).append(i)
                    numbers, who = table["block"].to_numpy()[list(needs)], [np.array(w, np.int32) for w in needs.values()]
                    for a in range(0, len(who), SENT_RINGS):
                        part = who[a : a + SENT_RINGS]
                        sent = {"batch": batch, "block": numbers[a : a + SENT_RINGS], "who": [w.tobytes() for w in part], "least": [best[w].tobytes() for w in part]}
                        yield pd.DataFrame(sent | {"q_ids": [ids[w].tobytes() for w in part], "q_matrix": [x[w].tobytes() for w in part]})

        return run

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                who, ids = np.frombuffer(r.who, np.int32), np.frombuffer(r.ids, np.int64)
                mine = np.frombuffer(r.q_ids, np.int64)
                score = np.frombuffer(r.q_matrix).reshape(-1, width) @ np.frombuffer(r.matrix).reshape(-1, width).T
                score[mine[:, None] == ids] = -np.inf
                # A find below the k-th so far can't be among the best; most rings that a query sees late have none other.
                least = np.frombuffer(r.least)
                alive = score.max(axis=1) >= least
                who, mine, score, least = who[alive], mine[alive], score[alive], least[alive]
                # Ids ascend, so a stable order gives ties to the smaller one.
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(score, best, axis=1)
                out = {"batch": r.batch, "row": np.repeat(who, best.shape[1]), "query_id": np.repeat(mine, best.shape[1])}
                out = pd.DataFrame(out | {"vec_id": ids[best].ravel(), "score": found.ravel()})
                yield out[np.isfinite(out["score"]) & (out["score"] >= np.repeat(least, best.shape[1]))].astype({"score": np.int64})

    found = None
    place_of = F.row_number().over(Window.partitionBy("batch", "row").orderBy(F.desc("score"), "vec_id"))
    first = 0
    for last in PASSES:
        state = asked.withColumn("bound", F.lit(None).cast("array<struct<row:int,score:double>>"))
        if found is not None:
            kth = found.where(F.col("rank") == k).groupBy("batch")
            # One number for each of a batch's queries.
            kth = kth.agg(F.collect_list(F.struct("row", F.col("score").cast("double").alias("score"))).alias("bound"))
            state = asked.join(kth, "batch", "left")
        kind = "batch long, block long, who binary, least binary, q_ids binary, q_matrix binary"
        pairs = state.select("batch", "q_ids", "q_matrix", "bound").mapInPandas(expand(first, last), kind)
        new = with_rings(pairs, blocks.select("block", "ids", "matrix")).mapInPandas(compare, f"batch long, row int, {result}")
        new = new if found is None else new.unionByName(found.drop("rank"))
        found = stored(new.distinct().withColumn("rank", place_of).where(F.col("rank") <= k), "found")
        first = last
    return found.select("query_id", "rank", "vec_id", "score")


def with_rings(pairs: DataFrame, rings: DataFrame) -> DataFrame:
    """Join queries with the rings they need, both shuffled.

    Spark can't tell how many queries an expansion gives and takes them for few, so by itself it
    would gather them all on the driver to send them to every task.
    """
    return pairs.join(rings.hint("merge"), "block")


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame | None]]:
    for pdf in batches:
        yield False, pdf
    yield True, None
