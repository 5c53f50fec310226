"""Mines hard negatives: vectors of another label that score a little below an anchor's positives.

Every search is a join with a threshold that starts high and is lowered only
for anchors whose windows aren't full yet.  Rows and anchors are dealt into
parts, and a task compares one part of each, so tasks have a bounded size and
depend on no others.

Within a task the rows stand in an inverted index over groups of components.
By the Cauchy-Schwarz inequality a product of two vectors is at most that of
their norms.  A row's leading components therefore stay out of the index as
long as their norm can't reach the threshold, and a pair is dropped once its
partial score and the norms of what is left can't.  Only pairs that survive get
the components that the index lacks.  Scores are products of whole numbers and
exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.llm.vectors import integer_vectors

SCALE = 256
POSITIVES, NEGATIVES = 5, 3

#: Negatives score between these percentages of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95

#: First thresholds: for positives parts of the anchor's score with itself, for negatives percentages of the positive's score.
POSITIVE_PARTS = (0.5, 0.25)
FIRST_PERCENT = 80

#: A task compares at most about so many rows with as many anchors; small inputs are cut into parts of `SMALL_PART`.
PART, SMALL_PART = 65_536, 1_024

_ANY_SCORE = 1 << 62
_STEP = 16
_PAIRS_AT_ONCE = 1 << 21


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def _pairs_above(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of all pairs that score at least the anchor's threshold in `least`."""
    groups = -(-rows.shape[1] // _STEP)
    # Norms of what lies before each group; a little more than exact, so that rounding drops no pair.
    before = lambda m: np.stack([np.sqrt(np.einsum("ij,ij->i", m[:, : _STEP * g], m[:, : _STEP * g])) for g in range(groups)]) * (1 + 1e-9)
    of_anchors, of_rows = before(anchors), before(rows)
    # The number of leading groups that each row keeps out of the index.
    out = np.maximum((of_rows * of_anchors.max(axis=1, keepdims=True) < least.min()).sum(axis=0) - 1, 0)
    number = np.argsort(out, kind="stable")
    rows, out, of_rows = rows[number], out[number], of_rows[:, number]
    partial = np.zeros((len(anchors), len(rows)))
    for g in reversed(range(groups)):
        listed, part = np.searchsorted(out, g, "right"), slice(_STEP * g, _STEP * (g + 1))
        partial[:, :listed] += anchors[:, part] @ rows[:listed, part].T
        left = np.maximum(out, g)
        alive = partial + of_anchors[left].T * of_rows[left, np.arange(len(rows))] >= least[:, None]
        kept = alive.any(axis=0)
        if not kept.all():
            number, rows, out, of_rows, partial, alive = number[kept], rows[kept], out[kept], of_rows[:, kept], partial[:, kept], alive[:, kept]
    a, b = np.nonzero(alive)
    score = partial[a, b]
    for g in range(1, groups):
        lacking = np.flatnonzero(out[b] == g)
        score[lacking] += np.einsum("ij,ij->i", anchors[a[lacking], : _STEP * g], rows[b[lacking], : _STEP * g])
    reached = score >= least[a]
    return a[reached], number[b[reached]], score[reached].astype(np.int64)


def _compare(wanted: int, same_label: bool):
    """The best rows of one part for the searches of the anchors of one part."""

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if rows.num_rows and anchors.num_rows:
            width = max(1, *(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (rows, anchors)))
            matrix, ids, labels = _matrix(rows["vector"], width), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for at in range(0, anchors.num_rows, step := max(1, _PAIRS_AT_ONCE // rows.num_rows)):
                block = anchors.slice(at, step)
                searches = block["searches"].combine_chunks()
                count = searches.value_lengths().to_numpy()
                start = np.cumsum(count) - count
                search, least, most = (searches.flatten().field(k).to_numpy() for k in range(3))
                a, b, score = _pairs_above(_matrix(block["vector"], width), matrix, np.minimum.reduceat(least, start))
                own_ids, own_labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
                fits = ((labels[b] == own_labels[a]) == same_label) & (ids[b] != own_ids[a])
                a, b, score = a[fits], b[fits], score[fits]
                for k in range(count.max()):
                    s = start[a] + np.minimum(k, count[a] - 1)
                    inside = np.flatnonzero((k < count[a]) & (score >= least[s]) & (score <= most[s]))
                    best = inside[np.lexsort((ids[b[inside]], -score[inside], a[inside]))]
                    of = a[best]
                    best = best[np.arange(len(of)) - np.searchsorted(of, of) < wanted]
                    found.append(np.stack([own_ids[a[best]], search[start[a[best]] + k], ids[b[best]], score[best]]))
        return pa.table(dict(zip(("anchor_id", "search", "vec_id", "score"), np.concatenate(found, axis=1))))

    return compare


def _dealt(rows: DataFrame, name: str, parts: int, other: str, others: int) -> DataFrame:
    """The rows dealt into parts, once for each part of the other side."""
    own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)
    return rows.select("*", own, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def _best_matches(rows: DataFrame, anchors: DataFrame, wanted: int, same_label: bool, rounds: int) -> DataFrame:
    """`anchor_id`, `search`, `rank`, `vec_id` and `score` of the best rows for every search.

    `anchors` has an array `searches` of (`search`, `least`, `most`): scores
    must lie between `most` and the last of the thresholds in `least`.  In
    each of the `rounds`, only the anchors' searches that are not full go on
    with the next threshold.
    """
    row_parts = max(-(-(n := rows.count()) // PART), min(2 * rows.sparkSession.sparkContext.defaultParallelism, -(-n // SMALL_PART)), 1)
    dealt_rows = lambda anchor_parts: _dealt(rows, "row_part", row_parts, "anchor_part", anchor_parts)
    found = []
    for k in range(rounds):
        if not (left := anchors.count()):
            break
        now = F.transform("searches", lambda s: F.struct(s["search"], s["least"][k], s["most"]))
        anchor_parts = -(-left // PART)
        dealt_anchors = _dealt(anchors.withColumn("searches", now), "anchor_part", anchor_parts, "row_part", row_parts)
        cells = [side.groupBy("row_part", "anchor_part") for side in (dealt_rows(anchor_parts), dealt_anchors)]
        matches = cells[0].cogroup(cells[1]).applyInArrow(_compare(wanted, same_label), "anchor_id long, search long, vec_id long, score long")
        by_score = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
        best = stored(matches.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= wanted), "negatives")
        if k == rounds - 1:
            found.append(best)
            break
        full = best.where(F.col("rank") == wanted).select("anchor_id", "search")
        found.append(best.join(full, ["anchor_id", "search"], "left_semi"))
        done = full.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("search").alias("done"))
        is_open = F.filter("searches", lambda s: ~F.coalesce(F.array_contains("done", s["search"]), F.lit(False)))
        anchors = stored(anchors.join(done, "vec_id", "left").withColumn("searches", is_open).drop("done").where(F.size("searches") > 0), "negatives")
    columns = ["anchor_id", "search", "rank", "vec_id", "score"]
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, search long, rank int, vec_id long, score long")
    first, *others = (part.select(columns) for part in found)
    for other in others:
        first = first.unionByName(other)
    return first


def _search(number: Column, least: list[Column], most: Column) -> Column:
    return F.struct(number.cast("long").alias("search"), F.array(*(t.cast("long") for t in least)).alias("least"), most.cast("long").alias("most"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little lower.

    `vectors` has whole-number columns `vec_id` and `label` and the vectors in
    `embedding`; `is_anchor` chooses anchors by `vec_id` and `label`.  A score is the product of
    two vectors, whose components are multiplied by `SCALE` and rounded down.
    An anchor's positives are the `POSITIVES` best other rows of its label, its
    negatives for one of them the `NEGATIVES` best rows of other labels
    between `LEAST_PERCENT` and `MOST_PERCENT` of that score; fewer, if there
    are fewer.  On a tie the smaller `vec_id` comes first.  Rows with a null id,
    label, vector or component or a component that isn't finite take no part;
    of rows with one id the one with the least label and vector does.  Short
    vectors count as if they ended in zeros.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").withColumn("label", F.col("label").cast("long"))
    one = integer_vectors(known, SCALE, "label").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = stored(one.select("vec_id", "row.*"), "negatives")
    anchors = rows.where(is_anchor)

    own_score = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    parts = [F.ceil(own_score * part) for part in POSITIVE_PARTS]
    search = _search(F.lit(0), [*parts, F.lit(-_ANY_SCORE)], F.lit(_ANY_SCORE))
    positives = stored(_best_matches(rows, anchors.withColumn("searches", F.array(search)), POSITIVES, True, len(parts) + 1), "negatives")

    percent = lambda p: F.expr(f"(score * {p} + 99) DIV 100")
    window = _search(F.col("rank"), [percent(FIRST_PERCENT), percent(LEAST_PERCENT)], F.expr(f"score * {MOST_PERCENT} DIV 100"))
    # Below a negative score no window is left.
    windows = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("searches"))
    negatives = _best_matches(rows, stored(anchors.join(windows, "vec_id"), "negatives"), NEGATIVES, False, 2)
    of_positive = positives.select("anchor_id", F.col("rank").cast("long").alias("search"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(of_positive, ["anchor_id", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
