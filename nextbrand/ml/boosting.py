"""Boosted regression trees over sparse feature vectors, grown from sums that Spark adds up.

The loss, the weights of the trees and the choice of splits are those of MLlib's ``GBTClassifier``,
and a saved model is one of its models. MLlib lays every vector out in full, so its work grows with rows
times features; here a row costs only the features that it has.

The rows stay in their partitions, as blocks of arrays. For each level of a tree every block adds up the
gradients by node and feature value, and only these sums leave the tasks. Of two sibling nodes the lighter one
is counted; the other has what is left of their parent. The sums are of whole numbers, so a fit depends neither
on the partitions nor on the order of the rows.

A tree needs one short Spark job per level, so the time of a fit on moderate tables is that of starting tasks
and moving their data. Hence margins are stored only after every few trees, and tasks return only sums of what occurs.
"""

from __future__ import annotations

import gc
import json
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbrand.config import DEFAULT, Config
from nextbrand.functions import metrics as mx
from nextbrand.runtime import checkpoint_root, fresh_folder

# Rows of one block in training, and of one step in scoring.
BLOCK_ROWS = 100_000
SCORED_ROWS = 1_024
# Trees after which the state of the rows is written, so that a lost executor costs few trees.
CHECKPOINT_TREES = 25
# Trees after which the margins of the rows are stored; until then each task adds the trees grown since.
STORED_TREES = 5
# If the sums of all partitions may take more bytes than this, executors add them up first.
COLLECTED_BYTES = 64 << 20
# Gains that differ by less count as equal; of equal gains the first feature's is taken.
GAIN_DIGITS = 12

NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class Tree:
    """A binary tree in arrays; the children of node i are 2i + 1, for values up to ``threshold``, and 2i + 2."""

    feature: np.ndarray  # -1: a leaf
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    stats: np.ndarray  # By node: weight, weighted sum and weighted sum of squares of the fitted values; number of rows.

    @classmethod
    def empty(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1), np.zeros(n), np.zeros(n), np.full(n, -1.0), np.zeros((n, 4)))


@dataclass
class Block:
    """Some training rows: bins of the leading numeric features, the rows with each flag, and the state of the fit."""

    bins: np.ndarray
    # Rows with flag 0, then rows with flag 1 and so on; those of flag f begin at first[f].
    rows: np.ndarray
    first: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    # 0 for all rows until there is a tree.
    margin: np.ndarray


@dataclass(frozen=True)
class Layout:
    """What all blocks share: cuts between the bins of each numeric feature, number of flags, unit of the sums."""

    cuts: list[np.ndarray]
    flags: int
    unit: float

    @property
    def bins(self) -> int:
        return max(len(c) for c in self.cuts) + 1


def entries(features: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, feature, value) of all stored entries of sparse vectors."""
    indices = features.field("indices")
    rows = pc.list_parent_indices(indices).to_numpy()
    return rows, indices.flatten().to_numpy(), features.field("values").flatten().to_numpy()


def in_units(weight: np.ndarray, fitted: np.ndarray, unit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted fitted values, weights and weighted squares in whole units."""
    return np.rint(weight * fitted * unit), np.rint(weight * unit), np.rint(weight * fitted**2 * unit / 4)


def to_blocks(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        row, feature, value = entries(table["features"].chunk(0))
        numeric = len(layout.cuts)
        bins = np.empty((numeric, len(table)), dtype=np.int16)
        for j, cuts in enumerate(layout.cuts):
            x = np.zeros(len(table))
            x[row[feature == j]] = value[feature == j]
            bins[j] = np.searchsorted(cuts, x)
        flags = (feature >= numeric) & (value != 0)
        row, flag = row[flags].astype(np.min_scalar_type(len(table))), feature[flags] - numeric
        first = np.concatenate([[0], np.cumsum(np.bincount(flag, minlength=layout.flags))])
        label = 2.0 * table["target"].to_numpy() - 1.0
        made = Block(bins, row[np.argsort(flag, kind="stable")], first, label, table["weight"].to_numpy(), np.zeros(len(table)))
        return pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(made)], pa.binary())})

    parts: list[pa.RecordBatch] = []
    for batch in batches:
        parts.append(batch)
        if sum(len(p) for p in parts) >= BLOCK_ROWS:
            yield block(parts)
            parts = []
    if any(len(p) for p in parts):
        yield block(parts)


def nodes_of(block: Block, tree: Tree, cut: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after at most ``levels`` splits."""
    node = np.zeros(len(block.label), dtype=np.int64)
    numeric = len(block.bins)
    for level in range(levels):
        feature = tree.feature[node]
        right = np.zeros(len(node), dtype=bool)
        here = range(2**level - 1, 2 ** (level + 1) - 1)
        for j in np.intersect1d(tree.feature[here], range(numeric)):
            right |= (feature == j) & (block.bins[j] > cut[node])
        for i in here:
            if tree.feature[i] >= numeric:
                flag = tree.feature[i] - numeric
                rows = block.rows[block.first[flag] : block.first[flag + 1]]
                right[rows[node[rows] == i]] = True
        node = np.where(feature >= 0, 2 * node + 1 + right, node)
    return node


def with_trees(blocks: Iterator[Block], grown: list[tuple[Tree, np.ndarray, float]], depth: int) -> Iterator[Block]:
    """Add trees, each with its cuts and weight, to the margins."""
    for b in blocks:
        for tree, cut, rate in grown:
            b.margin = b.margin + rate * tree.value[nodes_of(b, tree, cut, depth)]
        yield b


def counted_nodes(tree: Tree, level: int) -> np.ndarray:
    """The nodes of a level to count: of each two siblings the lighter one."""
    if not level:
        return np.array([0])
    parents = np.arange(2 ** (level - 1) - 1, 2**level - 1)
    left = 2 * parents[tree.feature[parents] >= 0] + 1
    return np.where(tree.stats[left, 0] <= tree.stats[left + 1, 0], left, left + 1)


def spare_collections() -> None:
    """Keep what a Python worker has loaded out of its garbage collections.

    Spark collects garbage in a worker after every task. With all libraries loaded that takes longer than a task
    of a level, and the next one waits for it.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def level_sums(blocks: Iterator[Block], tree: Tree, cut: np.ndarray, level: int, counted: np.ndarray, layout: Layout, first: bool) -> Iterator[np.ndarray]:
    """Sums by counted node: weighted fitted values and weights by bin and flag, then squares and rows of the node.

    The ``first`` tree is fitted to the labels, later ones to the negative gradient of the log loss.
    """
    spare_collections()
    nodes, wide = len(counted), len(layout.cuts) * layout.bins
    place = np.full(len(tree.feature), -1)
    place[counted] = np.arange(nodes)
    out = np.zeros((2, nodes, wide + layout.flags + 1))
    for b in blocks:
        fitted = b.label if first else 4.0 * b.label / (1.0 + np.exp(2.0 * b.label * b.margin))
        sums = in_units(b.weight, fitted, layout.unit)
        node = place[nodes_of(b, tree, cut, level)]
        here = np.flatnonzero(node >= 0)
        if level:
            there = np.flatnonzero((node >= 0).take(b.rows))
            flag_row = b.rows.take(there).astype(np.intp)
            flag_at = (node * layout.flags).take(flag_row) + np.repeat(np.arange(layout.flags), np.diff(b.first)).take(there)
        else:
            # All rows are in the root, so the entries of a flag lie side by side.
            flag_row = b.rows.astype(np.intp)
            some = np.flatnonzero(np.diff(b.first))
        node = node[here]
        bins = [node * layout.bins + b.bins[j][here] for j in range(len(layout.cuts))]
        for k, x in enumerate(sums[:2]):
            for j, at in enumerate(bins):
                out[k, :, j * layout.bins : (j + 1) * layout.bins] += np.bincount(at, x[here], nodes * layout.bins).reshape(nodes, -1)
            if level:
                out[k, :, wide:-1] += np.bincount(flag_at, x.take(flag_row), nodes * layout.flags).reshape(nodes, -1)
            elif len(some):
                out[k, 0, wide + some] += np.add.reduceat(x.take(flag_row), b.first[some])
        out[0, :, -1] += np.bincount(node, sums[2][here], nodes)
        out[1, :, -1] += np.bincount(node, minlength=nodes)
    yield out


def occurring(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the sums of at least one row; every row has a weight, the second sum."""
    flat = sums.reshape(2, -1)
    at = np.flatnonzero(flat[1])
    return at.astype(np.int32), flat[:, at]


def add_up(parts: RDD, shape: tuple[int, int, int]) -> np.ndarray:
    """The total of the sums of all partitions."""
    if parts.getNumPartitions() * np.prod(shape) * 8 > COLLECTED_BYTES:
        return parts.treeReduce(np.add)
    total = np.zeros((2, shape[1] * shape[2]))
    for at, sums in parts.map(occurring).collect():
        total[:, at] += sums
    return total.reshape(shape)


def whole_level(counted: np.ndarray, sums: np.ndarray, above: np.ndarray | None, level: int) -> np.ndarray:
    """The sums of all nodes of a level, from the counted ones and the level above."""
    if above is None:
        return sums
    out = np.zeros((2, 2**level, sums.shape[2]))
    at = counted - (2**level - 1)
    out[:, at] = sums
    out[:, at ^ 1] = above[:, at // 2] - sums
    return out


def split_level(tree: Tree, cut: np.ndarray, level: int, sums: np.ndarray, layout: Layout) -> bool:
    """Give the nodes of a level their best splits, and their children their values; False if no node was split."""
    nodes, numeric, wide = 2**level, len(layout.cuts), len(layout.cuts) * layout.bins
    total = sums[:, :, : layout.bins].sum(axis=2, keepdims=True)
    # What goes left: bins up to a cut, or rows without a flag.
    bins = np.cumsum(sums[:, :, :wide].reshape(2, nodes, numeric, layout.bins), axis=3).reshape(2, nodes, wide)
    left = np.concatenate([bins, total - sums[:, :, wide:-1]], axis=2)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - total[0] ** 2 / total[1]) / total[1]
    gain = np.round(np.where((left[1] > 0) & (right[1] > 0), gain, -1.0), GAIN_DIGITS)
    found = False
    for n, best in enumerate(gain.argmax(axis=1)):
        i = nodes - 1 + n
        if not total[1, n, 0]:
            continue
        tree.value[i] = total[0, n, 0] / total[1, n, 0]
        tree.stats[i] = total[1, n, 0] / layout.unit, total[0, n, 0] / layout.unit, sums[0, n, -1] * 4 / layout.unit, sums[1, n, -1]
        if gain[n, best] <= 0:
            continue
        found = True
        tree.gain[i] = gain[n, best]
        if best < wide:
            tree.feature[i], cut[i] = divmod(best, layout.bins)
            tree.threshold[i] = layout.cuts[tree.feature[i]][cut[i]]
        else:
            tree.feature[i], tree.threshold[i] = numeric + best - wide, 0.5
        for child, side in ((2 * i + 1, left), (2 * i + 2, right)):
            tree.value[child] = side[0, n, best] / side[1, n, best]
            tree.stats[child, :2] = side[1, n, best] / layout.unit, side[0, n, best] / layout.unit
    return found


def layout_of(vectors: DataFrame, numeric: int, config: Config) -> Layout:
    """Cuts at even shares of all rows, and a unit that keeps every sum a whole number that a double holds exactly."""
    values = F.unwrap_udt("features")
    facts = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max("weight").alias("weight"), F.max(values["size"]).alias("size")).first()
    if not facts["rows"]:
        raise ValueError("no training rows")
    shares = [100 * k / config.max_bins for k in range(1, config.max_bins)]
    numbers = vectors.select(F.posexplode(F.slice(values["values"], 1, numeric)).alias("feature", "x"))
    # One row per numeric feature.
    cuts = {r["feature"]: np.unique([r[f"p{p}"] for p in shares]) for r in mx.exact_percentiles(numbers, ["feature"], "x", shares).collect()}
    # No fitted value exceeds 4.
    bits = 52 - int(np.ceil(np.log2(facts["rows"] * facts["weight"] * 4)))
    return Layout([cuts[j] for j in range(numeric)], facts["size"] - numeric, 2.0**bits)


def fit(vectors: DataFrame, config: Config = DEFAULT, rounds: int | None = None) -> BoostedTrees:
    """Fit to rows with target (0 or 1), weight and features: numeric ones, always stored, then flags."""
    spark = vectors.sparkSession
    layout = layout_of(vectors, len(config.numeric_features) + len(config.categorical_features), config)
    checkpoint_root(spark)
    stored = vectors.select("target", "weight", F.unwrap_udt("features").alias("features")).mapInArrow(partial(to_blocks, layout=layout), "block binary")
    state: RDD = stored.rdd.map(lambda r: pickle.loads(r["block"])).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    grown: list[tuple[Tree, np.ndarray, float]] = []
    before = None
    for k in range(rounds or config.max_iter):
        tree, above = Tree.empty(config.max_depth), None
        cut = np.zeros(len(tree.feature), dtype=np.int64)
        rows = state.mapPartitions(partial(with_trees, grown=list(grown), depth=config.max_depth)) if grown else state
        for level in range(config.max_depth):
            counted = counted_nodes(tree, level)
            parts = rows.mapPartitions(partial(level_sums, tree=tree, cut=cut, level=level, counted=counted, layout=layout, first=k == 0))
            sums = add_up(parts, (2, len(counted), len(layout.cuts) * layout.bins + layout.flags + 1))
            above = whole_level(counted, sums, above, level)
            if before is not None:
                before.unpersist()
                before = None
            if not split_level(tree, cut, level, above, layout):
                break
        trees.append(tree)
        grown.append((tree, cut, 1.0 if k == 0 else config.step_size))
        if len(grown) == STORED_TREES:
            before = state
            state = state.mapPartitions(partial(with_trees, grown=grown, depth=config.max_depth)).persist(StorageLevel.MEMORY_AND_DISK)
            grown = []
            if len(trees) % CHECKPOINT_TREES == 0:
                state.checkpoint()
    for rdd in (before, state):
        if rdd is not None:
            rdd.unpersist()
    return BoostedTrees(spark, trees, [1.0] + [config.step_size] * (len(trees) - 1), layout.flags + len(layout.cuts))


@dataclass
class BoostedTrees:
    """Fitted trees and their weights."""

    spark: SparkSession
    trees: list[Tree]
    weights: list[float]
    size: int

    def margins(self, features: Column, n: int, every: bool = False) -> Column:
        """The margin after the first ``n`` trees, or with ``every`` the margins after each of them."""
        score = self._scorer(n)

        @F.arrow_udf("array<double>" if every else "double")
        def margin(vectors: pa.Array) -> pa.Array:
            row, feature, value = entries(vectors)
            out = score(row, feature, value, len(vectors))
            if not every:
                return pa.array(out[:, -1] if n else np.zeros(len(out)))
            return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * n), pa.array(out.ravel()))

        return margin(F.unwrap_udt(features))

    def losses(self, rows: DataFrame) -> DataFrame:
        """(iteration, loss, weight): weighted log loss after each tree and weight, summed over some of ``rows`` (target, weight, features).

        Each task adds up its own rows, so there are as many results per tree as partitions with rows.
        """
        score, n = self._scorer(len(self.trees)), len(self.trees)

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            loss, weights = np.zeros(n), None
            for batch in batches:
                if not len(batch):
                    continue
                margin = score(*entries(batch["features"]), len(batch))
                weight = batch["weight"].to_numpy(zero_copy_only=False)
                side = np.where(batch["target"].to_numpy(zero_copy_only=False) == 1, 2.0, -2.0)[:, None]
                right = np.clip(1.0 / (1.0 + np.exp(-side * margin)), mx.LEAST_PROBABILITY, 1.0 - mx.LEAST_PROBABILITY)
                loss -= weight @ np.log(right)
                weights = (weights or 0.0) + weight.sum()
            if weights is not None:
                yield pa.RecordBatch.from_pydict({"iteration": pa.array(np.arange(n, dtype=np.int32)), "loss": pa.array(loss), "weight": pa.array(np.full(n, weights))})

        return rows.select("target", "weight", F.unwrap_udt("features").alias("features")).mapInArrow(summed, "iteration int, loss double, weight double")

    def _scorer(self, n: int) -> partial:
        depth = max((int(np.log2(len(t.feature) + 1)) - 1 for t in self.trees[:n]), default=0)
        return partial(_margins, *_complete(self.trees[:n], depth), weights=np.array(self.weights[:n]), depth=depth)

    def transform(self, rows: DataFrame) -> DataFrame:
        """What MLlib's own model makes of ``rows``."""
        path = fresh_folder(self.spark, "boosted_trees")
        self.save(path)
        return GBTClassificationModel.load(path).transform(rows)

    def save(self, path: str) -> None:
        """Write as a ``GBTClassificationModel``, which MLlib can load."""

        def about(kind: str, uid: str, **more: int) -> str:
            facts = {"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": self.spark.version, "uid": uid, "paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
            return json.dumps(facts | more)

        model = about("classification.GBTClassificationModel", "boosted_trees", numFeatures=self.size, numTrees=len(self.trees))
        self.spark.createDataFrame([(model,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        trees = [(i, about("regression.DecisionTreeRegressionModel", f"tree_{i}"), float(w)) for i, w in enumerate(self.weights)]
        self.spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        nodes = [(i, node) for i, tree in enumerate(self.trees) for node in _numbered(tree)]
        self.spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/data")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        size = json.loads(spark.read.text(f"{path}/metadata").first()["value"])["numFeatures"]
        weights = [r["_3"] for r in spark.read.parquet(f"{path}/treesMetadata").orderBy("_1").collect()]
        nodes: list[dict[int, tuple]] = [{} for _ in weights]
        for r in spark.read.parquet(f"{path}/data").collect():
            nodes[r["treeID"]][r["nodeData"]["id"]] = r["nodeData"]
        return cls(spark, [_from_numbered(n) for n in nodes], weights, size)


def _numbered(tree: Tree) -> list[tuple]:
    """The nodes of a tree, each before its left and then its right part, as MLlib stores them."""
    out: list[tuple] = []

    def add(i: int) -> int:
        me = len(out)
        out.append(())
        inner = tree.feature[i] >= 0
        left, right = (add(2 * i + 1), add(2 * i + 2)) if inner else (-1, -1)
        weight, total, squares, rows = tree.stats[i].tolist()
        split = (int(tree.feature[i]), [float(tree.threshold[i])] if inner else [], -1)
        out[me] = (me, float(tree.value[i]), max(squares / weight - (total / weight) ** 2, 0.0) if weight else 0.0, [weight, total, squares], int(rows), float(tree.gain[i]), left, right, split)
        return me

    add(0)
    return out


def _from_numbered(nodes: dict) -> Tree:
    places, depth, todo = {}, 0, [(0, 0, 0)]
    while todo:
        me, i, level = todo.pop()
        places[me], depth = i, max(depth, level)
        if nodes[me]["leftChild"] >= 0:
            todo += [(nodes[me]["leftChild"], 2 * i + 1, level + 1), (nodes[me]["rightChild"], 2 * i + 2, level + 1)]
    tree = Tree.empty(depth)
    for me, i in places.items():
        node = nodes[me]
        tree.value[i], tree.gain[i], tree.stats[i] = node["prediction"], node["gain"], (*node["impurityStats"], node["rawCount"])
        if node["leftChild"] >= 0:
            tree.feature[i], tree.threshold[i] = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    return tree


def _complete(trees: list[Tree], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, threshold, value) by tree and node, all trees of full depth: below a leaf every node has its value."""
    n = 2 ** (depth + 1) - 1
    feature, threshold, value = np.full((len(trees), n), -1), np.full((len(trees), n), np.inf), np.zeros((len(trees), n))
    for k, t in enumerate(trees):
        feature[k, : len(t.feature)], value[k, : len(t.value)] = t.feature, t.value
        threshold[k, : len(t.feature)] = np.where(t.feature >= 0, t.threshold, np.inf)
        for i in range(n // 2):
            if feature[k, i] < 0:
                feature[k, 2 * i + 1 : 2 * i + 3], threshold[k, 2 * i + 1 : 2 * i + 3], value[k, 2 * i + 1 : 2 * i + 3] = -1, np.inf, value[k, i]
    return feature, threshold, value


def _margins(
    feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, row: np.ndarray, at: np.ndarray, x: np.ndarray, rows: int, weights: np.ndarray, depth: int
) -> np.ndarray:
    """(rows, trees): margins after each tree, for vectors with value ``x`` at feature ``at`` of ``row``."""
    used, column = np.unique(feature, return_inverse=True)
    column = column.reshape(feature.shape)
    first = (np.arange(len(feature)) * feature.shape[1])[:, None]
    place = np.searchsorted(used, at)
    known = (place < len(used)) & (used[np.minimum(place, len(used) - 1)] == at) if len(used) else np.zeros(len(at), dtype=bool)
    row, place, x = row[known], place[known], x[known]
    out = np.empty((rows, len(feature)))
    for start in range(0, rows, SCORED_ROWS):
        n = min(SCORED_ROWS, rows - start)
        a, b = np.searchsorted(row, [start, start + n])
        table = np.zeros((len(used), n))
        table[place[a:b], row[a:b] - start] = x[a:b]
        node = np.zeros((len(feature), n), dtype=np.int64)
        for _ in range(depth):
            i = first + node
            node = 2 * node + 1 + (table.take(column.take(i) * n + np.arange(n)) > threshold.take(i))
        out[start : start + n] = np.cumsum(value.take(first + node) * weights[:, None], axis=0).T
    return out
