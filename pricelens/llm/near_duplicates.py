"""Groups of near-duplicate documents by an exact Jaccard join of word shingles.

Documents with equal shingle sets form one node.  Each node lists its shingles
in one global order, rare ones first; two sets can only be similar if the
first part of their lists, the prefix, has a shingle in common.  The pairs that
share one are cut by length, by position and by how the rest of the two sets
spreads over parts of the hash range.  Those left are verified once.

A shingle shared by many nodes would give a pair for any two of them.  So its
nodes are first compared with a few of their own, the leads, as long as that
merges groups.  Then every pair that is still in different groups is compared.
The groups come out as if all pairs had been compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .batches import discard, map_batches, stored, texts_of
from .components import connected_components
from .words import window_hashes, word_hashes

WIDTH = 5  # words in a shingle
FREQUENT = 200_000  # shingles known as the most frequent; the choice affects speed, not results
PARTS = 256  # parts of the hash range that the suffix filter compares
WIDE = 16  # nodes of a shingle beyond which they are first compared with a lead
POSTINGS = 250_000  # shingles that one task groups at a time
PART = 8 << 20  # bytes of text that are cut into shingles at a time

_NODE = np.dtype([("shingle", "<u8"), ("node", "<i8"), ("n", "<i4"), ("rest", "<i4")])


def shingle_set(text: str) -> np.ndarray:
    """The sorted hashes of a text's distinct five-word shingles, without ASCII case.

    A text of one to four words has one shingle, the whole sequence.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if 0 < len(words) < WIDTH:
        return word_hashes([b" ".join(words)])
    return np.unique(window_hashes(word_hashes(words), WIDTH))


def set_id(shingles: np.ndarray) -> int | None:
    """A hash of the whole set, the same for equal sets; null for an empty one."""
    if not len(shingles):
        return None
    return int(word_hashes([shingles.tobytes()]).view(np.int64)[0])


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def _spread(shingles: np.ndarray) -> np.ndarray:
    """How many of the shingles lie in each part of the hash range."""
    return np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=PARTS)


def _signatures(documents: DataFrame) -> DataFrame:
    """A row per document (``doc_id, node, n``) and, with ``shingle`` set, per shingle that a batch repeats."""

    def build(batch):
        sets = [shingle_set(text) for text in texts_of(batch)]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        frequent = counts > 1
        shingles, counts = shingles[frequent].view(np.int64).tolist(), counts[frequent].tolist()
        none = [None] * len(shingles)
        return {
            "doc_id": batch.column("doc_id").to_pylist() + none,
            "node": [set_id(s) for s in sets] + none,
            "n": [len(s) for s in sets] + counts,
            "shingle": [None] * len(sets) + shingles,
        }

    return map_batches(documents, build, "doc_id long, node long, n long, shingle long", PART)


def _postings(documents: DataFrame, frequent: dict[int, int], percent: int, buckets: int) -> DataFrame:
    """The prefix shingles of each document, packed by bucket of the shingle.

    Frequent shingles are known to be shared and get a negative bucket of
    their own for each batch, so no task has to gather all their nodes.
    """
    known = np.array(sorted(frequent), np.int64).view(np.uint64)
    order = np.argsort(known)
    counts = np.array([frequent[k] for k in sorted(frequent)], np.int64)[order]
    known = known[order]

    def frequency(shingles):
        if not len(known):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        return np.where(known[at] == shingles, counts[at], 0)

    def build(batch):
        packed, often, seen = [], [], set()
        for text in texts_of(batch):
            shingles = shingle_set(text)
            node, n = set_id(shingles), len(shingles)
            if node is None or node in seen:
                continue
            seen.add(node)
            often_in = frequency(shingles)
            first = np.argsort(often_in, kind="stable")[: _prefix_length(n, percent)]
            part = np.empty(len(first), _NODE)
            part["shingle"], part["node"], part["n"] = shingles[first], node, n
            part["rest"] = n - 1 - np.arange(len(first))
            packed.append(part)
            often.append(often_in[first] > 0)
        if not packed:
            return {"bucket": [], "postings": []}
        rows, often = np.concatenate(packed), np.concatenate(often)
        bucket = (rows["shingle"] % np.uint64(buckets)).astype(np.int64)
        bucket[often] = -1 - int(rows["node"][0]) % (1 << 40)
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows[order], bucket[order]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        return {
            "bucket": bucket[starts],
            "postings": [rows[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(rows)])],
        }

    return map_batches(documents, build, "bucket long, postings binary", PART)


def _shared(key: tuple, group: pa.Table) -> pa.Table:
    """The postings of a bucket whose shingle occurs in more than one node."""
    rows = np.frombuffer(b"".join(group.column("postings").to_pylist()), _NODE)
    rows = rows[np.lexsort((rows["node"], rows["shingle"]))]
    new_shingle = np.r_[True, rows["shingle"][1:] != rows["shingle"][:-1]]
    rows = rows[new_shingle | np.r_[True, rows["node"][1:] != rows["node"][:-1]]]
    if key[0].as_py() >= 0:
        _, at, nodes = np.unique(rows["shingle"], return_inverse=True, return_counts=True)
        rows = rows[nodes[at] > 1]
    return pa.table({
        "shingle": rows["shingle"].view(np.int64) if len(rows) else pa.array([], pa.int64()),
        "node": np.ascontiguousarray(rows["node"]),
        "n": np.ascontiguousarray(rows["n"]),
        "rest": np.ascontiguousarray(rows["rest"]),
    })


def _with_reach(postings: DataFrame, percent: int) -> DataFrame:
    """With the sizes (``low`` to ``high``) that a similar set can have if this is the first shingle in common.

    Of the shingles up to there only this one is shared, so the rest must suffice.
    """
    rest = F.floor((F.col("rest") + 1) * (100 + percent) / F.lit(percent)) - F.col("n")
    return postings.withColumns({
        "low": F.ceil(F.col("n") * percent / 100), "high": F.least(rest, F.floor(100 * F.col("n") / percent)),
    }).where("low <= high")


def _fit() -> Column:
    """Whether each of two nodes has a size that the other one can be similar to."""
    return F.col("n").between(F.col("other_low"), F.col("other_high")) & F.col("other_n").between(F.col("low"), F.col("high"))


def _class(size: Column) -> Column:
    """Sizes that differ by about an eighth are of one class."""
    return F.floor(F.log(size) * 8)


def _as_other(postings: DataFrame, *more: Column) -> DataFrame:
    names = ("node", "n", "low", "high", "root")
    return postings.select("shingle", *(F.col(c).alias(f"other_{c}") for c in names if c in postings.columns), *more)


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _narrow_pairs(postings: DataFrame) -> DataFrame:
    """The pairs that share one of these shingles, each of which has at most WIDE nodes."""
    node = F.struct("node", "n", "low", "high")
    nodes = postings.groupBy("shingle").agg(F.collect_list(node).alias("nodes")).where(F.size("nodes") > 1)
    found = nodes.select("nodes", F.posexplode("nodes").alias("at", "one")).select(
        "one.*", F.explode(F.slice("nodes", F.col("at") + 2, F.lit(WIDE))).alias("two")
    )
    return _pairs(found.select("*", *(F.col(f"two.{c}").alias(f"other_{c}") for c in ("node", "n", "low", "high"))).where(_fit()))


def _centrality() -> Column:
    """High for nodes that list a shingle early: the texts in the middle of a group have few rare shingles before it."""
    return F.col("rest") / F.col("n")


def _mixed(postings: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The postings of shingles whose nodes are in several groups, with the node's group (``root``)
    and the shingle's largest group (``main``); of equal ones that with the node with the fewest rare shingles."""
    grouped = postings.drop("root", "main")
    if roots is None:  # every node is a group of its own
        grouped = grouped.withColumn("root", F.col("node"))
    else:
        grouped = grouped.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = grouped.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("size"), F.max(_centrality()).alias("order"))
    mixed = (
        sizes.groupBy("shingle")
        .agg(F.max_by("root", F.struct("size", "order", "root")).alias("main"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1").drop("groups")
    )
    return stored(grouped.join(mixed, "shingle"), "mixed-shingles")


def _pairs_with_leads(mixed: DataFrame, turn: int) -> DataFrame:
    """Each node outside a shingle's largest group with two nodes of that group: the one with
    the fewest rare shingles, as a group's centre has, and one drawn anew in each turn."""
    member = ("node", "n", "low", "high")
    main = mixed.where("root = main").groupBy("shingle").agg(
        F.max(F.struct(_centrality().alias("order"), *member)).alias("centre"),
        F.max(F.struct((F.xxhash64("node", F.lit(turn)) / F.lit(2.0**63)).alias("order"), *member)).alias("drawn"),
    )
    leads = stored(_as_other(main.select("shingle", F.explode(F.array("centre", "drawn")).alias("lead")).select("shingle", "lead.*")), "leads")
    return _pairs(mixed.where("root <> main").join(leads, "shingle").where(_fit()))


def _outside(mixed: DataFrame) -> DataFrame:
    """The nodes outside their shingle's largest group, once for each class of sizes that they can be similar to."""
    classes = F.sequence(_class(F.col("low")), _class(F.col("high")))
    return _as_other(mixed.where("root <> main"), F.explode(classes).alias("class"))


def _pairs_between_groups(mixed: DataFrame) -> DataFrame:
    """All pairs of nodes that list the same shingle, can be similar and are in different groups.

    One of the two is always outside the shingle's largest group, so the
    members of a large group are not paired with one another.
    """
    found = _outside(mixed).join(mixed.withColumn("class", _class(F.col("n"))), ["shingle", "class"])
    return _pairs(found.where("root <> other_root and (root = main or node > other_node)").where(_fit()))


def _work_ahead(mixed: DataFrame) -> int:
    """How many pairs comparing everything between groups would look at."""
    sizes = mixed.groupBy("shingle", _class(F.col("n")).alias("class")).agg(F.count(F.lit(1)).alias("nodes"))
    return _outside(mixed).join(sizes, ["shingle", "class"]).agg(F.coalesce(F.sum("nodes"), F.lit(0))).first()[0]


def _links(pairs: DataFrame, documents: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity.

    How the sets spread over parts of the hash range bounds what they can have in
    common.  Only the sets of pairs that pass this are compared shingle by shingle.
    """
    reaches = lambda both, sizes: (100 + percent) * both >= percent * sizes
    total = lambda values: F.aggregate(values, F.lit(0), lambda total, part: total + part)
    holders = _holders(signatures, pairs)
    spreads = _of_nodes(documents, holders, _spread, "array<int>")
    parts = F.zip_with("a_value", "b_value", lambda x, y: F.least(x, y))
    possible = _with_values(pairs, spreads).where(reaches(total(parts), total(F.col("a_value")) + total(F.col("b_value"))))
    possible = stored(possible.select("a", "b"), "possible-links")
    discard(holders)
    holders = _holders(signatures, possible)
    sets = _of_nodes(documents, holders, lambda shingles: shingles.view(np.int64), "array<long>")
    common = F.size(F.array_intersect("a_value", "b_value"))
    links = _with_values(possible, sets).where(reaches(common, F.size("a_value") + F.size("b_value"))).select("a", "b")
    links = stored(links, "links")
    discard(holders, possible)
    return links


def _with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    return pairs.join(values.toDF("a", "a_value"), "a").join(values.toDF("b", "b_value"), "b")


def _join_groups(documents: DataFrame, signatures: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """``node, root`` for the nodes that are linked with another one."""
    spark = postings.sparkSession
    n_postings = postings.count()
    counts = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("nodes"))
    wide = broadcast_if_small(stored(counts.where(F.col("nodes") > WIDE).select("shingle"), "wide-shingles"))
    pairs = _narrow_pairs(postings.join(wide, "shingle", "left_anti"))
    left = postings.join(wide, "shingle", "left_semi")
    roots = spark.createDataFrame([], "node long, root long")
    compared = spark.createDataFrame([], "a long, b long")
    before = None
    for turn in count():
        mixed = _mixed(left, roots if turn else None)
        discard(left)
        left, ahead = mixed, _work_ahead(mixed)
        last = ahead <= 4 * n_postings or (before is not None and ahead > 0.9 * before)
        found = _pairs_between_groups(mixed) if last else _pairs_with_leads(mixed, turn)
        pairs = found if turn else found.union(pairs).distinct()
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"), "candidates")
        roots = stored(connected_components(_links(pairs, documents, signatures, percent).union(roots)), "roots")
        if last:
            return roots
        compared, before = compared.union(pairs), ahead


def _holders(signatures: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ids (``holder``) of documents that have the shingles of the nodes in ``pairs``, one for each node."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    holders = signatures.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("holder"))
    return stored(holders.select("holder").distinct(), "holders")


def _of_nodes(documents: DataFrame, holders: DataFrame, value: Callable, kind: str) -> DataFrame:
    """``node, value`` of the documents in ``holders``: what ``value`` makes of a node's shingles.

    Not stored: the rows come out dealt by node, so both joins with pairs read
    the one shuffle that drops repeated nodes.
    """
    texts = documents.join(broadcast_if_small(holders), F.col("doc_id").eqNullSafe(F.col("holder")))

    def build(batch):
        sets = {set_id(s): s for s in map(shingle_set, texts_of(batch)) if len(s)}
        return {"node": list(sets), "value": [value(s) for s in sets.values()]}

    return map_batches(texts.select("text"), build, f"node long, value {kind}", PART).dropDuplicates(["node"])


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id, text``).

    Two documents are linked when the Jaccard similarity of their five-word
    shingle sets is at least ``percent`` per cent.  ``component_id`` is the
    smallest ``doc_id`` that a document reaches over links.  A null text or one
    without words has no shingles and is alone.  Rows that repeat a ``doc_id``
    are compared like any others.  Null ids count only if a whole group has no
    other.  Further columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    signatures = stored(_signatures(documents), "signatures")
    rows = signatures.where("shingle is null").drop("shingle")
    n_shingles = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts = signatures.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("documents"))
    frequent = dict(map(tuple, counts.orderBy(F.desc("documents"), "shingle").limit(FREQUENT).collect()))
    buckets = 1 + n_shingles * (100 - percent) // 100 // POSTINGS
    postings = stored(
        _with_reach(
            _postings(documents, frequent, percent, buckets)
            .groupBy("bucket").applyInArrow(_shared, "shingle long, node long, n int, rest int")
            .dropDuplicates(["shingle", "node"]),
            percent,
        ),
        "shared-postings",
    )
    roots = _join_groups(documents, rows, postings, percent)
    discard(postings)
    grouped = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = stored(grouped, "grouped-documents")
    # Written first: as a plain table, Spark can split a large group in the join.
    smallest = stored(grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest")), "groups")
    return grouped.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
