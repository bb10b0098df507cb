"""Graph algorithms over edge DataFrames, as iterated joins and aggregates.

Each iteration is one distributed join plus one grouped aggregate. Each
iteration's result is written as Parquet under the session's checkpoint folder
(``sources.sinks.Materializer``), which cuts the lineage, so a lost executor
recomputes at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantline.sources.sinks import Materializer


def page_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Stationary random-surfer scores: ``id, score`` for every node.

    ``edges`` has distinct ``src, dst`` (no self-loops needed); ``nodes`` has every
    distinct ``id``. A node without out-edges (a dangling node) spreads its score
    evenly over all nodes.

    What a surfer brings by jumping, from dangling nodes or at random, is the same for
    all nodes. So scores are proportional to the sum of what follows from one equal
    gift to each node: a round passes on only the gains of the round before, and
    the sum is scaled at the end. A node without in-edges gains nothing after the
    first round, one behind it nothing after the second, and so on. The rounds
    carry ever fewer nodes, and the edges of the others are dropped whenever half are.
    They end once all gains together are at most ``tol``.

    Only nodes with out-edges take part in the rounds; one closing pass over all edges gives every
    node its score. Ids are replaced by dense long keys, and a node's out-edges are one row.
    """
    store = Materializer(edges.sparkSession, "page-rank")
    index = dense_ids(store, nodes)
    n = index.count()
    if n == 0:
        return index.select("id", F.lit(0.0).alias("score"))
    keyed = edges.join(index.select(F.col("id").alias("src"), F.col("k").alias("s")), "src").join(
        index.select(F.col("id").alias("dst"), F.col("k").alias("t")), "dst")
    links = store.write(keyed.groupBy(F.col("s").alias("k")).agg(F.collect_list("t").alias("to")).select("k", "to", F.size("to").alias("degree")))

    def passed_on(links: DataFrame, gains: DataFrame) -> DataFrame:
        given = links.join(gains, "k").select(F.explode("to").alias("k"), (F.lit(damping) * F.col("gain") / F.col("degree")).alias("gain"))
        return given.groupBy("k").agg(F.sum("gain").alias("gain"))

    inner = links.select(F.col("k").alias("s"), "degree", F.explode("to").alias("k")).join(links.select("k"), "k", "left_semi")
    live, seen = store.write_observed(
        inner.groupBy(F.col("s").alias("k"), "degree").agg(F.collect_list("k").alias("to")), F.count(F.lit(1)).alias("n"))
    rounds, carried, left = [links.select("k", F.lit(1.0 / n).alias("gain"))], seen["n"], 1.0
    while left > tol:
        gains, seen = store.write_observed(
            passed_on(live, rounds[-1]), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("gain"), F.lit(0.0)).alias("left"))
        rounds.append(gains)
        left = seen["left"]
        if left > tol and 2 * seen["n"] < carried:
            kept, carried = store.write(live.join(gains, "k", "left_semi")), seen["n"]
            store.release(live)
            live = kept
    total = reduce(DataFrame.unionByName, rounds).groupBy("k").agg(F.sum("gain").alias("gain"))
    scores, seen = store.write_observed(
        index.join(passed_on(links, total), "k", "left").select("id", (F.lit(1.0 / n) + F.coalesce("gain", F.lit(0.0))).alias("score")),
        F.sum("score").alias("sum"))
    return store.finish(scores.select("id", (F.col("score") / seen["sum"]).alias("score")))


def dense_ids(store: Materializer, ids: DataFrame) -> DataFrame:
    """``id, k``: a dense long key for each distinct ``id``, written once so it never
    changes on recomputation. Joins and aggregates on long keys move and hash
    far less data than on text ids."""
    return store.write(ids.select("id").distinct().select("id", F.monotonically_increasing_id().alias("k")))


def bounded_reach(edges: DataFrame, k: int, store: Materializer) -> DataFrame:
    """Distinct ``src, dst`` pairs joined by a directed path of 1 to ``k`` edges.

    Semi-naive expansion: each round extends only the pairs first found in the
    previous round and drops pairs found in any earlier round, so the rounds'
    frontiers are disjoint and their union is the answer. Each frontier is
    written by ``store``, which cuts the lineage, except the last and largest,
    which the caller can aggregate without its ever being stored.
    """
    first = store.write(edges.select("src", "dst").distinct())
    frontiers = [first]
    step = first.select(F.col("src").alias("mid"), F.col("dst").alias("next"))
    for hops in range(2, k + 1):
        last = frontiers[-1]
        grown = last.join(step, last["dst"] == step["mid"]).select(
            "src", F.col("next").alias("dst"), F.lit(False).alias("seen")
        )
        # New candidates and every earlier frontier meet in one grouped
        # aggregate (hash-based, combined before the shuffle): a pair survives
        # when no earlier round holds it; repeats collapse on the way.
        tagged = grown
        for earlier in frontiers:
            tagged = tagged.unionByName(earlier.select("src", "dst", F.lit(True).alias("seen")))
        fresh = tagged.groupBy("src", "dst").agg(F.max("seen").alias("seen")).where(~F.col("seen")).select("src", "dst")
        frontiers.append(fresh if hops == k else store.write(fresh))
    out = frontiers[0]
    for f in frontiers[1:]:
        out = out.unionByName(f)
    return out


def reach_counts(edges: DataFrame, k: int, store: Materializer, most: int = 100_000) -> DataFrame:
    """``k, reach``: how many other keys lead to each ``dst`` by a path of 1 to ``k`` of the distinct ``edges`` (``src, dst``).

    A key's circle is the key itself and all that lead to it. One step wider, it is the key and the circles of those with
    an edge to it. Circles are passed on as arrays, a fraction of the size of as many pairs; one
    that may have more than ``most`` members is kept in several rows, which hold different members.

    Keys without out-edges are in nobody else's circle, so only their last one is counted, and if a single edge
    leads to such a key, that one is the circle at the other end and the key.
    """
    edges = store.write(edges.where("src != dst").select("src", "dst"))
    onward = edges.select(F.col("src").alias("dst")).distinct().withColumn("goes_on", F.lit(True))
    into = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).join(onward, "dst", "left")
    alone = (F.col("n") == 1) & F.col("goes_on").isNull()
    edges = store.write(edges.join(into, "dst").select("src", "dst", "goes_on", alone.alias("alone")))
    inner = edges.where("goes_on")
    circles = edges.select("src").distinct().select("src", F.array("src").alias("members"))
    for hop in range(1, k + 1):
        last = hop == k
        sizes = circles.groupBy("src").agg(F.sum(F.size("members")).alias("size"))
        step = edges.where("not alone") if last else inner
        parts = step.join(sizes, "src").groupBy("dst").agg(F.ceil(F.sum("size") / most).alias("parts"))
        wide = parts.where("parts > 1")
        sent = step.select("src", "dst").join(wide, "dst", "left").join(circles, "src").select("dst", "parts", "members")
        # The key itself is counted apart, so that no array has to be changed for it.
        few = sent.where("parts is null").repartition("dst").groupBy("dst").agg(F.array_distinct(F.flatten(F.collect_list("members"))).alias("members"))
        many = sent.where("parts is not null").select("dst", "parts", F.explode("members").alias("u")).groupBy(
            "dst", F.pmod("u", "parts").alias("part")).agg(F.collect_set("u").alias("members")).select("dst", "members")
        wider = few.unionByName(many).select("dst", F.array_remove("members", F.col("dst")).alias("members"))
        if last:
            counted = wider.groupBy("dst").agg(F.sum(F.size("members")).alias("reach"))
            return counted.unionByName(edges.where("alone").join(sizes, "src").select("dst", F.col("size").alias("reach"))).withColumnRenamed("dst", "k")
        own = edges.select("src").distinct().select("src", F.array("src").alias("members"))
        circles = store.write(wider.withColumnRenamed("dst", "src").unionByName(own))
    raise ValueError("k must be at least 1")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, component``: the smallest node id of each node's connected component.

    ``edges`` (``src, dst``) are read as undirected. The rounds of
    ``smallest_labels`` run on dense long keys assigned in id order, so the
    smallest key of a component is its smallest id.
    """
    spark = edges.sparkSession
    store = Materializer(spark, "components")
    index = ordered_ids(store, nodes)
    keyed = edges.join(index.select(F.col("id").alias("src"), F.col("k").alias("a")), "src").join(
        index.select(F.col("id").alias("dst"), F.col("k").alias("b")), "dst"
    ).select("a", "b")
    labels = smallest_labels(keyed, index.select("k"), store)
    names = index.select(F.col("k").alias("label"), F.col("id").alias("component"))
    return store.finish(labels.join(index, "k").join(names, "label").select("id", "component"))


def smallest_labels(pairs: DataFrame, nodes: DataFrame, store: Materializer, directed: bool = False) -> DataFrame:
    """``k, label``: the smallest key that each key of ``nodes`` (``k``) is connected to by ``pairs`` (``a, b``),
    or, if ``directed``, that it reaches by steps from ``a`` to ``b``.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest of its own label, its neighbours' labels and its label's label. Labels
    are always keys of the same component and only decrease, so the rounds end;
    the jump makes long chains collapse in a logarithmic number of rounds
    instead of one hop per round. Only labels in use are looked up, and they
    become fewer each round. Each round's labels are written by ``store``.
    """
    both = pairs if directed else pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = store.write(both.where(F.col("a") != F.col("b")).distinct())
    labels = store.write(nodes.select("k", F.col("k").alias("label")))
    changed = 1
    while changed:
        from_neighbours = both.join(labels.select(F.col("k").alias("b"), F.col("label").alias("nl")), "b") \
            .groupBy(F.col("a").alias("k")).agg(F.min("nl").alias("nl"))
        of_labels = labels.select("label").distinct().join(
            labels.select(F.col("k").alias("label"), F.col("label").alias("ll")), "label")
        lowered, seen = store.write_observed(
            labels.join(from_neighbours, "k", "left").join(of_labels, "label", "left").select(
                "k", F.least("label", "nl", "ll").alias("label"), F.col("label").alias("old")),
            F.count_if(F.col("label") != F.col("old")).alias("changed"),
        )
        changed = seen["changed"]
        store.release(labels)
        labels = lowered
    store.release(both)
    return labels.select("k", "label")


def cyclic_groups(edges: DataFrame, store: Materializer) -> DataFrame:
    """``k, label``: keys that reach each other along ``edges`` (``src, dst``), with the smallest key of their group.

    Keys outside any cycle are left out or are their own label. Each pass first drops the edges that no cycle can
    hold, as nothing leads to them or on from them. Among the others, a key belongs with the smallest key that reaches
    it if it reaches that key too; all such groups are found at once and taken out, until no edge is left.
    """
    found = store.write(edges.select(F.col("src").alias("k"), F.col("src").alias("label")).limit(0))
    left, seen = store.write_observed(edges.select("src", "dst"), F.count(F.lit(1)).alias("n"))
    while seen["n"]:
        before = None
        while seen["n"] != before:
            before, old = seen["n"], left
            onward = old.join(old.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi")
            left, seen = store.write_observed(
                onward.join(old.select(F.col("dst").alias("src")).distinct(), "src", "left_semi").select("src", "dst"),
                F.count(F.lit(1)).alias("n"))
            store.release(old)
        if not before:
            break
        keys = left.select(F.col("src").alias("k")).distinct()
        first = smallest_labels(left.select(F.col("dst").alias("a"), F.col("src").alias("b")), keys, store, directed=True)
        source, target = (first.select(F.col("k").alias(c), F.col("label").alias(f"{c}_first")) for c in ("src", "dst"))
        same = left.join(source, "src").join(target, "dst").where("src_first = dst_first")
        back = smallest_labels(same.select(F.col("src").alias("a"), F.col("dst").alias("b")), keys, store, directed=True)
        groups = store.write(first.join(back, ["k", "label"]))
        found = store.write(found.unionByName(groups))
        left, seen = store.write_observed(
            left.join(groups.select(F.col("k").alias("src")), "src", "left_anti").join(
                groups.select(F.col("k").alias("dst")), "dst", "left_anti"), F.count(F.lit(1)).alias("n"))
    return found


def along_edges(edges: DataFrame, starts: DataFrame, passing: dict[str, tuple[Column, Callable]], store: Materializer) -> tuple[DataFrame, DataFrame, int]:
    """Values that every key gets from all keys before it: those of the keys done, those of the others so far, and how many others there are.

    ``starts`` has each key ``k`` with its first values. ``passing`` gives for each value what an edge (``src, dst`` and
    any weights) carries on from the key before it, and how that and the first value combine (``F.sum`` or ``F.max``).

    A round passes on the values that have become final, so there are as many rounds as the longest chain has
    steps, each a single job over the keys that still wait. Edges are dropped once half of those left are
    behind. Keys on a cycle or behind one are never done.
    """
    into = edges.groupBy(F.col("dst").alias("k")).agg(F.count(F.lit(1)).alias("waits"))
    counts = F.count_if(F.col("waits") == 0).alias("ready"), F.count_if(F.col("waits") > 0).alias("waiting")
    state, seen = store.write_observed(starts.join(into, "k", "left").select("k", F.coalesce("waits", F.lit(0)).alias("waits"), *passing), *counts)
    done, carried = [], seen["ready"] + seen["waiting"]
    while seen["ready"]:
        done.append(state.where("waits = 0").select("k", *passing))
        if not seen["waiting"]:
            break
        if 2 * seen["waiting"] < carried:
            carried = seen["waiting"]
            edges = store.write(edges.join(state.select(F.col("k").alias("src")), "src", "left_semi"))
        sent = done[-1].withColumnRenamed("k", "src").join(edges, "src").select(
            F.col("dst").alias("k"), F.lit(-1).cast("long").alias("waits"), *(carry.alias(name) for name, (carry, _) in passing.items()))
        state, seen = store.write_observed(state.where("waits > 0").unionByName(sent).groupBy("k").agg(
            F.sum("waits").alias("waits"), *(combine(name).alias(name) for name, (_, combine) in passing.items())), *counts)
    final = store.write(reduce(DataFrame.unionByName, done, state.limit(0).select("k", *passing)))
    return final, state.where("waits > 0").select("k", *passing), seen["waiting"]


def ordered_ids(store: Materializer, nodes: DataFrame) -> DataFrame:
    """``id, k``: a dense long key for each distinct ``id``, increasing in id order.

    A range partitioning puts smaller ids in lower partitions; each id's key is
    its position within its partition plus the sizes of all lower partitions
    (a small running sum over one row per partition). Written once.
    """
    ranged = nodes.select("id").distinct().repartitionByRange("id")
    placed = store.write(ranged.select("id", F.spark_partition_id().alias("part")))
    offsets = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part",
        F.coalesce(
            F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("base"),
    )
    within = placed.select(
        "id", "part", (F.row_number().over(Window.partitionBy("part").orderBy("id")) - 1).alias("pos")
    )
    return store.write(within.join(offsets, "part").select("id", (F.col("base") + F.col("pos")).cast("long").alias("k")))
