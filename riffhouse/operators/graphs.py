"""Graph algorithms over edge tables: connected components, PageRank, distances,
core numbers and families.

All are iterative DataFrame jobs. Each round is a join of the edge table with
the current vertex values and one aggregation per vertex; the driver only
reads one or two numbers per round to decide whether to stop. Vertex values
are checkpointed to the shared checkpoint folder every few rounds so that the
lineage stays short and a lost executor costs at most those rounds.

A high-degree vertex (a band on thousands of splits, or the root of a large
component) is summed up by a partial aggregation and joined through a plain
equi-join, whose heavy partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffhouse.operators.skew import heavy_keys, skewed_join
from riffhouse.session import checkpoint_dir, stored

#: Links from which on a vertex is spread over several tasks.
HUB_LINKS = 100_000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest vertex id of each vertex's component.

    ``vertices`` has a column ``id`` and ``edges`` columns ``src`` and ``dst``
    of the same orderable type. Each round hangs every vertex's larger
    neighbours, then its smaller ones, on the smallest vertex around it
    (large-star and small-star), so long chains fold in a number of rounds
    that grows with the logarithm of their length. Runs until a round changes
    no link; there is no limit on rounds.
    """
    checkpoint_dir(vertices.sparkSession)
    links = (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.pmod(F.hash("u", "v"), F.lit(1 << 20)))).first()
        if after == before or after[0] == 0:
            break
        before = after
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = around.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
        hung = around.join(lowest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        folded = hung.join(lowest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = folded.unionByName(lowest.withColumnRenamed("low", "v")).distinct().checkpoint()
    return (
        vertices.select("id").distinct().join(links.withColumnRenamed("u", "id"), "id", "left")
        .select("id", F.coalesce("v", "id").alias("component"))
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """(id, component, size) with the number of vertices per component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("id", "component", "size")


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 400,
    rounds_per_check: int = 10,
) -> DataFrame:
    """(id, rank) of the weighted undirected graph; ranks sum to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``; each undirected edge is
    listed once. A vertex without edges spreads its rank evenly over all
    vertices. Because that spread is uniform, like the teleport term, the
    ranks are the normalised solution of ``x = (1 - d) / N + d * M x`` with
    the rank of edgeless vertices simply dropped from ``M x``; so a round
    needs no global sum, and rounds run without driver actions. Every
    ``rounds_per_check`` rounds the values are checkpointed and the total
    absolute change of the last round is compared with ``tolerance``.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    nodes = vertices.select("id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    ).where(F.col("src") != F.col("dst"))
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_w"))
    shares = both.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_w")).alias("share"), F.lit(False).alias("is_self")
    )
    # One pseudo-edge per vertex to itself, with no share: every vertex is
    # reached by the round's single join and carries its previous value, so a
    # round reads the state once and the plan grows linearly between
    # checkpoints.
    selves = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share"),
                          F.lit(True).alias("is_self"))
    links = shares.unionByName(selves).checkpoint()
    teleport = (1.0 - damping) / n
    state = nodes.select("id", F.lit(1.0 / n).alias("x"), F.lit(None).cast("double").alias("_prev"))
    for rnd in range(1, max_rounds + 1):
        spread = links.join(state.select(F.col("id").alias("src"), "x"), "src")
        state = spread.groupBy(F.col("dst").alias("id")).agg(
            (F.lit(teleport) + F.lit(damping) * F.sum(F.col("x") * F.col("share"))).alias("x"),
            F.max(F.when(F.col("is_self"), F.col("x"))).alias("_prev"),
        )
        if rnd % rounds_per_check == 0 or rnd == max_rounds:
            state = state.checkpoint()
            delta = state.agg(F.sum(F.abs(F.col("x") - F.col("_prev")))).first()[0] or 0.0
            if delta < tolerance:
                break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds; allow more rounds or a larger tolerance")
    total = state.agg(F.sum("x")).first()[0]
    return state.select("id", (F.col("x") / F.lit(total)).alias("rank"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """(src, dst): every link of ``pairs`` in both directions, once, without loops."""
    turned = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.select("src", "dst").unionByName(turned).where("src != dst").distinct()


def distances(links: DataFrame, start) -> DataFrame:
    """(id, distance, via) of every vertex that links lead to from ``start``.

    ``links`` holds both directions. ``via`` is the smallest neighbour that is
    one link nearer to the start. Each round goes one link further and stops
    once it reaches nothing new. A vertex with very many links is spread.
    """
    hubs = stored(heavy_keys(links, ["src"], HUB_LINKS), "hubs")
    kind = links.schema["src"].dataType
    nearest = links.sparkSession.range(1).select(
        F.lit(start).cast(kind).alias("id"), F.lit(0).alias("distance"), F.lit(None).cast(kind).alias("via")
    )
    reached, distance = nearest, 0
    while distance == 0 or not nearest.isEmpty():
        distance += 1
        around = skewed_join(links, nearest.select(F.col("id").alias("src")), ["src"], hot_keys=hubs)
        found = around.groupBy(F.col("dst").alias("id")).agg(F.lit(distance).alias("distance"), F.min("src").alias("via"))
        nearest = stored(found.join(reached.select("id"), "id", "left_anti"), "distances")
        reached = reached.unionByName(nearest)
    return reached


def core_numbers(links: DataFrame) -> DataFrame:
    """(id, core): the largest k for which a vertex is in a group of vertices
    that each have k links within the group.

    ``links`` holds both directions. Every vertex begins with its number of
    links. In each round it takes the largest k for which k neighbours have at
    least k, until nothing changes. Neighbours are first counted by their
    value, so a vertex with very many links is summed up where its links lie.
    """
    hubs = stored(heavy_keys(links, ["src"], HUB_LINKS), "hubs")
    degrees = links.groupBy("src").agg(F.count(F.lit(1)).cast("int").alias("most"))
    links = stored(skewed_join(links, degrees, ["src"], hot_keys=hubs), "links")
    cores, before = stored(degrees.select(F.col("src").alias("id"), F.col("most").alias("core")), "cores"), None
    while (total := cores.agg(F.sum("core")).first()[0]) != before:
        before = total
        around = skewed_join(links, cores.withColumnRenamed("id", "dst"), ["dst"], hot_keys=hubs.withColumnRenamed("src", "dst"))
        # More than its own links doesn't help a vertex.
        counted = around.groupBy("src", F.least("core", "most").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("src").orderBy(F.desc("value")))
        counted = counted.withColumn("core", F.least("value", at_least).cast("int"))
        cores = stored(counted.groupBy(F.col("src").alias("id")).agg(F.max("core").alias("core")), "cores")
    return cores


def families(vertices: DataFrame, edges: DataFrame, least_gain: float = 1e-7) -> DataFrame:
    """(id, family) with more edge weight inside families than chance would put there.

    ``edges`` has src, dst and weight, each pair once; ``vertices`` has id. The
    measure is modularity: the weight inside families as a share of all, less
    what is expected from the vertices' total weights. All vertices begin
    alone. In a round each finds its best move to a neighbour's family or to a
    new one, and the best move of every family is made, if it is the best of
    both families that it touches. Such moves don't affect each other, so the
    measure grows in every round until no single move adds ``least_gain``.

    Where no division is better than none, all vertices with edges are one
    family. A family has the name of its smallest member.
    """
    edges = stored(edges.select("src", "dst", "weight"), "edges")
    links = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    placed = stored(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").cast("double").alias("degree")), "degrees")
    double = placed.agg(F.sum("degree")).first()[0]

    def settled(start: DataFrame) -> DataFrame:
        """``start`` after all moves that gain something."""
        state, number = start, 0
        while True:
            number += 1
            totals = state.groupBy("family").agg(F.sum("degree").alias("total"))
            near = links.join(state.select(F.col("id").alias("dst"), "family"), "dst").groupBy(F.col("src").alias("id"), F.col("family").alias("to")).agg(F.sum("weight").alias("weight"))
            own = state.join(totals, "family").join(near.withColumnsRenamed({"to": "family", "weight": "inside"}), ["id", "family"], "left")
            alone = state.select("id", F.concat("id", F.lit(f"\t{number}")).alias("to"), F.lit(0).alias("weight"), F.lit(0.0).alias("to_total"))
            options = near.join(totals.withColumnsRenamed({"family": "to", "total": "to_total"}), "to").select("id", "to", "weight", "to_total").unionByName(alone)
            gain = 2 * (F.col("weight") - F.coalesce("inside", F.lit(0))) / double - 2 * F.col("degree") * (F.col("to_total") - F.col("total") + F.col("degree")) / double**2
            moves = options.join(own, "id").where(F.col("to") != F.col("family")).select("id", "family", "to", gain.alias("gain")).where(F.col("gain") > least_gain)
            best = moves.groupBy("id").agg(F.max(F.struct("gain", "id", "family", "to")).alias("move"))
            touched = best.select("move", F.explode(F.array("move.family", "move.to")).alias("name"))
            chosen = touched.groupBy("name").agg(F.max("move").alias("move")).groupBy("move").agg(F.count(F.lit(1)).alias("n"))
            chosen = stored(chosen.where("n = 2").select("move.id", "move.to"), "moves")
            if chosen.isEmpty():
                return state
            state = stored(state.join(chosen, "id", "left").select("id", "degree", F.coalesce("to", "family").alias("family")), "families")

    def measure(state: DataFrame) -> float:
        family = state.select("id", "family")
        inside = edges.join(family.withColumnsRenamed({"id": "src", "family": "a"}), "src").join(family.withColumnsRenamed({"id": "dst", "family": "b"}), "dst")
        expected = state.groupBy("family").agg(F.sum("degree").alias("total")).agg(F.sum((F.col("total") / double) ** 2)).first()[0]
        return 2 * (inside.where("a = b").agg(F.sum("weight")).first()[0] or 0) / double - expected

    if double:
        together = placed.withColumn("family", F.lit(""))
        placed = next((s for s in (settled(placed.withColumn("family", F.col("id"))), settled(together)) if measure(s) > 1e-12), together)
    else:
        placed = placed.withColumn("family", F.lit(""))
    names = placed.groupBy("family").agg(F.min("id").alias("name"))
    named = placed.join(names, "family").select("id", "name")
    return vertices.select("id").distinct().join(named, "id", "left").select("id", F.coalesce("name", "id").alias("family"))
