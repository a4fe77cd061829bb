"""The commit graph of many repositories as DataFrames, and the walk over it.

Commits get dense ``long`` ids once. Links only join commits of the same
repository's log: a parent absent from that log is never followed, and a fork
that shares hashes with another repository is walked on its own.

Every repository is cut into slices of a bounded number of commits, in the order
of author time; most repositories are one slice. Within a slice the links are
stored in ancestry order, so one pass over them carries labels from every commit
to all its ancestors there, however deep the history.

A repository of several slices is passed twice. Few links run between slices, so
each slice is shortened to what matters to the others: which of its entries
reach which of its exits. The first pass brings labels to the exits, the short
graph carries them to the entries of all slices, and the second pass goes on from
there. The short graph is walked in the same way, and is itself cut and shortened
where it is still large. The number of passes thus follows the logarithm of the
number of slices, however often a line of history changes between them.

Results are written to the shared checkpoint folder and read back, which
keeps plans short and lets a lost executor recompute from stored files.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import commit_key, packed_hash, unpacked_hash
from tidemark.operators.ranking import ordered_rank
from tidemark.session import materialize, materialize_bucketed

# Commits that one task walks at a time.
SLICE_COMMITS = 250_000
# Walks that one task carries through a slice after another, so that its links are sent once for all of them.
WALKS_TOGETHER = 8
# The same where a walk returns few rows: counts, or the labels of commits with links to other slices.
SHORT_WALKS_TOGETHER = 64

COUNTS = ["commits", "valued", "total"]

# Commits are stored in buckets of these columns, by which refs and parents find them.
COMMIT_KEY = ["repo_name", "packed"]

ORDERED_LINKS = "part long, child long, parent long, is_tree boolean, length long, child_place long, parent_place long, piece long"

# How two labels of a commit become one.
COMBINE = {"min": min, "max": max, "union": int.__or__}


@dataclass
class CommitGraph:
    """Commits on long ids with their parent links.

    nodes: id, part (the slice), repo_name, commit_hash, packed (the hash as bytes), author_ts
    links: within slices; is_tree marks the first parent, length counts the
    steps, places rise from children to parents, and piece is the same for all
    that hangs together
    crossing: child, parent, parent_part, child_part, is_tree, length between slices
    slices: part, repo_name, place (the order of a repository's slices)
    """

    nodes: DataFrame
    links: DataFrame
    crossing: DataFrame
    slices: DataFrame
    is_sliced: bool
    slice_commits: int = SLICE_COMMITS
    shortened: dict = field(default_factory=dict)

    def ids(self) -> DataFrame:
        return self.nodes.select("repo_name", "commit_hash", "id")

    def seeds(self, keyed: DataFrame) -> DataFrame:
        """Replace (repo_name, commit_hash) by the commit's id and slice; commits absent from the log drop out."""
        found = keyed.select("*", packed_hash("commit_hash").alias("packed")).join(self.nodes.select(*COMMIT_KEY, "id", "part"), COMMIT_KEY)
        return found.drop(*COMMIT_KEY, "commit_hash")

    def spread(
        self, seeds: DataFrame, combine: str = "min", to: str = "ancestors", step: int = 0, first_parents: bool = False, count: DataFrame | None = None
    ) -> DataFrame:
        """Combine the label of every seed into all its ancestors, or descendants.

        ``seeds`` holds id, part and label, and may hold a whole number ``walk``:
        different walks don't mix. The result has a row for each commit that a
        seed reaches, itself included. Given ``count`` (part, id and a number
        ``value``, for every commit), it has a row for each label of a slice
        instead: its ``commits``, how many of them are ``valued`` (not null), and
        the ``total`` of their values. Labels are numbers for 'min' and
        'max', which grow by ``step`` with each link, and sets of bits (binary,
        lowest byte first) for 'union'.
        """
        columns = ["part", *(["walk"] if "walk" in seeds.columns else []), "id", "label"]
        seeds = materialize(seeds.select(*columns), "walk-seeds")
        how = (combine, to, step)
        if self.is_sliced:
            short = self._short(*how, first_parents)
            leaving = self._pass(seeds, *how, first_parents, only=short.ends.where("leaves").select("part", "id"))
            inner = leaving.join(short.slices, "part").drop("part").withColumnRenamed("short_part", "part")
            entered = short.graph.spread(inner, *how).drop("part").join(short.ends.where("enters").select("part", "id"), "id")
            seeds = seeds.unionByName(entered.select(*columns))
        return materialize(self._pass(seeds, *how, first_parents, count=count), "walk")

    def _pass(
        self, seeds: DataFrame, combine: str, to: str, step: int, first_parents: bool, only: DataFrame | None = None, count: DataFrame | None = None
    ) -> DataFrame:
        """Carry labels through each slice that has some; return those of all commits, or of the commits in ``only``."""
        near, far = _direction(to)
        key = ["part", *(["walk"] if "walk" in seeds.columns else [])]
        columns = [*key, "id", "label"] if count is None else [*key, "label", *COUNTS]
        types = {f.name: f.dataType.simpleString() for f in seeds.schema} | dict.fromkeys(COUNTS, "bigint")
        together = WALKS_TOGETHER if count is None and only is None else SHORT_WALKS_TOGETHER
        bundle = F.floor(F.col("walk") / together) if len(key) > 1 else F.lit(0).cast("long")
        labels = seeds.withColumn("bundle", bundle).withColumn("wanted", F.lit(False))
        nothing = F.lit(0 if combine != "union" else b"").cast(types["label"]).alias("label")
        if only is not None:
            labels = labels.join(only.select("part").distinct(), "part", "left_semi")
            asked = labels.select(*key, "bundle").distinct().join(only, "part")
            labels = labels.unionByName(asked.select("*", nothing, F.lit(True).alias("wanted")))
        touched = labels.select("part", F.col("bundle").alias("_bundle")).distinct()
        if count is not None:
            values = count.join(touched, "part").select("part", F.col("_bundle").alias("bundle"), "id", "value", nothing, F.lit(False).alias("wanted"))
            values = values.withColumn("walk", F.lit(0).cast("long")) if len(key) > 1 else values
            labels = labels.withColumn("value", F.lit(None).cast("long")).withColumn("is_value", F.lit(False)).unionByName(values.withColumn("is_value", F.lit(True)))
        links = self.links.where("is_tree") if first_parents else self.links
        own = links.join(touched, "part").select(
            "part", F.col("_bundle").alias("bundle"), "child", "parent", F.col(f"{near}_place").alias("place"), *(["length"] if step else [])
        )
        through = _through_slice(columns, near, far, combine, step)
        return own.groupBy("part", "bundle").cogroup(labels.groupBy("part", "bundle")).applyInPandas(
            through, ", ".join(f"{c} {types[c]}" for c in columns)
        )

    def _short(self, combine: str, to: str, step: int, first_parents: bool) -> ShortGraph:
        """The graph between the slices, built once for each kind of walk."""
        kind = (to, first_parents, combine if step else None)
        if kind not in self.shortened:
            self.shortened[kind] = _shorten(self, combine, to, first_parents)
        return self.shortened[kind]

    def generations(self) -> DataFrame:
        """(id, generation): 1 for a commit without parents in the log, else 1 + its parents' largest."""
        every = self.nodes.select("id", "part", F.lit(1).cast("long").alias("label"))
        return self.spread(every, "max", to="descendants", step=1).select("id", F.col("label").alias("generation"))

    def components(self) -> DataFrame:
        """(id, island): smallest commit_hash of each commit's connected piece, link direction ignored.

        Slices know their own pieces; only the few links between pieces of
        different slices are iterated on.
        """
        ends = self.links.select(F.explode(F.array("child", "parent")).alias("id"), "piece").distinct()
        pieces = materialize(
            self.nodes.select("id", "commit_hash").join(ends, "id", "left").select("id", "commit_hash", F.coalesce("piece", "id").alias("piece")),
            "island-pieces",
        )
        label = materialize(pieces.groupBy("piece").agg(F.min("commit_hash").alias("label")), "island-label")
        if self.is_sliced:
            a = pieces.select(F.col("id").alias("child"), F.col("piece").alias("a"))
            b = pieces.select(F.col("id").alias("parent"), F.col("piece").alias("b"))
            joined = self.crossing.select("child", "parent").join(a, "child").join(b, "parent").select("a", "b")
            joined = materialize(joined.union(joined.select("b", "a")).distinct(), "island-links")
            while True:
                offers = label.join(joined, F.col("piece") == F.col("a")).groupBy(F.col("b").alias("piece")).agg(F.min("label").alias("offer"))
                smaller = label.join(offers, "piece", "left").select(
                    "piece", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("changed")
                )
                smaller = materialize(smaller, "island-label")
                label = smaller.select("piece", "label")
                if smaller.where("changed").isEmpty():
                    break
        return pieces.join(label, "piece").select("id", F.col("label").alias("island"))


@dataclass
class ShortGraph:
    """What the slices of a graph mean to each other.

    graph: links between slices, and from the entries of a slice to its exits
    ends: part, id, enters, leaves for each commit with a link to another slice
    slices: part, and short_part, the slice of ``graph`` that holds it
    """

    graph: CommitGraph
    ends: DataFrame
    slices: DataFrame


def _direction(to: str) -> tuple[str, str]:
    return ("child", "parent") if to == "ancestors" else ("parent", "child")


def _shorten(graph: CommitGraph, combine: str, to: str, first_parents: bool) -> ShortGraph:
    near, far = _direction(to)
    links, crossing = graph.links, graph.crossing
    if first_parents:
        links, crossing = links.where("is_tree"), crossing.where("is_tree")
    enters = crossing.select(F.col(f"{far}_part").alias("part"), F.col(far).alias("id"), F.lit(True).alias("enters"), F.lit(False).alias("leaves"))
    leaves = crossing.select(F.col(f"{near}_part"), near, F.lit(False), F.lit(True))
    ends = materialize(enters.union(leaves).groupBy("part", "id").agg(F.max("enters").alias("enters"), F.max("leaves").alias("leaves")), "walk-ends")
    own = links.join(ends.select("part").distinct(), "part", "left_semi").select("part", "child", "parent", "length", F.col(f"{near}_place").alias("place"))
    inside = own.groupBy("part").cogroup(ends.groupBy("part")).applyInPandas(
        _entries_to_exits(near, far, combine), "part long, child long, parent long, length long"
    )
    inside = materialize(inside, "walk-short")

    # Neighbouring slices are put together as far as their short links allow, and by two at least where none would be.
    sizes = ends.select("part").union(inside.select("part")).groupBy("part").agg(F.count("*").alias("size"))
    so_far = Window.partitionBy("repo_name").orderBy("place")
    sized = graph.slices.join(sizes, "part").withColumn("group", F.floor(F.sum("size").over(so_far) / graph.slice_commits))
    groups = sized.agg(F.count("*"), F.count_distinct("repo_name", "group")).first()
    if groups[0] == groups[1]:
        sized = sized.withColumn("group", F.floor((F.row_number().over(so_far) - 1) / 2))
    slices = materialize(sized.select("part", "repo_name", "group", F.xxhash64("repo_name", "group").alias("short_part")), "walk-slices")
    of = lambda end: slices.select(F.col("part").alias(f"{end}_part"), F.col("short_part").alias(f"{end}_short"))
    every = inside.select("child", "parent", F.col("part").alias("child_part"), F.col("part").alias("parent_part"), "length").unionByName(
        crossing.select("child", "parent", "child_part", "parent_part", "length")
    )
    placed = every.join(of("child"), "child_part").join(of("parent"), "parent_part").select(
        "child", "parent", F.col("child_short").alias("child_part"), F.col("parent_short").alias("parent_part"), F.lit(True).alias("is_tree"), "length"
    )
    short_slices = slices.select(F.col("short_part").alias("part"), "repo_name", F.col("group").alias("place")).distinct()
    short = _graph(ends, materialize(placed, "walk-short"), short_slices, graph.slice_commits)
    return ShortGraph(short, ends, slices.select("part", "short_part"))


def _entries_to_exits(near: str, far: str, combine: str):
    """A function that replaces the links of one slice by fewer ones, with lengths, between which the same exits are reached.

    Commits that only one entry reaches are left out. Where the ways from two
    entries meet, the commit stays and stands for both from there on.
    """
    joined = min if combine == "min" else max

    def shorten(links: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        source = {node: (node, 0) for node in ends["id"][ends["enters"]].tolist()}
        found: list[tuple[int, int, int]] = []
        links = links.sort_values("place", ascending=near == "child")
        for node, onto, length in zip(links[near].tolist(), links[far].tolist(), links["length"].tolist()):
            if node not in source:
                continue
            start, so_far = source[node]
            length += so_far
            if onto not in source:
                source[onto] = start, length
                continue
            other, before = source[onto]
            if other == start:
                source[onto] = start, joined(before, length)
                continue
            if other != onto:
                found.append((other, onto, before))
                source[onto] = onto, 0
            found.append((start, onto, length))
        useful = set(ends["id"][ends["leaves"]].tolist())
        for node in useful & source.keys():
            if source[node][0] != node:
                found.append((source[node][0], node, source[node][1]))
        kept = []
        for start, onto, length in reversed(found):
            if onto in useful:
                useful.add(start)
                kept.append((start, onto, length))
        return pd.DataFrame(kept, columns=[near, far, "length"], dtype="int64").assign(part=ends["part"].iloc[0])

    return shorten


def _through_slice(columns: list[str], near: str, far: str, combine: str, step: int):
    """A function that carries the labels of each walk through the links of one slice."""
    joined, packed = COMBINE[combine], combine == "union"

    def walked(links: list[tuple], labels: pd.DataFrame, values: dict) -> pd.DataFrame:
        best: dict = {}
        seeds = labels[~labels["wanted"]]
        given = [int.from_bytes(b, "little") for b in seeds["label"]] if packed else seeds["label"].tolist()
        for node, label in zip(seeds["id"].tolist(), given):
            best[node] = joined(best[node], label) if node in best else label
        for node, onto, *length in links:
            if node in best:
                label = best[node] + step * length[0] if step else best[node]
                best[onto] = joined(best[onto], label) if onto in best else label
        if len(seeds) < len(labels):
            best = {node: best[node] for node in labels["id"][labels["wanted"]].tolist() if node in best}
        if "commits" in columns:
            commits, valued, total = Counter(best.values()), Counter(), Counter()
            for node in best.keys() & values.keys():
                valued[best[node]] += 1
                total[best[node]] += values[node]
            rows = {"label": list(commits)} | {name: [n[label] for label in commits] for name, n in zip(COUNTS, (commits, valued, total))}
        else:
            rows = {"id": list(best), "label": list(best.values())}
        if packed:
            # Most commits of a slice share their set with others.
            stored = {label: label.to_bytes((label.bit_length() + 7) // 8, "little") for label in set(rows["label"])}
            rows["label"] = [stored[label] for label in rows["label"]]
        return pd.DataFrame(rows).assign(**{k: labels[k].iloc[0] for k in columns if k in ("part", "walk")})[columns]

    def through(links: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
        links = links.sort_values("place", ascending=near == "child")
        steps = list(zip(*[links[c].tolist() for c in (near, far, *(["length"] if step else []))]))
        values = {}
        if "commits" in columns:
            known = labels[labels["is_value"] & labels["value"].notna()]
            values = dict(zip(known["id"].tolist(), known["value"].astype("int64").tolist()))
            labels = labels[~labels["is_value"]]
        if "walk" not in columns:
            return walked(steps, labels, values)
        return pd.concat([walked(steps, rows, values) for _, rows in labels.groupby("walk", sort=False)])

    return through


def _in_ancestry_order(links: pd.DataFrame) -> pd.DataFrame:
    """The links of one slice with the places of both commits, children before parents, and their connected piece."""
    children, parents = links["child"].tolist(), links["parent"].tolist()
    waiting, above, piece = Counter(parents), defaultdict(list), {}

    def root(node: int) -> int:
        while piece.setdefault(node, node) != node:
            piece[node] = node = piece[piece[node]]
        return node

    for child, parent in zip(children, parents):
        above[child].append(parent)
        a, b = root(child), root(parent)
        piece[max(a, b)] = min(a, b)
    ready = [child for child in above if child not in waiting]
    place: dict[int, int] = {}
    while ready:
        node = ready.pop()
        place[node] = len(place)
        for parent in above.get(node, ()):
            waiting[parent] -= 1
            if not waiting[parent]:
                ready.append(parent)
    if len(place) < len(piece):
        raise RuntimeError("the history contains a cycle")
    return links.assign(
        child_place=[place[c] for c in children], parent_place=[place[p] for p in parents], piece=[root(c) for c in children]
    )


def store_commits(commits: DataFrame, label: str) -> DataFrame:
    """Number the commits and store them in buckets of ``COMMIT_KEY``.

    Refs, parents and other tables then find their commits without an exchange
    of the whole history. Hashes are stored packed, and the first parent as its
    place among the parents.
    """
    kept = [c for c in commits.columns if c not in ("commit_hash", "packed", "first_parent")]
    first_at = F.array_position("parents", F.col("first_parent")).cast("int").alias("first_at")
    numbered = commits.select(*kept, commit_key(commits), first_at, F.monotonically_increasing_id().alias("id"))
    stored = materialize_bucketed(numbered, label, COMMIT_KEY)
    first_parent = F.try_element_at("parents", F.nullif("first_at", F.lit(0)))
    return stored.withColumns({"commit_hash": unpacked_hash("packed"), "first_parent": first_parent}).drop("first_at")


def build_graph(commits: DataFrame, slice_commits: int = SLICE_COMMITS) -> CommitGraph:
    """Build the graph from collapsed commits (see ``collapse_commits``).

    Commits from ``store_commits`` are not stored again. Self-links are
    dropped: a commit that lists itself adds nothing to any walk.
    """
    if "id" not in commits.columns:
        commits = store_commits(commits.select("repo_name", commit_key(commits), "author_ts", "parents", "first_parent"), "graph-commits")
    given = commits.select("id", *COMMIT_KEY, "commit_hash", "author_ts", "parents", "first_parent")
    # Only repositories above one slice need an order; the others are read from the commits as they are.
    large = materialize(given.groupBy("repo_name").agg(F.count("*").alias("n")).where(F.col("n") > slice_commits).select("repo_name"), "graph-large")
    placed = given.withColumn("place", F.lit(0).cast("long"))
    if not large.isEmpty():
        # Packed hashes have the order of their text.
        ordered = ordered_rank(given.join(large, "repo_name", "left_semi").select(*COMMIT_KEY, "author_ts"), ["repo_name"], ["author_ts", "packed"], "position")
        ordered = ordered.select(*COMMIT_KEY, F.floor((F.col("position") - 1) / slice_commits).alias("place"))
        ordered = materialize_bucketed(ordered, "graph-sliced", COMMIT_KEY)
        placed = given.join(ordered, COMMIT_KEY, "left").withColumn("place", F.coalesce("place", F.lit(0)).cast("long"))
    nodes = placed.withColumn("part", F.xxhash64("repo_name", "place"))
    ids = nodes.select("repo_name", F.col("packed").alias("parent_hash"), F.col("id").alias("parent"), F.col("part").alias("parent_part"))
    links = (
        nodes.select("repo_name", F.col("id").alias("child"), F.col("part").alias("child_part"), "first_parent", F.explode("parents").alias("parent_hash"))
        .withColumn("is_tree", F.coalesce(F.col("parent_hash") == F.col("first_parent"), F.lit(False)))
        .withColumn("parent_hash", packed_hash("parent_hash"))
        .drop("first_parent")
        .join(ids, ["repo_name", "parent_hash"])
        .where("child != parent")
        .select(
            "child",
            "parent",
            "child_part",
            "parent_part",
            "is_tree",
            F.lit(1).cast("long").alias("length"),
        )
    )
    slices = materialize(nodes.select("part", "repo_name", "place").distinct(), "graph-slices")
    return _graph(nodes.drop("parents", "first_parent", "place"), materialize(links, "graph-links"), slices, slice_commits)


def _graph(nodes: DataFrame, links: DataFrame, slices: DataFrame, slice_commits: int) -> CommitGraph:
    """Put the links of each slice in order, and those between slices apart."""
    inside = links.where("child_part = parent_part").select(F.col("child_part").alias("part"), "child", "parent", "is_tree", "length")
    ordered = materialize(inside.groupBy("part").applyInPandas(_in_ancestry_order, ORDERED_LINKS), "graph-order")
    crossing = links.where("child_part != parent_part")
    return CommitGraph(nodes, ordered, crossing, slices, not crossing.isEmpty(), slice_commits)
