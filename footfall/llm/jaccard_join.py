"""Join documents whose sets of word shingles are nearly equal, as a search in metric space.

The Jaccard distance between sets obeys the triangle inequality, so distances to
a few pivots tell which documents can't be near each other.  Each document
belongs to the region of its nearest pivot, and to every other region that a
near document could lie in; regions are joined recursively and exactly.

The first regions come from shingles that few texts hold.  A near set lacks
fewer of a text's shingles than some number, so among that many of the rarest
ones at least one is shared.  A text with enough shingles of its own shares none
of these and is never compared.  Half of all shingles, by hash, are counted;
texts of which too few lie in that half are also compared by all of theirs.
Texts made of common phrases share rare shingles by chance.  So each set has a
sketch, in which any two sets differ in at most as many bits as in shingles, and
only sets whose sizes and sketches allow a link come into one region.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.groups import connected
from footfall.llm.scratch import stage
from footfall.llm.tokens import ranges
from footfall.llm.words import mix, slices, window_hashes, word_hashes

#: Regions up to this size are not split further.
SMALL = 16
PIVOTS = 4
#: Regions up to this number of sets are joined in one task.
LARGE = 10_000
#: Pivots that split a larger region over tasks.
SPREAD = 16
#: Bits of a set's sketch.
BITS = 1024
#: Shingles that a task sends together.
TOGETHER = 4_000_000

SENT = "bucket int, batch long, keys binary, owners binary, counts binary, about binary"


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Index and sorted distinct shingle hashes of each text; one with fewer words has them all as one shingle."""
    for a, b in slices(texts):
        words, first = word_hashes(texts[a:b], lower=True)
        windows = window_hashes(words, length)
        for i, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True), a):
            n = end - start
            if n >= length:
                yield i, np.unique(windows[start : end - length + 1])
            else:
                yield i, window_hashes(words[start:end], n) + np.uint64(n) if n else words[:0]


def set_hash(shingles: np.ndarray) -> np.int64:
    """One number for a whole set; copies of a text share it."""
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]


def sketch(shingles: np.ndarray) -> bytes:
    """For each of ``BITS`` classes of shingles, whether the set holds an odd number of them."""
    return np.packbits(np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1 == 1).tobytes()


def rare_needed(n: int, share: int) -> int:
    """How many of a set's n shingles always include one of any near set."""
    return n - (share * n + 99) // 100 + 1


def _rows(names: str, types: list[pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in names.split(", ")])


SENT_TYPES = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
#: What is known of each set: its hash, its number of shingles and its sketch.
SET = np.dtype([("node", "<i8"), ("size", "<i8"), ("bits", "<u8", BITS // 64)])


def _cuts(keys: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Bucket, start and end of the sorted keys that fall into each bucket."""
    bounds = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)).tolist()
    return [(k, a, b) for k, (a, b) in enumerate(zip([0, *bounds], [*bounds, len(keys)], strict=True)) if b > a]


def _describer(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_hash(s) if len(s) else None) for _, s in shingle_sets(batch.column(1), length)]
            sizes, nodes = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], names=["doc_id", "n_shingles", "node"])

    return describe


def _sender(buckets: int, length: int, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingles to count, and for each batch a row without counts: its sets, and how many shared shingles each may need at most."""

    def pack(name: int, parts: list[tuple[bytes, int, np.ndarray]]) -> pa.RecordBatch:
        sets, needed, keys = zip(*parts, strict=True)
        sizes = np.array([len(k) for k in keys])
        owners, keys = np.repeat(np.arange(len(parts), dtype=np.uint32), sizes), np.concatenate(keys)
        order = np.argsort(keys)
        owners, keys = owners[order], keys[order]
        rows = [(k, name, keys[a:b].tobytes(), owners[a:b].tobytes(), None, None) for k, a, b in _cuts(keys, buckets)]
        # Shingles that no other text holds count as the rarest ones.
        rows.append((name % buckets, name, b"", (np.array(needed) - sizes).tobytes(), b"", b"".join(sets)))
        return _rows(SENT, SENT_TYPES, rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 24
        for batch in batches:
            parts, seen, waiting = [], set(), 0
            for _, shingles in shingle_sets(batch.column(1), length):
                if not len(shingles) or (node := int(set_hash(shingles))) in seen:
                    continue
                seen.add(node)
                needed, half = rare_needed(len(shingles), share), shingles[: np.searchsorted(shingles, np.uint64(1 << 63))]
                about = np.array([node, len(shingles)], "<i8").tobytes() + sketch(shingles)
                parts.append((about, needed, mix(half)))
                if len(half) < needed:
                    parts.append((about, needed, mix(shingles + np.uint64(1))))
                waiting += len(shingles)
                if waiting > TOGETHER:
                    yield pack(name, parts)
                    name, parts, waiting = name + 1, [], 0
            if parts:
                yield pack(name, parts)
                name += 1

    return send


def _count(table: pa.Table) -> pa.Table:
    """Tell each batch which of its shingles occur elsewhere too, and how often."""
    sent = table.to_pylist()
    asked = [row for row in sent if row["counts"] is None]
    answers = [tuple(row.values()) for row in sent if row["counts"] is not None]
    if asked:
        keys = np.concatenate([np.frombuffer(row["keys"], "<u8") for row in asked])
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        times = np.diff(np.append(first, len(keys)))
        counts = np.empty(len(keys), np.int64)
        counts[order] = np.repeat(times, times)
        at = 0
        for row in asked:
            owners = np.frombuffer(row["owners"], "<u4")
            own, found = keys[at : at + len(owners)], counts[at : at + len(owners)]
            at += len(owners)
            if (again := found > 1).any():
                answers.append((row["bucket"], row["batch"], own[again].tobytes(), owners[again].tobytes(), found[again].tobytes(), None))
    return pa.Table.from_batches([_rows(SENT, SENT_TYPES, answers)])


RARE = "bucket int, keys binary, owners binary, sets binary"


def _chooser(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The rarest shingles of each set of a batch, as far as other texts hold them."""

    def choose(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(row for row in rows if row["about"] is not None)
        sets, short = np.frombuffer(about["about"], SET), np.frombuffer(about["owners"], "<i8")
        keys, owners, counts = (np.concatenate([np.frombuffer(row[c], t) for row in rows if row is not about] or [np.empty(0, t)]) for c, t in (("keys", "<u8"), ("owners", "<u4"), ("counts", "<i8")))
        order = np.lexsort((keys, counts, owners))
        keys, owners = keys[order], owners[order]
        shared = np.bincount(owners, minlength=len(sets))
        place = np.arange(len(keys)) - (np.cumsum(shared) - shared)[owners]
        chosen = place < (short + shared)[owners]
        keys, found = keys[chosen], owners[chosen]
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        parts = [(k, keys[a:b].tobytes(), *np.unique(found[a:b], return_inverse=True)) for k, a, b in _cuts(keys, buckets)]
        sent = [(k, own, places.astype("<u4").tobytes(), sets[some].tobytes()) for k, own, some, places in parts]
        return pa.Table.from_batches([_rows(RARE, [pa.int32(), pa.binary(), pa.binary(), pa.binary()], sent)])

    return choose


def possible_links(sets: np.ndarray, share: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of sets that connect all those whose sizes and sketches allow a link.

    The largest set takes with it all sets as near to it as a link may be.  What
    these could link with lies within twice that distance, and is paired with
    the largest set; so a group of copies takes one turn, not one for each.
    """
    left = np.argsort(-sets["size"], kind="stable")
    while len(left) > 1:
        first, left = left[0], left[1:]
        # Linked sets of n shingles at most differ in 2 n (100 - share) / (100 + share) at most.
        most = 2 * int(sets["size"][first]) * (100 - share) // (100 + share)
        away = np.bitwise_count(sets["bits"][left] ^ sets["bits"][first]).sum(axis=1, dtype=np.int64)
        smaller = sets["size"][first] - sets["size"][left]
        away = np.maximum(away, smaller)
        yield first, left[away <= 2 * most]
        left = left[away > most]


def least_links(pairs: np.ndarray) -> np.ndarray:
    """Link each node to the smallest one that the pairs connect it with, so there are fewer links than nodes."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    parents = list(range(len(nodes)))

    def top(k: int) -> int:
        while parents[k] != k:
            parents[k] = k = parents[parents[k]]
        return k

    for a, b in ends.reshape(-1, 2).tolist():
        a, b = top(a), top(b)
        parents[max(a, b)] = min(a, b)
    tops = np.array([top(k) for k in range(len(nodes))], np.int64)
    below = tops != np.arange(len(nodes))
    return np.stack([nodes[tops[below]], nodes[below]], axis=1)


def _pairer(share: int) -> Callable[[pa.Table], pa.Table]:
    """Links that connect all sets which share a key and may be near each other."""

    def pair_up(table: pa.Table) -> pa.Table:
        keys, owners, sets = ([np.frombuffer(x, t) for x in table[c].to_pylist()] for c, t in (("keys", "<u8"), ("owners", "<u4"), ("sets", SET)))
        start = np.cumsum([0, *map(len, sets)])
        owners = np.concatenate([x + at for x, at in zip(owners, start[:-1], strict=True)])
        keys, sets = np.concatenate(keys), np.concatenate(sets)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        pairs, seen = [np.empty((0, 2), np.int64)], set()
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            some = np.unique(owners[a:b])
            # Near copies share many keys, with the same sets behind each.
            if len(some) < 2 or (same := some.tobytes()) in seen:
                continue
            seen.add(same)
            for k, near in possible_links(sets[some], share):
                if len(near):
                    ends = sets["node"][some[near]]
                    pairs.append(np.stack([np.full(len(ends), sets["node"][some[k]]), ends], axis=1))
        pairs = least_links(np.concatenate(pairs))
        return pa.Table.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

    return pair_up


class Region:
    """Sets that may be near each other, and the groups that links have joined so far."""

    def __init__(self, sets: list[np.ndarray], share: int, groups: np.ndarray | None = None) -> None:
        self.share, self.radius = share, 1 - share / 100
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, self.ids, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.mine = np.zeros(len(distinct), np.int64)
        #: How common a set's shingles are: the text that others are copies of comes out highest.
        self.central = np.add.reduceat(times[self.ids], self.starts) / self.sizes
        self.group = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        """Distance of each member to a pivot; those within the radius are linked."""
        own = self.ids[self.starts[pivot] : self.starts[pivot] + self.sizes[pivot]]
        self.mine[own] = 1
        sizes = self.sizes[members]
        shared = np.add.reduceat(self.mine[self.ids[ranges(self.starts[members], sizes)]], np.cumsum(sizes) - sizes)
        self.mine[own] = 0
        both = sizes + self.sizes[pivot] - shared
        for m in members[100 * shared >= self.share * both]:
            if self.group[m] != self.group[pivot]:
                self.links.append((pivot, int(m)))
                self.group[self.group == self.group[m]] = self.group[pivot]
        return 1 - shared / both

    def join(self) -> list[tuple[int, int]]:
        """Links that connect all sets which chains of near sets connect."""
        waiting = [np.arange(len(self.sizes))]
        while waiting:
            members = waiting.pop()
            if len(np.unique(self.group[members])) < 2:
                continue
            order = np.argsort(-self.central[members], kind="stable")
            pivots, rest = members[order[:PIVOTS]], members[order[PIVOTS:]]
            away = np.stack([self.distances(int(p), members) for p in pivots])[:, order[PIVOTS:]]
            if not len(rest):
                continue
            # A near document of x lies at most two radii further from x's nearest pivot than from its own.
            inside = away <= away.min(axis=0) + 2 * self.radius + 1e-9
            if len(rest) > SMALL and inside.sum() <= 1.5 * len(rest) and inside.sum(axis=1).max() <= 0.8 * len(rest):
                waiting += [rest[k] for k in inside if k.any()]
            else:
                self.compare(rest, away)
        return self.links

    def compare(self, members: np.ndarray, away: np.ndarray) -> None:
        """Compare members of different groups whose distances to all pivots differ by the radius at most."""
        for k in range(len(members) - 1):
            near = self.group[members[k + 1 :]] != self.group[members[k]]
            for distance in away:
                near &= np.abs(distance[k + 1 :] - distance[k]) <= self.radius + 1e-9
            if near.any():
                self.distances(int(members[k]), members[k + 1 :][near])


def _joiner(share: int) -> Callable[[pa.Table], pa.Table]:
    def join(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_pylist()
        links = Region([np.frombuffer(s, "<u8") for s in table["shingles"].to_pylist()], share, table["label"].to_numpy()).join()
        return pa.Table.from_arrays([pa.array([nodes[link[k]] for link in links], pa.int64()) for k in (0, 1)], names=["src", "dst"])

    return join


def _measurer(share: int) -> Callable[[pa.Table], pa.Table]:
    """For each set the pivots within the radius, and those within twice the radius only."""

    def measure(table: pa.Table) -> pa.Table:
        pivots = table["pivot"].to_numpy()
        region = Region([np.frombuffer(s, "<u8") for s in table["shingles"].to_pylist()], share)
        members, at = np.flatnonzero(~pivots), np.flatnonzero(pivots)
        nodes = table["node"].to_numpy()
        away = np.stack([region.distances(int(p), members) for p in at])
        near = away <= region.radius + 1e-9
        close = ~near & (away <= 2 * region.radius + 1e-9)
        lists = [pa.array([nodes[at[m]].tolist() for m in mask.T], pa.list_(pa.int64())) for mask in (near, close)]
        rest = table.select(["region", "node", "shingles"]).take(pa.array(members))
        return rest.append_column("near", lists[0]).append_column("close", lists[1])

    return measure


def _split(sets: DataFrame, sizes: DataFrame, share: int, large: int) -> tuple[DataFrame, DataFrame]:
    """Links of large regions' sets to pivots, and what is left to compare, in cells of at most ``large`` sets.

    A set within the radius of a pivot belongs to it.  What is near such a set
    lies within two radii of the pivot, so the pivot's sets meet only those, and
    of them only the ones that no links connect with it yet.  Sets without a
    pivot meet each other.  Where either side is large, each part of one side
    meets each part of the other in a cell of its own.
    """
    half = max(1, large // 2)
    sets = sets.join(F.broadcast(sizes), "region")
    parts = F.ceil(F.col("n") / half).cast("int")
    chosen = sets.groupBy("region", "n", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).alias("slot")).agg(F.min(F.struct("node", "shingles")).alias("p"))
    everywhere = chosen.select("region", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "p.node", "p.shingles", F.lit(True).alias("pivot"))
    spread = sets.select("region", F.pmod(F.hash("node"), parts).alias("part"), "node", "shingles", F.lit(False).alias("pivot"))
    measured = spread.unionByName(everywhere).groupBy("region", "part").applyInArrow(_measurer(share), "region long, node long, shingles binary, near array<long>, close array<long>")
    measured = stage(measured, "pivot-distances")
    links = measured.select(F.explode("near").alias("src"), F.col("node").alias("dst"))
    labels = connected(links)
    known = measured.join(labels.withColumnRenamed("id", "node"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    of_pivot = labels.select(F.col("id").alias("cell"), F.col("label").alias("other"))
    row = ["cell", "node", "shingles", "label"]
    guests = known.withColumn("cell", F.explode("close")).join(of_pivot, "cell").where("label != other").select(row)
    hosts = known.where(F.size("near") > 0).withColumn("cell", F.element_at("near", 1)).select(row)
    loose = known.where(F.size("near") == 0).withColumn("cell", F.col("region")).select(row)

    def count(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("cell").agg(F.ceil(F.count("*") / half).cast("int").alias(name))

    def numbers(name: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    both = count(hosts, "a").join(count(guests, "b"), "cell")
    hosts = hosts.join(both, "cell").withColumn("i", F.pmod(F.hash("node"), "a")).withColumn("j", numbers("b"))
    guests = guests.join(both, "cell").withColumn("j", F.pmod(F.hash("node"), "b")).withColumn("i", numbers("a"))
    loose = loose.join(count(loose, "a"), "cell").withColumn("own", F.pmod(F.hash("node"), "a")).withColumn("other", numbers("a"))
    loose = loose.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    cells = [side.select(F.struct(F.lit(kind).alias("kind"), "cell", "i", "j").alias("region"), "node", "shingles", "label") for kind, side in enumerate((loose, hosts.unionByName(guests)))]
    return links.where("src != dst"), cells[0].unionByName(cells[1])


def _links(sets: DataFrame, regions: DataFrame, share: int, large: int) -> DataFrame:
    """Links that connect all sets of each region which chains of near sets connect."""
    sizes = stage(regions.groupBy("region").agg(F.count("*").alias("n")).where(F.col("n") > large), "large-regions")
    alone = sets.withColumn("label", F.col("node"))
    if sizes.isEmpty():
        return alone.groupBy("region").applyInArrow(_joiner(share), "src long, dst long")
    sets = stage(sets, "large-region-sets")
    to_pivots, cells = _split(sets, sizes, share, large)
    alone = sets.withColumn("label", F.col("node")).join(F.broadcast(sizes), "region", "left_anti")
    found = [x.groupBy("region").applyInArrow(_joiner(share), "src long, dst long") for x in (alone, cells)]
    return to_pivots.unionByName(found[0]).unionByName(found[1])


def _sets(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch.column(0), length)]
            yield pa.RecordBatch.from_arrays([pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    return find


def candidate_pairs(docs: DataFrame, length: int, share: int) -> DataFrame:
    """Pairs (src, dst) that connect every two sets which may be near each other."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.select(F.lit(0), "text").mapInArrow(_sender(4 * parts, length, share), SENT)
    counted = sent.groupBy("bucket").applyInArrow(_count, SENT)
    # The rarest shingles are a small share of all; in fewer buckets more of a pair's common ones meet, and link it once.
    rare = counted.groupBy("batch").applyInArrow(_chooser(parts), RARE)
    return stage(rare.groupBy("bucket").applyInArrow(_pairer(share), "src long, dst long").distinct(), "rare-shingle-pairs")


def near_duplicate_groups(docs: DataFrame, length: int = 3, share: int = 90, id_col: str = "doc_id", text_col: str = "text", large: int = LARGE) -> DataFrame:
    """One row per input row: doc_id, n_shingles, and component_id, the smallest id that links lead to.

    Shingles are ``length`` consecutive words, A-Z in lower case.  Two texts link
    when they share at least ``share`` percent of all their shingles.  A null text, or
    one without words, has no shingles and links with nothing, not even its
    copies; its component is its own id.  Rows that repeat an id are judged by
    their own texts.  Regions of more than ``large`` sets are split over tasks.  A row without an id joins a group only as a copy of a row that has
    one.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = stage(docs.mapInArrow(_describer(length), "doc_id long, n_shingles long, node long"), "shingle-sets")
    regions = connected(candidate_pairs(docs, length, share)).select(F.col("id").alias("node"), F.col("label").alias("region"))
    # One text for each set that needs comparing.
    chosen = described.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(regions, "node", "left_semi")
    texts = docs.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(_sets(length), "node long, shingles binary").dropDuplicates(["node"]).join(regions, "node")
    links = stage(_links(sets, regions, share, large), "near-duplicates")
    groups = connected(links).select(F.col("id").alias("node"), "label")
    least = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    least = least.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = least.groupBy("label").agg(F.min("least").alias("component_id"))
    of_node = least.join(named, "label").select("node", "component_id")
    found = described.join(of_node, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
