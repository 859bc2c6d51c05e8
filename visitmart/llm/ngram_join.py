"""Exact join of documents by the Jaccard similarity of their word n-grams.

Two similar sets must share a token of their prefixes, if the tokens of all
sets are ordered alike and prefixes are long enough. Documents with the same
prefix and size form a group, and only groups enter the prefix index. Groups
that share a token are expanded into their distinct sets, filtered by size and
by a lower bound on their difference, and verified with the documents' texts.

The join asks for components, not for all pairs. A first pass verifies two
partners of each set; a second pass verifies every remaining candidate pair
whose sets are not connected yet. No link that matters is lost, and a large
group of near copies costs a few pairs per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitmart.llm.components import connected_components
from visitmart.llm.words import shingle_hashes, sorted_sets, text_slices, word_hashes

WIDE_BITS = 4096
"""Size of the parity bitmap that bounds the difference of two sets from below."""
BITS = WIDE_BITS // 8
"""Size of a smaller one, folded from it, which goes through the candidate search."""
BLOCK_SETS = 4096
"""Sets of one index token that are compared in one task; longer lists are cut into blocks."""
MAX_COMMON = 500_000
"""Common shingles that are put last in the token order. The rest keep their
place by hash; any order gives the same result, only with more candidates."""


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, as (hashes, offsets)."""
    offsets, hashed = word_hashes(texts)
    hashes, owner = shingle_hashes(hashed, offsets, words)
    return sorted_sets(hashes, owner, len(texts))


def parity_bitmaps(values: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """A row of bytes per set: bit i is the parity of its shingles hashed to i.

    Two rows differ in at most as many bits as the sets differ in shingles.
    """
    place = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    rows = [np.zeros((0, bits // 8), dtype=np.uint8)]
    for start in range(0, len(offsets) - 1, 1024):
        ends = offsets[start : start + 1025]
        n = len(ends) - 1
        cell = np.repeat(np.arange(n) * bits, np.diff(ends)) + place[ends[0] : ends[-1]]
        parity = np.bincount(cell, minlength=n * bits) & 1
        rows.append(np.packbits(parity.astype(bool).reshape(-1, bits), axis=1))
    return np.concatenate(rows)


def within_reach(differing: np.ndarray, both: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with ``both`` shingles in sum may be similar although at
    least ``differing`` of them are in only one set."""
    return differing * (100 + percent) <= (100 - percent) * both


def common_shingles(docs: DataFrame, words: int, local_min: int = 4, batch: int = 4_000_000) -> np.ndarray:
    """Shingles that many documents share, the most frequent last.

    Each task reports shingles that at least ``local_min`` of its documents
    hold, counted over about ``batch`` shingles at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *held]), return_counts=True)
            often = n >= local_min
            return pa.RecordBatch.from_pydict({"shingle": found[often].view(np.int64), "n": n[often].astype(np.int64)})

        for texts in batches:
            for part in text_slices(texts.column(0)):
                held.append(shingle_sets(part, words)[0])
                size += len(held[-1])
                if size > batch:
                    yield report()
                    held, size = [], 0
        yield report()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(MAX_COMMON).toArrow()
    return top["shingle"].to_numpy().view(np.uint64)[::-1].copy()


def profiles(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Size, digest, group, two bitmaps and prefix of every document's shingle set.

    A task gives the prefix of a group only once, so copies of a text do not
    multiply the index.
    """
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order.astype(np.int64) + 1))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = shared.value
        seen: set[int] = set()
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                values, offsets = shingle_sets(part, words)
                sizes = np.diff(offsets)
                late = np.zeros(len(values), dtype=np.int64)
                if len(known):
                    near = np.minimum(np.searchsorted(known, values), len(known) - 1)
                    late = np.where(known[near] == values, place[near], 0)
                wide = parity_bitmaps(values, offsets, WIDE_BITS)
                narrow = np.packbits(np.bitwise_count(wide) & 1, axis=1)
                ends = offsets[:-1] + np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
                rows = []
                for i, (a, b, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), ends.tolist())):
                    own, last = values[a:b], late[a:b]
                    prefix = own[last == 0][: end - a]
                    if len(prefix) < end - a:
                        prefix = own[np.argsort(last, kind="stable")[: end - a]]
                    group = xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=b - a) - (1 << 63)
                    first = b > a and group not in seen
                    if first and len(seen) < 1_000_000:
                        seen.add(group)
                    digest = xxhash.xxh3_128_digest(values[a:b].tobytes())
                    rows.append((b - a, digest, group, narrow[i].tobytes(), wide[i].tobytes(), prefix.view(np.int64) if first else None))
                types = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *columns],
                    names=["doc_id", "n", "digest", "group", "bitmap", "sketch", "prefix"],
                )
                at += len(part)

    schema = "doc_id long, n long, digest binary, group long, bitmap binary, sketch binary, prefix array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, schema)


def _pairs_in_lists(rows: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, other row, bound on their relative difference) of all rows of one
    list that may be similar and are not connected. A row meets each other row
    at one distance within the list, so no pair comes twice."""
    start = np.ones(len(rows["token"]), dtype=bool)
    start[1:] = np.any([rows[k][1:] != rows[k][:-1] for k in ("token", "i", "j")], axis=0)
    ends = np.append(np.flatnonzero(start)[1:], len(start))[np.cumsum(start) - 1]
    left, distance = np.arange(len(start)), 1
    sizes, bits = rows["n"], rows["bitmap"]
    while len(left := left[left + distance < ends[left]]):
        right = left + distance
        keep = rows["component"][left] != rows["component"][right]
        keep &= (rows["i"][left] == rows["j"][left]) | (rows["block"][left] != rows["block"][right])
        keep &= 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
        a, b = left[keep], right[keep]
        differing = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        both = sizes[a] + sizes[b]
        near = within_reach(differing, both, percent)
        yield a[near], b[near], differing[near] / both[near]
        distance += 1


def candidate_pairs(lists: DataFrame, percent: int, all_pairs: bool) -> DataFrame:
    """Pairs of sets to verify (``a`` < ``b``).

    With ``all_pairs``, every possible link between different components; else
    two for each set: with the smallest and with the most similar partner.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                rows = {k: batch.column(k).to_numpy(zero_copy_only=False) for k in batch.schema.names if k != "bitmap"}
                packed = b"".join(batch.column("bitmap").to_pylist())
                rows["bitmap"] = np.frombuffer(packed, dtype=np.uint64).reshape(-1, BITS // 64)
                if rest is not None:
                    rows = {k: np.concatenate([rest[k], v]) for k, v in rows.items()}
                new = np.flatnonzero(np.any([rows[k] != rows[k][-1] for k in ("token", "i", "j")], axis=0))
                cut = int(new[-1]) + 1 if len(new) else 0
                rest = {k: v[cut:] for k, v in rows.items()}
                rows = {k: v[:cut] for k, v in rows.items()}
            elif rest is not None:
                rows = rest
            else:
                return
            ids, n = rows["set_id"], len(rows["set_id"])
            smallest, closest, least = np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.full(n, np.inf)
            for a, b, difference in _pairs_in_lists(rows, percent):
                if all_pairs:
                    yield _batch(ids[a], ids[b], difference)
                    continue
                for x, y in ((a, b), (b, a)):
                    smallest[x] = np.minimum(smallest[x], ids[y])
                    closer = difference < least[x]
                    closest[x[closer]], least[x[closer]] = ids[y[closer]], difference[closer]
            if not all_pairs:
                has = np.flatnonzero(closest >= 0)
                yield _batch(ids[has], smallest[has], np.full(len(has), 9.0))
                yield _batch(ids[has], closest[has], least[has])

    found = lists.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j")
    found = found.mapInArrow(search, "x long, y long, difference double")
    if not all_pairs:
        best = found.groupBy("x").agg(F.min("y").alias("low"), F.min_by("y", F.struct("difference", "y")).alias("near"))
        found = best.select("x", F.explode(F.array("low", "near")).alias("y"))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def _batch(x: np.ndarray, y: np.ndarray, difference: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"x": x, "y": y, "difference": difference.astype(np.float64)})


def similar(words: int, percent: int):
    """Column function: whether two texts reach the similarity, by their full sets."""

    @F.arrow_udf(T.BooleanType())
    def check(first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(first), 32):
            (x, xs), (y, ys) = (shingle_sets(t.slice(start, 32), words) for t in (first, second))
            for i in range(len(xs) - 1):
                a, b = x[xs[i] : xs[i + 1]], y[ys[i] : ys[i + 1]]
                common = len(a) + len(b) - len(np.union1d(a, b))
                found.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(found, pa.bool_())

    return check


def maybe_similar(percent: int):
    """Column function: whether two sketches leave a similarity possible."""

    @F.arrow_udf(T.BooleanType())
    def compare(n: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        a, b = (
            np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint64).reshape(-1, WIDE_BITS // 64) for x in (first, second)
        )
        return pa.array(within_reach(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64), n.to_numpy(), percent))

    return compare


def rows_of(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is in none of the ``pairs``.

    A bitmap of fixed size, filled from the pairs, drops them before a join
    would shuffle them. Some may stay.
    """
    slots = 1 << 17
    place = F.pmod(F.xxhash64("id"), F.lit(slots * 64))
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    bits = ids.groupBy((place / 64).cast("long").alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(xxhash64(id), {slots * 64}L), 64L) as int))")).alias("bits")
    )
    table = bits.toArrow()
    held = np.zeros(slots, dtype=np.int64)
    held[table["slot"].to_numpy()] = table["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(held)

    @F.arrow_udf(T.BooleanType())
    def listed(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return rows.where("id is not null").where(listed(place))


def join_components(spark: SparkSession, docs: DataFrame, folder: str, words: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if ``100 * intersection >= percent * union`` for
    their sets of distinct runs of ``words`` words (A-Z lower-cased, cut at
    ASCII white space). A shorter text has its whole sequence as its only
    shingle. NULL texts and texts without words have no shingles and no links.
    ``component_id`` is the smallest ``doc_id`` reachable by links. ``folder``
    is an unused path on shared storage. Other columns are not read.
    """
    profiles(docs, words, percent, common_shingles(docs, words)).write.parquet(f"{folder}/profiles")
    profile = spark.read.parquet(f"{folder}/profiles")
    filled = profile.where("n > 0 and doc_id is not null")
    filled.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), F.first("n").alias("n"), F.first("group").alias("group"), F.first("bitmap").alias("bitmap")
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    index = profile.where("prefix is not null").select(F.explode("prefix").alias("token"), "group")
    shared = index.groupBy("token").agg(
        F.count("*").alias("rows"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    members = sets.groupBy("group").agg(F.count("*").alias("rows")).where("rows > 1")
    lists = (
        index.join(shared.where("low < high").select("token", "rows"), "token")
        .distinct()
        .union(members.select("group", "group", "rows").toDF("token", "group", "rows"))
    )
    lists.write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    sketches = profile.select(F.col("doc_id").alias("id"), "n", "sketch")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))

    def expanded(components: DataFrame | None) -> DataFrame:
        rows = sets
        if components is None:
            rows = rows.withColumn("component", F.col("set_id"))
        else:
            rows = rows.join(components, F.col("set_id") == F.col("id"), "left").drop("id")
            rows = rows.withColumn("component", F.coalesce("component", "set_id"))
        blocks = F.ceil(F.col("rows") / BLOCK_SETS).cast("int")
        block = F.pmod(F.hash("set_id"), blocks)
        other = F.explode(F.sequence(F.lit(0), blocks - 1))
        return (
            lists.join(rows, "group")
            .select("token", "set_id", "component", "n", "bitmap", block.alias("block"), other.alias("other"))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
            .drop("other")
        )

    def stored(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    def joined(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        rows = rows_of(rows, pairs)
        for side in "ab":
            pairs = pairs.join(rows.select([F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in rows.columns]), side)
        return pairs

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = joined(stored(pairs, f"{name}-candidates"), sketches)
        possible = maybe_similar(percent)(F.col("n_a") + F.col("n_b"), "sketch_a", "sketch_b")
        pairs = joined(stored(pairs.where(possible).select("a", "b").distinct(), f"{name}-possible"), texts)
        return stored(pairs.where(similar(words, percent)("text_a", "text_b")).select("a", "b"), name)

    links = verified(candidate_pairs(expanded(None), percent, all_pairs=False), "links-1")
    components = connected_components(spark, links, f"{folder}/components-1")
    more = verified(candidate_pairs(expanded(components), percent, all_pairs=True), "links-2")
    components = connected_components(spark, links.union(more), f"{folder}/components-2")

    placed = sets.join(components, F.col("set_id") == F.col("id"), "left").select(
        "digest", F.coalesce("component", "set_id").alias("component")
    )
    return profile.select("doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(
        placed, "digest", "left"
    ).select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
