"""A Merkle manifest of a dataset, with proofs for single rows.

Rows are leaves, ordered inside their group. ``FANOUT`` neighbouring nodes are
hashed into one of the next level until one node is left for each group, and
the groups' nodes are hashed in the same way into one root. Whoever holds the
root can check a row from its proof alone.

Only every ``STORED_EVERY``-th level is stored, as one row per aligned block of
``WIDTH`` nodes. A proof needs the levels between as well. They are worked out
again from the stored block below them, and never leave the task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FANOUT = 8
STORED_EVERY = 3
WIDTH = FANOUT**STORED_EVERY
ROW_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256, in lowercase hex, of the values of a row. Each is written as its
    length in UTF-8, a colon and itself, and NULL as ``-``, so no two rows of
    different values are hashed alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(leaves: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Leaves with ``at``, their place in their group, and ``height``, the levels
    above them. Places are counted by sorted partition, so a large group is
    shared by many tasks."""
    spark = leaves.sparkSession
    by_place = leaves.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    by_place.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("row", 33))
    rows.groupBy("group", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    group = Window.partitionBy("group")
    size = F.sum("n").over(group)
    places = parts.select(
        F.col("group").alias("in_group"),
        F.col("part").alias("in_part"),
        (F.sum("n").over(group.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        sum((size > FANOUT**level).cast("int") for level in range(21)).alias("height"),
    )
    joined = rows.join(places, F.col("group").eqNullSafe(F.col("in_group")) & (F.col("part") == F.col("in_part")))
    return joined.withColumn("at", F.col("row") + F.col("shift")).drop("in_group", "in_part", "shift", "row", "part")


def _parents(nodes: Column) -> Column:
    """Digests of the next level above an aligned run of nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _levels(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the digests of all levels between two stored ones."""
    blocks = blocks.withColumn("level_0", F.col("members.digest"))
    for level in range(1, STORED_EVERY + 1):
        below = F.col(f"level_{level - 1}")
        blocks = blocks.withColumn(f"level_{level}", F.when(F.col("height") >= level, _parents(below)).otherwise(below))
    return blocks


def store_trees(leaves: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """Build a tree for each ``group`` of ``leaves`` and store it under ``folder``.

    ``leaves`` has ``group``, ``digest`` and any other columns, which proofs
    carry along; ``order`` names those that order a group. Returns ``group`` and
    ``digest`` of the top of each tree. A lone leaf is its own top.
    """
    spark = leaves.sparkSession
    nodes, stored = _numbered(leaves, order, folder), 0
    while True:
        member = F.struct("at", *(c for c in nodes.columns if c not in ("at", "height", "group")))
        block = F.floor(F.col("at") / WIDTH).alias("block")
        blocks = nodes.groupBy("group", "height", block).agg(F.sort_array(F.collect_list(member)).alias("members"))
        blocks.write.parquet(f"{folder}/stored-{stored}")
        blocks = spark.read.parquet(f"{folder}/stored-{stored}")
        nodes = _levels(blocks).select(
            "group",
            F.col("block").alias("at"),
            F.greatest(F.col("height") - STORED_EVERY, F.lit(0)).alias("height"),
            F.get(f"level_{STORED_EVERY}", F.lit(0)).alias("digest"),
        )
        stored += 1
        if not blocks.agg(F.max("block")).first()[0]:
            return nodes.select("group", "digest")


def _step(level: int, i: Column) -> Column:
    """Siblings of the node above member ``i`` of a block, on one level."""
    nodes, at = F.col(f"level_{level}"), F.floor(i / FANOUT**level).cast("int")
    place = at % FANOUT
    before = F.array_join(F.slice(nodes, at - place + 1, place), "")
    after = F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - place), "")
    return F.struct(before.alias("before"), after.alias("after"))


def read_proofs(spark: SparkSession, folder: str, tops: DataFrame) -> DataFrame:
    """Proofs of all leaves of the trees stored under ``folder``.

    ``tops`` gives for each ``group`` the ``path`` from the top of its tree on.
    Returns the leaves with their ``path``: for each level the digests of the
    siblings ``before`` and ``after`` the node, in a row.
    """
    stored = 0
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = hadoop(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while files.exists(hadoop(f"{folder}/stored-{stored}")):
        stored += 1
    paths = tops.select(F.col("group").alias("of"), F.lit(0).cast("long").alias("above"), F.col("path").alias("rest"))
    for number in reversed(range(stored)):
        blocks = _levels(spark.read.parquet(f"{folder}/stored-{number}"))
        blocks = blocks.join(paths, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("above")))

        def proof(member: Column, i: Column) -> Column:
            steps = F.slice(F.array(*(_step(n, i) for n in range(STORED_EVERY))), 1, F.least("height", F.lit(STORED_EVERY)))
            return F.struct(member.alias("member"), F.concat(steps, "rest").alias("path"))

        found = blocks.select("group", F.explode(F.transform("members", proof)).alias("found"))
        found = found.select("group", "found.member.*", "found.path")
        paths = found.select(F.col("group").alias("of"), F.col("at").alias("above"), F.col("path").alias("rest"))
    return found.drop("at")


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def document_proofs(docs: DataFrame, folder: str, carried: dict[str, Column] | None = None) -> DataFrame:
    """A manifest of ``docs`` by language, stored under ``folder``, with all proofs.

    One row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot`` (of its
    language), ``root``, ``path``, and the ``carried`` expressions over the row.
    Languages follow each other bytewise, NULL first. Rows that repeat a
    ``doc_id`` are ordered by their digests. No rows give no proofs. ``folder`` is
    an unused path on shared storage.
    """
    spark, carried = docs.sparkSession, carried or {}
    leaves = docs.select(
        F.col("lang").alias("group"), "doc_id", row_digest(*ROW_FIELDS).alias("digest"), *(c.alias(n) for n, c in carried.items())
    )
    leaves.write.parquet(f"{folder}/leaves")
    subroots = store_trees(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "digest"], f"{folder}/documents")
    groups = subroots.select(F.lit(0).alias("group"), F.col("group").alias("lang"), "digest")
    root = store_trees(groups, ["lang"], f"{folder}/languages").select(F.col("digest").alias("root"), F.array().cast(PATH).alias("path"), "group")
    tops = read_proofs(spark, f"{folder}/languages", root)
    tops = tops.select(F.col("lang").alias("group"), F.col("digest").alias("subroot"), "path")
    tops = tops.withColumn("root", folded("subroot", "path"))
    tops.write.parquet(f"{folder}/tops")
    tops = spark.read.parquet(f"{folder}/tops")
    known = tops.select(F.col("group").alias("of"), "subroot", "root")
    found = read_proofs(spark, f"{folder}/documents", tops)
    found = found.join(known, F.col("group").eqNullSafe(F.col("of")))
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *carried)


def verify_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Prove every document, after changing the case of every third one.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, and
    ``folded_root``, which the document as it is now leads to: for those whose
    CRC-32 of ``doc_id`` 3 divides, with A-Z in the text lower-cased. ``verified``
    tells whether that is the root.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.translate("text", capitals, capitals.lower())
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    now = F.when(tampered, row_digest(*ROW_FIELDS[:-1], changed))
    proofs = document_proofs(docs, folder, {"changed_leaf": now})
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed_leaf", "leaf"), "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
