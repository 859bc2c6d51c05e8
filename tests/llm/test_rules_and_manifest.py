"""Quality rules, fill-in-the-middle and the manifest against plain Python versions."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from visitmart.llm import fill_in_middle, manifest, quality_rules
from visitmart.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(texts, words):
    """Documents made up for the test: odd texts, repeated passages and lines, symbols, several languages."""
    passage = " ".join(words(12, 3))
    more = [
        f"{passage} between {passage} {passage}",
        f"{passage}\n{passage}\n  \n \n{passage}x",
        "a b c d e f g a b c d e f g a b c d e f g a",
        "tag# *** $5 % & | <b> of the and",
        "<P>already marked",
        "trailing blanks \t ",
        "AbC the of and to in is that for it as was with be by on are this of the and to",
        "Это простой текст из многих слов " * 5,
    ]
    langs = [None, "en", "de", "", "Ü", "en", "en"]
    return [(i, langs[i % 7], None if i % 5 == 0 else f"s{i % 3}", None if i % 4 == 0 else i, t) for i, t in enumerate([*texts, *more] * 30)]


@pytest.fixture(scope="module")
def table(spark, rows):
    schema = "doc_id long, lang string, source string, n_chars int, text string"
    return spark.createDataFrame(rows, schema).withColumns({"digest": F.lit("x"), "path": F.lit(1), "n_words": F.lit("y")})


def plain_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(table, rows):
    found = {r.doc_id: r for r in quality_rules.judge_texts(table).collect()}
    assert len(found) == len(rows)
    for doc_id, *_, text in rows:
        r, want = found[doc_id], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_each_threshold_can_reject(spark):
    clean = "The house on the hill is old and the road to it was closed for a year by order of the town"
    cases = [
        ("clean", clean, True),
        ("symbols", clean.replace(" ", " # "), False),
        ("no stop words", " ".join(f"keyword{chr(97 + i)}" for i in range(25)), False),
        ("long words", clean.replace("road", "r" * 400), False),
        ("repeated lines", clean + "\nmenu\nmenu\nmenu", False),
        ("other script", "Дом на холме стар и дорога к нему была закрыта целый год по приказу города и его совета где все жили", True),
    ]
    docs = spark.createDataFrame([(name, text) for name, text, _ in cases], "doc_id string, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge_texts(docs).collect()} == {name: kept for name, _, kept in cases}


def test_rules_use_no_python_and_no_shuffle(table):
    plan = quality_rules.judge_texts(table)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def plain_middle(doc_id, text):
    units = UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, form, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or form % 100 >= 50:
        return len(units), "plain", None, None, text or ""
    first, last = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_equals_plain_version_and_is_undone(table, rows):
    made = fill_in_middle.fill_in_middle(table)
    made = made.withColumn("restored", fill_in_middle.restored("output", "form"))
    found = {r.doc_id: r for r in made.collect()}
    forms = set()
    for doc_id, *_, text in rows:
        r = found[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output.decode()) == plain_middle(doc_id, text)
        assert r.restored.decode() == (text or "")
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}


@pytest.mark.parametrize("size", [0, 1, 2, 7, 200_001])
def test_rotation_exchanges_blocks_of_any_size(size):
    left, right = bytes(i % 251 for i in range(size)), b"right" * 30_000
    data = bytearray(b"[" + left + right + b"]")
    fill_in_middle.rotate(data, 1, 1 + size, len(data) - 1)
    assert data == b"[" + right + left + b"]"
    fill_in_middle.rotate(data, 1, 1 + len(right), len(data) - 1)
    assert data == b"[" + left + right + b"]"


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    path = []
    for level in levels[:-1]:
        start = i // 8 * 8
        path.append((level[start:i], level[i + 1 : start + 8]))
        i //= 8
    return path


def plain_leaf(doc_id, lang, source, n_chars, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


@pytest.mark.parametrize("count", [1, 9, 10_000])
def test_manifest_equals_plain_version(spark, table, rows, count):
    found = {r.doc_id: r for r in manifest.verify_documents(table.where(F.col("doc_id") < count), scratch_path(spark, "m")).collect()}
    groups = {}
    for row in rows[:count]:
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree_levels([plain_leaf(*r) for r in groups[lang]]) for lang in langs}
    top = tree_levels([trees[lang][-1][0] for lang in langs])
    assert len(found) == min(count, len(rows))
    for n, lang in enumerate(langs):
        for i, (doc_id, *other, text) in enumerate(groups[lang]):
            path = siblings(trees[lang], i) + siblings(top, n)
            node, tampered = trees[lang][0][i], text
            if zlib.crc32(str(doc_id).encode()) % 3 == 0 and text:
                tampered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
                node = plain_leaf(doc_id, *other, tampered)
            for before, after in path:
                node = sha(*before, node, *after)
            r = found[doc_id]
            assert r[:4] == (doc_id, trees[lang][0][i], trees[lang][-1][0], top[-1][0])
            assert r.proof_sha256 == sha(*(d for before, after in path for d in before + after))
            assert r.folded_root == node and r.verified == (tampered == text)


def test_deep_trees_regenerate_the_levels_between(spark):
    leaves = spark.range(5000).select(F.lit("g").alias("group"), "id", F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    folder = scratch_path(spark, "deep")
    top = manifest.store_trees(leaves, ["id"], folder).withColumn("path", F.array().cast(manifest.PATH))
    want = tree_levels([sha(str(i)) for i in range(5000)])
    assert [r.digest for r in top.collect()] == want[-1]
    proofs = manifest.read_proofs(spark, folder, top)
    assert proofs.select(manifest.folded("digest", "path").alias("d")).distinct().collect() == [(want[-1][0],)]
    last = proofs.where("id = 4999").first()
    assert [(s.before, s.after) for s in last.path] == [("".join(b), "".join(a)) for b, a in siblings(want, 4999)]


def test_empty_tables(spark, no_docs):
    docs = no_docs.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.lit(1).alias("n_chars"))
    assert quality_rules.judge_texts(docs).count() == 0
    assert fill_in_middle.round_trip_digests(docs).count() == 0
    assert manifest.verify_documents(docs, scratch_path(spark, "none")).count() == 0
