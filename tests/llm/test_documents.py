"""Document, page and vector operators against brute force on small rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from visitmart.llm import contamination, html_text, languages, lines, ngram_join, vector_links, warc
from visitmart.llm.words import word_hashes


def shingles(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").encode().lower().decode()) if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    low[a] = low[b] = min(low[a], low[b])
    return low


def test_lines_stay_only_in_their_first_document(spark, docs, no_docs, texts, scratch):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    first, want = {}, []
    for n, text in enumerate(texts):
        rows = (text or "").split("\n")
        for row in rows:
            first.setdefault(key(row), n)
        kept = [r for r in rows if len(key(r)) < 10 or first[key(r)] == n]
        want.append((n, len(rows), len(rows) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sorted(map(tuple, lines.line_digests(spark, docs, f"{scratch}/a").collect())) == want
    assert sum(w[2] for w in want) >= 2
    assert lines.line_digests(spark, no_docs, f"{scratch}/b").count() == 0


def test_equal_words_have_equal_hashes():
    texts = ["a b  C\t\n", "", " ", "É x " + "y" * 100 + " z", "abcdefgh ABCDEFGHi", "c\x0ba", "Y" * 100, "y" * 99]
    for part in (pa.array(texts), pa.array(texts).slice(2, 5), pa.array(texts).slice(1, 1), pa.array([], pa.string())):
        offsets, hashes = word_hashes(part)
        split = [re.findall(r"[^\x20\x09-\x0D]+", t.encode().lower().decode()) for t in part.to_pylist()]
        words = [w for row in split for w in row]
        assert np.diff(offsets).tolist() == [len(row) for row in split]
        assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_near_copies_share_a_component(spark, docs, texts, scratch, size, percent):
    sets = [shingles(t, size) for t in texts]
    low = smallest_reachable(range(len(sets)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    found = ngram_join.join_components(spark, docs, scratch + "/j", size, percent).collect()
    assert sorted(map(tuple, found)) == [(n, len(s), low[n]) for n, s in enumerate(sets)]


def test_near_copies_of_an_empty_table(spark, no_docs, scratch):
    assert ngram_join.join_components(spark, no_docs, scratch + "/j").count() == 0


def test_items_are_found_inside_long_documents(spark, words, no_docs):
    item = words(30, 7)
    changed = [*item[:12], "changed", *item[13:]]
    rows = [(1, " ".join(words(9000, 8) + item + words(9000, 9))), (2, ", ".join(changed).upper()), (3, " ".join(item[:20])), (4, None)]
    found = contamination.find_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "")], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id, round(r.containment, 3)) for r in found.collect()} == {(1, 5, 1.0), (2, 5, round(21 / 26, 3))}
    assert contamination.find_items(no_docs, found.selectExpr("item_id", "'' text")).count() == 0


def test_short_items_are_found_inside_longer_documents(spark):
    """The texts are made up for the test."""
    docs = [(1, "What is the Capital of France, then?"), (2, "请问法国的首都是哪里？谢谢"), (3, "capital letters of France"), (4, "Paris")]
    items = [(1, "capital of France"), (2, "法国的首都是哪里"), (3, "首都"), (4, "paris"), (5, "france"), (6, "capital of France!"), (None, "Paris")]
    found = contamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 6), (2, 2), (2, 3), (4, 4), (4, None)}


def test_found_items_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_SHINGLES", 100)
    rng = random.Random(3)
    items = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 25))] for _ in range(60)]
    docs = []
    for n in range(80):
        held = [w if rng.random() > 0.03 else "other" for w in rng.choice(items)]
        docs.append([rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))] + held * (n % 4 > 0) + ["end"] * (n % 3))
    want = set()
    for i, item in enumerate(items):
        run = min(len(item), 5) if len(item) > 1 else 5
        parts = shingles(" ".join(item), run)
        for d, doc in enumerate(docs):
            share = len(parts & shingles(" ".join(doc), run)) / len(parts)
            if share >= 0.8 - 1e-9:
                want.add((d, i, round(share, 6)))
    table = lambda rows, key: spark.createDataFrame([(n, " ".join(r)) for n, r in enumerate(rows)], f"{key} long, text string")
    found = contamination.find_items(table(docs, "doc_id"), table(items, "item_id")).collect()
    assert len(found) == len(want) > 30 and {(r.doc_id, r.item_id, round(r.containment, 6)) for r in found} == want


def test_languages_switch_inside_a_text(spark):
    english, greek, french = "the house and the garden ", "το σπίτι και ο κήπος ", "la maison est dans le jardin "
    rows = [(t * n, lang) for t, lang in ((english, "en"), (greek, "el"), (french, "fr")) for n in range(3, 12)]
    model = languages.train(spark.createDataFrame(rows + [(None, "en"), ("x", None)], "text string, lang string"))
    found = list(model.label(languages.pa.array([english * 9 + french * 5, greek, None, "123 !", "дом"])))
    assert [s["lang"] for s in found[0]["spans"]] == ["en", "fr"] and found[0]["lang"] == "en"
    assert found[1]["lang"] == "el" and [f["lang"] for f in found[2:4]] == ["und", "und"] and found[4]["lang"] in model.languages
    scores = np.random.default_rng(0).normal(0, 12, (60, 3))
    best = lambda path: scores[np.arange(60), path].sum() - model.switch_cost * (np.diff(path) != 0).sum()
    path = model.best_path(scores)
    for i in range(60):
        for lang in range(3):
            other = path.copy()
            other[i:] = lang
            assert best(other) <= best(path) + 1e-9


def test_pages_of_a_host_share_a_container(spark):
    page = (
        "<html><head><title>t</title></head><body><div class='menu'>Menu</div><div class='post-12'><h1>Head &amp; line</h1>"
        "<p>First <b>bo</b>ld.<br>Next<p>Last &lt;one&gt;</div><div class=comments>Nice</div><script>if (a<b) '</p>'</script><footer>F</footer>"
    )
    rows = [(1, "http://h.example/1", page), (2, "http://h.example/2", page.replace("post-12", "post-7")), (3, None, None), (4, "x", "")]
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & line First bold. Next Last <one>"
    assert found == {1: (text, len(text)), 2: (text, len(text)), 3: ("", 0), 4: ("", 0)}


def test_texts_in_unknown_languages_score_low(spark):
    """The texts are made up for the test, from syllables of each language."""
    syllables = {"en": "the ing er th on and re wh ly sh", "fr": "eau ou ai la que é ment oi eux re", "it": "zio gli che ni tto lla ccia pi fu zza"}

    def text(lang, seed, n=300):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables[lang].split(), k=rng.randint(1, 3))) for _ in range(n))

    rows = [(text(lang, seed), lang) for lang in ("en", "fr") for seed in range(20)]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"))
    russian = "дом и сад стоят у реки " * 20
    score = lambda t: next(model.label(pa.array([t])))["score"]
    assert score(text("en", 99)) == score(text("fr", 99)) == score(text("en", 98, 5)) == 1.0
    assert score(text("it", 99)) < 0.5 and score(russian) == 0.0 and score("12 !") == 0.0
    assert score(text("en", 99, 30) + " " + russian) < 0.5


def test_copies_of_a_text_are_learned_once(spark):
    rows = [("the house and the garden", "en"), ("a cat sat there", "en"), ("la maison est dans le jardin", "fr")]
    once, often = (languages.train(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 500))
    assert np.array_equal(once.scores, often.scores) and np.array_equal(once.typical, often.typical)


def main_text(body):
    return html_text.text_at(f"<html><head><title>t</title></head>{body}</html>", None)


def test_class_names_do_not_hide_the_article(words):
    """All pages are made up for the test."""
    story, other = " ".join(words(80, 3)), " ".join(words(30, 4))
    comments = f"<div id='comments'><article class='comment-body'>{other}</article></div>"
    assert main_text(f"<body class='no-sidebar'><article class='post has-related'><p>{story}</p></article>{comments}") == story
    assert main_text(f"<body><div class='with-sidebar'><main id='search'>{other}</main></div><div class=ad>{story}") == other
    assert main_text(f"<body><div class='page sidebar-right'><p>{story}</p><div class=related>{other}</div></div>") == story
    assert main_text(f"<body><div class='post'>{other}</div><div class='comments'>{story}</div>") == other


def test_site_headers_are_left_out(words):
    """All pages are made up for the test."""
    story = " ".join(words(80, 3))
    assert main_text(f"<body class='single-article'><header><p>Site</p></header><div><p>{story}</p></div>") == story
    assert main_text(f"<body><article><header><h1>Title</h1></header><p>{story}</p></article>") == f"Title {story}"


def test_pages_of_another_kind_keep_their_text(spark, words):
    """Galleries outvote the one page with a story. All pages are made up for the test."""
    teaser, story = " ".join(words(8, 5)), " ".join(words(80, 3))
    gallery = f"<body><div class='teaser'><p>{teaser}</p></div>"
    rows = [(n, f"http://h.example/{n}", gallery) for n in range(3)] + [(3, "http://h.example/3", f"{gallery}<div class='story'><p>{story}</p></div>")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == found[1] == found[2] == teaser and story in found[3]


def test_text_beside_the_longest_part_is_kept(words):
    """All pages are made up for the test."""
    story = " ".join(words(80, 3))
    assert main_text(f"<body><div class=content><p>intro</p><ul><li>{story}</ul><p>end</p></div>") == f"intro {story} end"
    assert main_text(f"<body><h2>Title</h2><div><p>{story}</p></div>") == f"Title {story}"
    assert main_text(f"<body><table><tr><td>Name<td><p>{story}</p></table>") == f"Name {story}"
    assert main_text(f"<body><div><a href='/'>Home</a> | <a href='/b'>About</a></div><div><p>{story}</p></div>") == story
    assert main_text(f"<body><h1>Site</h1><div><article>{story}</article></div>") == story


def test_head_ends_without_its_end_tag():
    """All pages are made up for the test."""
    head = "<html><head>\n<meta charset=utf-8><title>t</title>\n<style>p{}</style><link rel=x>\n"
    for body in ("<p>Some text</p>", "<div>Some text</div>", "Some <b>text</b>", "<svg></svg>Some text", "</head><body>Some text"):
        assert html_text.text_at(head + body, None) == "Some text"


def test_archives_give_payloads_back(spark, scratch):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\nü\n" * 20
    rows = [(3, "u", tricky), (1, "a\r\nb", tricky), (2, None, None), (4, "u", "short"), (5, "u", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w", chunk_chars=50)
    chunks = warc.read_chunks(spark, f"{scratch}/w").collect()
    assert "".join(c.payload for c in sorted((c for c in chunks if c.page_id == 1), key=lambda c: c.chunk)) == tricky
    last = {c.page_id: (c.record_type, c.refers_to, c.payload_bytes, c.payload_digest) for c in chunks if c["last"]}
    digest = lambda t: (len(t.encode()), hashlib.sha256(t.encode()).hexdigest())
    assert last == {
        1: ("response", None, *digest(tricky)),
        3: ("revisit", 1, *digest(tricky)),
        2: ("response", None, *digest("")),
        4: ("response", None, *digest("short")),
        5: ("response", None, *digest("short")),
    }


@pytest.mark.parametrize("block", [7, 4096])
def test_vector_links_equal_all_pairs(spark, scratch, block):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 8))
    vectors = [(base[i % 12] + rng.normal(0, 0.15, 8)).tolist() for i in range(60)] + [base[0].tolist()] * 3
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    low = smallest_reachable(range(63), lambda a, b: near[a, b])
    want = [(i, int(near[i].sum()) - 1, low[i], low[i] == i) for i in range(63)] + [(i, 0, i, True) for i in range(63, 68)]
    assert sorted(map(tuple, vector_links.link_vectors(spark, df, scratch + "/v", block=block).collect())) == want
    assert vector_links.link_vectors(spark, df.limit(0), scratch + "/e").count() == 0


def test_compared_blocks_are_not_shuffled(spark):
    names = "block string, ids binary, copies binary, vectors binary, starts binary, radii binary"
    plan = vector_links.compare_blocks(
        spark.createDataFrame([], names), spark.createDataFrame([], "block_a string, block_b string"), 0.95
    )._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "FlatMapGroups" not in plan
