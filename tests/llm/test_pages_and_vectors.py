"""Page, token and vector operators on small, made-up rows."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import article, neighbours, pieces, topk, urls


def test_article_leaves_boilerplate_out():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Fish &amp; chips</h1>
    <p>First   part with <a href=x>a link</a>,<br>next line.<p>Second.<ul><li>one<li>two</ul>
    <div class="ad">Buy!</div><form>Mail</form></article><div id="comments"><p>Nice text, thanks</p></div>
    <aside>More</aside><footer>(c)</footer>"""
    assert article.main_text(page) == "Fish & chips\n\nFirst part with a link, next line.\n\nSecond.\n\none\n\ntwo"


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("plain", "plain"), ("<p>", ""), ("<!-- a", ""),
                                        ("<div><p>a</div></b>b", "a\n\nb"), ("<script>x", "")])
def test_broken_pages(page, text):
    assert article.main_text(page) == text


# A made-up page that names nothing: no telling tags, classes or ids.
PLAIN_PAGE = """<body><div><ul><li><a href=/a>Home</a><li><a href=/b>All the news of the day</a></ul></div>
<div><div>Log in</div><div><h2>Harbour</h2><div><p>The harbour was built in the spring of that year, stone by stone.</p>
<p>Ships came from the north and brought timber, salt and news of the long war.</p><p>Few stayed.</p></div>
<div><p>A second storm took the lighthouse, and nobody in the village rebuilt it.</p></div></div>
<div><h3>Read on</h3><a href=/c>Ten harbours that you should see before winter comes</a> <a href=/d>More</a></div></div>"""


def test_density_finds_the_article_without_telling_names(monkeypatch):
    want = ["Harbour", "The harbour was built in the spring of that year, stone by stone.",
            "Ships came from the north and brought timber, salt and news of the long war.", "Few stayed.",
            "A second storm took the lighthouse, and nobody in the village rebuilt it."]
    assert article.main_text(PLAIN_PAGE).split("\n\n") == want
    monkeypatch.setattr(article, "_densities", lambda page: ([1.0] * len(page.tag), [0] * len(page.tag)))
    assert article.main_text(PLAIN_PAGE).split("\n\n") != want


def test_a_page_of_links_is_kept():
    assert article.main_text("<div><p><a href=x>One</a></p><p><a href=y>Two</a></p></div>") == "One\n\nTwo"


@pytest.mark.parametrize("markup", ["<a ", '<a ">" ', "<div>", "<!", "<b><p>x", "<script>x</script", "<td><tr></b>", "<!-- ", "&"])
def test_time_grows_with_the_page_only(markup):
    """With quadratic time, a megabyte of any of these would take hours."""
    start = time.process_time()
    article.main_text(markup * (1_000_000 // len(markup)))
    assert time.process_time() - start < 30


def test_texts_of_a_table_of_pages(spark, tmp_path):
    rows = [(1, "http://a", PLAIN_PAGE), (1, "http://a", PLAIN_PAGE), (2, None, None), (None, "u", "<p>b</p>")]
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, "page_id long, url string, html string").write.parquet(f"{tmp_path}/{name}/pages.parquet")
    got = sorted(map(tuple, article.page_texts(spark, f"{tmp_path}/some").collect()), key=str)
    want = [(i, url, article.main_text(html), len(article.main_text(html))) for i, url, html in rows]
    assert got == sorted(want, key=str)
    assert article.page_texts(spark, f"{tmp_path}/none").count() == 0


def test_url_rules_and_verdicts(spark):
    rows = [(1, None, None), (2, "no scheme", None), (3, "HTTP://A.Org", None), (4, "http://x.Example.ORG/en/12?q#f", None),
            (5, "http://fr.com/fr/a", "host"), (6, "https://badexample.org/es/", None), (7, "http://ads-track.example.net/en/5", None),
            (8, "http://gardens.example.net/en/5", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(table, urls.fit(urls.examples(spark))).collect()}
    assert got[1] == got[2] == ("", "", None, "allow")
    assert got[3][:3] == ("a.org", "", None)
    assert got[4] == ("x.example.org", "/en/12", "example.org/en/1", "block")
    assert got[5] == ("fr.com", "/fr/a", "com/fr/", "allow")
    assert got[6][2:] == ("org/", "allow")
    assert got[7][3] == "block" and got[8][3] == "allow"


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_byte_pair_ids_equal_the_library(codec):
    import sentencepiece

    library, own = sentencepiece.SentencePieceProcessor(model_proto=codec), pieces.Codec(codec)
    rng = np.random.default_rng(3)
    texts = ["", " ", "  a  b\n\tc", "漢字 😀 é", "<s> </s>", "x" * 500, "▁"] + [
        "".join(rng.choice(list("abcdetnosri 漢é\n."), rng.integers(1, 40))) for _ in range(2000)]
    for text in texts:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text.replace("▁", " ")
    assert own.encode(None).tolist() == []


def test_unigram_ids_equal_the_library():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model

    proto = model.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -2.5, 1), ("b", -2.7, 1), ("ab", -3.1, 1), ("ba", -3.3, 1),
                               ("▁a", -2.9, 1), ("bab", -4.05, 1), ("aab", -5.2, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    content = proto.SerializeToString()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=content), pieces.Codec(content)
    rng = np.random.default_rng(4)
    for _ in range(500):
        text = "".join(rng.choice(list("aab b"), rng.integers(1, 15)))
        assert own.encode(text).tolist() == library.encode(text)


def vectors(spark, n: int = 300):
    """Made-up vectors with copies, near copies and unusable rows."""
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(8).tolist(), str(i % 3)) for i in range(n)]
    rows += [(n + i, (np.array(rows[i % 20 * 3][1]) + rng.standard_normal(8) * 0.1 * (i % 3)).tolist(), "0") for i in range(60)]
    rows += [(900, None, "0"), (901, [0.0] * 8, "0"), (902, [float("nan")] * 8, "0"), (903, [None] * 8, "0"), (904, rows[0][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")


def test_neighbours_match_all_pairs(spark):
    rows, table = vectors(spark)
    usable = [(i, np.array(v), label) for i, v, label in rows if i < 900]
    links = {i: {j for j, w, m in usable if j != i and m == label and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)}
             for i, v, label in usable}
    group = {i: i for i, *_ in rows}
    for _ in range(20):
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in neighbours.near_duplicates(table).collect()}
    assert got == {i: (len(links.get(i, ())), group[i], group[i] == i) for i, *_ in rows}


@pytest.mark.parametrize("rounds", [8, 0])
def test_crowded_families_keep_all_links(spark, monkeypatch, rounds):
    """A family far larger than a block; without a round, every vector is compared with every other."""
    monkeypatch.setattr(neighbours, "MOST_IN_BLOCK", 16)
    monkeypatch.setattr(neighbours, "COUNTED_IN_BLOCK", 150, raising=False)
    monkeypatch.setattr(neighbours, "ROUNDS", max(rounds, 1))
    if not rounds:
        monkeypatch.setattr(neighbours, "RECALL", 2)
    rng = np.random.default_rng(3)
    x = rng.standard_normal(16) + 0.27 * rng.standard_normal((500, 16))
    x = np.concatenate([x, rng.standard_normal((60, 16)), x[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= neighbours.COSINE
    group = np.arange(len(x))
    for _ in range(20):
        group = np.where(near, group, len(x)).min(axis=1)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_duplicates(table).collect()}
    assert got == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(x))}


def test_top_k_matches_brute_force(spark):
    rows, table = vectors(spark)
    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in rows if i < 900 or i in (901, 904)]
    want = []
    for i, q in usable:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in usable if j != i)[:5]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.search(table, F.col("vec_id") % 50 == 0).collect())) == sorted(want)
    assert topk.search(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.near_duplicates(table.limit(0)).count() == 0


def test_top_k_of_repeated_ids_and_mixed_lengths(spark):
    """Equal rows ask and answer apart; vectors only meet others as long as themselves."""
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0]), (3, [5.0]), (50, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = []
    for i, (own, q) in enumerate(rows):
        if own % 50 == 0:
            best = sorted((-int(np.dot(q, v) * 256 * 256), other) for j, (other, v) in enumerate(rows) if j != i and len(v) == len(q))
            want += [(own, rank, other, -score) for rank, (score, other) in enumerate(best[:5], 1)]
    assert sorted(map(tuple, topk.search(table, F.col("vec_id") % 50 == 0).collect())) == sorted(want)


def test_huge_and_tiny_vectors_link(spark):
    """The squares of these components leave the range of doubles."""
    rows = [(1, [1e200, 2e200]), (2, [1.0, 2.0]), (3, [1e-200, 2e-200]), (4, [-1e308, -1e308]), (5, [1e-310, 1e-310]), (6, [float("inf"), 1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, label string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.near_duplicates(table).collect()}
    assert got == {1: (3, 1), 2: (3, 1), 3: (3, 1), 4: (0, 4), 5: (3, 1), 6: (0, 6)}


def test_repeated_query_blocks_are_not_broadcast(spark, capsys):
    table = spark.range(60).select(F.col("id").alias("vec_id"), F.array(F.col("id") / 64).alias("embedding"))
    topk.search(table, F.col("vec_id") % 50 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
