"""Document operators against brute-force versions on small, made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from wardline.llm import jaccard, language, mixing, repeats, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, id string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, edited copies, shared passages, short, empty and long ones."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(3, 120)) for _ in range(30)]
    passage = sentence(rng, 30)
    edited = []
    for text in base[:12] + [base[0]] * 12:
        words = text.split(" ")
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = "new" + str(rng.random())
        edited.append(" ".join(words))
    shared = [sentence(rng, 20) + "\n" + passage + "\t" + sentence(rng, 20) for _ in range(6)]
    odd = [None, "", " \n\t", "one", "one", "ONE", "a b c d", "a b c d e", "A b c d e", base[3], base[3].upper(),
           sentence(rng, 6000), "é" * 60, "é" * 61, " x y z \x0b w v"]
    return base + edited + shared + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 7 % 1009 - 400, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_jaccard_groups_match_all_pairs(documents):
    rows = {r.doc_id: shingles(r.text) for r in documents.collect()}
    group = {i: i for i in rows}
    for _ in rows:
        before = dict(group)
        for a, x in rows.items():
            for b, y in rows.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(documents).collect()}
    assert got == {i: (len(x), group[i]) for i, x in rows.items()}
    assert len(set(group.values())) < len(rows) - 15


def test_jaccard_links_every_member_of_a_group(spark):
    """Versions with either footer have one prefix and size but do not link; the plain text links with both."""
    rng = random.Random(8)
    words = lambda n: " " + " ".join(f"w{rng.random()}" for _ in range(n))
    start = words(4)
    a, b = start + words(18), start + words(18)
    texts = [a, b] * 12
    for _ in range(12):
        article = words(80)
        texts += [article + a, article + b, article, article + a + " more"]
    rows = [(i, text, None, None, 0, None, None) for i, text in enumerate(texts)]
    group = {r.doc_id: r.component_id for r in jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert group == {i: i % 2 if i < 24 else i - i % 4 for i in range(len(texts))}


def test_repeats_match_a_window_table(documents):
    rows = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    first: dict[bytes, int] = {}
    for i in sorted(rows):
        for at in range(len(rows[i]) - 49):
            first.setdefault(rows[i][at:at + 50], i)
    want = {}
    for i, text in rows.items():
        gone = set()
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone.update(range(at, at + 50))
        want[i] = (len(text), len(gone), hashlib.sha256(bytes(b for at, b in enumerate(text) if at not in gone)).hexdigest())
    got = {r.doc_id: (r.n_bytes, sum(b - a for a, b in zip(r.starts, r.ends)), hashlib.sha256(r.kept).hexdigest())
           for r in repeats.removals(documents).collect()}
    assert got == want
    assert any(n for _, n, _ in want.values())


def test_texts_without_repeats_stay_valid(documents):
    kept = {r.doc_id: r.text for r in repeats.without_repeats(documents).collect()}
    assert set(kept) == {r.doc_id for r in documents.collect()}
    assert all("�" not in (t or "") for t in kept.values())


def test_rows_of_one_doc_id_keep_their_own_texts(spark):
    rng = random.Random(4)
    passage, tail, other = (sentence(rng, 40) for _ in range(3))
    texts = [(1, passage), (2, passage + "|" + tail), (2, other), (2, other)]
    table = spark.createDataFrame([(i, text, None, None, 0, None, None) for i, text in texts], SCHEMA)
    got = sorted((r.doc_id, r.text) for r in repeats.without_repeats(table).collect())
    assert got == sorted([(1, passage), (2, "|" + tail), (2, other), (2, other)])


def test_targets_share_everything_and_stop_at_three_passes():
    got = mixing.targets([100, 1000, 0, 50], [5, 2, 1, 5])
    assert got == [300.0, 700.0, 0.0, 150.0]
    assert mixing.targets([], []) == [] and mixing.targets([0], [5]) == [0.0]


def test_permutation_is_a_bijection():
    import numpy as np

    for size in (1, 2, 3, 17, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 7)) == list(range(size))


def test_mixture_takes_each_source_to_its_target(documents):
    streams, spans, mixture = mixing.mix(documents, block_words=8, shards=3)
    taken = mixing._taken(spans, mixture).groupBy("source_no", "target").agg(
        F.sum((F.col("to_word") - F.col("from_word")) * F.col("times")).alias("words")).collect()
    assert taken and all(abs(r.words - r.target) <= 8 + 0.01 * r.target for r in taken)
    assert streams.count() == documents.count()
    texts = mixing.mixed_documents(documents, block_words=8, shards=3)
    assert texts.columns == documents.columns
    assert sum(len(r.text.split()) for r in texts.where("text NOT LIKE '% %'").collect()) > 0


def test_mixture_returns_every_row(spark, tmp_path):
    """Repeated rows, with words and without, stay rows of their own."""
    rows = [(1, "", "a"), (1, "", "a"), (1, None, "a"), (2, "b c", "a"), (2, "b c", "a"), (3, " ", None), (3, " ", None), (None, "d", "b")]
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
    got = [(r.doc_id, r["size"]) for r in mixing.document_shares(spark, f"{tmp_path}/some").collect()]
    assert sorted(got, key=str) == sorted(((i, len((t or "").split())) for i, t, _ in rows), key=str)
    assert mixing.document_shares(spark, f"{tmp_path}/none").count() == 0


def test_language_trees_tell_made_up_languages_apart(spark):
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, say("abcd" if i % 2 else "wxyz"), "aa" if i % 2 else "ww") for i in range(60)]
    trees = language.fit(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    odd = [(90, None, None), (91, "", None), (92, "12 34", None), (93, "b", None)]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(
        spark.createDataFrame(rows[40:] + odd, "doc_id long, text string, score string"), trees).collect()}
    assert all(got[i][0] == name and 0.5 < got[i][1] <= 1 for i, _, name in rows[40:])
    assert [got[i] for i in (90, 91, 92)] == [("und", 0.0)] * 3 and got[93][0] == "aa"


def test_toxicity_model_finds_marked_words(spark):
    """The insults are made up for the test."""
    rng = random.Random(2)
    rows = [(i, sentence(rng, 40) + (" you zorgface " if i % 4 == 0 else " ") + sentence(rng, 10), int(i % 4 == 0))
            for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows[:300] + [(999, "x", None)], "doc_id long, text string, toxic int"))
    held = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows[300:]] + [(990, None, ""), (991, "", "")],
                                 "doc_id long, text string, toxicity string")
    got = {r.doc_id: r.toxicity for r in toxicity.score(held, model).collect()}
    assert all((got[i] >= toxicity.CUTOFF) == bool(label) for i, _, label in rows[300:])
    assert got[990] == got[991] < toxicity.CUTOFF


def test_empty_tables_give_empty_results(nothing):
    assert jaccard.near_duplicates(nothing).count() == 0
    assert repeats.removals(nothing).count() == 0
    assert mixing.mixed_documents(nothing).count() == 0
    trees = language.fit(nothing)
    assert language.identify(nothing, trees).count() == 0
    model = toxicity.fit(nothing.withColumn("toxic", F.lit(None).cast("int")))
    assert toxicity.score(nothing, model).count() == 0
