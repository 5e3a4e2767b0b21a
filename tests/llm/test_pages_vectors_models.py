"""Page text, vector search, the toxicity model and the whole pipeline."""

from __future__ import annotations

import math
import os
import random

import numpy as np

import corpus_pipeline
from shiprisk.llm.gru import BiGRU
from shiprisk.llm.style_tree import main_text
from shiprisk.llm.topk import top_inner_products
from shiprisk.llm.toxicity import STRIDE, WINDOW, fit_model, learn_toxicity, score_toxicity


def test_template_branches_go(spark):
    # pages made up for the test; without <article>, only the site's other pages tell the template
    page = ('<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class="lead">Same on all pages</div>'
            '<div id=text><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n {0}<br>x<p>Second {0} &lt;b&gt;</div>'
            '<script>var t="</p>";</script><div class="comments">Nice</div><footer>&copy;</footer>')
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(20)]
    rows += [(100, None, None), (101, "x", ""), (102, "https://b.example/", "<article><p>Only</p></article>"), (103, "y", "a < b > c")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    for most_shared in (0, 1000):
        found = {r["page_id"]: r["text"] for r in main_text(pages, most_shared).collect()}
        assert found == {i: f"Title {i}\nFirst & bold {i} x\nSecond {i} <b>" for i in range(20)} | {
            100: "", 101: "", 102: "Only", 103: "a < b > c"}
    assert main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    # pages made up for the test
    page = "<body><nav>Home</nav>{1}<h1>Title {0}</h1><p>Text {0}</p>{2}<footer>Seen {3}</footer></body>"
    plain, article = ("<div>", "</div>"), ("<div><article>", "</article></div>")
    rows = [(i, "https://copies.example/", page.format(1, *plain, 0)) for i in range(2)]
    rows += [(i, "https://mostly.example/", page.format(max(i, 19), *plain, 0)) for i in range(10, 22)]
    rows += [(i, "https://visits.example/", page.format(3, *article, i)) for i in range(30, 40)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    number = lambda i: 1 if i < 10 else max(i, 19) if i < 30 else 3
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Title {number(i)}\nText {number(i)}" for i, _, _ in rows}


def test_what_pages_show_outvotes_their_class_names(spark):
    # pages made up for the test
    page = ('<body class="has-sidebar"><form><article><div class="article-header"><h2>Title {0}</h2></div><p>Text {0}</p>'
            '<div class="box">Join us</div></article></form><div class="sidebar">Seen {0}</div></body>')
    plain = '<body class="has-sidebar"><div class="menu-open"><h2>Title {0}</h2><p>Text {0}</p></div><div>Join us</div></body>'
    clock = "<body><nav>Home</nav><div><p>Same text</p></div><footer>Seen {0}</footer></body>"
    rows = [(100 * k + i, f"https://{k}.example/", p.format(i)) for k, p in enumerate((page, plain, clock)) for i in range(20)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"Title {i % 100}\nText {i % 100}" if i < 200 else "Same text" for i, _, _ in rows}


def test_template_on_sites_with_one_page(spark):
    # pages made up for the test
    pages = {
        "<h1>T</h1><p alt=it's>One</p><p title='a > b'>Two</p>": "T\nOne\nTwo",
        "<h1>T</h1><p>Text</p><form><label for=m>Your mail</label><p>Write to us</p><input id=m></form>": "T\nText",
        "<form id=page><div><h2>T</h2><p>" + "Text. " * 50 + "</p></div></form>": "T\n" + ("Text. " * 50).strip(),
        "<h1>T</h1><p>One <span class='ad'>Buy <span>now</span></span>two <span class=x>three</span></p>": "T\nOne two three",
        "<h1>T</h1><p>Text</p><div class='promo-box'>Buy now</div>": "T\nText",
        "<main><h1>T</h1><p>Text</p><section id='responses'><article class=comment>Nice</article></section></main>": "T\nText"}
    rows = [(i, f"https://{i}.example/", page) for i, page in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict(enumerate(pages.values()))


def test_comments_go_though_they_differ(spark):
    # pages made up for the test
    page = "<body><article><h1>Title {0}</h1><p>Text {0}</p></article><div class='comments'>{1}</div></body>"
    rows = [(i, "https://a.example/", page.format(i, f"<p>Nice {i}</p>" * (i % 5 + 1))) for i in range(20)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Title {i}\nText {i}" for i in range(20)}


def test_top_inner_products_are_exact(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.normal(size=12).tolist()) for i in range(300)] + [(i, rows_) for i, rows_ in (
        (300, None), (301, []), (302, [1.0, None] * 6), (303, [math.nan] * 12), (304, [2.0] * 5), (305, [3.0] * 5), (306, [3e38] * 12))]
    rows += [(i, rows[7][1]) for i in (400, 401)]
    vectors = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, score long").repartition(4)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    limit = (1 << 63) - 1
    expected = set()
    for q in [i for i in whole if i % 10 == 0 or i > 300]:
        scores = sorted((-max(-limit - 1, min(limit, sum(a * b for a, b in zip(whole[q], v)))), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    found = top_inner_products(vectors, vectors.where("vec_id % 10 = 0 or vec_id > 300"), block=20)
    assert {tuple(x) for x in found.collect()} == expected
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_network_gradient():
    r = np.random.default_rng(0)
    net, x, y = BiGRU(3, 4), r.normal(size=(6, 5, 3)), np.array([0, 1, 0, 1, 1, 0.0])
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    sizes = np.array([5, 3, 1, 4, 5, 0])
    gradient = net.gradients(x, sizes, y)[1]
    for name, values in net.p.items():
        at = (0,) * values.ndim
        losses = []
        for step in (1e-3, -1e-3):
            values[at] += step
            losses.append(net.gradients(x, sizes, y)[0])
            values[at] -= step
        assert abs((losses[0] - losses[1]) / 2e-3 - gradient[name][at]) < 1e-4


def _texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Made-up texts; toxic ones hold one of a few word stems with any ending."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(2, 6)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(r.randint(5, 150))]
        if i % 4 == 0:
            words[r.randrange(len(words))] = r.choice(["vileo", "nasty", "brute"]) + r.choice(["", "an", "ing", "er", word()])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_toxicity_of_unseen_texts(spark, documents):
    model = fit_model(*_texts(1200, 1))
    texts, labels = _texts(300, 2)
    assert np.mean((model.scores(texts) >= 0.5) == np.array(labels)) > 0.95
    long_text = "abc " * 50_000 + "nasty"
    rows = [(1, None), (2, ""), (3, "!?"), (4, long_text), (4, long_text), (5, "x" * 600_000)]
    scores = [r["score"] for r in score_toxicity(documents(rows), model).orderBy("doc_id").collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3] == scores[4]


def test_few_labelled_texts_are_enough():
    model = fit_model(*_texts(300, 3))
    texts, labels = _texts(200, 4)
    found = model.scores(texts) >= 0.5
    assert found[np.array(labels) == 1].mean() > 0.6 and found[np.array(labels) == 0].mean() < 0.05


def test_greatest_window_counts():
    model = fit_model(*_texts(200, 5), steps=20)
    texts = [*_texts(12, 6)[0], ""]
    for text, logit in zip(texts, model.logits([model.vectors(t) for t in texts])):
        x = model.vectors(text)
        alone = [model.logits([x[at:at + WINDOW]])[0] for at in range(0, max(len(x) - WINDOW, 0) + 1, STRIDE)]
        if len(x) > WINDOW:
            alone.append(model.logits([x[-WINDOW:]])[0])
        assert abs(max(alone) - logit) < 1e-4


def test_toxicity_without_labels(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(documents({1: "a", 2: "b"}), labels)
    assert all(r["score"] < 0.5 for r in score_toxicity(documents({1: "a", 2: None}), model).collect())


def test_pipeline_stages_keep_their_promises(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert packed.where("start = 0").count() == kept
