"""The main text of web pages: of the test tables, of other layouts, and of broken markup."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from tillstack.llm import main_text
from tillstack.llm.block_labeller import BlockLabeller, block_vectors
from tillstack.llm.page_blocks import page_blocks
from tillstack.sources.tables import read_table


@pytest.fixture(scope="module")
def labeller(spark, medium_dir):
    return main_text.learn_labeller(read_table(spark, medium_dir, "pages"))


def test_articles_are_found_whole(spark, data_root, labeller):
    pages = read_table(spark, f"{data_root}/sf0.1", "pages")
    got = pages.select("html", main_text.text_extractor(labeller)("html").alias("text")).collect()
    assert len(got) == 2500
    for page, text in got:
        article = re.search("<article>(.*?)</article>", page, re.DOTALL).group(1)
        parts = re.split("</?(?:p|h1)>", re.sub("</?b>|<br>", " ", article))
        assert text == "\n".join(" ".join(html.unescape(part).split()) for part in parts if part.strip())


# Made-up pages in layouts that name their parts in other ways than the test tables do.
OTHER_PAGES = [
    ("""<div id="top"><a href=/>Home</a> <a href=/b>News</a></div><div class="cookies">We use cookies to make this work.
        <button>OK</button></div><div class="blog-post"><h1>A day</h1><p>It was a long day by the sea and we walked
        home.</p><p>Then it rained &amp; we slept.</p></div><div id="comments"><h3>3 comments</h3><div class="comment">
        <p>What a nice story, I liked it very much, thank you for telling it.</p></div></div><div id="footer">2020</div>""",
     "A day\nIt was a long day by the sea and we walked home.\nThen it rained & we slept."),
    ("""<header><h1>My site</h1></header><main><article><h2>Bread</h2><p>Flour, water, salt.<p>Wait a night.<aside>Buy our
        flour</aside><p>Bake.</article><section class="comments"><article><p>Mine burnt, what did I do wrong with it this
        time?</p></article></section></main><form><label>Search</label><input></form><footer>Imprint</footer>""",
     "Bread\nFlour, water, salt.\nWait a night.\nBake."),
    ("""<ul class=nav><li><a>A</a><li><a>B</a></ul><div class="advert-box">Cheap watches for you, order now and save a lot of
        money.</div><div class=main><h1>On trees</h1><div class=body-text><p>Trees grow slowly.</p><ul><li>oak<li>elm</ul>
        </div></div><div class=related-articles><p>More on woods and forests of the north</p></div>""",
     "On trees\nTrees grow slowly.\noak\nelm"),
]


@pytest.mark.parametrize("page, text", OTHER_PAGES)
def test_other_layouts(labeller, page, text):
    blocks = page_blocks(page)
    assert "\n".join(b.text for b, main in zip(blocks, labeller.label([blocks])[0]) if main) == text


def test_blocks_of_broken_pages():
    page = '<script>a="<p>no</p>"</script><p><b>One<br>line<p class=x>two\n &nbsp;words<ul><li>a<li><a href=#>b</a></ul></div>end'
    assert [(b.text, b.path) for b in page_blocks(page)] == [
        ("One line", ("p",)), ("two words", ("p x",)), ("a", ("ul", "li")), ("b", ("ul", "li")), ("end", ())]
    assert page_blocks("<div>" * 5000 + "deep")[0].text == "deep"
    assert page_blocks(None) == page_blocks("") == page_blocks("<p> </p>") == []


def test_gradients_match_small_steps():
    model = BlockLabeller()
    pages = [page_blocks(p) for p, _ in OTHER_PAGES[:2]]
    vectors = np.concatenate([block_vectors(p) for p in pages]).astype(float)
    lengths = np.array([len(p) for p in pages])
    labels = np.arange(len(vectors)) % 2

    def loss() -> float:
        scores = model._read(vectors, lengths)[0]
        return float(np.mean(np.log1p(np.exp(scores)) - labels * scores))

    found = model._gradients(vectors, lengths, labels)
    for name, weight in model.weights.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        weight[place] += 1e-5
        above = loss()
        weight[place] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(found[name][place], rel=1e-4), name
        weight[place] += 1e-5


def test_tables_without_text(spark, tmp_path):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (2, "u", "<p> </p>", "x")]
    for name, some in (("none", []), ("empty", rows)):
        table = spark.createDataFrame(some, "page_id bigint, url string, html string, text string")
        table.write.parquet(f"{tmp_path}/{name}/pages.parquet")
        got = main_text.page_texts(spark, f"{tmp_path}/{name}").orderBy("page_id").collect()
        assert [(r["page_id"], r["url"], r["text"], r["n_chars"]) for r in got] == [(i, u, "", 0) for i, u, *_ in some]
