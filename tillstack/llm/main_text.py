"""The main text of web pages: the article without menus, adverts, forms, comments and the like.

Pages are cut into blocks, and a recurrent network labels each block with the whole page in view.
It learns from the corpus itself.  Many pages mark their article and their menus by elements made
for that; those are examples as they stand.  The same texts are also laid out anew in the ways in
which other pages name these parts, so that pages without such elements are understood as well.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstack.llm.block_labeller import BlockLabeller
from tillstack.llm.page_blocks import Block, page_blocks
from tillstack.sources.tables import read_table

# Learning takes so many pages at most, and none of more characters than this.
SAMPLE_PAGES = 300
SAMPLE_CHARACTERS = 100_000
# Pages made of their texts in other layouts.
LAYOUTS = 1500

MAIN_ELEMENTS = {"article", "main"}
OTHER_ELEMENTS = {"nav", "header", "footer", "aside", "form", "dialog"}

# How pages lay out their parts: elements from the outside in, with their class or id.
FRAMES = ("", "", "html/body", "body", "body/div page", "body/div wrapper/div container", "body/div site", "body/table/tr/td", "body/div row/div col")
ARTICLES = (
    "article", "main", "main/article", "div content", "div main-content", "div post/div entry-content", "div article-body",
    "section story", "div post-body", "div text", "div page-content", "section content", "div id-main", "div")
ARTICLE_BLOCKS = ("p", "p", "p", "p", "p", "p", "h2", "h3", "ul/li", "ol/li", "blockquote/p", "blockquote", "pre", "div", "table/tr/td", "figure/figcaption")
MENUS = (
    "nav/ul/li", "nav", "ul menu/li", "div navigation/ul/li", "div menu", "div navbar/ul/li", "header/nav/ul/li", "div breadcrumbs", "ul nav/li",
    "div topbar", "div pagination", "div tags/ul/li", "div share-buttons", "div share", "p share", "div social/ul/li")
HEADERS = ("header", "header/p", "header/h1", "header/h1", "header/h2", "div header", "div site-header/h1", "div masthead", "div header/div logo", "div site-title", "div tagline")
NOTICES = (
    "div cookie-notice/p", "div cookie-banner", "div banner", "div notice", "div consent/p", "div alert", "div newsletter/p", "div modal/p",
    "div popup", "dialog/p", "div message", "section notice/p", "div subscribe/p", "div gdpr/p", "p notice", "div warning")
ADVERTS = (
    "div ad", "div ads", "div advert", "div advertisement/p", "div sponsored/p", "div promo", "aside ad", "section sponsor/p", "div banner-ad",
    "p ad", "div promotion/p", "div adsbygoogle")
SIDEBARS = (
    "aside/p", "aside", "aside/ul/li", "div sidebar/p", "div sidebar/ul/li", "div widget/p", "div related/ul/li", "section related/h3", "div side/p",
    "aside/h2", "div sidebar/h3", "div recent-posts/ul/li", "div author-box/p", "div recommended/p")
FORMS = ("form", "form/p", "form/div field", "form search/label", "div login/form/p", "form/fieldset/legend", "div contact-form/p", "form/label")
COMMENTS = (
    "section comments/p", "div comments/div comment/p", "ol comment-list/li/p", "div comment-body/p", "ul comments/li", "section comments/article/p",
    "section comments/article comment/p", "div comments/h3", "div replies/p", "div reader-comments/p", "div discussion/p", "section comments/h2",
    "div responses/div response/p")
FOOTERS = ("footer", "footer/p", "footer/div/ul/li", "div footer", "div site-footer/p", "div copyright", "div footer/ul/li", "footer/small")


def marked_blocks(blocks: Sequence[Block]) -> list[int] | None:
    """1 for blocks of the article and 0 for others, by the page's own elements; None if it has none."""
    tags = [{element.partition(" ")[0] for element in block.path} for block in blocks]
    if not any(found & MAIN_ELEMENTS for found in tags):
        return None
    return [int(bool(found & MAIN_ELEMENTS) and not found & OTHER_ELEMENTS) for found in tags]


def laid_out(texts: Sequence[str], rng: random.Random) -> tuple[list[Block], list[int]]:
    """A page made of the given texts in a layout drawn at random, and its labels."""
    frame = rng.choice(FRAMES)
    blocks: list[Block] = []
    labels: list[int] = []

    def put(layout: str, label: int, short: float = 0.0, links: float = 0.0) -> None:
        words = rng.choice(texts).split()
        if rng.random() < short:
            words = words[: rng.randint(1, 4)]
        blocks.append(Block(" ".join(words), tuple(filter(None, layout.split("/"))), links if rng.random() < 0.9 else 0.0))
        labels.append(label)

    def several(kinds: Sequence[str], chance: float, most: int, short: float, links: float = 0.0, around: str = frame) -> None:
        if rng.random() < chance:
            kind = rng.choice(kinds)
            for _ in range(rng.randint(1, most)):
                put(f"{around}/{kind}", 0, short, links)

    def other_parts(chance: float, around: str = frame) -> None:
        for kinds, short, links in rng.sample([(NOTICES, 0.2, 0), (ADVERTS, 0.3, 0.5), (SIDEBARS, 0.4, 0.5), (FORMS, 0.7, 0)], 4):
            several(kinds, chance, 3, short, links, around)

    several(HEADERS, 0.7, 2, 0.6)
    several(MENUS, 0.8, 7, 0.95, 1.0)
    other_parts(0.25)
    article = rng.choice(ARTICLES)
    # A header around the title belongs to the article only inside an element that says so.
    titles = ["h1", "h1", "h1", "h2", "header/h1"] if article in ("article", "main", "main/article") else ["h1", "h1", "h2"]
    article = f"{frame}/{article}"
    if rng.random() < 0.8:
        put(f"{article}/{rng.choice(titles)}", 1, 0.3)
    for _ in range(rng.randint(1, 10)):
        put(f"{article}/{rng.choice(ARTICLE_BLOCKS)}", 1, 0.1)
        if rng.random() < 0.12:
            several((*ADVERTS, *NOTICES, *FORMS, *MENUS, *SIDEBARS), 1, 2, 0.4, 0.3, article)
    several(COMMENTS, 0.2, 4, 0.1, around=article)
    other_parts(0.25)
    several(COMMENTS, 0.4, 6, 0.1)
    other_parts(0.15)
    several(FOOTERS, 0.8, 3, 0.5, 0.3)
    return blocks, labels


def learn_labeller(pages: DataFrame) -> BlockLabeller:
    """A labeller fitted to a sample of ``pages``: those that come first by a hash."""
    order = F.xxhash64("page_id", "html")
    seen = pages.where((F.length("html") > 0) & (F.length("html") <= SAMPLE_CHARACTERS)).select(order.alias("order"), "html")
    # Hashes are spread evenly over 64 bits, so the first of all lie below this; few pages are sorted.
    share = min(1.0, 3 * SAMPLE_PAGES / max(1, seen.count()))
    first = seen.where(F.col("order") <= int((share - 0.5) * (2**64 - 2048)))
    sample = first.orderBy("order", "html").limit(SAMPLE_PAGES).coalesce(1).collect()
    pages_blocks = [blocks for row in sample if (blocks := page_blocks(row["html"]))]
    examples = [(blocks, marks) for blocks in pages_blocks if (marks := marked_blocks(blocks)) is not None]
    rng = random.Random(1)
    for k in range(LAYOUTS if pages_blocks else 0):
        examples.append(laid_out([block.text for block in pages_blocks[k % len(pages_blocks)]], rng))
    labeller = BlockLabeller()
    labeller.learn([blocks for blocks, _ in examples], [labels for _, labels in examples])
    return labeller


def text_extractor(labeller: BlockLabeller) -> Callable[[Column | str], Column]:
    """A column function that gives a page's main text, its blocks joined by line breaks.

    White space inside a block is one space.  Null and empty pages, and those without main text,
    give an empty string.  Pages are read as a whole; nothing is cut off.
    """

    @F.arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            pages = [page_blocks(html.as_py()) for html in batch]
            found = labeller.label(pages)
            yield pa.array(["\n".join(b.text for b, main in zip(page, marks) if main) for page, marks in zip(pages, found)], pa.string())

    return main_text


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_table(spark, sf_dir, "pages")
    main_text = text_extractor(learn_labeller(pages))
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
