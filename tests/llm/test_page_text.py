"""Templates of small sites made up for the test."""

import pytest

from dimflow.llm.page_text import extract, main_text


def story(k):
    return f"Story {k} begins here.", f"What happened on day {k} is told at length."


def texts(spark, pages, host="a.example"):
    rows = [(k, f"https://{host}/{k}", page) for k, page in enumerate(pages)]
    return [r.text for r in extract(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()]


def test_menus_and_imprints_in_plain_elements_belong_to_the_template(spark):
    pages = []
    for k in range(6):
        title, body = story(k)
        pages.append(f"<body><div><a href='/'>Home</a> <a href='/n'>News</a></div><div><h1>{title}</h1><div>{body}</div></div><div>Published by Example Ltd, 1 Example Street</div></body>")
    assert texts(spark, pages) == [" ".join(story(k)) for k in range(6)]
    assert "Example Street" in main_text(pages[0], frozenset())


def test_notices_inside_articles_go_if_the_whole_site_has_them(spark):
    pages = [f"<article><h1>{story(k)[0]}</h1><h2>Summary</h2><p>{story(k)[1]}</p><div>You have read one of three free stories.</div></article>" for k in range(25)]
    assert texts(spark, pages) == [f"{story(k)[0]} Summary {story(k)[1]}" for k in range(25)]
    # A few pages prove nothing: articles may quote each other.
    assert all("free stories" in text for text in texts(spark, pages[:5]))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<div class='content no-sidebar'><article><p>Kept.</p></article></div>", "Kept."),
        ("<main><p>An opening.</p><article><p>The rest.</p></article></main>", "An opening. The rest."),
        ("<article><h2 class='share-prices'>Share prices</h2><p>They fell.</p></article>", "Share prices They fell."),
        ("<article><p>Kept.</p><div class='share-buttons'>Share</div><section id='reader_comments'><p>First!</p></section></article>", "Kept."),
        ("", ""),
    ],
)
def test_names_are_hints(page, text):
    assert main_text(page, frozenset()) == text


def test_the_template_closes_a_menu_that_a_page_left_open():
    assert main_text("<nav>Menu<article><p>Kept.</p></article>", frozenset(["nav", "/nav", "article", "/article"])) == "Kept."


def test_copies_of_one_page_are_read_whole(spark):
    assert texts(spark, ["<body><p>The same text.</p></body>"] * 5) == ["The same text."] * 5
