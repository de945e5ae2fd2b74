"""Made-up pages with known main text, and the article elements of the test pages read by another parser."""

from html.parser import HTMLParser

from fourfold.llm import main_text


def text_of(page, repeated=()):
    return "\n".join(main_text.keep_main(main_text.page_blocks(page), set(repeated)))


def test_parts_around_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
      <nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div><aside>Side</aside>
      <article class="post"><header><h1>Title &amp; more</h1><p>by someone</p></header><p>First&nbsp;<b>bold</b>
      line<br>two<p>Second <script>var a="</p><p>no";</script>part</p><!-- <p>no</p> --><ul><li>one<li>two</ul>
      <div class="ad">Buy</div><form><p>Mail</p></form><table><tr><td>a<td>b</table>
      <section id="comments"><article><p>Nice!</p></article></section></article><footer>(c)</footer></body></html>"""
    assert text_of(page) == "Title & more\nFirst bold line two\nSecond part\none\ntwo\na\nb"


def test_class_names_of_the_whole_page():
    page = """<html class="no-banner"><body class="single content-sidebar"><div class="sidebar">Side</div><main id="main" class="has-sidebar">
      <article class="post has-comments"><p>Story</p><div class="comments"><article class="comment"><p>Nice!</p></article></div>
      <article class="related"><p>More</p></article></article></main><div id="comments"><article><p>Good!</p></article></div></body></html>"""
    assert text_of(page) == "Story"
    assert text_of('<body class="has-sidebar"><p>Plain</p><div class="sidebar">Side</div></body>') == "Plain"
    assert text_of('<main class="with-comments"><p>Main</p></main><p>other</p>') == "Main"


def test_odd_pages():
    assert text_of("") == "" and text_of("plain < text &lt; 3") == "plain < text < 3"
    assert text_of("<p>a<p>b<div>c") == "a\nb\nc" and text_of("<article><p>cut off <a href='x") == "cut off <a href='x"
    assert text_of("<p>" + "<b>" * 3000 + "x") == "x" and text_of("<" * 5000).count("<") == 5000
    assert text_of("<main><p>m</p></main><p>other</p>") == "m"


def test_style_tree_removes_what_repeats(spark):
    page = "<body><div class=top>Our shop since {k}</div><div class=x><p>Story {i} tells {i}</p></div><div>More from {k}</div></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i=i, k=i % 2), "x") for i in range(40)]
    rows += [(100, "http://b.org/", page.format(i=1, k=1), "x"), (101, None, None, "x"), (102, "c", "", "x"), (102, "c", "", "x")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and text[7] == "Story 7 tells 7" and text[101] == text[102] == ""
    assert text[100] == "Our shop since 1\nStory 1 tells 1\nMore from 1"


def test_repeated_parts_of_articles(spark):
    # Made-up pages: a notice without a class, a sign-up line among the paragraphs, and a heading that all recipes share.
    page = ("<article><h1>Dish {i}</h1><div>Join our club today</div><p>Story {i}</p><p>Get our letter</p><h2>Steps</h2><p>Stir {i} times</p>"
            "<h3>Club</h3><div><p>Members pay less</p></div></article>")
    hosts = [("small", 5), ("large", 40), ("one", 1)]
    rows = [(f"http://{host}.org/{i}", page.format(i=i)) for host, n in hosts for i in range(n)]
    rows += [(f"http://copies.org/{i}", "<p>Menu {i}</p>" + page.format(i=0)) for i in range(20)]
    text = {r.url: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    for host, n in hosts[:2]:
        assert all(text[f"http://{host}.org/{i}"] == f"Dish {i}\nStory {i}\nSteps\nStir {i} times" for i in range(n))
    whole = "Dish 0\nJoin our club today\nStory 0\nGet our letter\nSteps\nStir 0 times\nClub\nMembers pay less"
    assert text["http://one.org/0"] == whole and all(text[f"http://copies.org/{i}"] == whole for i in range(20))


class Article(HTMLParser):
    """Blocks of the article element, for pages whose articles hold headings and paragraphs only."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.inside, self.blocks = False, [""]

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag in ("p", "h1"):
            self.blocks.append("")
        elif tag == "br":
            self.blocks[-1] += " "

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag in ("p", "h1"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_all_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for r in main_text.extract_main_text(pages).collect():
        parser = Article()
        parser.feed(r.html)
        parser.close()
        assert r.text == "\n".join(filter(None, (" ".join(b.split()) for b in parser.blocks)))


def test_teasers_beside_a_story():
    # A made-up page whose story is not in the article element.
    page = ("<body><main><h1>Title</h1><p>The story is told here at some length.</p><article class=card><p>Read more</p></article></main></body>")
    assert main_text.keep_main(main_text.page_blocks(page), set()) == ["Title", "The story is told here at some length."]
