from category_affinity.llm.page_text import extract_text

SCHEMA = "page_id long, url string, html string, host string, place string"

# Made-up pages of three sites.
SHELL = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">menu</a></li></ul></nav><!-- ad --><div class="ad">buy</div>{}
<div class="cookie-notice">cookies</div><form>search <p>form</p></form><aside>side</aside><footer>&copy; me</footer>"""
ARTICLE = """<article><h1>T&eacute;st &amp;am</h1><p><b>One<br><p>two  <i>t</i>hree\n four</p>
<div class="comments"><p>first!</p></div><p>a &lt; b&nbsp;c</article>"""


def texts(spark, rows):
    found = extract_text(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_only_the_article_is_kept(spark):
    rows = [(i, f"https://a.example/{i}", SHELL.format(ARTICLE)) for i in range(5)]
    rows.append((5, "https://b.example/only", SHELL.format(ARTICLE) + "</body></html>"))
    assert texts(spark, rows) == ["Tést &am One two three four a < b c"] * 6


def test_site_without_article_elements_uses_the_element_with_most_text(spark):
    body = '<div class="top"><p>hello</p></div><div class="story"><p>{0} long running text</p><p>more {0}</p></div>'
    rows = [(i, f"http://c.example/{i}", SHELL.format(body.format(i))) for i in range(4)]
    # A page with hardly any story is read in the same place as the others.
    rows.append((4, "http://c.example/4", SHELL.format('<div class="top"><p>a much longer greeting</p></div><div class="story"><p>x</p></div>')))
    assert texts(spark, rows) == [f"{i} long running text more {i}" for i in range(4)] + ["x"]


def test_text_that_all_pages_of_a_site_repeat_is_template(spark):
    """Made-up pages of one long greeting and a short story each, told apart by the template alone."""
    greeting = "<div><p>Welcome, dear reader, to the longest greeting of all sites.</p><p>Do stay a while and look around.</p>{}</div>"
    rows = [(i, f"http://e.example/{i}", f"<html><body>{greeting.format(f'<p>Story {i}</p>')}</body></html>") for i in range(20)]
    apart = "<html><body>" + greeting.format("") + "<section><p>Story {}</p></section></body></html>"
    rows += [(i, f"http://f.example/{i}", apart.format(i)) for i in range(20, 40)]
    assert texts(spark, rows) == [f"Story {i}" for i in range(40)]


def test_copies_of_one_page_keep_their_text(spark):
    page = SHELL.format("<div><h2>Title</h2><p>the same story</p></div>")
    rows = [(i, f"http://g.example/{i}", page) for i in range(4)]
    rows.append((4, "http://g.example/4", SHELL.format("<div><p>another</p></div>")))
    assert texts(spark, rows) == ["Title the same story"] * 4 + ["another"]


def test_odd_pages(spark):
    rows = [(0, None, None), (1, "", ""), (2, "no url", "plain < text"), (3, "http://d.example", "<article>" + "a " * 200_000)]
    assert texts(spark, rows) == ["", "", "plain < text", ("a " * 200_000).strip()]
    assert texts(spark, []) == []
