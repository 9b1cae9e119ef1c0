"""Main texts of small made-up pages in several layouts."""

from tidemark.llm.main_text import extract_text, main_text

ARTICLE = ["Title", "A first paragraph with quite some text & a bold word in it.", "Short.", "point one", "point two",
           "Another paragraph, which goes on for a while, and then for a little longer."]
BODY = ("<h1>Title</h1><p>A first  paragraph with quite\nsome text &amp; a <b>bold</b> word in it.<p><b>Short.<br>"
        "<ul><li>point one<li>point two</ul><p>Another paragraph, which goes on for a while, and then for a&#32;little longer.</p>")
MENU = "".join(f"<li><a href='/{i}'>entry {i}</a></li>" for i in range(12))
COMMENT = "<p>" + "I read all of this and have a lot to say about it, at great length. " * 5 + "</p>"


def test_articles_in_several_layouts():
    pages = [
        f"<html><head><title>T</title><script>var a='</p><p>no</p>';</script></head><body><nav><ul>{MENU}</ul></nav>"
        f"<article>{BODY}</article><footer>&copy; owner</footer></body></html>",
        f"<body class='has-sidebar'><div id='header'><a>Site</a></div><div class='cookie-notice'>{COMMENT}</div><div><div>{BODY}</div>"
        f"</div><section class='comments'>{COMMENT}</section><div class=sidebar>{COMMENT}</div>",
        f"<div><ul>{MENU}</ul></div><div>{BODY}</div><div><a>imprint</a> <a>contact</a></div>",
        f"<form action='/'><header><h1>Site</h1></header><main>{BODY}<form><p>Write to us</p><input></form></main></form>",
        f"<table><tr><td><ul>{MENU}</ul><td>{BODY}</table>",
        f"<article><header>{BODY}</header><aside>{COMMENT}</aside></article><article class='comment'>{COMMENT}</article>",
    ]
    for page in pages:
        assert main_text(page).split("\n") == ARTICLE
        assert main_text(page.replace("</html>", "").replace("</body>", "")).split("\n") == ARTICLE


def test_odd_pages(spark):
    long = "word " * 50_000
    pages = [None, "", "  \n", "no markup at all", "<nav><a>only a menu</a></nav>", "<p>cut <b", "<div>" * 3000 + "deep", f"<article><p>{long}</article>",
             "<p>&lt;b&gt; &#x1F600; &unknown;</p>", "<p>twice</p>", "<p>twice</p>"]
    table = spark.createDataFrame([(i, page, "clash") for i, page in enumerate(pages)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert [found[i] for i in range(7)] == ["", "", "", "no markup at all", "", "cut", "deep"]
    assert found[7] == long.strip() and found[8] == "<b> \U0001F600 &unknown;" and found[9] == found[10] == "twice"
    assert extract_text(table.limit(0)).count() == 0
