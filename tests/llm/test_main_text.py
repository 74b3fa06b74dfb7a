import time

from starwright.llm.main_text import extract_main_text, main_text

# Invented pages.
ARTICLE = "<p>The mill   stood by the river for two hundred years &amp; more, and nobody\nremembers who built it.</p><p>Its wheel turned <b>day</b> and night until the dam broke in spring.</p>"
TEXT = "The mill stood by the river for two hundred years & more, and nobody remembers who built it.\n\nIts wheel turned day and night until the dam broke in spring."
MENU = "<ul class='menu'><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul>"


def test_furniture_is_left_out():
    page = f"<html><head><title>t</title><script>var a = '<p>x</p>';</script></head><body><header><h1>Site</h1></header>{MENU}<div id='content'>{ARTICLE}</div><div class='sidebar'><p>Read more of this elsewhere today.</p></div><footer>Imprint</footer></body></html>"
    assert main_text(page) == TEXT


def test_headings_and_lists_inside_the_article_stay():
    page = f"<body><nav>{MENU}</nav><article><h1>The mill</h1>{ARTICLE}<ul><li>wheel<li>dam</ul><form><input>Search</form></article></body>"
    assert main_text(page) == f"The mill\n\n{TEXT}\n\nwheel\n\ndam"


def test_wrappers_named_like_furniture_keep_the_article():
    for wrapper in ("div class='has-sidebar'", "div id='content-with-related'", "form action='/'"):
        for tag in ("article", "div"):
            page = f"<body>{MENU}<{wrapper}><{tag}>{ARTICLE}</{tag}><div class='sidebar'>Read more.</div></{wrapper.split()[0]}><footer>Imprint</footer></body>"
            assert main_text(page) == TEXT, (wrapper, tag)


def test_sections_beside_the_densest_one_stay():
    section = "<section><p>Later the wheel was <i>sold</i> to a <b>museum</b>, where it turns <i>again</i> on Sundays and delights the children.</p></section>"
    page = f"<body>{MENU}<div><section>{ARTICLE}{ARTICLE}</section>{section}<ul><li><a href='/c'>Older</a><li><a href='/d'>Newer</a></ul></div></body>"
    assert main_text(page) == f"{TEXT}\n\n{TEXT}\n\nLater the wheel was sold to a museum, where it turns again on Sundays and delights the children."


def test_no_paragraph_is_lost_to_a_denser_one():
    rich = "<p>" + " ".join(f"<b>The mill number {k} of the valley</b> <i>stood by the long river</i>" for k in range(12)) + "</p>"
    rest = "<p>Short one.</p><p>Another short line with <a href='/m'>a link</a> in it.</p>"
    want = " ".join(f"The mill number {k} of the valley stood by the long river" for k in range(12)) + "\n\nShort one.\n\nAnother short line with a link in it."
    for tag in ("article", "div"):
        assert main_text(f"<body>{MENU}<{tag}>{rich}{rest}</{tag}></body>") == want


def test_untagged_page_keeps_title_and_closing_block():
    assert main_text(f"<body>{MENU}<h1>The mill</h1><div>{ARTICLE}{ARTICLE}</div><div>The end.</div></body>") == f"The mill\n\n{TEXT}\n\n{TEXT}\n\nThe end."


def test_deep_nesting_takes_linear_time():
    page = "<p><button>" + "<div>" * 100_000 + "<p>The text lies deep." + "</div>" * 100_000 + "</button><p>Above."
    began = time.perf_counter()
    main_text(page)
    main_text("<div>" * 100_000 + "<i>deep</i>" * 10)
    assert time.perf_counter() - began < 20


def test_density_selects_the_text_beside_a_tagged_teaser():
    teaser = "<article><a href='/t'>Ten more mills to see</a></article>"
    assert main_text(f"<body><main>{teaser}<div>{ARTICLE}</div></main></body>") == TEXT


def test_broken_markup_and_odd_rows(spark):
    pages = [None, "", "no markup at all", "<div><p>open &lt; and &#233; <b>bold", "<" * 5000, "<div>" * 3000 + "deep" + "</div>" * 3000, "<script>never closed"]
    df = spark.createDataFrame([(i, h, "x") for i, h in enumerate(pages)], "page_id long, html string, text string")
    out = {r["row"]["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert out[0] == out[1] == out[6] == ""
    assert (out[2], out[3], out[5]) == ("no markup at all", "open < and é bold", "deep")
    assert extract_main_text(df.limit(0)).count() == 0
