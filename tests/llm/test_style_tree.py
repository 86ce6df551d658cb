"""Tests for main text extraction from synthetic pages in several layouts."""

import pytest
from pyspark.sql import functions as F

from shelfmill.llm import dom
from shelfmill.llm.files import Inboxes
from shelfmill.llm.style_tree import extract_main_text
from tests.llm.support import corpus, generate_text
from tests.support import as_dict

MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1></header><nav>{MENU}</nav><div class=cookie-notice>We use cookies.</div>
        <main><article><header><h1>{{title}}</h1></header><p>{{first}}<div class="ad-slot">{{advert}}</div><p>{{second}}
        </article><section id=comments><article><p>{{comment}}</article></section></main><aside>{{advert}}</aside>
        <form><label>Mail</label><input><button>Send</button></form><footer>All rights reserved.</footer>""",
    "named": f"""<body class=has-sidebar><div id=topMenu>{MENU}</div><div class="page sidebar-left"><div class=story>
        <h1>{{title}}</h1><p>{{first}}</p><p>{{second}}</p></div><div class=user_comments>{{comment}}</div></div>""",
    "unmarked": f"""<div class=k>{MENU}</div><div class=m><h2>{{title}}</h2><p>{{first}}</p><div class=q>Tell a friend!
        </div><p>{{second}}</p></div><div class=r>{{advert}}</div><div class=z>{generate_text(0, 150)}</div>""",
    "discussed": """<div><h1>{title}</h1><p>{first}</p><p>{second}</p></div><h3>{advert}</h3><div>"""
    + "<div><b>{advert}</b><p>{comment}</p></div>" * 5,
    "table": f"""<table><tr><td>Welcome to the site<tr><td>{MENU}<td><b>{{title}}</b><br>{{first}}<br><br>{{second}}
        <tr><td>Copyright by the site</table>""",
}


def page(layout, seed, advert_seed=0):
    parts = {
        "title": generate_text(seed, 4),
        "first": generate_text(seed + 0.1, 60),
        "second": generate_text(seed + 0.2, 9),
    }
    html = LAYOUTS[layout].format(
        **parts,
        advert=generate_text(f"{seed} {advert_seed}", 6),
        comment=generate_text(seed + 0.4, 30),
    )
    return html, " ".join(parts.values())


# Maps each case to its pages as (url, html, expected text).
CASES = {
    **{
        name: [(f"https://{name}.example/{n}", *page(name, n)) for n in range(8)]
        for name in LAYOUTS
    },
    "alone": [
        ("http://alone.example", *page("semantic", 1)),
        (None, *page("named", 1)),
        ("?", *page("named", 1)),
    ],
    "copies": [
        (f"http://copies.example/{n}", *page("semantic", 1, n // 2)) for n in range(8)
    ],
    "wrapped": [
        (None, "<form><label>Find</label><article>Short.</article></form>", "Short."),
        (None, "<div id=header><h1>The name of the site</h1></div><p>Short.", "Short."),
    ],
    "short_lines": [
        (
            None,
            "<div><h1>A long headline</h1></div>" + "<p>ab" * 9,
            "A long headline" + " ab" * 9,
        )
    ],
    "only_template": [
        (
            "https://UNMARKED.example:8080/",
            f"<div class=z>{generate_text(0, 150)}</div>",
            "",
        )
    ],
    "empty": [
        ("http://a.example", None, ""),
        ("http://a.example", "", ""),
        (None, "<nav>Home</nav>", ""),
    ],
    "long_and_deep": [
        (
            "http://long.example",
            "<div>" * 3_000 + generate_text(0, 100_000),
            generate_text(0, 100_000),
        )
    ],
}
PAGES = [(case, *entry) for case, entries in CASES.items() for entry in entries]


def extract_page_texts(spark, pages):
    urls, htmls = (dict(enumerate(column)) for column in list(zip(*pages))[1:3])
    return as_dict(
        extract_main_text(corpus(spark, htmls, source=urls), url_column="source"),
        "doc_id",
        "text",
    )


@pytest.fixture(scope="module")
def extracted(spark):
    return extract_page_texts(spark, PAGES)


@pytest.mark.parametrize("case", CASES)
def test_extracts_only_article_text(extracted, case):
    assert len(extracted) == len(PAGES)
    assert [extracted[n] for n, entry in enumerate(PAGES) if entry[0] == case] == [
        text for *_, text in CASES[case]
    ]


def test_extracts_text_when_nodes_are_in_another_partition(spark, monkeypatch):
    original_deliver = Inboxes.deliver
    monkeypatch.setattr(
        Inboxes,
        "deliver",
        lambda df: original_deliver(df.withColumn("address", F.col("address") + 1)),
    )
    pages = [entry for entry in PAGES if entry[0] == "unmarked"]
    assert extract_page_texts(spark, pages) == {
        n: entry[-1] for n, entry in enumerate(pages)
    }


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        (
            "<p>a<b>b</b> &amp;lt; &#x41;&eacute;\n&nbsp;c<br>d<p>e",
            ["ab &lt; Aé c d", "e"],
        ),
        (
            "<title>t</title><SCRIPT>x = '</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<p title='a > b' data-x=\"<p>\">1 < 2 <3</p></div>b<p", ["1 < 2 <3", "b"]),
        ("<div>a<p>b</div>c<!-- never closed", ["a", "b", "c"]),
        (f"a&#{'9' * 5_000};", ["a�"]),
    ],
)
def test_parses_html_like_a_browser(html, runs):
    assert [text for _, text, _ in dom.parse(html).runs] == runs


def test_flags_hidden_and_ad_inline_elements_as_boilerplate():
    runs = dom.parse(
        "<p>a<span class=ad>b<span>c</span>d</span>e<i hidden>f</i><u style='display: none'>g</u>"
    ).runs
    assert [text for element, text, _ in runs if not element.is_furniture] == ["a", "e"]
