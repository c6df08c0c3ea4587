"""Tests for main text extraction from HTML pages. All sites and text are synthetic."""

import pytest

from linkdrift.llm.wrappers import extract_main_text, extract_texts
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support.tables import create_df, sort_rows, collect_sorted_rows

NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
NOTICE = generate_text(1, 90)

TEMPLATES = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>x = "</p>"</script></head><body>
        <header><h1>The Site</h1></header><nav><ul>{links}</ul></nav><div class="ad">{advert}</div>
        <article><header><h1>{title}</h1><p>{advert}</p></header>{paragraphs}<aside>{advert}</aside></article>
        <section id="comments"><article><p>{comment}</p></article></section><footer>{advert}</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu"><ul>{links}</ul></div>
        <div class="cookie-bar">{notice}</div><div class="post post-{number}"><h1>{title}</h1>
        <div class="entry">{paragraphs}<div class="sponsored">{advert}</div></div></div>
        <div class="comment-list"><p>{comment}</p><p>{comment}</p></div></div></form>""",
    "anonymous": """<div><div><ul>{links}</ul></div><div><p>{notice}</p><p>{notice} again</p></div>
        <div><h1>{title}</h1>{paragraphs}<p>Tell your friends about us.</p><div>All rights reserved</div></div>
        <div>{advert}</div><div><p>Imprint</p><p>Contact</p></div></div>""",
    "table": """<table><tr><td colspan=2>The Site<tr><td><ul>{links}</ul><p>{notice}<td><h1>{title}</h1>{paragraphs}
        <tr><td>{advert}<td>All rights reserved</table>""",
    "unmarked comments": """<article><h1>{title}</h1><div>{paragraphs}</div><div><h3>{number} replies</h3>
        <div><div>Reader {number}</div><p>{comment}</p></div><div><div>Guest</div><p>{advert}</p></div></div>""",
    "teasers and boxes": """<div class=c1><h1>The Site</h1></div><div class=c2><h2>{title}</h2><div class=c3>
        {paragraphs}<div><b>Paid</b><p>{advert} <a href=#>now</a></div><div>Tags: <a href=#>{advert}</a></div></div>
        <div class=c4><article><h3><a href=#>{advert}</a></h3>{comment}</article>
        <article><h3><a href=#>More</a></h3>{comment}</article></div></div>""",
    "rotating notice": """<div class=entry-header><h1>{title}</h1></div>
        <div class=entry>{paragraphs}<div>Tip number {parity} of the day</div></div>""",
}


def page(template, page_id):
    """Return the HTML of a generated page and its expected main text."""
    blocks = [
        generate_text(100 * page_id + index, 5 + 9 * min(index, 2))
        for index in range(2 + page_id % 4)
    ]
    html = TEMPLATES[template].format(
        number=page_id,
        parity=page_id % 2,
        title=blocks[0],
        paragraphs="".join(f"<p>{block}</p>\n" for block in blocks[1:]),
        links=NAV_LINKS,
        notice=NOTICE,
        advert=generate_text(-page_id - 0.5, 6, "bb"),
        comment=generate_text(-page_id - 0.5, 150, "cc"),
    )
    return html, "\n\n".join(blocks)


@pytest.mark.parametrize("template", TEMPLATES)
def test_removes_shared_boilerplate_and_keeps_article_text(template):
    htmls, texts = zip(*(page(template, page_id) for page_id in range(8)))
    assert tuple(extract_texts(htmls)) == texts


@pytest.mark.parametrize("template", ["semantic", "named"])
@pytest.mark.parametrize("copies", [1, 5])
def test_extracts_single_or_duplicated_page_from_markup_alone(template, copies):
    html, text = page(template, 3)
    assert extract_texts([html] * copies) == [text] * copies


def test_unmarked_boilerplate_is_not_detected_from_a_single_page():
    assert "Tell your friends" in extract_texts([page("anonymous", 3)[0]])[0]


def test_pages_align_despite_optional_elements_and_mixed_templates():
    htmls, texts = zip(
        *(
            page(template, page_id)
            for page_id in range(6)
            for template in ("anonymous", "table")
        )
    )
    htmls_with_banners = [
        html.replace("<div><div>", "<div><div>Breaking</div><div>", n % 3)
        for n, html in enumerate(htmls)
    ]
    assert tuple(extract_texts(htmls_with_banners)) == texts


def test_duplicated_article_is_not_treated_as_boilerplate():
    htmls, texts = zip(
        *(page("anonymous", page_id) for page_id in [*range(5), *[2] * 40])
    )
    assert tuple(extract_texts(htmls)) == texts


def build_wide_page(page_id, num_paragraphs, with_comments):
    """Return the HTML and main text of an article with paragraphs, short table cells and unmarked boilerplate."""
    title, *lines = (
        f"{generate_text(10_000 * page_id + index, 12)} {index}"
        for index in range(num_paragraphs + 1)
    )
    cells = [f"{page_id} kg", f"{page_id} m"]
    comments = "".join(
        f"<div><div>Guest {page_id}{n}</div><p>{generate_text(page_id + n, 20, 'cc')}</p></div>"
        for n in (0, 50)
    )
    html = f"""<article><h1>{title}</h1><div>Read on</div>{"".join(f"<div>{line}</div>" for line in lines)}
        <table><tr><td>{cells[0]}<td>{cells[1]}</table><div>All rights reserved</div>
        <section>{comments * with_comments}</section></article>"""
    return html, "\n\n".join([title, *lines, *cells])


@pytest.mark.parametrize("with_comments", [False, True])
@pytest.mark.parametrize(
    "widths",
    [
        [5] * 8,
        [5] * 7 + [40],
        [40, 5, 5, 70, 5, 40, 5, 200],
        [40] * 8,
        [5000, 4000, 5, 5, 6000],
    ],
    ids=str,
)
def test_removes_boilerplate_and_keeps_table_cells_regardless_of_article_length(
    widths, with_comments
):
    htmls, texts = zip(
        *(
            build_wide_page(page_id, width, with_comments)
            for page_id, width in enumerate(widths)
        )
    )
    assert [
        actual == expected for actual, expected in zip(extract_texts(htmls), texts)
    ] == [True] * len(widths)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;\n c<br>d</p><p> </p><p>e",
            "a&b <i> é😀 &amp; c d\n\ne",
        ),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a> stays</b></div><!-- <p>no</p> -->",
            "unbroken link stays",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><style>p{}</style><p style='display: none'>d<p>e",
            "a\n\ne",
        ),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>f</article>",
            "\n\n".join("abcdef"),
        ),
        (
            "<div class='post tag-social no-sidebar ad-free'><p>a<p>b</div><div class='sideBar'><p>c</div>",
            "a\n\nb",
        ),
        ("a<br>b<br>\n<br/>c", "a b\n\nc"),
        ("<![broken]>a<![if x]>b", "ab"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("<div>line</div>" * 20_000, "\n\n".join(["line"] * 20_000)),
    ],
    ids=lambda text: text[:12],
)
def test_extracts_text_from_edge_case_markup(html, text):
    assert extract_texts([html]) == [text]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_extracts_main_text_for_every_row_across_hosts(request, session):
    hosts = ["table"] * 90 + ["anonymous", "semantic", "named"] * 7
    rows = [
        (page_id, f"https://{host}.example/{page_id}", *page(host, page_id))
        for page_id, host in enumerate(hosts)
    ]
    long_text = generate_text(1, 100_000)
    rows += [
        rows[0],
        (None, None, None, ""),
        (-1, "no url", "", ""),
        (-2, None, f"<p>{long_text}", long_text),
    ]
    pages_df = create_df(
        request.getfixturevalue(session),
        "page_id long, url string, html string",
        [row[:3] for row in rows],
    )
    result_df = extract_main_text(with_conflicting_columns(pages_df), cohort_pages=30)
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
