"""All pages in this module, including the malformed ones, are synthetic test data."""

import html
import random
import re
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopscope.llm import queries
from hopscope.llm.html_text import extract_text, render
from tests.llm.support import has_same_rows, table
from tests.support.tables import read_stored_rows

VISIBLE_TAGS = "a b blockquote br caption dd div dl h1 li ol option p pre table tbody td th tr ul".split()


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<h1>Title</h1><p>one\n  two<p>th<b>re</b>e <i> four</i>",
            "Title\n\none two\n\nthree four",
        ),
        ("<div>a</div><div><div>b</div></div>c<br>d<br><br>e<br>", "a\nb\nc\nd\n\ne"),
        ("<p>a<div>b</div></p>c<hr>d", "a\n\nb\n\nc\n\nd"),
        ("<h1>a<h2>b</h1>c", "a\n\nb\n\nc"),
        ("<b>a<p>b</b>c</p></div>d", "a\n\nbc\n\nd"),
        ("a<pre>\n  b\r\n\n\t<b>c</b>  d\n</pre>e", "a\n\n  b\n\n\tc  d\n\ne"),
        (
            "<blockquote><p>a<p>b</blockquote><dl><dt>c<dd>d<dt>e</dl>",
            "  a\n\n  b\n\nc\n  d\ne",
        ),
        ("&lt;p&gt; &copy &#x41;&#0000000066;&nbsp;1 < 2 <3", "<p> © AB\u00a01 < 2 <3"),
        ("<a title='a > b' href=\"'\">x</a><!-- <p> --><!--><?php y ?>z<b", "xz"),
    ],
)
def test_spacing_and_implied_tags(page, text):
    assert render(page) == text


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>x</title><style>p{}</style><script>'</p><b>x'</SCRIPT >a b",
        "a <span hidden>x</span><input type=hidden value=x><template><p>x</template><noscript><p>x</noscript>b",
        "a <span style='color:red; DISPLAY : none !important'>x<b style='visibility:visible'>x</b></span>b",
        "a <span style=visibility:hidden>x<b style='visibility: visible'>b</b></span>",
        "<p hidden>x<p class=hidden title=hidden aria-hidden=true>a b",
        "<details>x<summary>a b</summary><p>x</details><dialog>x</dialog>",
        "<details open>a b</details><!-- x",
        "<a style='display:none'><div>x</a></div><p>a b</p>",
        "<b hidden><i><div>x<section>x</b>a </i>b",
        "<u style=visibility:hidden><div><s style=visibility:visible>a </s>x</u>b</div>",
        "<a hidden><div>x<a>a b",
        "<b hidden><table><td></b>x</table>x</b>a b",
        "a <script src=/js/>var x=1;</script><style/>x</style><svg><style/>b",
        "x<body style=visibility:hidden>x<b style=visibility:visible>a b</b>",
        "a <svg><defs/><title>x</title><text>b</text></svg><script>x",
    ],
)
def test_hidden_text_is_excluded(page):
    assert render(page) == "a b"


@pytest.mark.parametrize(
    "page", ["<body hidden>x", "<html style=display:none><p>x", "x<body><body hidden>"]
)
def test_hidden_body_renders_empty_text(page):
    assert render(page) == ""


def test_lists():
    page = "x<ol start=9><li>a<br>b<li>c<ul><li>d<li><p>e<p>f</ul><li hidden>g<li>h<li value=3>i</ol>y"
    assert (
        render(page)
        == "x\n\n9. a\n   b\n10. c\n    - d\n    - e\n\n      f\n11. h\n3. i\n\ny"
    )


def test_table_cells_are_aligned():
    page = (
        "<table><caption>Stock</caption>stray<th>Item<th>Count<th>Note"
        "<tr><td rowspan=2>中文<td>7<td>two<br>lines<tr><td><td>last"
        "<tbody><tr><td colspan=2>both<td><table><tr><td>in<td>ner</table></table>after"
    )
    assert render(page).split("\n") == [
        "Stock",
        "stray",
        "Item  Count  Note",
        "中文  7      two",
        "             lines",
        "             last",
        "both         in  ner",
        "",
        "after",
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
        ),
        max_size=40,
    )
)
def test_misnested_tags_do_not_drop_or_duplicate_text(tags):
    page = "".join(f"{tag}[{index}]" for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"\[(\d+)\]", render(page)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "part",
    ["<div>", "<b></i>", "<ul><li>", "<table><td>", "<td rowspan=99999>", "<tr><td>"],
)
def test_very_deep_and_very_wide_pages(part):
    text = render(
        "<table>" + f"{part}x " * 20_000 + "<p hidden>y</p>&#" + "9" * 9_000,
        most_padding=160,
    )
    assert text.count("x") == 20_000 and "y" not in text and len(text) < 200 * 20_000


class RandomPageGenerator:
    """Generates random markup and its expected rendered lines without using a parser."""

    HIDING = ("hidden", "style='display: none'", "style=visibility:hidden")

    def __init__(self, seed):
        self.draw = random.Random(seed)

    def some(self, factory, *args):
        return [factory(*args) for _ in range(self.draw.randint(1, 3))]

    def end(self, tag):
        return self.draw.choice(["", f"</{tag}>"])

    def word(self):
        word = "w" * self.draw.randint(1, 9)
        hidden = f"<span {self.draw.choice(self.HIDING)}>no<i>no</i></span>"
        return (
            self.draw.choice(
                [
                    word,
                    f"<b>{word}</b>",
                    hidden + word,
                    f"{word}<script>'</p>'</script>",
                ]
            ),
            word,
        )

    def blocks(self, depth):
        """Generate block elements that render with a blank line between them."""
        generators = (
            [self.paragraph, self.quote, self.table, self.listing]
            if depth
            else [self.paragraph]
        )
        blocks = self.some(lambda: self.draw.choice(generators)(depth - 1))
        hidden = f"<div {self.draw.choice(self.HIDING)}><ol><li>no</ol><table><td>no</table></div>"
        return (
            hidden.join(markup for markup, _ in blocks),
            [line for _, lines in blocks for line in ["", *lines]][1:],
        )

    def paragraph(self, _):
        lines = [list(zip(*words)) for words in self.some(self.some, self.word)]
        markup = "<br>".join("\n ".join(fragments) for fragments, _ in lines)
        return f"<p>{markup}{self.end('p')}", [" ".join(words) for _, words in lines]

    def quote(self, depth):
        markup, lines = self.blocks(depth)
        return f"<blockquote>{markup}</blockquote>", [
            f"  {line}".rstrip() for line in lines
        ]

    def listing(self, depth):
        items = self.some(
            self.draw.choice([self.paragraph, self.quote, self.table]), depth
        )
        lines = []
        for number, (_, (first, *rest)) in enumerate(items, start=9):
            lines += [
                f"{number}. {first}",
                *((" " * len(f"{number}. ") + line).rstrip() for line in rest),
            ]
        return (
            f"<ol start=9>{''.join('<li>' + markup + self.end('li') for markup, _ in items)}</ol>",
            lines,
        )

    def table(self, depth):
        rows = self.some(self.some, self.blocks, depth // 2)
        markup = ""
        lines = []
        columns = zip_longest(*rows, fillvalue=("", []))
        widths = [
            max(len(line) for _, cell_lines in column for line in cell_lines) + 2
            for column in columns
        ]
        for cells in rows:
            markup += (
                "<tr>"
                + "".join(
                    f"<td hidden>no<td>{cell_markup}{self.end('td')}"
                    for cell_markup, _ in cells
                )
                + self.end("tr")
            )
            for parts in zip_longest(
                *(cell_lines for _, cell_lines in cells), fillvalue=""
            ):
                lines.append("".join(map(str.ljust, parts, widths)).rstrip())
        return f"<table>{markup}</table>", lines


def test_random_pages_render_expected_lines():
    for markup, lines in (RandomPageGenerator(seed).blocks(3) for seed in range(200)):
        assert render(markup).split("\n") == lines


@pytest.mark.parametrize(
    "wrapper", ["<div>", "<b><div></b></div>", "<table><td>", "<span>"]
)
def test_layout_is_independent_of_nesting_depth(wrapper):
    page = RandomPageGenerator(1).blocks(3)[0] + "<pre> a\n\n  b</pre>"
    assert render(wrapper * 5_000 + page) == render(page)


def test_deep_lists_are_indented_and_wide_tables_are_aligned():
    assert render("<ul><li>x" * 2_000).split("\n") == [
        " " * 2 * level + "- x" for level in range(2_000)
    ]
    wide, narrow = render(
        "<table>" + f"<td>x{'-' * 99}" * 40 + "<tr>" + "<td>x" * 40
    ).split("\n")
    assert wide.replace("-", " ").rstrip() == narrow


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>word " * 50_000),
    ]
    pages = table(spark, "page_id long, html string, text string", rows)
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "\n\n".join(["word"] * 50_000)),
    ]
    assert (
        has_same_rows(extract_text(pages), expected)
        and extract_text(pages.limit(0)).isEmpty()
    )


def test_query_preserves_headings_and_strips_scripts(spark, sample_dir):
    texts = dict(queries.page_texts(spark, sample_dir).collect())
    for page in read_stored_rows(sample_dir, "pages"):
        text = " ".join(texts.pop(page["page_id"]).split())
        assert all(
            " ".join(html.unescape(title).split()) in text
            for title in re.findall("<h1>([^<]*)", page["html"])
        )
        assert not any(
            script in text
            for script in re.findall("<script>(.+?)</script>", page["html"])
        )
    assert not texts
