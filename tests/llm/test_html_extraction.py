"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acuity.llm import queries
from acuity.llm.dom import read_page
from acuity.llm.html_extraction import extract_main_text
from acuity.llm.tree_matching import Node, match_trees
from acuity.llm.wrappers import (
    SlotStats,
    extract_article_text,
    build_outline,
    assign_slot_ids,
)
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.support import make_df, records

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS = "".join(f'<a href="/{n}">section {n}</a> ' for n in range(6))
ABOUT_TEXT = generate_text("about", 300)

# Only the first two layouts have reliable tags or class names. The rest need cross-page comparison to find the article.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>by {extra}
        </header>{body}<aside>{extra}</aside><form>Sign up</form></article><section id="comments"><article><p>{extra}
        </article></section></main><footer>{about}</footer>""",
    "classes": """<body class="has-sidebar"><div class="topMenu">{links}</div><div class="post"><h1>{title}</h1>
        <div class="text">{body}<div class="ad-slot">{extra}</div></div></div><div id=sidebar>{about}{extra}</div>""",
    "plain": """<div>{links}</div>{sometimes}<div><div><p>{about}</div><div><h1>{title}</h1>{body}<p>Thanks for reading.
        </div><div><p>{extra}<p>More</div></div><div>All rights reserved.</div>""",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{about}<tr><td>Printed for {extra}</table>",
    "threads": """<div class=a><h1>{title}</h1><div class=b>Print this page</div><div class=c>{body}</div></div>
        <div class=d>{remarks}</div>""",
    "numbered": "<div class=c1><h1>{title}</h1>{body}</div><div class=c2>{remarks}</div><div class=c3>{extra}</div>",
    "rows": "<div class=row>{links}</div><div class=row><h1>{title}</h1>{body}</div><div class=row>{extra}</div>",
    "remarks-in-main": "<main><div class=a><h1>{title}</h1>{body}</div><div class=b>{remarks}</div></main>",
    "flat": "<body><ul>{items}</ul><h1>{title}</h1>{body}<ul>{items}</ul><p>All rights reserved.",
    "form": "<form><div><h1>{title}</h1>{body}</div></form><div>All rights reserved.</div>",
    "beside-a-sidebar": '<div class="page sidebar-left"><h1>{title}</h1>{body}</div><div>All rights reserved.</div>',
}


def page(layout, number):
    """Return a synthetic page's HTML and its expected article text."""
    blocks = [
        generate_text(f"{number}-{i}", 6 if i == 0 else 25)
        for i in range(3 + number % 4)
    ]
    markup = LAYOUTS[layout].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        links=LINKS,
        items="".join(
            f"<li><a href=/{i}>{generate_text(f'{number}i{i}', 4)}</a>"
            for i in range(4)
        ),
        about=ABOUT_TEXT,
        extra=generate_text(f"extra{number}", 8),
        sometimes="<div>We are closed today.</div>" * (number % 2),
        remarks="".join(
            f"<div class=e><p>{generate_text(f'{number}r{i}', 15)}</div>"
            for i in range(number * 3 % 11)
        ),
    )
    return markup, "\n".join(blocks)


def extract_host_pages(*markups):
    """Extract the article text from one host's pages, computing slot statistics in pure Python."""
    pages = [*map(read_page, markups)]
    outlines = {repr(page): build_outline(page) for page in pages}
    pivot = min((outline.nodes for outline in outlines.values()), key=len, default=None)
    slot_ids = {
        key: assign_slot_ids(outline.nodes, pivot, 0)
        for key, outline in outlines.items()
    }
    containers_by_slot = defaultdict(list)
    for key, (nodes, sizes, headings) in outlines.items():
        for slot_id, node, n_chars in zip(slot_ids[key], nodes, sizes):
            containers_by_slot[slot_id] += (
                [(dict(zip(node.texts, n_chars)), headings)] if n_chars else []
            )

    def compute_slot_stats(containers):
        headings_by_text = {
            text: [headings for texts, headings in containers if text in texts]
            for text_sizes, _ in containers
            for text in text_sizes
        }
        constant_texts = {
            text
            for text in headings_by_text
            if len(headings_by_text[text]) >= max(3, 0.8 * len(containers))
        }
        n_varying_chars = sum(
            n
            for texts, _ in containers
            for text, n in texts.items()
            if text not in constant_texts
        )
        return SlotStats(
            len(containers),
            n_varying_chars / len(containers),
            constant_texts,
            {text for text in constant_texts if len({*headings_by_text[text]}) == 1},
        )

    slot_stats = {
        slot_id: compute_slot_stats(containers)
        for slot_id, containers in containers_by_slot.items()
        if len(containers) > 1
    }
    return [
        extract_article_text(
            page,
            {
                i: slot_stats[slot_id]
                for i, slot_id in enumerate(slot_ids[repr(page)])
                if slot_id in slot_stats
            },
        )
        for page in pages
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    markups, articles = zip(*(page(layout, number) for number in range(8)))
    assert extract_host_pages(*markups) == list(articles)


def test_single_page_host_retains_unlabeled_boilerplate():
    assert ABOUT_TEXT in extract_host_pages(page("table", 0)[0])[0]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a &amp;\n\tb&nbsp;&#233;&#x1F600; &lt;i&gt; </p>", "a & b é😀 <i>"),
        ("<P>un<B>clo</b>sed<p><b>bold<br>next<li>item", "unclosed\nbold\nnext\nitem"),
        (
            '<title>no</title><script>"</p>"</script><p title="a>b">x<!-- <p>no --> 1 < 2<style>p{}',
            "x 1 < 2",
        ),
        (
            "<p>one<span hidden>no</span><svg><path/><text>no</text></svg> <a href=/x/>two</a> three",
            "one two three",
        ),
        ("<form><nav>no</nav><main><p>kept</p></main></form>", "kept"),
        (
            "<article><h1>Same</h1><p>Same<section><p>a</section><section><p>b</section></article>",
            "Same\nSame\na\nb",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article>" + "<div>x</div>" * 5000, "\n".join("x" * 5000)),
        ("<nav>only a menu</nav>", ""),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};", "\ufffd A \ufffd"),
        (
            "<font>" * 500
            + "<nav>no</nav><div class=ad>no</div><p>kept<form>no</form><footer>no</footer>",
            "kept",
        ),
        (
            "<p>kept" + "<div>" * 3000 + "<aside>a sidebar that is longer</aside>",
            "kept",
        ),
    ],
    ids=range(12),
)
def test_parses_html_edge_cases(markup, text):
    assert extract_host_pages(markup) == [text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*'<>"=&xy ', *re.findall("<.*?>", "".join(LAYOUTS.values()))]
            )
        ),
        max_size=4,
    )
)
def test_parses_arbitrary_markup_without_error(pages):
    assert len(extract_host_pages(*map("".join, pages))) == len(pages)


def test_preserves_text_of_duplicates_revisions_and_shared_intros():
    markup, article = page("semantic", 3)
    assert extract_host_pages(*[markup] * 9) == [article] * 9
    versions = [
        markup.replace("<aside>", f"<p>update {n}</p><aside>") for n in range(9)
    ]
    assert extract_host_pages(*versions) == [f"{article}\nupdate {n}" for n in range(9)]
    shared_intro_pages = [
        f"<article><h1>Hello</h1><p>Dear reader<p>{generate_text(n, 30)}</article>"
        for n in range(3)
    ]
    assert extract_host_pages(*shared_intro_pages) == [
        f"Hello\nDear reader\n{generate_text(n, 30)}" for n in range(3)
    ]


@pytest.mark.parametrize(
    ("layout", "text"),
    [
        (
            "<article><h1>{0}</h1><section><h2>Aim</h2>{1}</section><div>Helpful?</div></article>",
            "{0}\nAim\n{1}",
        ),
        (
            "<article><h1>{0}</h1>{0}</article><div><article>{1}</article></div>",
            "{0}\n{0}",
        ),
        (
            "<main><div class=a>{1}</div><div class=b>{0}</div></main><div>{0}</div>",
            "{1}\n{0}",
        ),
        ("<div><p>{1}<table><tr><th>Key<td>1<td>{0}</table></div>", "{1}\nKey\n1\n{0}"),
        (
            "<form><div class=sidebar-left><h1>{0}</h1><p>{1}<div class=sidebar>{1}</div></div></form>",
            "{0}\n{1}",
        ),
        ("<header><h1>Site</h1></header><footer>{1}</footer>", ""),
        ("<div class=banner><h1>{0}</h1></div><div><h2>{0}</h2>{1}</div>", "{0}\n{1}"),
        (
            "<main><section><h1>{0}</h1>{1}</section><section>{0}</section></main>",
            "{0}\n{1}\n{0}",
        ),
        (
            "<article>{1}<ul>" + "<li><a>{0}</a>" * 3 + "</ul>{1}</article>",
            "{1}\n{0}\n{0}\n{0}\n{1}",
        ),
    ],
    ids=[
        "headings",
        "long-remark",
        "main",
        "table",
        "wrapped",
        "no-article",
        "banner",
        "sections",
        "inner-links",
    ],
)
def test_separates_article_content_from_boilerplate(layout, text):
    page_contents = [(generate_text(n, 5), generate_text(-n, 60)) for n in range(1, 9)]
    assert extract_host_pages(*(layout.format(*parts) for parts in page_contents)) == [
        text.format(*parts) for parts in page_contents
    ]


@pytest.mark.parametrize("n_pages", [1, 2, 7, 8, 64])
@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{0}</h1><section id=related-work>{1}</section><section id=social-impact>{2}</section></article>",
        '<article><h1>{0}</h1><div class="article-body ad-free"><p>{1}<p>{2}</div></article>',
        '<div class="entry share-enabled"><h2>{0}</h2><p>{1}<p>{2}</div>',
        "<form><nav>{1}</nav><h2>{0}</h2><p>{1}<p>{2}</form>",
        "<article><p>{0}<section><header><h2>{1}</h2></header>{2}</section></article>",
        '<article><h1>{0}</h1><pre><span class="hljs-comment">{1}</span></pre>{2}</article>',
        "<h1>{0}</h1><div class=lead>{1}</div><div class=ad>{1}</div><div class=rest>{2}</div>",
        '<div class="post sponsored"><h2>{0}</h2><p>{1}<p>{2}</div><div id=comments><h2>{0}</h2>{2} {2}</div>',
    ],
    ids=[
        "sections",
        "ad-free",
        "share-enabled",
        "form",
        "header",
        "code",
        "halves",
        "sponsored",
    ],
)
def test_preserves_full_article_for_any_host_size(layout, n_pages):
    page_contents = [
        (generate_text(n, 5), generate_text(f"a{n}", 30), generate_text(f"b{n}", 200))
        for n in range(n_pages)
    ]
    assert extract_host_pages(*(layout.format(*parts) for parts in page_contents)) == [
        *map("\n".join, page_contents)
    ]


@pytest.mark.parametrize("n_pages", [3, 7, 8, 64])
@pytest.mark.parametrize("n_notices", [7, 8, 100])
def test_removes_any_amount_of_repeated_boilerplate_across_host_sizes(
    n_pages, n_notices
):
    notices = "".join(f"<div>Notice {n}</div>" for n in range(n_notices))
    layout = f"<article><h1>{{}}</h1>{notices}<div><p>Subscribe<p>{{}}<p>{ABOUT_TEXT}</div></article>"
    page_contents = [
        (generate_text(n, 5), generate_text(f"a{n}", 12)) for n in range(n_pages)
    ]
    assert extract_host_pages(*(layout.format(*parts) for parts in page_contents)) == [
        *map("\n".join, page_contents)
    ]


def test_keeps_section_with_boilerplate_id_unless_repeated_across_pages():
    layout = "<article><h1>{0}</h1><p>{0}<section id={1}><h2>On {0}</h2><p>More {0}</section></article>"
    target_page, different_id_page, same_id_page = (
        layout.format(*parts)
        for parts in (("a", "advertising"), ("b", "history"), ("c", "advertising"))
    )
    assert (
        extract_host_pages(target_page, different_id_page)[0],
        extract_host_pages(target_page, same_id_page)[0],
    ) == ("a\na\nOn a\nMore a", "a\na")


def test_tree_matching_agrees_with_brute_force():
    rng = random.Random(0)

    def make_random_tree():
        nodes = (
            Node(
                rng.choice("aab"),
                rng.choice("xy"),
                rng.randrange(n),
                [rng.randrange(5)],
            )
            for n in range(1, 11)
        )
        return [Node("", "", 0, []), *nodes]

    def score_pair(i, j):
        return (
            1
            + 2 * (left[i].label == right[j].label)
            + 2 * bool({*left[i].texts} & {*right[j].texts})
        )

    def compute_max_weight(i, j):
        left_children, right_children = (
            [n for n in range(1, 11) if tree[n].parent == node]
            for tree, node in ((left, i), (right, j))
        )
        alignments = (
            (a, b)
            for n in range(len(left_children) + 1)
            for a in combinations(left_children, n)
            for b in combinations(right_children, n)
        )
        return (
            score_pair(i, j)
            + max(sum(map(compute_max_weight, a, b)) for a, b in alignments)
        ) * (left[i].kind == right[j].kind)

    for _ in range(300):
        left, right = make_random_tree(), make_random_tree()
        weight, pairs = match_trees(left, right)
        assert (
            weight
            == compute_max_weight(0, 0)
            == sum(score_pair(*pair) for pair in pairs)
        )
        assert all((left[i].parent, right[j].parent) in pairs for i, j in pairs)


def test_aligns_long_sibling_lists_on_matching_text():
    left, right = (
        [Node("div", "div", 0, [text]) for text in texts]
        for texts in (range(3000), range(-500, 2000))
    )
    assert {*match_trees(left, right)[1]} >= {
        (text, text + 500) for text in range(1, 2000)
    }


def test_extracts_every_layout_across_partitions(spark):
    cases = [
        (0, f"http://{layout}.example/{n}", *page(layout, n))
        for layout in LAYOUTS
        for n in range(8)
    ]
    rows = collect_by_id(
        extract_main_text(
            make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases]).repartition(7)
        ),
        "url",
    )
    assert {url: row["text"] for url, row in rows.items()} == {
        url: text for _, url, _, text in cases
    }


def test_handles_skewed_host_edge_case_rows_and_empty_input(spark):
    cases = [
        (n, f"https://{'www.' * (n % 2)}hot.example/{n}", *page("plain", n))
        for n in range(150)
    ]
    cases += [
        (200 + n, f"http://Small.example:80/{n}", *page("table", n)) for n in range(3)
    ]
    cases += [
        cases[0],
        (None, None, *page("semantic", 1)),
        (300, "no url", *page("classes", 2)),
        (301, None, None, ""),
    ]
    cases += [
        (
            302,
            "http://big.example",
            f"<p>{generate_text(0, 300_000)}",
            generate_text(0, 300_000),
        )
    ]
    for n in (310, 311):
        cases += [
            (
                n,
                "http://two.example",
                f"<article><h1>{n}</h1>Shared by chance",
                f"{n}\nShared by chance",
            )
        ]
    cases += [(303, "http://x.example", "", "")]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases]).repartition(3)
    )
    rows = records(extract_main_text(pages))
    assert sorted(repr(tuple(row.values())) for row in rows) == sorted(
        repr((*case[:2], case[3])) for case in cases
    )
    assert not records(extract_main_text(make_df(spark, PAGES_SCHEMA, [])))


def test_page_texts_query_matches_article_elements(spark, tables):
    rows = collect_by_id(queries.page_texts(spark, tables), "page_id")
    for source in pq.read_table(f"{tables}/pages.parquet").to_pylist():
        parts = re.split(
            "<.*?>", re.search("(?s)<article>.*</article>", source["html"])[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert (
            rows[source["page_id"]]["text"],
            rows[source["page_id"]]["n_chars"],
        ) == (text, len(text))
