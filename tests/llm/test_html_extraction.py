"""Test wrapper inference and main text extraction on synthetic sites with and without semantic markup."""

from __future__ import annotations

import random
import re
from functools import reduce

import pytest

from ordermill.llm.html_extraction import extract_main_text, infer_wrappers
from ordermill.llm.html_tokens import BLOCK, CLOSE, OPEN, tokens
from ordermill.llm.wrappers import (
    Term,
    to_regex,
    collapse_repeats,
    from_json,
    generalise,
)
from tests.llm.corpus import PAGE_SCHEMA, text, with_conflicting_columns
from tests.support import to_multiset, make_df, largest_partition_share

MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n} of the site</a>" for n in range(7))
    + "</ul>"
)
NOTICE = (
    "We are required to tell you the following, at great length and on every page. " * 9
)

LAYOUTS = {
    "semantic": """<html><head><title>{other}</title><script>var a = "<p>no</p>";</script><style>p {{}}</style></head>
        <body class=has-sidebar><header><h1>The Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}
        <div class="ad-slot">{other}</div><form><label>{other}</label></form></article>
        <section id=comments><article><p>{other}</article></section></main><aside>{other}</aside><footer>{other}""",
    "classes": """<form id=page><div class=topNav>{menu}</div><div class="cookie-banner">{notice}</div>
        <div role=main><div class=story><h1>{title}</h1><div class=story-text>{body}</div></div>
        <div class=related-posts><p>{other}</div></div><div id=sidebar><p>{other}</div></form>""",
    "nameless": """<div>{menu}</div><div><p>{notice}</div><div><h1>{title}</h1>{body}<div>Share this story</div>{menu}
        </div><div>{comments}</div><div><p>{notice}</div>""",
    "tables": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><font>{notice}</font></table>""",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    rng = random.Random(seed)
    blocks = [
        text(100 * seed + index, rng.randint(15, 40))
        for index in range(rng.randint(2, 9))
    ]
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    body = f"<p>{blocks[1]}</p>" + "".join(
        rng.choice(block_templates).format(block) for block in blocks[2:]
    )
    comments = "".join(
        f"<div><h5>reader</h5><p>{text(-10 * seed - index, 30)}</div>"
        for index in range(seed % 4)
    )
    boilerplate = {
        "menu": MENU,
        "notice": NOTICE,
        "other": text(-seed, 200),
        "comments": comments,
    }
    return LAYOUTS[layout].format(title=blocks[0], body=body, **boilerplate), " ".join(
        blocks
    )


SITES = {
    f"https://{layout}.example/{seed}": make_page(layout, seed)
    for layout in LAYOUTS
    for seed in range(1, 41)
}


@pytest.fixture(scope="module")
def sites(shuffling_spark):
    rows = [
        (page_id, url, html) for page_id, (url, (html, _)) in enumerate(SITES.items())
    ]
    return make_df(shuffling_spark, PAGE_SCHEMA, rows)


def test_extracts_exact_main_text_for_every_layout(sites):
    expected = [(url, main_text) for url, (_, main_text) in SITES.items()]
    assert dict(extract_main_text(sites).select("url", "text").collect()) == dict(
        expected
    )


def test_stored_wrapper_handles_unseen_pages_where_markup_heuristics_fail(
    shuffling_spark, sites
):
    wrappers = infer_wrappers(sites)
    assert to_multiset(infer_wrappers(sites.repartition(3))) == to_multiset(wrappers)
    html, main_text = make_page("nameless", 99)
    urls = ["HTTP://me@Nameless.example:80/new", "http://other.example"]
    pages = make_df(
        shuffling_spark,
        PAGE_SCHEMA,
        [(page_id, url, html) for page_id, url in enumerate(urls)],
    )
    known_host_row, unknown_host_row = sorted(
        extract_main_text(pages, wrappers).collect()
    )
    assert known_host_row.text == main_text != unknown_host_row.text


def test_hot_host_is_fully_counted_and_extracted_without_skew(rigid_spark):
    rows = [
        (
            page_id,
            f"//{page_id % 3 and page_id % 50}.example/{page_id}",
            f"<p>{page_id}",
        )
        for page_id in range(3000)
    ]
    pages = make_df(rigid_spark, PAGE_SCHEMA, rows).coalesce(1)
    wrappers = infer_wrappers(pages).collect()
    assert (
        sum(
            term.slot.n_texts
            for row in wrappers
            for term in from_json(row.wrapper).walk()
            if term.slot
        )
        == 3000
    )
    extracted_df = extract_main_text(
        pages, make_df(rigid_spark, "host string, wrapper string", wrappers)
    )
    assert largest_partition_share(extracted_df) < 0.1


def test_mismatches_become_slots_optional_parts_and_repeated_groups(spark):
    html_pages = [
        "<h1>Books</h1><h2>Ann</h2><dl><dt>a<dd>1</dl>",
        "<h1>Books</h1><h2>Bo</h2><pre>new</pre><dl><dt>b<dd>2<dt>c<dd>3</dl>",
    ]
    [(host, wrapper)] = infer_wrappers(
        make_df(spark, PAGE_SCHEMA, [(0, "//a.example", html) for html in html_pages])
    ).collect()
    assert (host, to_regex(from_json(wrapper))) == (
        "a.example",
        "<#page><h1>#literal</><h2>#text</>(<pre>#literal</>)?<dl>((<dt>#text</>)?(<dd>#text</>)?)+</></>",
    )


@pytest.mark.parametrize("seed", range(5))
def test_inferred_wrapper_matches_every_input_sample(seed):
    rng = random.Random(seed)
    for _ in range(200):
        samples = [
            rng.choices("abcdp", k=rng.randrange(7)) for _ in range(rng.randint(1, 4))
        ]
        patterns = [
            Term("x", collapse_repeats([Term(label) for label in sample]))
            for sample in samples
        ]
        wrapper = to_regex(
            reduce(lambda acc, pattern: generalise([acc, pattern]), patterns)
        )
        for sample in samples:
            assert re.fullmatch(
                wrapper, "<x>" + "".join(f"<{label}></>" for label in sample) + "</>"
            )


def test_malformed_html_yields_balanced_token_stream():
    rng = random.Random(0)
    fragments = "<p> </p> <div> </div> <li> <td> <tr> </table> <a </a> < > ' \" = <!-- --> <script> </script> x &".split()
    for size in range(400):
        depth = 0
        for kind, value in tokens("".join(rng.choices(fragments, k=size))):
            depth += (kind == OPEN) - (kind == CLOSE)
            assert depth >= 0 and (kind != BLOCK or value.text)
        assert depth == 0


def test_handles_edge_case_pages(spark):
    paragraphs = [f"paragraph {index}" for index in range(20_000)]
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav><footer>end</footer><script>x": "",
        "just text, 1 < 2": "just text, 1 < 2",
        "<P title='a>b'>un<b>br</b>oken<!-- x -->&amp;&lt;p&gt;&#x1F600;<br>\n\t a&nbsp;b": "unbroken&<p>😀 a b",
        "<article><h1>same</h1><p>same<p>same</article><p>outside": "same same same",
        "<article><h1>one</h1></article><article><h1>two</h1></article>": "one",
        "<article><h1>copied</h1><p>on<p>every<p>page<p>here</article>": "copied on every page here",
        "<div>" * 5000 + "deep": "deep",
        "<p>" + "<p>".join(paragraphs): " ".join(paragraphs),
        "<p>cut" + "<a b='" * 50_000: "cut",
    }
    rows = [
        (page_id, url, html)
        for page_id, html in enumerate(cases)
        for url in [None, *[f"//{page_id}.example"] * 3]
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_df(spark, PAGE_SCHEMA, [*rows, (None, "no host", "x")])
        )
    )
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(
        [*enumerate(cases.values())] * 4 + [(None, "x")]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).collect() == []


def with_unique_menu(html: str, seed: int, n_elements: int) -> str:
    """Append a navigation menu whose tag names are unique to the seed."""
    return (
        html
        + "<nav>"
        + "".join(f"<x{seed}-{n}>link</x{seed}-{n}>" for n in range(n_elements))
        + "</nav>"
    )


def test_covers_every_layout_when_host_exceeds_wrapper_size_limit(shuffling_spark):
    menu_sizes_by_host = {
        "many": [150] * 30 + [0] * 10,
        "huge": [2100] * 6,
        "small": [0] * 6,
    }
    rows, expected = [], {}
    for host, menu_sizes in menu_sizes_by_host.items():
        for seed, n_elements in enumerate(menu_sizes, 1):
            html, expected[f"//{host}/{seed}"] = make_page("nameless", seed)
            rows.append(
                (seed, f"//{host}/{seed}", with_unique_menu(html, seed, n_elements))
            )
    pages = make_df(shuffling_spark, PAGE_SCHEMA, rows)
    assert to_multiset(extract_main_text(pages).select("url", "text")) == to_multiset(
        expected.items()
    )

    wrappers = infer_wrappers(pages).collect()
    assert to_multiset(infer_wrappers(pages.repartition(3))) == to_multiset(wrappers)
    n_terms = [
        len(list(from_json(row.wrapper).walk()))
        for row in wrappers
        if row.host == "many"
    ]
    assert max(n_terms) <= 4000 < sum(n_terms)
    html, main_text = make_page("nameless", 99)
    unseen_pages = make_df(
        shuffling_spark,
        PAGE_SCHEMA,
        [
            (0, f"//{host}/new", with_unique_menu(html, 99, 5))
            for host in menu_sizes_by_host
        ],
    )
    extracted_df = extract_main_text(
        unseen_pages, make_df(shuffling_spark, "host string, wrapper string", wrappers)
    )
    assert [row.text for row in extracted_df.collect()] == [main_text] * 3


def test_removes_boilerplate_at_any_nesting_depth(spark):
    boilerplate = "<nav>menu</nav><div class=ad><div><p>buy</div></div><form>send</form><footer>end</footer>"
    article = f"<article><header><h1>one</h1></header>{boilerplate}<p>two</article>"
    html_pages = []
    for depth in (3, 62, 63, 64, 65, 125, 126, 127, 128, 129, 3000):
        html_pages += [
            "<div>" * depth + inner
            for inner in (f"<p>one</p>{boilerplate}<p>two", f"<form>{article}</form>")
        ]
        html_pages += [
            "<form>" * depth + article,
            "<form><main>" * depth + article,
            "<p>one two" + "<aside>no" * depth,
        ]
    extracted_df = extract_main_text(
        make_df(
            spark,
            PAGE_SCHEMA,
            [(page_id, None, html) for page_id, html in enumerate(html_pages)],
        )
    )
    assert dict(extracted_df.select("page_id", "text").collect()) == dict.fromkeys(
        range(len(html_pages)), "one two"
    )
