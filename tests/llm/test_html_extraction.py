from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.html_extraction import longest_common_subsequence, extract_main_text
from starload.llm.html_lines import text_lines
from tests.llm.corpus import with_conflicting_columns, prose, table

PAGES_SCHEMA = "page_id long, url string, html string"
LETTER_LISTS = st.lists(st.sampled_from("abcd"), max_size=14)


def make_unstructured_site(host: str, num_pages: int) -> list[tuple[str, str, str]]:
    """Generate (URL, HTML, main text) tuples for pages with no boilerplate hints in the markup."""
    rng = Random(host)
    header, notice, footer = (prose(rng, 30) for _ in range(3))
    pages = []
    for i in range(num_pages):
        section = ("news", "sport")[i % 2]
        body = [prose(rng, rng.randint(3, 40)) for _ in range(3)]
        blocks = [header, f"All about {section}", body[0], notice, *body[1:], footer]
        html = "".join(f"<div>{block}</div>" for block in blocks)
        pages.append((f"https://{host}/{section}/{i}", html, " ".join(body)))
    return pages


@given(LETTER_LISTS, LETTER_LISTS)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1)]
    for left_item in left:
        lcs_lengths.append([0])
        for j, right_item in enumerate(right):
            lcs_lengths[-1].append(
                max(
                    lcs_lengths[-2][j + 1],
                    lcs_lengths[-1][j],
                    lcs_lengths[-2][j] + (left_item == right_item),
                )
            )
    indices = sorted(longest_common_subsequence(left, right))
    right_iter = iter(right)
    assert len(indices) == lcs_lengths[-1][-1]
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    "html, lines",
    [
        ("<p>a <b>b</b>c &amp;lt; &#233;\n\t d<br>e<p>f", ["a bc &lt; é d", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<nav><ul><li>a<li>b</ul></nav><header>h</header><p>x<footer>f", ["x"]),
        (
            '<p>x <span class="ad">buy</span> y</p><div id="userComments"><p>hm</div>',
            ["x", "y"],
        ),
        (
            '<form class="with-sidebar"><h1>t</h1><p>x</p><form>mail</form></form>',
            ["t", "x"],
        ),
        ("<article><p>x</p><article>reply</article></article></div><p hidden>y", ["x"]),
        (
            "<table><tr><td>a<td class=menu>m<tr><td>b</table><script>never ends",
            ["a", "b"],
        ),
        ('<nav><a href="/">m</a><h1>t</h1><p>x</body>', ["m", "t", "x"]),
        ("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
    ],
    ids=range(9),
)
def test_extracts_lines_from_malformed_html(html, lines):
    assert [line.text for line in text_lines(html) if not line.hint] == lines


def test_diffing_removes_boilerplate_regardless_of_partitioning(spark, settings):
    pages = make_unstructured_site("hot.example.com", 90) + make_unstructured_site(
        "small.example.org", 4
    )
    pages += [(f"{url}?ref=copy", html, text) for url, html, text in pages[:20:3]]
    pages_df = table(
        spark,
        [(page_id, *page[:2]) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    results = []
    for num_partitions in (1, 37):
        settings("spark.sql.shuffle.partitions", num_partitions)
        results.append(sorted(extract_main_text(pages_df).collect()))
    assert results[0] == results[1]
    assert [row.text for row in results[0]] == [text for *_, text in pages]
    assert {row.n_shared_lines for row in results[0]} == {4}


@pytest.mark.parametrize("menu_lines", [0, 400])
def test_long_runs_of_duplicates_are_diffed_against_distinct_page(
    spark, settings, menu_lines
):
    menu, pages = "".join(f"<div>Topic {i}</div>" for i in range(menu_lines)), []
    for host, suffix in (
        ("query.example.com", "?ref="),
        ("path.example.com", "/visit/"),
    ):
        site_pages = make_unstructured_site(host, 10)
        (url, html, text), (neighbor_url, neighbor_html, neighbor_text) = site_pages[
            4:6
        ]
        pages += site_pages
        for i in range(50):
            timestamp = f"Served at 12:{i:02}"
            near_duplicate = (
                f"{neighbor_html}<div>{timestamp}</div>",
                f"{neighbor_text} {timestamp}",
            )
            pages += [
                (f"{url}{suffix}{i}", html, text),
                (f"{neighbor_url}{suffix}{i}", *near_duplicate),
            ]
    pages_df = table(
        spark,
        [(page_id, url, menu + html) for page_id, (url, html, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    results = []
    for num_partitions in (1, 37):
        settings("spark.sql.shuffle.partitions", num_partitions)
        results.append(sorted(extract_main_text(pages_df).collect()))
    assert results[0] == results[1]
    assert (
        sum(row.text != text for row, (*_, text) in zip(results[0], pages, strict=True))
        == 0
    )


def test_detects_duplicates_among_short_articles_with_long_template(spark):
    rng = Random(0)
    template = prose(rng, 300)
    articles = [prose(rng, 12) for _ in range(3)]
    texts = [
        (0, articles[0]),
        *((1, f"{articles[1]}<br>Seen {i}") for i in range(50)),
        (2, articles[2]),
    ]
    rows = [
        (
            page_id,
            f"http://example.com/note?id={article_id}&ref={page_id}",
            f"{template}<br>{text}",
        )
        for page_id, (article_id, text) in enumerate(texts)
    ]
    actual = sorted(extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect())
    assert [row.text for row in actual] == [
        text.replace("<br>", " ") for _, text in texts
    ]


def test_keeps_shared_article_text_and_removes_dynamic_boilerplate(spark):
    layouts = {
        "marked": "<div>Offer {n}</div><article><h1>Title {n}</h1><p>Quoted in both.</p>"
        "<div>Follow us</div><p>Own words of page {n}.</p></article><article>Next {n}</article>",
        "nested": "<div><h1>Site</h1><a>Link {n}</a></div><div><div><h1>Title {n}</h1>"
        "<p>Quoted in both. Own words of page {n}.</p></div><div>Reader {n}: nice</div></div>",
    }
    rows = [
        (page_id, f"http://{host}.example.com/{page_id}", html.format(n=page_id))
        for host, html in layouts.items()
        for page_id in range(2)
    ]
    for row in extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect():
        assert (
            row.text
            == f"Title {row.page_id} Quoted in both. Own words of page {row.page_id}."
        )
        assert row.partner_id == 1 - row.page_id


def test_keeps_all_sections_without_article_element(spark):
    first = "<h1>Title</h1><p>The first half.</p>"
    second = "<p>The other half.</p>"
    sections = f"<section>{first}</section><section>{second}</section>"
    layouts = [
        f"<main>{sections}</main><div>Reader: nice</div>",
        f"<main><div>{first}</div><div>{second}</div></main>",
        f"<div>{sections}<section id=comments>Hm</section></div><div>Reader: nice</div>",
        f"<div>{sections}</div><div><section>Elsewhere</section></div>",
    ]
    pages_df = table(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(layouts)],
        PAGES_SCHEMA,
    )
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["Title The first half. The other half."] * len(layouts)


def test_keeps_article_text_despite_short_blocks_and_boilerplate_keywords(spark):
    first, second, third = paragraphs = [
        prose(Random(seed), num_words) for seed, num_words in enumerate((31, 9, 46))
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    layouts = [
        f"<div><h1>T</h1><p>{first}</p></div><div><p>{second}</p></div><div><p>{third}</p></div>",
        f"<div><h1>T</h1>{first}</div><div>{second}</div><div>{third}</div>",
        "<h1>T</h1>"
        + "".join(f"<article><p>{paragraph}</p></article>" for paragraph in paragraphs),
        f'<article class="post category-social-media"><h2>T</h2>{body}</article><p class=ad>Buy',
        f'<article class="social-history"><h2>T</h2>{body}</article>',
        f"<form><nav>Home</nav><article><h2>T</h2>{body}</article></form>",
        f"<form><h2>T</h2>{body}</form>",
        f'<h1>T</h1><div class="post-body has-comments">{body}</div><p class=comment-body>Hm',
        f'<article><h1>T</h1><p>{first}<section id="related-work"><p>{second}<p>{third}</section>'
        '<div class="related-posts"><p>More</div><div class="share-this">Mail</div></article>',
    ]
    pages_df = table(
        spark,
        [(page_id, None, html) for page_id, html in enumerate(layouts)],
        PAGES_SCHEMA,
    )
    texts = [row.text for row in sorted(extract_main_text(pages_df).collect())]
    assert texts == [" ".join(["T", *paragraphs])] * len(layouts)


def test_keeps_article_text_in_duplicates_with_long_dynamic_ads(spark):
    rng = Random(5)
    pages = make_unstructured_site("example.com", 6)
    url, html, text = max(pages, key=lambda page: len(page[2]))
    for i in range(30):
        ad_text = prose(rng, 80)[:300].strip()
        pages.append(
            (f"{url}/via/{i}", f"{html}<div>{ad_text}</div>", f"{text} {ad_text}")
        )
    pages_df = table(
        spark,
        [(page_id, *page[:2]) for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == [
        page[2] for page in pages
    ]


def test_page_pairing_and_line_removal_match_reference(spark):
    rng = Random(6)
    template = [f"block {i}" for i in range(12)]
    paths = [f"/{section}/{i}" for section in "abcdefgh" for i in range(2)]
    lines_by_path = {
        path: [rng.choice([line] * 3 + [prose(rng, 20)]) for line in template]
        + [template[0], prose(rng, 40)]
        for path in paths
    }
    rows = [
        (
            page_id,
            f"http://example.com{path}",
            "<nav>Home</nav>" + "<br>".join(lines_by_path[path]),
        )
        for page_id, path in enumerate(paths)
    ]
    for row in extract_main_text(table(spark, rows, PAGES_SCHEMA)).collect():
        path = paths[row.page_id]
        partner_path = max(
            set(paths) - {path}, key=lambda other: len(commonprefix([path, other]))
        )
        unique_lines = [
            line
            for line, other in zip(lines_by_path[path], lines_by_path[partner_path])
            if line != other
        ]
        assert row[2:] == (
            " ".join(unique_lines),
            paths.index(partner_path),
            15 - len(unique_lines),
            0,
        )


def test_returns_one_row_per_edge_case_input(spark):
    shared_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>same</p><p>one</p>", "same one"),
        (2, None, "<p>same</p><p>two</p>", "same two"),
        (3, "http://a.example.com/", None, ""),
        (None, "not a url", "", ""),
        *[(4, "http://b.example.com/", "plain", "plain")] * 20,
        (5, "http://c.example.com/1", "<br>".join([*shared_lines, "first"]), "first"),
        (6, "HTTP://C.example.com/2", "<br>".join(["second", *shared_lines]), "second"),
    ]
    actual = extract_main_text(
        with_conflicting_columns(table(spark, [row[:3] for row in rows], PAGES_SCHEMA))
    ).collect()
    expected = [(page_id, url, text) for page_id, url, _, text in rows]
    assert sorted((row[:3] for row in actual), key=repr) == sorted(expected, key=repr)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
