"""The sites, articles and reader comments in these tests are synthetic."""

import html
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termgrid.llm import article_slots, html_extraction, queries, wrappers
from termgrid.llm.steps import stored
from termgrid.session import configured
from tests.builders import read_rows
from tests.llm.samples import generate_text, table, with_conflicting_columns

# Layouts range from fully semantic markup to none. The later ones need page alignment to identify the article.
LAYOUTS = {
    "semantic": """<header><h1>The Daily Example</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{advert}</aside>{rest}<footer>Share this</footer></article><section id=comments>{comments}
        </section></main><form><label>Mail</label><button>Go</button></form><footer>&copy; Example</footer>""",
    "classes": """<div class="wrap has-sidebar"><div class=topMenu>{menu}</div><div class=cookie-bar>Cookies!</div>
        <div class=post><h1>{title}</h1><div class=text>{body}</div><div class=ad>{advert}</div><div class=text>{rest}
        </div></div><div class=comments>{comments}</div><div id=sidebar><p>{teaser}</p></div></div>""",
    "opaque": """<div class=k1>{menu}</div><div class=k2><p>This site stores small files on your device, and by reading
        on you agree to that and to many other things.</p></div><div class=k3><div class=k4><h1>{title}</h1>{body}
        <div class=k5>{advert}</div>{rest}<p>Thank you for reading</p></div><div class=k6><h3>Have your say</h3>
        {comments}</div></div><div class=k7>{advert}</div>""",
    "remarks_inside": """<div>{menu}</div><div class=a><h1>{title}</h1>{body}{rest}<div class=b><h3>Responses</h3>
        {comments}</div><div class=c><h3>See also</h3><ul><li><a href=x>{teaser}</a></ul></div></div>""",
    "flat": """<div>{menu}</div><h1>{title}</h1><div class=x>{advert}</div><div>{body}{rest}</div>
        <div>{comments}</div>""",
    "sections": """<div id=main-wrap><header><h1>The Daily Example</h1>{menu}</header><div><h2>{title}</h2><section>
        {body}</section><div class=promo>{advert}</div><section>{rest}</section></div></div>""",
    "table": """<FORM action=x><TABLE><TR><TD colspan=2>The Daily Example<TR><TD>{menu}<TD><H1>{title}</H1>{body}{rest}
        <TD><div>{advert}</div><TR><TD>All rights reserved</TABLE></FORM>""",
}
HTML_FRAGMENTS = '< > </ <p> </p> <div> </div> <li> <a <!-- <script> " = a b &'.split()


def make_site_page(layout, seed):
    """Return the HTML of a synthetic page and its expected article text."""
    rng = Random(seed)

    def make_text(max_words=60):
        return generate_text(rng.randrange(10**9), rng.randint(3, max_words))

    def make_blocks(count):
        templates = ["<p>{}</p>"] * 5 + [
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
            "<blockquote><p><i>{}</i></p></blockquote>",
        ]
        return [
            ("<p>{}</p>" if n == 0 else rng.choice(templates), make_text())
            for n in range(count)
        ]

    title = make_text(8)
    body = make_blocks(rng.choice([1, 1, 4, 30]))
    rest = make_blocks(rng.randint(0, 4))
    comment_template = "<div class=r><div class=u>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(template.format(text) for template, text in body),
        rest="".join(template.format(text) for template, text in rest),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>{make_text(3)}</a>" for n in range(6))
        + "</ul>",
        advert=generate_text(rng.randrange(3), 40),
        teaser=make_text(),
        comments="".join(
            comment_template.format(make_text(3), make_text(90))
            for _ in range(rng.choice([0, 1, 3, 12]))
        ),
    )
    return page, "\n".join([title, *(text for _, text in body + rest)])


def article_blocks(page, wrapper):
    return article_slots.extract_article_blocks(
        wrappers.build_page_wrapper(page), wrapper
    )


def infer_wrapper(*pages):
    wrapper = wrappers.build_page_wrapper(pages[0])
    for page in pages[1:]:
        wrappers.generalise(wrapper, wrappers.build_page_wrapper(page))
    return wrappers.loads(wrappers.dumps(wrapper))


def test_mismatches_become_slots_and_optional_and_repeated_groups():
    wrapper = infer_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>A<dd>1</dl><footer>Bye</footer>",
        "<h1>Books</h1><h2>Bo</h2><p>New!</p><dl><dt>B<dd>2<dt>C<dd>3<dt>D<dd>4</dl><footer>Bye</footer>",
    )
    assert wrappers.expression(wrapper) == (
        "<h1>#constant</h1> <h2>#slot</h2> <p>#constant</p>? <dl>(<dt>#slot</dt> <dd>#slot</dd>)+</dl> "
        "<footer>#constant</footer>"
    )


@pytest.mark.parametrize(
    "shape",
    ["<div class={0}><p>{1}</p></div>", "<main><p>{1}</p></main><aside class={0}>{0}"],
)
def test_unique_class_names_do_not_bloat_wrapper_or_group_unrelated_pages(spark, shape):
    pages = [
        shape.format(generate_text(n, 6).replace(" ", ""), generate_text(n, 9))
        for n in range(1500)
    ]
    pages_df = table(
        spark,
        "pages",
        [(n, "https://unlike.example", page) for n, page in enumerate(pages)],
    )
    wrappers_df = stored(html_extraction.infer_wrappers(pages_df))
    assert [(row.pages, len(row.wrapper) < 2000) for row in wrappers_df.collect()] == [
        (1500, True)
    ] * ("aside" in shape)
    texts = {
        row.page_id: row.text
        for row in html_extraction.extract_main_text(pages_df, wrappers_df).collect()
    }
    assert texts == {n: generate_text(n, 9) for n in range(1500)}


def test_wrappers_do_not_depend_on_partitioning(spark):
    rows = [
        (n, "https://mixed.example", make_site_page(layout, n)[0])
        for n, layout in enumerate([*LAYOUTS] * 40)
    ]
    pages_df = table(spark, "pages", rows)
    first, second = (
        sorted(html_extraction.infer_wrappers(partitioned_df, per_merge=4).collect())
        for partitioned_df in (
            pages_df.coalesce(1),
            pages_df.repartition(7).sortWithinPartitions("html"),
        )
    )
    assert first == second and sum(row.pages for row in first) == len(rows)


# Content that resembles boilerplate, paired with its expected blocks. Each {} is text that varies by page.
BOILERPLATE_LOOKALIKES = [
    (
        "<section id=side-effects><h2>Side effects</h2><p>{}</p></section>",
        "Side effects\n{}",
    ),
    (
        "<section id=related-work><p>{}</p></section><div id=market-share>{}</div>",
        "{}\n{}",
    ),
    (
        "<div id=ad-hoc-networks><p>{}</p></div><ul><li>{}<li>Serve warm</ul>",
        "{}\n{}\nServe warm",
    ),
    (
        "<section id=advertising><h2 id=cookies>Cookies</h2><p>{}</p></section>",
        "Cookies\n{}",
    ),
    (
        "<pre>x = 1 <span class=hljs-comment># {}</span> <i class='token comment'>{}</i></pre>",
        "x = 1 # {} {}",
    ),
    ("<p>See <a class=related-link href=x>{}</a> for {}</p>", "See {} for {}"),
    ("<p>Since <relative-time>{}</relative-time> and {}</p>", "Since {} and {}"),
    (
        "<h2>Sources</h2><ul><li><a href=a>{}</a><li><a href=b>{}</a></ul>",
        "Sources\n{}\n{}",
    ),
    (
        "<h2>Ingredients</h2><ul><li>Salt<li>{}</ul><h2>Method</h2><p>{}</p>",
        "Ingredients\nSalt\n{}\nMethod\n{}",
    ),
    (
        "".join(f"<div class=step><div>Step {n}</div><p>{{}}</p></div>" for n in "12"),
        "Step 1\n{}\nStep 2\n{}",
    ),
    (
        "<div class=steps><div class=s><b>1.</b><p>{}</div><div class=s><b>2.</b><p>{}</div></div>",
        "1.\n{}\n2.\n{}",
    ),
]
ARTICLE_CONTAINERS = [
    "<article>{}</article>",
    "<article class='post comments-open'>{}</article>",
    "<div class=entry>{}</div>",
]


@pytest.mark.parametrize("n_pages", [1, 2, 3, 40])
@pytest.mark.parametrize(
    ("content", "blocks"),
    BOILERPLATE_LOOKALIKES,
    ids=range(len(BOILERPLATE_LOOKALIKES)),
)
def test_keeps_content_resembling_boilerplate_for_any_page_count(
    content, blocks, n_pages
):
    def make_lookalike_page(seed, container, depth):
        title, intro, comment, *texts = (
            generate_text(100 * seed + n, 25) for n in range(5)
        )
        article = container.format(
            f"<h1>{title}</h1><p>{intro}</p>{content.format(*texts)}"
        )
        page = f"{'<div>' * depth}<nav>Home</nav>{article}<div class=comments><p>{comment}</p></div><footer>Bye</footer>"
        return page, f"{title}\n{intro}\n{blocks.format(*texts)}"

    for container, depth in zip(ARTICLE_CONTAINERS * 2, [0, 0, 0, 60, 1100, 60]):
        pages, articles = zip(
            *(make_lookalike_page(seed, container, depth) for seed in range(n_pages))
        )
        wrapper = infer_wrapper(*pages)
        assert (
            tuple("\n".join(article_blocks(page, wrapper)) for page in pages[:3])
            == articles[:3]
        )


def test_wrapper_resolves_ambiguous_class_names():
    boxes = "<div class=share-price>{}</div><div class=share-this>Pass it on</div>"
    pages = [
        f"<article><p>{generate_text(n, 30)}</p>{boxes.format(generate_text(n + 9, 8))}</article>"
        for n in range(2)
    ]
    assert article_blocks(pages[0], infer_wrapper(*pages)) == [
        generate_text(0, 30),
        generate_text(9, 8),
    ]


def make_link_boxes(seed, count):
    return "".join(
        f"<div class=box{seed}x{n % 50}x{n // 50}><a href=/>{generate_text(n, 2)}</a></div>"
        for n in range(count)
    )


def test_extraction_is_unaffected_by_other_host_templates_or_long_menus(spark):
    def make_common_page(template_id, seed):
        title = generate_text(seed, 5)
        body = generate_text(seed + 1, 40)
        article = f"<h1>{title}</h1><p>{body}</p>"
        content = (
            f"<div class=t{template_id}>{article}</div>" if template_id % 2 else article
        )
        return (
            f"<nav class=n{template_id}>{make_link_boxes(template_id, 50)}</nav>{content}",
            f"{title}\n{body}",
        )

    common_pages = [
        make_common_page(template_id, seed)
        for template_id in range(16)
        for seed in range(50)
    ]
    pages_by_host = {}
    for layout in ("opaque", "remarks_inside", "flat", "table"):
        for count in (20, 40):
            layout_pages = [make_site_page(layout, seed) for seed in range(count)]
            pages_by_host |= {
                f"{layout}-{count}-alone": layout_pages,
                f"{layout}-{count}-large": layout_pages + common_pages,
            }
    menu = f"<nav>{make_link_boxes(0, 600)}</nav>"
    pages_by_host["long-menu"] = [
        (menu + page, article) for page, article in pages_by_host["opaque-40-alone"]
    ]
    cases = [
        (f"https://{host}.example", *case)
        for host, pages in pages_by_host.items()
        for case in pages
    ]
    pages_df = table(
        spark, "pages", [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    )
    extracted = html_extraction.extract_main_text(pages_df).collect()
    assert (
        Counter(row.url for row in extracted if row.text != cases[row.page_id][2]) == {}
    )
    assert len(extracted) == len(cases)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; &#233;&#x1F600;&eacute \n\t b<b>old</b> 1 < 2",
            ["a &lt; é😀é bold 1 < 2"],
        ),
        (
            "<P>one<BR>two<p><b>three<br><p>four</div></p></p>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><style>p{}</style><!-- <p>y --><p title='>'>z<p",
            ["z"],
        ),
        (
            "<p>shown<span hidden>not <span>at</span> all</span> here<p style='display: none'>no",
            ["shown here"],
        ),
        (
            "<article><p>a<table><tr><td>b<td>c</table><ol><li>d<ol><li>e</ol><li>f</ol></article>",
            list("abcdef"),
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", []),
        ("<div class=a><p>first</p></div><div class=b><p>other</p></div>", ["first"]),
        ("<p>kept<!-- never closed <p>lost", ["kept"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"<p>&#{'9' * 5000};", ["�"]),
        (
            "<div class=content-sidebar-wrap><article><h1>a</h1>b</article></div><footer>longer</footer>",
            ["a", "b"],
        ),
        (
            "<div><h1>a</h1><div class=intro><p>longer</p></div><div class=rest>b</div></div>",
            ["a", "longer", "b"],
        ),
        (
            "<main><article><h1>a</h1>b<div class=dfp-ad-300>buy</div></article><article><h2>c</h2>teaser",
            ["a", "b"],
        ),
        (
            "<article><h1>a</h1><p>b<section><article>Al<p>well put</article><article>Bo<p>not quite so",
            ["a", "b"],
        ),
    ],
    ids=range(14),
)
def test_extracts_single_page_without_site_wrapper(page, blocks):
    assert article_blocks(page, None) == blocks


@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
@settings(deadline=None)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragment_lists):
    pages = [" ".join(fragments) for fragments in fragment_lists]
    assert all(
        block and block == " ".join(block.split())
        for block in article_blocks(pages[0], infer_wrapper(*pages))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_site_page(layout):
    pages, articles = zip(*(make_site_page(layout, seed) for seed in range(60)))
    wrapper = infer_wrapper(*pages)
    assert tuple("\n".join(article_blocks(page, wrapper)) for page in pages) == articles


def test_article_of_repeated_records_is_not_classified_as_comments():
    def make_interview(seed):
        return [
            text
            for n in range(seed, seed + 50, 10)
            for text in (generate_text(n, 2), generate_text(n + 1, 50))
        ]

    turn = "<div class=turn><div>{}</div><p>{}</p></div>"
    pages = [
        f"<div><p>Welcome</p></div><div>{turn * 5}</div>".format(*make_interview(seed))
        for seed in range(0, 900, 100)
    ]
    assert article_blocks(pages[0], infer_wrapper(*pages)) == make_interview(0)


@pytest.mark.parametrize("layout", ["semantic", "classes"])
@pytest.mark.parametrize("copies", [1, 20])
def test_extracts_marked_up_article_from_single_or_duplicated_page(layout, copies):
    for page, article in (make_site_page(layout, seed) for seed in range(20)):
        assert (
            "\n".join(article_blocks(page, infer_wrapper(*[page] * copies))) == article
        )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**7])
def test_handles_multi_template_hosts_and_edge_case_rows(spark, max_broadcast_bytes):
    sites = [(layout, host) for layout in LAYOUTS for host in (layout, "mixed")]
    cases = [
        (f"https://{host}.example/{n}", *make_site_page(layout, n))
        for n in range(30)
        for layout, host in sites
    ]
    paragraphs = [generate_text(seed, 20) for seed in range(20_000)]
    cases += [
        (None, None, ""),
        ("::", "", ""),
        ("https://long.example", "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(n, url, page) for n, (url, page, _) in rows]),
        "text host wrapper n_chars",
    )
    extracted = html_extraction.extract_main_text(
        pages_df, max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    expected = Counter((n, url, text, len(text)) for n, (url, _, text) in rows)
    assert [row[:2] for row in expected - Counter(extracted)] == [] and len(
        extracted
    ) == len(rows)


def test_salted_join_spreads_skewed_template_across_partitions(spark):
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id", "'' AS url", "if(id < 3000, 'large', string(id)) AS template"
    )
    wrappers_df = spark.sql(
        "SELECT col1 AS template, col1 AS wrapper FROM VALUES ('large'), ('3000'), ('gone')"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = html_extraction.salted_wrapper_join(
            pages_df, wrappers_df, pages_per_salt=50
        )
        rows = joined_df.selectExpr(
            "page_id", "wrapper", "spark_partition_id() AS task"
        ).collect()
    assert [row[:2] for row in sorted(rows)] == list(
        enumerate(["large"] * 3000 + ["3000"] + [None] * 999)
    )
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row["page_id"]: extract_expected_article(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert html_extraction.extract_main_text(table(spark, "pages", [])).collect() == []
