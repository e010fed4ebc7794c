import html
import random
import re

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import random_text
from wiretone.llm import html_text, queries
from wiretone.llm.html_text import extract_main_text, extract_page_text
from wiretone.llm.url_filter import classify_urls

# All URLs and pages in this module are synthetic test data.
URLS_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string, html string"

FIRST, SECOND, THIRD = (random_text(seed, 40, line_words=40) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/x'>A fairly long menu entry</a></li>" * 6 + "</ul>"


class TestUrlFilter:
    def test_applies_longest_matching_rule(self, cluttered):
        cases = [
            (
                "x://WWW.Example.com/en/?",
                "www.example.com",
                "/en/",
                "www.example.com/en/",
                "allow",
            ),
            (
                "http://a.b.example.com/en/",
                "a.b.example.com",
                "/en/",
                "example.com/en/",
                "block",
            ),
            (
                "http://www.example.com/EN/#/en/",
                "www.example.com",
                "/EN/",
                "com/",
                "allow",
            ),
            ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            ("http://example.com?/en/", "example.com", "", None, "allow"),
            ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
            ("x://É.net/fr/y://z", "É.net", "/fr/y://z", "net/fr/", "block"),
            ("example.com/en/", "", "", None, "allow"),
            (None, "", "", None, "allow"),
        ]
        pages = cluttered(URLS_SCHEMA, [(n, url) for n, (url, *_) in enumerate(cases)])
        verdicts = classify_urls(pages, cluttered(RULES_SCHEMA, queries.URL_RULES))
        assert_rows_equal(
            verdicts, [(n, *expected) for n, (_, *expected) in enumerate(cases)]
        )

    def test_many_nested_rules_and_skewed_host(self, table):
        rng = random.Random(0)

        def random_host():
            labels = ["a", "b", "a-b", "ab", "é", "🙂", ""]
            return ".".join(rng.choices(labels, k=rng.randint(1, 4)))

        def random_path():
            return "".join(rng.choices(["/", "/x", "/y"], k=rng.randrange(4)))

        rules = [
            (random_host() or "a", random_path(), rng.choice(["allow", "block"]))
            for _ in range(400)
        ]
        rows = [
            (n, f"http://{random_host() if n % 2 else 'b.a'}{random_path()}")
            for n in range(4000)
        ]
        rows += [rows[0], (None, "http://a/" + "x" * 100_000), (None, "")]
        verdicts = classify_urls(
            table(URLS_SCHEMA, *rows), table(RULES_SCHEMA, *rules), "block"
        )
        expected = [
            (n, *brute_force.evaluate_url_rules(url, rules, "block")) for n, url in rows
        ]
        assert_rows_equal(verdicts, expected)
        skewed_host_partitions = verdicts.filter("host = 'b.a'").selectExpr(
            "spark_partition_id()"
        )
        assert skewed_host_partitions.distinct().count() > 1

    def test_edge_case_rules_and_empty_tables(self, table):
        ignored_rules = [(None, "/", "block"), ("", "", "block"), ("org", "/", None)]
        edge_case_rules = [("A.org", None, "block"), *ignored_rules]
        pages = table(URLS_SCHEMA, (1, "http://a.org"), (2, "http://b.org/"), (3, None))
        classified_df = classify_urls(
            pages, table(RULES_SCHEMA, *edge_case_rules)
        ).select("page_id", "rule")
        assert collect_sorted_rows(classified_df) == [
            (1, "a.org"),
            (2, None),
            (3, None),
        ]
        assert (
            collect_sorted_rows(
                classify_urls(pages, table(RULES_SCHEMA)).select("verdict")
            )
            == [("allow",)] * 3
        )
        assert classify_urls(
            table(URLS_SCHEMA), table(RULES_SCHEMA, *edge_case_rules)
        ).isEmpty()

    def test_job(self, spark, sample_dir, sample_rows):
        rows = sample_rows("pages", "page_id", "url")
        expected = [
            (n, *brute_force.evaluate_url_rules(url, queries.URL_RULES))
            for n, url in rows
        ]
        assert_rows_equal(queries.url_verdicts(spark, sample_dir), expected)


def generate_unlabelled_blocks(rng, depth=0):
    """Generate nested `div`s of random-length paragraphs, bare text and menus."""
    blocks = []
    for _ in range(rng.randint(1, 4)):
        text = random_text(rng.random(), rng.choice([1, 2, 4, 8, 30]), line_words=30)
        choices = [f"<p>{text}</p>"] * 3 + [f"<div>{text}</div>", MENU_HTML]
        should_nest = depth < 3 and rng.random() < 0.4
        blocks.append(
            generate_unlabelled_blocks(rng, depth + 1)
            if should_nest
            else rng.choice(choices)
        )
    return f"<div>{''.join(blocks)}</div>"


# Page templates with placeholders for a title, two paragraph groups, a menu and boilerplate text.
LAYOUTS = [
    "<header>{other}</header><nav>{menu}</nav><article><h1>{title}</h1>{first}<aside>{other}"
    "</aside>{rest}</article><section id=comments><p>{other}</section><footer>{other}</footer>",
    "<div id=cookie-banner>{other}</div><div id=nav>{menu}</div><div class=content><h1>{title}</h1>"
    "{first}<div class=ad-slot><p>{other}</div>{rest}</div><div class=sidebar><p>{other}</div>",
    "<div>{other}</div><main><h2>{title}</h2><div><div>{first}</div></div>{menu}<div><div>{rest}"
    "</div></div><div class=comment-list><p>{other}</div></main><div><p>{other}</div>",
    "<table><tr><td>{menu}</td><td><h1>{title}</h1>{first}<form><p>{other}</form>{rest}</td></tr>"
    "<tr><td class=footer>{other}</td></tr></table>",
    "<div>Site</div><div>{menu}</div><div><div><div><h1>{title}</h1></div></div><div>{first}</div>"
    "<div><div class=promo>{other}</div></div><div>{rest}</div></div><div>Small print</div>",
    "<div class=siteHeader>{other}</div><div class=storyBody><h1>{title}</h1>{first}"
    "<div class=adSlot>{other}</div>{rest}</div><div id=commentList><p>{other}</div>",
    "<site-header>{other}</site-header><div role=search>{other}</div><h1>{title}</h1>{first}"
    "<cookie-banner>{other}</cookie-banner>{rest}<div style='visibility: hidden'>{other}</div>",
    "<article><h1>{title}</h1>{first}{rest}<section><h2>Comments</h2><article><p>{other}</article>"
    "</section></article><article><h3><a href=/next>Next</a></h3><p>{other}</article>",
    "<div><h1>{title}</h1>{first}{rest}</div><div><h3>2 Comments</h3><div><b>ann</b><p>{other}"
    "</div><div><b>bo</b><p>{other}</div></div><p>Copyright 2024 {other}</p>",
]


class TestMainText:
    def test_unlabelled_pages_match_reference_line_block_extraction(self):
        pages = [
            generate_unlabelled_blocks(random.Random(seed)) for seed in range(1000)
        ]
        texts = [extract_page_text(page) for page in pages]
        assert texts == [brute_force.extract_line_block_text(page) for page in pages]
        assert (
            sum(text.count("w") < page.count("w") for text, page in zip(texts, pages))
            > 300
        )

    @pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
    def test_extracts_random_articles_from_every_layout(self, layout):
        rng = random.Random(0)

        def random_block():
            return random_text(
                rng.random(), rng.choice([1, 3, 20, 150]), line_words=150
            )

        for _ in range(100):
            title, first, rest = (
                random_block(),
                [FIRST, random_block()],
                [random_block() for _ in range(rng.randrange(3))],
            )
            sections = (
                "".join(f"<p>{block}</p>" for block in blocks)
                for blocks in (first, rest)
            )
            parts = dict(
                zip(("first", "rest"), sections),
                title=title,
                menu=MENU_HTML,
                other=random_block(),
            )
            assert extract_page_text(layout.format(**parts)) == "\n".join(
                [title, *first, *rest]
            )

    def test_text_density_determines_content_bounds_of_sample_pages(
        self, sample_rows, monkeypatch
    ):
        pages = [page for (page,) in sample_rows("pages", "html")]
        texts = [extract_page_text(page) for page in pages]
        assert [
            extract_page_text(page.replace("article>", "div>")) for page in pages
        ] == texts
        monkeypatch.setattr(html_text, "surges", lambda lengths, _: [(0, len(lengths))])
        assert all(extract_page_text(page) != text for page, text in zip(pages, texts))

    def test_ignores_boilerplate_class_on_inline_element(self):
        page = '<article><p>Acme closed at <span class="share-price ad">41 dollars</span> today.'
        assert extract_page_text(page) == "Acme closed at 41 dollars today."

    @pytest.mark.parametrize(
        "label", ["id=social-security", "id=related-work", "class=share-deal"]
    )
    @pytest.mark.parametrize("holder, text", [("article", "Short."), ("div", SECOND)])
    def test_keeps_prose_with_ambiguous_class_or_id(self, label, holder, text):
        page = f"<{holder}><p>{FIRST}<section {label}><h2>Part</h2><p>{text}</section><p>End."
        assert extract_page_text(page) == f"{FIRST}\nPart\n{text}\nEnd."
        assert (
            extract_page_text(page.replace(f"<p>{text}", MENU_HTML)) == f"{FIRST}\nEnd."
        )

    @pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
    @pytest.mark.parametrize("holder", ["article", "div"])
    def test_extracts_wrapped_content_without_h1(self, wrapper, holder):
        content = f"<{wrapper}><{holder}><h2>Title</h2><p>{FIRST}</{holder}></{wrapper.split()[0]}>"
        assert (
            extract_page_text(f"<nav>{MENU_HTML}</nav>{content}<footer>{THIRD[:90]}")
            == f"Title\n{FIRST}"
        )
        assert (
            extract_page_text(f"{content}<footer>{SECOND} {THIRD}") == f"Title\n{FIRST}"
        )

    @pytest.mark.parametrize("edge", ["", "</div><div>"])
    def test_keeps_short_last_paragraph_after_ad(self, edge):
        page = f"<div><p>{FIRST}</p>{edge}<div class=ad><div>Buy</div></div>{edge}<p>End.</p></div>"
        assert extract_page_text(page) == f"{FIRST}\nEnd."

    @pytest.mark.parametrize("depth", [1, 2, 5])
    def test_keeps_short_paragraphs_at_any_nesting_depth(self, depth):
        blocks = ["Lead.", FIRST, "Short.", SECOND, "End."]
        wrapped = "".join(
            f"{'<div>' * depth}<p>{text}</p>{'</div>' * depth}" for text in blocks
        )
        sibling = "<div><div><p>Not the text</p></div></div>"
        assert extract_page_text(
            f"{sibling}<div>{wrapped}</div>{sibling}"
        ) == "\n".join(blocks)

    @pytest.mark.parametrize(
        "heading, section",
        [
            ("Comments", "<p>{}</p>"),
            ("Comments", "<div><p>{}</div>"),
            ("3 Comments", "<p>{}</p>"),
        ],
    )
    def test_keeps_article_section_about_comments(self, heading, section):
        page = f"<article><p>{FIRST}<section><h2>{heading}</h2>{section.format(SECOND)}</section>"
        assert extract_page_text(page) == f"{FIRST}\n{heading}\n{SECOND}"

    def test_keeps_copyright_prose_and_embedded_photo_credit(self):
        blocks = [FIRST, "© 2024 A. Photographer", SECOND, "Copyright law is old."]
        assert extract_page_text("<p>".join(["", *blocks])) == "\n".join(blocks)

    def test_treats_custom_element_in_sentence_as_inline(self):
        page = "<div>Acme closed at <share-price>41 dollars</share-price> today.</div>"
        assert extract_page_text(page) == "Acme closed at 41 dollars today."

    def test_keeps_articles_when_all_have_linked_headings(self):
        page = "".join(
            f"<article><h2><a href=/>Post</a></h2>{t}</article>" for t in (FIRST, THIRD)
        )
        assert extract_page_text(page) == f"Post\n{FIRST}\nPost\n{THIRD}"

    def test_keeps_title_in_separate_container(self):
        title = "<div><div><div><h1>Title</h1></div></div></div>"
        assert (
            extract_page_text(f"<div>Site</div>{title}<div><div><p>{FIRST}")
            == f"Title\n{FIRST}"
        )

    @pytest.mark.parametrize("holder", ["article", "main"])
    @pytest.mark.parametrize("entry", ["<li>{}</li>", "<p>{}</p>", "{} | "])
    def test_drops_link_lists_inside_semantic_container(self, holder, entry):
        links = "<div>" + entry.format("<a href=/>Home</a>") * 3 + "</div>"
        linked_prose = "<p><a href=/a>Acme</a> bought <a href=/b>Brill</a> and <a href=/c>Corvo</a>."
        page = f"<{holder}>{links}<p>{FIRST}</p>{links}{linked_prose}{links}</{holder}>"
        assert extract_page_text(page) == f"{FIRST}\nAcme bought Brill and Corvo."

    def test_extracts_unlabelled_page_by_text_density_alone(self):
        page = (
            f"<div><div>Site name</div>{MENU_HTML}</div>"
            f"<div><div><h1>Title</h1><p>{FIRST}</p><p>Short.</p></div><div>{SECOND}</div></div>"
            f"<div>{MENU_HTML}<div>A few words of small print</div></div>"
        )
        assert extract_page_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"

    def test_keeps_only_dense_text_after_density_drop(self):
        page = f"<p>{FIRST}</p>{MENU_HTML}<p>{SECOND}</p>{MENU_HTML}<p>Small print</p>"
        assert extract_page_text(page) == f"{FIRST}\n{SECOND}"

    @pytest.mark.parametrize(
        "advert", ["<div class=ad>Buy now</div>", f"<div>{MENU_HTML}</div>"]
    )
    @pytest.mark.parametrize("teaser", ["", "<article>Read this next.</article>"])
    def test_keeps_text_after_ad_despite_much_longer_block(self, advert, teaser):
        long_block = random_text(3, 600, line_words=600)
        page = f"<div><h1>Title</h1><p>{long_block}</p></div>{advert}<div><p>{SECOND}</p></div>"
        assert extract_page_text(page + teaser) == f"Title\n{long_block}\n{SECOND}"

    def test_drops_much_shorter_article_as_teaser(self):
        long_block = random_text(3, 600, line_words=600)
        page = f"<article>{long_block}</article>{MENU_HTML}<article>{SECOND}</article>"
        assert extract_page_text(page) == long_block

    def test_drops_boilerplate_regardless_of_length(self):
        page = (
            f"<body class='sidebar'><header>{THIRD}</header><div id=cookie-bar>{THIRD}</div>"
            f"<div class='page has-sidebar'><p>{FIRST}</p><div class='ad'><div>{THIRD}</div></div>"
            f"<p>{SECOND}</p><form><p>{THIRD}</p></form><p hidden>{THIRD}</p>"
            f"<section class='comments'><article>{THIRD}</article></section></div>"
            f"<aside>{THIRD}</aside><footer>{THIRD}</footer></body>"
        )
        assert extract_page_text(page) == f"{FIRST}\n{SECOND}"

    def test_keeps_all_content_of_article_element(self):
        page = (
            f"<p>{THIRD}</p><article><header><h1>Hi</h1></header><div><div><div><p>{FIRST}</div>"
            "</div></div><nav>Next</nav><p><a href=/x>A link</a></article><p>Outside</p>"
        )
        assert extract_page_text(page) == f"Hi\n{FIRST}\nA link"

    @pytest.mark.parametrize(
        "wrapper", ["<form>", "<div class=content-sidebar-wrap>", "<nav>"]
    )
    @pytest.mark.parametrize("holder", ["article", "div"])
    def test_extracts_content_from_page_wide_boilerplate_wrapper(self, wrapper, holder):
        page = (
            f"{wrapper}<header><h1>Site</h1></header><{holder}><h1>Title</h1><p>{FIRST}</{holder}>"
            f"<aside>{THIRD}</aside><div class=comments><article>{THIRD}</article></div>"
        )
        assert extract_page_text(page) == f"Title\n{FIRST}"

    def test_keeps_titled_content_in_wrapper_with_sidebar_class(self):
        page = f"<div class=sidebar-right><h1>Title</h1><p>{FIRST}<div class=sidebar>{THIRD}"
        assert extract_page_text(page) == f"Title\n{FIRST}"

    def test_titled_form_does_not_replace_main_content(self):
        form = f"<form><h1>Sign up</h1><p>{THIRD}</form>"
        assert extract_page_text(f"<article>Short.</article>{form}") == "Short."
        assert extract_page_text(f"<p>{FIRST}</p>{form}") == FIRST

    def test_prefers_dense_text_at_title_over_teaser(self):
        teaser = "<div><div><article>Read this next.</article></div></div>"
        assert (
            extract_page_text(f"<div><h1>Title</h1><p>{FIRST}</div>{teaser}")
            == f"Title\n{FIRST}"
        )
        assert (
            extract_page_text(f"<main><h1>Title</h1><p>{FIRST}{teaser}</main>")
            == f"Title\n{FIRST}"
        )
        assert (
            extract_page_text(
                f"<h1>Site</h1><article>Short.</article><div>{THIRD}</div>"
            )
            == "Short."
        )

    @pytest.mark.parametrize(
        "page, expected",
        [
            ("plain  text", "plain text"),
            ("<P>a <B>b</b>c\n\t d<BR/>e", "a bc d\ne"),
            (
                "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;&am 1 < 2",
                "<p> &amp; éé &am 1 < 2",
            ),
            (
                "<title>t</title><script>x='</p><p>no'</script><style>p{}</style>text",
                "text",
            ),
            ("a<!-- <p>no -->b", "ab"),
            (
                "<p style='backface-visibility: hidden'>a<p STYLE='top:0;DISPLAY: None'>no",
                "a",
            ),
            ("<p title='a > b' data-x=\"<p>\">text</p></div></span>", "text"),
            ("<p>text</p><script>never closed", "text"),
            ("<p>text</p><div class='never closed", "text"),
            (
                "<p class=ad><b>Buy<p>text<ul><li class=promo>Buy<li>item</ul>",
                "text\nitem",
            ),
            ("<form>Search<main>text</main></form>", "text"),
            ("<nav>only a menu</nav>", ""),
            ("<nav><h1>Menu</h1>only a menu</nav>", ""),
            ("<h2 id=related-work>Related work</h2><p>text", "Related work\ntext"),
            (
                "<pre>x = 1 <span class='token comment'># one</span></pre>",
                "x = 1 # one",
            ),
            pytest.param(
                "<nav>" + "<div><h1></h1>" * 50_000, "", id="many nested titles"
            ),
            pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
            pytest.param(
                "<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep", id="deep nesting"
            ),
            pytest.param("text" + "<a b='" * 50_001, "text", id="unclosed tags"),
        ],
    )
    def test_markup_edge_cases(self, page, expected):
        assert extract_page_text(page) == expected

    def test_edge_case_rows_and_empty_table(self, cluttered):
        long_text = random_text(0, 450_000)
        long_page = "<p>" + long_text.replace("\n", "</p><p>")
        rows = [
            (1, None, None),
            (None, "u", ""),
            *[(2, "u", "🙂é")] * 2,
            (3, "u", long_page),
        ]
        expected = [(1, None, ""), (None, "u", ""), *rows[2:4], (3, "u", long_text)]
        texts = extract_main_text(cluttered(PAGES_SCHEMA, rows))
        assert_rows_equal(texts, [(*row, len(row[2])) for row in expected])
        assert extract_main_text(cluttered(PAGES_SCHEMA, [])).isEmpty()

    def test_job(self, spark, sample_dir, sample_rows):
        expected = []
        for page_id, url, page in sample_rows("pages", "page_id", "url", "html"):
            fragments = re.split(
                "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
            )
            text = "\n".join(
                filter(None, (" ".join(html.unescape(f).split()) for f in fragments))
            )
            expected.append((page_id, url, text, len(text)))
        assert_rows_equal(queries.page_texts(spark, sample_dir), expected)
