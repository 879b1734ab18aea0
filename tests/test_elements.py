"""Tests for HTML element selection. All markup is synthetic, and much of it is intentionally malformed."""

import random
from dataclasses import dataclass, field
from html import escape

import pytest

from waxledger.functions.picks import HREF, LINK, select_all, first
from waxledger.operators.elements import extract_elements
from waxledger.sources.tables import create_local_dataframe


def collect_elements(spark, documents, selections):
    pages_df = create_local_dataframe(
        spark, enumerate(documents), "number int, html string"
    )
    return (
        extract_elements(pages_df, selections).toArrow().sort_by("number").to_pylist()
    )


def assert_texts(spark, selector, expected):
    rows = collect_elements(spark, expected, {"texts": select_all(selector)})
    assert dict(zip(expected, [row["texts"] for row in rows])) == expected


def test_extracts_full_text_untrimmed_and_decodes_entities_once(spark):
    expected = {
        "<p> a <i>b</i>\n</p><p></p>": [" a b\n", ""],
        "<p>&amp;amp; &scaron;&#39;&#x416;&lt;p&gt; &copy &unknown; & x</p>": [
            "&amp; š'Ж<p> © &unknown; & x"
        ],
        "<p>&am<b></b>p;</p>": ["&amp;"],
        "<p>1 < 2 <3 > 0 <</p>": ["1 < 2 <3 > 0 <"],
        "<p>&#xD800;&#0;</p>": ["\N{REPLACEMENT CHARACTER}" * 2],
        f"<p>&#{'9' * 5000};</p>": [f"&#{'9' * 5000};"],
        "no tags": [],
        "": [],
        None: [],
    }
    assert_texts(spark, "p", expected)


def test_ignores_comments_scripts_and_styles(spark):
    expected = {
        "<!-- <p>no</p> --><p>a<!-- > b -->c</p>": ["ac"],
        '<p>a<SCRIPT type="x">"</p><p>no"; </scripted></Script >b<style>p<p></style></p>': [
            "ab"
        ],
        "<script><!--</script><p>a</p><!-- <script> --><p>b</p>": ["a", "b"],
        "<!DOCTYPE html><?xml a?><scripted><p>a</p>": ["a"],
        "<p>a<!-- cut <p>no": ["a"],
        "<p>a<script>cut <p>no": ["a"],
    }
    assert_texts(spark, "p", expected)


def test_ignores_case_in_tag_and_attribute_names_but_not_values(spark):
    expected = {
        "<DIV CLASS=ad>a</Div><div class='x\tad y'>b</div><div id = \"k\"\nclass = 'ad' >c</div>": [
            "a",
            "b",
            "c",
        ],
        '<div class="Ad">a</div><div class="add">b</div><div data-class="ad">c</div>': [],
        "<div title='class=\"ad\"'>a</div><div class=x class=ad>b</div>": [],
        '<div title="a > b <div class=ad> <!--" class="&#97;d">c</div>': ["c"],
    }
    assert_texts(spark, "div.ad", expected)


def test_href_decoding_preserves_query_parameters(spark):
    expected = {
        '<a href="/?a=1&amp;b=&#50;&eacute;">': ["/?a=1&b=2é"],
        '<a href="/?a=1&copy=2&region=3&amp;amp;">': ["/?a=1&copy=2&region=3&amp;"],
        '<a href=\'/1\'></a><a HREF=/2/></a><a class="c" href="/3" href="/4">': [
            "/1",
            "/2/",
            "/3",
        ],
        '<a title=\' href="/no"\' href="/yes"></a><a data-href="/no"></a><a href></a>': [
            "/yes",
            None,
            "",
        ],
    }
    rows = collect_elements(spark, expected, {"hrefs": select_all("a", HREF)})
    assert [row["hrefs"] for row in rows] == list(expected.values())


def test_void_and_self_closing_elements_have_no_children(spark):
    expected = {
        "<div><br><img src=x><span/><i class='a' /><b>x</b></div>": ["x"],
        "<div><span><b>x</b></div>": [],
    }
    assert_texts(spark, "div > b", expected)


def test_parses_malformed_markup_and_reports_faults(spark):
    cases = {
        "<ul><li>a</li></ul>": (["a"], []),
        "<ul><li>a<li>b</ul>c": (["a", "b"], ["unclosed"]),
        "<ul><li>a<ol><li>b</ol><li>c": (["ab", "c"], ["unclosed"]),
        "<ul><li>a</span>b</li></ul>": (["ab"], ["misnested"]),
        "<ul><li><b><i>a</b></i></li><li>b</li></ul>": (
            ["a", "b"],
            ["misnested", "unclosed"],
        ),
        '<ul class="x"<li>a</li</ul>': (["a"], ["half_written"]),
        '<ul><li>a</li><li class="cu': (["a"], ["half_written", "unclosed"]),
    }
    rows = collect_elements(spark, cases, {"items": select_all("ul > li")})
    assert [(row["items"], row["markup_faults"]) for row in rows] == list(
        cases.values()
    )


def test_unclosed_element_ends_when_parent_closes(spark):
    assert_texts(spark, "p", {"<div><p>a<p>b</div>c": ["ab", "b"]})


def test_complete_and_truncated_pages_have_same_nesting(spark):
    html = '<html><p class="profile"><div><a href="/genre/x">X</a></div></p></html>'
    assert_texts(
        spark,
        '.profile a[href^="/genre/"]',
        {html: ["X"], html.removesuffix("</html>"): ["X"]},
    )


def test_nested_selections_are_scoped_to_parent_element(spark):
    html = '<a href="0">0</a><ul><li><b>x</b><b>y</b><a href="1">one</a><li><a href="2"></a><li></ul><b>z</b>'
    (row,) = collect_elements(
        spark,
        [html],
        {
            "items": select_all(
                "li", {"head": first("b"), "links": select_all("a", LINK)}
            )
        },
    )
    assert row["items"] == [
        {"head": "x", "links": [{"href": "1", "text": "one"}]},
        {"head": None, "links": [{"href": "2", "text": ""}]},
        {"head": None, "links": []},
    ]


def test_large_and_pathological_pages_are_fully_parsed(spark):
    fillers = [
        "<b>" * 30_000,
        "<b></i>" * 30_000,
        "<" * 200_000,
        "<b x" * 30_000,
        "x" * 3_000_000,
    ]
    fillers.append("".join(f'<u id="{i}"></u>' for i in range(120_000)))
    rows = collect_elements(
        spark, [f"{filler} <p>end</p>" for filler in fillers], {"text": first("p")}
    )
    assert [row["text"] for row in rows] == ["end"] * len(fillers)


@pytest.mark.parametrize(
    "selector", ["", "> a", "a >", "a + b", "a, b", "a:first-child", 'a[href$="x"]']
)
def test_rejects_unsupported_selectors_before_running_a_job(spark, selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        extract_elements(
            create_local_dataframe(spark, [], "html string"),
            {"found": select_all(selector)},
        )


@dataclass
class Node:
    tag: str
    classes: list[str]
    href: str | None
    parent: "Node | None"
    content: list = field(default_factory=list)

    def text(self):
        return "".join(
            part if isinstance(part, str) else part.text() for part in self.content
        )

    def descendants(self):
        for child in (part for part in self.content if isinstance(part, Node)):
            yield child
            yield from child.descendants()

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []


def build_random_tree(parent, depth, rng):
    for _ in range(rng.randint(0, 4) if depth else 0):
        href = rng.choice([None, "/a?x=1&y=2", "/b", "c/a"])
        tag = rng.choice(["div", "span", "b"])
        classes = rng.sample(["x", "xy", "z"], rng.randint(0, 2))
        child = Node(tag, classes, href, parent)
        parent.content += [
            build_random_tree(child, depth - 1, rng),
            rng.choice(["", " ", "Ž & <t>", "it's"]),
        ]
    return parent


def render_html(node, rng):
    if isinstance(node, str):
        return escape(node) + rng.choice(
            ["", "", "<!-- <b class='x'> -->", "<script>'<div>'</script>", "<br>"]
        )
    quote = rng.choice("\"'")
    tag = rng.choice([node.tag, node.tag.upper()])
    attributes = {
        "class": " ".join(node.classes),
        "href": node.href and escape(node.href),
        "title": rng.choice(["", "<b>"]),
    }
    rendered_attrs = [
        f" {name}={quote}{value}{quote}" for name, value in attributes.items() if value
    ]
    rng.shuffle(rendered_attrs)
    return f"<{tag}{''.join(rendered_attrs)}>{''.join(render_html(part, rng) for part in node.content)}</{node.tag}>"


def test_selectors_match_reference_traversal_on_random_trees(spark):
    predicates = {
        ".x": lambda node: "x" in node.classes,
        "div > span.z": lambda node: node.tag == "span"
        and "z" in node.classes
        and node.parent.tag == "div",
        '.z b[href^="/a"]': lambda node: (
            node.tag == "b"
            and (node.href or "").startswith("/a")
            and any("z" in ancestor.classes for ancestor in node.ancestors())
        ),
        '[href*="a"] > [class*="x"] b': lambda node: (
            node.tag == "b"
            and any(
                "x" in " ".join(ancestor.classes)
                and "a" in (ancestor.parent.href or "")
                for ancestor in node.ancestors()
            )
        ),
    }
    rng = random.Random(1)
    trees = [
        build_random_tree(Node("html", [], None, None), 5, rng) for _ in range(300)
    ]
    selections = {
        f"pick_{index}": select_all(selector, LINK)
        for index, selector in enumerate(predicates)
    }
    rows = collect_elements(
        spark, [render_html(tree, rng) for tree in trees], selections
    )
    for name, predicate in zip(selections, predicates.values()):
        expected = [
            [
                {"href": node.href, "text": node.text()}
                for node in tree.descendants()
                if predicate(node)
            ]
            for tree in trees
        ]
        assert any(expected)
        assert [row[name] for row in rows] == expected
    assert not any(row["markup_faults"] for row in rows)
