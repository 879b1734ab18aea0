"""Compare the array-based HTML parser with a reference tree built by the standard library's parser.

Test pages are synthetic: random tag sequences, mostly misnested or unclosed.
"""

from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from waxledger.functions.markup import Markup
from waxledger.functions.picks import LINK, select_all, take
from waxledger.functions.tags import OPENS

HTML_FRAGMENTS = [
    *["<div>", '<div class="x">', "<DIV id=k CLASS='y x'>", "</div>", "</Div >"],
    *["<b>", '<b class="x" title="a > b">', "<b/>", "</b>", "<br>", "</br>"],
    *['<a href="/1?p=1&amp;q=2">', "<a rel=n href='2'>", "<a>", "</a>"],
    *[
        "text",
        " ",
        "Ž &lt;&#x416;",
        "1 < 2",
        "<!-- <b> -->",
        "<script>'</div><a>'</script>",
    ],
]


@dataclass
class Element:
    tag: str
    attributes: dict
    ancestors: list = field(repr=False)
    text: str = ""

    def has_class(self, name):
        return name in self.attributes.get("class", "").split()


class ReferenceTree(HTMLParser):
    """Collects all elements of a page. An end tag also closes open descendants; unmatched end tags are ignored."""

    def __init__(self, html):
        super().__init__()
        self.elements = []
        self.open = [Element("page", {}, [])]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag != "br":
            self.open.append(self.elements[-1])

    def handle_startendtag(self, tag, attrs):
        if tag == self.open[-1].tag == "a":
            self.open.pop()
        self.elements.append(Element(tag, dict(attrs), list(self.open)))

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            for element in self.open:
                element.text += data


SELECTORS = {
    ".x": lambda element: element.has_class("x"),
    "div > b": lambda element: element.tag == "b"
    and element.ancestors[-1].tag == "div",
    '.x a[href^="/"]': lambda element: (
        element.attributes.get("href", "").startswith("/")
        and any(ancestor.has_class("x") for ancestor in element.ancestors)
    ),
}

tag_soups = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(tag_soups, min_size=1, max_size=8))
def test_block_parsing_matches_per_page_reference_parser(pages):
    markup = Markup(pa.array(pages))
    for selector, predicate in SELECTORS.items():
        expected = [
            [
                {"href": element.attributes.get("href"), "text": element.text}
                for element in filter(predicate, ReferenceTree(page).elements)
            ]
            for page in pages
        ]
        assert (
            take(select_all(selector, LINK), markup, markup.roots).to_pylist()
            == expected
        )


names = st.sampled_from(["p", "div", "ul", "li", "tr", "td", "a", "span"])
balanced_markup = st.recursive(
    st.just(["text"]),
    lambda inner: st.builds(
        lambda tag, children: [f"<{tag}>", *sum(children, []), f"</{tag}>"],
        names,
        st.lists(inner),
    ),
    max_leaves=8,
)
unbalanced_markup = st.lists(
    names.map("<{}>x".format) | names.map("</{}>y".format), max_size=20
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(balanced_markup | unbalanced_markup)
def test_truncation_preserves_parents_and_already_closed_elements(fragments):
    markup = Markup(
        pa.array(
            ["".join(fragments[:length]) for length in range(len(fragments), -1, -1)]
        )
    )
    for root, end in zip(markup.roots, markup.tags.page_bounds[1:]):
        element_offsets = np.flatnonzero(markup.tags.effects[root:end] == OPENS)
        assert (
            markup.parents[root + element_offsets] - root
        ).tolist() == markup.parents[element_offsets].tolist()
        assert (markup.ends[root + element_offsets] - root).tolist() == np.minimum(
            markup.ends[element_offsets], end - root
        ).tolist()
