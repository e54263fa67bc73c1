"""Generate training examples for the block labeller without manual annotation.

Labels are inferred from pages whose markup identifies the article. Their text is also rendered in
random synthetic layouts, some with no semantic markup, so that the labeller generalises beyond the
sampled templates.
"""

import math
import random
import string
from html import escape

from quayside.llm.html_blocks import Block, read_blocks

# Tag names and dot-prefixed class names commonly used for each page section.
ARTICLE_SELECTORS = (
    "article",
    ".article .entry .post .story",
    "main .main .content",
)
BOILERPLATE_SELECTORS = {
    "menu": "nav menu .nav .navbar .navigation .menu .breadcrumb .breadcrumbs .pagination .links",
    "header": "header .header .head .masthead .topbar .logo",
    "footer": "footer .footer .foot .copyright .contentinfo .legal",
    "sidebar": "aside .sidebar .side .aside .widget .related .complementary .share .social .tags",
    "notice": "dialog .notice .cookie .cookies .consent .alert .popup .modal .disclaimer",
    "advert": ".ad .ads .advert .advertisement .banner .sponsor .sponsored .promo",
    "form": "form .form .newsletter .subscribe .signup .search .login",
    "comments": ".comment .comments .reply .replies .discussion .responses",
}
# Typical text for boilerplate sections.
BOILERPLATE_PHRASES = {
    "footer": "© Copyright. All rights reserved. Privacy policy · Terms of use",
    "notice": "We use cookies to improve your experience. Accept",
    "advert": "Advertisement: sponsored offer",
    "form": "Subscribe to our newsletter. Your email",
}
_ALL_BOILERPLATE_SELECTORS = frozenset(" ".join(BOILERPLATE_SELECTORS.values()).split())
_GROUND_TRUTH_MARKER = "main-text"

Example = tuple[list[Block], list[float]]


def with_roles(path: frozenset[str]) -> frozenset[str]:
    """Return `path` plus a token per matching role, so equivalent selectors share a feature."""
    roles = {
        **BOILERPLATE_SELECTORS,
        "any": " ".join(_ALL_BOILERPLATE_SELECTORS),
        "article": " ".join(ARTICLE_SELECTORS),
    }
    return path | {
        f"role {role}"
        for role, selectors in roles.items()
        if path & {*selectors.split()}
    }


def informative_paths(blocks: list[Block]) -> list[frozenset[str]]:
    """Return block paths without misleading page-wide boilerplate selectors, such as a form.

    These wrappers are only removed if some other selector on the page identifies a role.
    """
    paths = [block.path for block in blocks]
    wrappers = _ALL_BOILERPLATE_SELECTORS.intersection(*paths)
    if wrappers and any(with_roles(path - wrappers) - path for path in set(paths)):
        return [path - wrappers for path in paths]
    return paths


def label_by_markup(blocks: list[Block]) -> list[float]:
    """Label each block 1 for article content, 0 for boilerplate, or NaN if markup is ambiguous."""
    paths = informative_paths(blocks)
    for selectors in map(str.split, ARTICLE_SELECTORS):
        article_mask = [
            path.isdisjoint(_ALL_BOILERPLATE_SELECTORS)
            and not path.isdisjoint(selectors)
            for path in paths
        ]
        if any(article_mask):
            # An h1 outside the article body could be either the article title or the site name.
            defaults = [math.nan if block.tag == "h1" else 0.0 for block in blocks]
            return [
                1.0 if is_article else label
                for is_article, label in zip(article_mask, defaults)
            ]
    return [math.nan] * len(blocks)


class LayoutGenerator:
    """Renders paragraphs in random page layouts with known block labels."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._paragraphs = paragraphs
        self._chance = random.Random(seed)

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _text(self, max_words: int) -> str:
        words = self._chance.choice(self._paragraphs).split(maxsplit=max_words)
        return escape(
            " ".join(words[: self._chance.randint(1 + max_words // 4, max_words)])
        )

    def _several(self, template: str, max_words: int, max_repeats: int) -> str:
        count = self._chance.randint(1, max_repeats)
        return "".join(
            template.format(self._text(max_words), self._text(2)) for _ in range(count)
        )

    def _element(self, selectors: str, inner_html: str) -> str:
        """Wrap `inner_html` using a random selector, or in a plain div if `selectors` is empty."""
        random_class = "".join(self._chance.choices(string.ascii_lowercase, k=4))
        selector = self._chance.choice(selectors.split() or ["div"])
        tag = (
            self._chance.choice(["div", "div", "section"])
            if selector[0] == "."
            else selector
        )
        classes = [selector[1:]] * (selector[0] == ".") + [random_class] * self._maybe(
            0.5
        )
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _surrounding(self, section: str, is_semantic: bool) -> str:
        links = [
            f"<ul>{self._several('<li><a>{}</a></li>', 8 if section == 'sidebar' else 2, 7)}</ul>",
            self._several("<a>{}</a> | ", 2, 6),
        ]
        plain = [
            self._text(30),
            self._several("<p>{}</p>", 80 if is_semantic else 20, 2),
        ]
        comments = [
            self._several("<div><a>{1}</a><p>{0}</p></div>", 80, 4),
            self._several(
                "<article><h4>{1}</h4><p>{0}</p><a>Reply</a></article>", 80, 3
            ),
            f"<ol>{self._several('<li><b>{1}</b>: {0}</li>', 80, 4)}</ol>",
        ]
        choices = {"menu": links, "comments": comments + plain * is_semantic}
        inner_html = self._chance.choice(choices.get(section, links + plain * 2))
        if section in BOILERPLATE_PHRASES and self._maybe(0.3):
            inner_html += f"<p>{BOILERPLATE_PHRASES[section]}</p>"
        if self._maybe(0.3):
            heading = "h1" if section == "header" else self._chance.choice(["h2", "h3"])
            inner_html = f"<{heading}>{self._text(3)}</{heading}>{inner_html}"
        return self._element(
            BOILERPLATE_SELECTORS[section] if is_semantic else "", inner_html
        )

    def _parts(self, sections: str, max_sections: int, semantic_prob: float) -> str:
        sampled = self._chance.sample(
            sections.split(), self._chance.randint(0, max_sections)
        )
        return "".join(
            self._surrounding(section, self._maybe(semantic_prob))
            for section in sampled
        )

    def _article(self, is_semantic: bool) -> str:
        default_template = self._chance.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br>"]
        )
        other_templates = [
            "<h2>{1}</h2>" + default_template.replace("{}", "{0}"),
            "<h3>{1}</h3><p>{0} <a>{1}</a></p>",
            "<ul><li>{0}</li><li>{1}</li></ul>",
            "<ol><li>{1}</li><li>{0}</li></ol>",
            "<blockquote><p>{}</p></blockquote>",
            "<section><p><b>{}</b></p></section>",
            "<table><tr><th>{1}</th><td>{0}</td></tr></table>",
            "<pre>{}</pre>",
        ]
        title = self._chance.choice(["<h1>{}</h1>"] * 4 + ["<h2>{}</h2>", ""])
        body = f"<{_GROUND_TRUTH_MARKER}>{title.format(self._text(12))}</{_GROUND_TRUTH_MARKER}>"
        if is_semantic and self._maybe(0.2):
            body = self._element("header .header", body)
        for _ in range(self._chance.randint(1, 6)):
            template = (
                self._chance.choice(other_templates)
                if self._maybe(0.3)
                else default_template
            )
            body += f"<{_GROUND_TRUTH_MARKER}>{self._several(template, 200, 3)}</{_GROUND_TRUTH_MARKER}>"
            if is_semantic and self._maybe(0.4):
                body += self._parts(
                    "advert sidebar form notice comments footer menu", 1, 1.0
                )
        return self._element(
            " ".join(["article", *ARTICLE_SELECTORS]) if is_semantic else "", body
        )

    def example(self) -> Example:
        """Generate a synthetic page and return its blocks and their labels."""
        semantic_prob = self._chance.choice([0.0, 0.7, 1.0, 1.0])
        page = self._article(self._maybe(semantic_prob))
        if self._maybe(0.95):
            page += self._parts("comments sidebar advert form", 2, semantic_prob)
            if self._maybe(0.4):
                page = self._element(
                    ARTICLE_SELECTORS[-1] if semantic_prob == 1 else "", page
                )
            prefix = self._parts(
                "header menu notice advert sidebar form", 4, semantic_prob
            )
            page = (
                prefix
                + page
                + self._parts("footer sidebar notice menu", 2, semantic_prob)
            )
        page = self._element("", page) if self._maybe(0.3) else page
        blocks = read_blocks("<body>" * self._maybe(0.8) + page)
        labels = [float(_GROUND_TRUTH_MARKER in block.path) for block in blocks]
        return [
            block._replace(path=block.path - {_GROUND_TRUTH_MARKER}) for block in blocks
        ], labels
