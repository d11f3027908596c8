"""Generate a small synthetic training set for the default extractor.

Pages combine components of common site layouts, marked up with semantic tags, class names or
neither. The features use word counts rather than the words themselves, so the text is made of
placeholders. For better accuracy on your own crawl, train on labelled pages from it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their ``html`` and expected ``main_text``."""
    pages = (
        _SyntheticPage(Random(f"{seed}/{page_index}"))
        for page_index in range(num_pages)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([page.example() for page in pages])
    )


class _SyntheticPage:
    """Builds one synthetic page and records its article blocks as ground truth."""

    def __init__(self, rng: Random) -> None:
        self._random = rng
        self._numbers = count()
        self._main: list[str] = []
        self._marked_share = rng.choice((1.0, 1.0, 0.8, 0.0))
        self._furniture_share = rng.choice((0.0, 0.3, 0.5, 0.6, 0.7, 0.8))

    def example(self) -> dict[str, str]:
        header = self._some(
            self._notice, self._masthead, self._menu, self._trail, self._advert
        )
        content = self._article()
        if self._random.random() < 0.2:
            content = f"<table><tr><td>{self._link_list(1, 3)}<td>{content}</table>"
        content += self._some(self._related, self._comments, self._form, self._sidebar)
        if self._random.random() < 0.3:
            content = self._part("main", "main", content)
        footer = self._some(self._advert, self._footer, self._notice)
        return {
            "html": f"<body>{header}{content}{footer}</body>",
            "main_text": "\n\n".join(self._main),
        }

    def _article(self) -> str:
        level = self._random.choice((1, 1, 1, 2))
        title = self._title(level) if self._random.random() < 0.85 else ""
        if level == 1 and self._random.random() < 0.4:
            title = f"<header>{title}<div>{self._words(0, 4)}</div></header>"
        template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        )
        sections = (
            self._section(template)
            for _ in range(self._random.choice((1, 1, 2, 5, 9, 14)))
        )
        wrapper = self._random.choice(["{}"] * 8 + ["<section>{}</section>"])
        body = "".join(map(wrapper.format, sections))
        if self._random.random() < 0.3:
            body = f"<div>{body}</div>"
        boilerplate = self._some(self._share, self._tags)
        if self._marked_share == 1 and self._random.random() < 0.4:
            boilerplate += self._some(self._related, self._form, self._comments)
        if level == 1 and self._random.random() < 0.2:
            return title + self._part("article", "post", body + boilerplate)
        return self._part("article", "post", title + body + boilerplate)

    def _title(self, level: int) -> str:
        """Generate the article heading. An ``h1`` sometimes links to the article itself."""
        self._main.append(text := self._words(1, 14))
        if level == 1 and self._random.random() < 0.3:
            text = f'<a href="/">{text}</a>'
        return f"<h{level}>{text}</h{level}>"

    def _section(self, template: str) -> str:
        """Generate a paragraph, sometimes followed by more content, an advert or a link."""
        length_range = self._random.choice(
            ((1, 6), (4, 20), (15, 60), (15, 60), (40, 200))
        )
        paragraph = template.format(
            self._kept(*length_range, linked=self._random.random() < 0.3)
        )
        draw = self._random.random()
        if draw < 0.12:
            return f"{paragraph}<h2>{self._kept(1, 9)}</h2>{template.format(self._kept(10, 90))}"
        if draw < 0.18:
            items = (
                f"<li>{self._kept(2, 18)}</li>"
                for _ in range(self._random.randint(2, 5))
            )
            return f"{paragraph}<ul>{''.join(items)}</ul>"
        if draw < 0.22:
            return f"{paragraph}<blockquote><p>{self._kept(6, 45)}</p></blockquote>"
        if draw < 0.24:
            rows = (
                f"<tr><td>{self._kept(1, 4)}<td>{self._kept(1, 4)}" for _ in range(3)
            )
            return f"{paragraph}<table>{''.join(rows)}</table>"
        if draw < 0.30:
            return f'{paragraph}<div class="ad">{self._prose(1, 25)}</div>'
        if draw < 0.34:
            return f"{paragraph}<p>{self._words(0, 2)} {self._link(4, 12)}</p>"
        return paragraph

    def _notice(self) -> str:
        return self._part(
            "dialog", "cookie-notice", self._prose(10, 45) + self._link(1, 3)
        )

    def _masthead(self) -> str:
        site_name = self._random.choice((self._link(1, 5), self._words(1, 8)))
        tag = self._random.choice(("h1", "div", "div"))
        return self._part(
            "header", "masthead", f"<{tag}>{site_name}</{tag}>{self._prose(0, 9)}"
        )

    def _menu(self) -> str:
        return self._part("nav", "menu", self._link_list(1, 2))

    def _trail(self) -> str:
        breadcrumbs = (self._link(1, 2), self._link(1, 2), self._words(1, 5))
        return self._part("nav", "breadcrumbs", " &gt; ".join(breadcrumbs))

    def _advert(self) -> str:
        text = self._random.choice(
            (self._prose(1, 30), self._words(2, 14) + self._link(2, 6))
        )
        return self._part("aside", "ad", text)

    def _share(self) -> str:
        return self._part(
            "aside", "share", " ".join(self._link(1, 1) for _ in range(4))
        )

    def _tags(self) -> str:
        links = ", ".join(self._link(1, 2) for _ in range(3))
        return self._part("footer", "tags", f"{self._words(1, 2)} {links}")

    def _related(self) -> str:
        teasers = (
            f"<h3>{self._link(4, 11)}</h3>{self._prose(0, 30)}" for _ in range(3)
        )
        return self._part("aside", "related", self._heading() + "".join(teasers))

    def _comments(self) -> str:
        comments = (
            f"<div><div>{self._link(0, 2)} {self._words(1, 5)}</div>{self._prose(3, 80)}</div>"
            for _ in range(self._random.randint(1, 4))
        )
        return self._part(None, "comments", self._heading() + "".join(comments))

    def _form(self) -> str:
        return f"<form>{self._prose(4, 25)}<label>{self._words(1, 3)}</label><input></form>"

    def _sidebar(self) -> str:
        widgets = (
            self._heading(),
            self._prose(10, 70),
            self._heading(),
            self._link_list(2, 9),
        )
        return self._part("aside", "sidebar", "".join(widgets))

    def _footer(self) -> str:
        links = self._random.choice(("", self._link_list(1, 3)))
        return self._part("footer", "footer", links + self._prose(3, 50))

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in builders
            if self._random.random() < self._furniture_share
        )

    def _part(self, tag: str | None, class_name: str, content: str) -> str:
        if self._random.random() >= self._marked_share:
            return f"<div>{content}</div>"
        if tag and self._random.random() < 0.5:
            return f"<{tag}>{content}</{tag}>"
        return f'<div class="{class_name}">{content}</div>'

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._random.choice(("<p>{}</p>", "{} ")).format(
            self._words(min_words, max_words)
        )

    def _link_list(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}</li>"
            for _ in range(self._random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _kept(self, min_words: int, max_words: int, linked: bool = False) -> str:
        """Generate and record an article block. If ``linked``, up to 60% of it is link text."""
        words = self._words(min_words, max_words).split()
        self._main.append(" ".join(words))
        link_end = self._random.randint(0, 3 * len(words) // 5) if linked else 0
        return (
            f'<a href="/">{" ".join(words[:link_end])}</a> {" ".join(words[link_end:])}'
        )

    def _words(self, min_words: int, max_words: int) -> str:
        word_count = self._random.randint(min_words, max_words)
        return " ".join(f"w{next(self._numbers):04}" for _ in range(word_count))
