"""Generate HTML pages with random layouts, along with their expected article text. All text is synthetic."""

import random
import re

from tests.llm.rows import generate_text

PART_TAGS = {
    "header": "header",
    "menu": "nav",
    "post": "article",
    "sidebar": "aside",
    "footer": "footer",
}


class Layout:
    """A generated page with its `html` and expected `article` text.

    `style` controls how sections are marked up: "tags" (semantic tags), "names" (descriptive class names),
    "codes" (opaque class names) or "none" (plain divs).
    """

    def __init__(self, seed, style):
        self.draw, self.style = random.Random(seed), style
        self.codes = {}
        post = self._post()
        self.article = " ".join(
            re.sub("<[^>]*>", " ", re.sub("<!--ad-->.*?<!--/ad-->", "", post)).split()
        )
        column = (
            post
            + self._maybe(0.4, self._related())
            + self._maybe(0.6, self._comments())
        )
        columns = [
            self._part("column", column) if self._chance(0.6) else column,
            self._maybe(0.7, self._sidebar()),
        ]
        self.draw.shuffle(columns)
        content = (
            self._part("row", "".join(columns))
            if self._chance(0.6)
            else "".join(columns)
        )
        logo = self.draw.choice(
            ["<a href='/'>Site</a>", "<h1><a href='/'>Site</a></h1>", "<h1>Site</h1>"]
        )
        header = self._part("header", f"{logo}<p>{self._words(3, 9)}</p>")
        notice = self._part(
            "notice", f"<p>{self._words(15, 40)} {self._link()}</p><button>OK</button>"
        )
        footer = self._part(
            "footer", f"<p>&copy; {self._words(5, 30)}</p>{self._links()}"
        )
        body = (
            header
            + self._part("menu", self._links())
            + self._maybe(0.5, notice)
            + content
            + footer
        )
        self.html = f"<html><head><title>{self.title} | Site</title></head><body>{body}</body></html>"

    def _post(self):
        self.title, level = self._words(3, 9), self.draw.choice("1112")
        blocks = [
            self._paragraph(),
            *(self._block() for _ in range(self.draw.choice([0, 1, 2, 4, 8, 16]))),
        ]
        if self._chance(0.3) and self.style in ("tags", "names"):
            blocks.insert(
                1,
                f"<!--ad--><div class=advert>{self._words(8, 20)} {self._link()}</div><!--/ad-->",
            )
        body = (
            self._part("text", "".join(blocks))
            if self._chance(0.4)
            else "".join(blocks)
        )
        heading = f"<h{level}>{self.title}</h{level}>"
        return self._part(
            "post",
            (self._part("top", heading) if self._chance(0.25) else heading) + body,
        )

    def _block(self):
        items = [self._words(2, 12) for _ in range(self.draw.randint(2, 6))]
        candidates = [
            self._paragraph(),
            f"<h3>{self._words(2, 6)}</h3>{self._paragraph()}",
            f"<blockquote>{self._paragraph()}</blockquote>",
            "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>",
            "<table>"
            + "".join(f"<tr><td>{item}</td><td>{len(item)}</td></tr>" for item in items)
            + "</table>",
        ]
        return self.draw.choices(candidates, [10, 2, 1, 1, 1])[0]

    def _paragraph(self):
        inline = self._maybe(0.3, self._link()) + self._maybe(
            0.3, f" <em>{self._words(1, 3)}</em>"
        )
        return f"<p>{self._words(10, 60)} {inline} {self._words(5, 40)}</p>"

    def _comments(self):
        byline = self.draw.choice(
            ["<a href='/u'>{}</a>", "<b>{}</b>", "<div><a href='/u'>{}</a> 2 May</div>"]
        )
        comments = [
            f"{byline.format(self._words(1, 2))}<p>{self._words(5, 80)}</p>"
            for _ in range(self.draw.randint(1, 12))
        ]
        if self._chance(0.3):
            thread = (
                "<ol>"
                + "".join(f"<li>{comment}</li>" for comment in comments)
                + "</ol>"
            )
        else:
            thread = "".join(self._part("comment", comment) for comment in comments)
        return self._part(
            "comments", self._maybe(0.5, f"<h3>{self._words(1, 2)}</h3>") + thread
        )

    def _sidebar(self):
        about = self._maybe(0.6, f"<p>{self._words(15, 60)}</p>")
        return self._part(
            "sidebar", f"<h3>{self._words(1, 2)}</h3>{about}{self._links()}"
        )

    def _related(self):
        teasers = (
            f"<div><h4>{self._link()}</h4><p>{self._words(10, 30)}</p></div>"
            for _ in range(4)
        )
        return self._part("related", "".join(teasers))

    def _part(self, name, content):
        if self.style == "tags" and name in PART_TAGS:
            return f"<{PART_TAGS[name]}>{content}</{PART_TAGS[name]}>"
        if self.style == "codes":
            name = self.codes.setdefault(name, f"x{len(self.codes)}")
        return (
            f"<div>{content}</div>"
            if self.style == "none"
            else f"<div class='{name}'>{content}</div>"
        )

    def _links(self):
        return (
            "<ul>"
            + "".join(
                f"<li>{self._link()}</li>" for _ in range(self.draw.randint(3, 9))
            )
            + "</ul>"
        )

    def _link(self):
        return f"<a href='/page'>{self._words(1, 4)}</a>"

    def _words(self, min_words, max_words):
        return generate_text(
            self.draw.random(), self.draw.randint(min_words, max_words)
        )

    def _maybe(self, probability, markup):
        return markup if self._chance(probability) else ""

    def _chance(self, probability):
        return self.draw.random() < probability
