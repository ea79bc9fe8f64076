"""Labelled web pages that the content model learns from.

The pages are made up. Each puts an article into one of the frames that web
sites commonly use, with one common form of every part that is not content.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_SENTENCES = (
    "The harbour was rebuilt after the storm, and trade came back within two years.",
    "Most visitors arrive in early summer.",
    "Measurements taken along the northern shore show that the water has become clearer since the mills closed, "
    "while the number of fish has hardly changed at all.",
    "Nobody knows who drew the first map.",
    "In spring the paths are wet, so good shoes and a stick are of more use than any guide book, and the short way "
    "over the ridge should be left to those who know it well.",
)
#: What stands in parts that are not content.
_ASIDES = (
    "Every pair of boots is half price until Sunday, and delivery is free.",
    "I was there last year and it rained.",
    "Our readers save on insurance when they sign up today, and those who bring a friend along get the first three "
    "months for nothing, whatever kind of car they drive.",
    "Well written, thank you!",
    "My grandfather used to work there and always said that the old way of doing it was better, but then he said that "
    "of everything, so I would not take his word for it without asking others too.",
)
_LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Travel", "Sport", "About us"))
_NOTE = "We use cookies to make this site better for you."

#: Frames around the article: opening and closing tags.
_FRAMES = (
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
    ('<div class="content">', "</div>"), ('<div id="main" class="post-body">', "</div>"),
    ('<section class="article-body">', "</section>"), ('<div class="entry text">', "</div>"), ("<div><div>", "</div></div>"), ("", ""),
)
#: Parts before and after the article, in several forms each.
_BEFORE = (
    f"<nav><ul>{_LINKS}</ul></nav>",
    f'<header><h1>The Daily Page</h1><p>News from everywhere</p></header><div class="menu"><ul>{_LINKS}</ul></div>',
    f'<header><div><h1><a href="/">The Daily Page</a></h1><h2>News from everywhere</h2><p>{_ASIDES[1]}</p></div><nav><ul>{_LINKS}</ul></nav></header>',
    f'<div id="header" class="banner"><a href="/">The Daily Page</a></div><ul class="nav navigation">{_LINKS}</ul>',
)
_NOTICES = (
    f'<div class="cookie notice">{_NOTE}</div>', f'<div class="cookie-banner popup"><p>{_NOTE}</p><button>Accept</button></div>',
    f'<div role="alert" class="consent notice">{_NOTE}</div>',
)
_ADVERTS = (
    f'<div class="ad">{_ASIDES[1]}</div>', f'<div class="ads advert"><p>{_ASIDES[0]}</p></div>',
    f'<div class="ad">{_ASIDES[2]}\n{_ASIDES[4]}</div>',
    f'<div class="sponsored promo advertisement">{_ASIDES[2]}</div>',
)
_SIDES = (
    f"<aside><h3>Read more</h3><ul>{_LINKS}</ul><p>{_ASIDES[1]}</p></aside>",
    f'<div class="sidebar widget"><h3>Popular</h3><p>{_ASIDES[0]}</p></div>',
    f'<div class="related share social"><ul>{_LINKS}</ul></div>',
    f'<div class="sidebar widget"><h3>In short</h3><ul><li>{_ASIDES[0]}</li><li>{_ASIDES[3]}</li></ul></div>',
)
_FORMS = (
    "<form><label>Your name</label><input name=a><button>Send</button></form>",
    '<form class="newsletter subscribe"><p>Get our best stories once a week.</p><select><option>Daily<option>Weekly</select></form>',
    '<form class="search"><label>Search this site</label><input name=q></form>',
)
_COMMENTS = (
    f'<section class="comments"><h2>Comments</h2><div class="comment"><p>{_ASIDES[0]}</p></div><div class="comment"><p>{_ASIDES[3]}</p></div></section>',
    f'<div id="comments" class="discussion replies"><ol><li><p>{_ASIDES[2]}</p></li><li><p>{_ASIDES[1]}</p></li></ol></div>',
)
_AFTER = (
    "<footer>&copy; The Daily Page &middot; All rights reserved.</footer>",
    f'<footer><p>{_ASIDES[2]}</p><ul>{_LINKS}</ul></footer>',
    f'<div class="footer copyright" id="footer"><p>&copy; The Daily Page. {_ASIDES[1]}</p></div>',
)

#: What some sites put around the whole page.
_WRAPPERS = (("", ""), ("<div>", "</div>"), ("<div><div>", "</div></div>"))

#: Parts of articles; each pair of braces takes the text of one block.
_PARTS = (
    "<h2>{}</h2><ul><li>{}</li><li>{}</li><li>{}</li></ul>",
    "<h3>{}</h3><p>{}</p><ol><li>{}</li><li><p>{}</p></li></ol>",
    "<table><caption>{}</caption><thead><tr><th>{}</th><th>{}</th></tr></thead>"
    "<tbody><tr><td>{}</td><td>{}</td></tr></tbody></table>",
    '<figure><img src="a.jpg"><figcaption>{}</figcaption></figure><h4>{}</h4><p>{}</p>',
    "<section><h2>{}</h2><p>{}</p><section><h3>{}</h3><p>{}</p></section></section>",
    "<h5>{}</h5><blockquote>{}</blockquote><h6>{}</h6><pre>{}</pre>",
    "<h3>{}</h3><dl><dt>{}</dt><dd>{}</dd></dl><div><p>{}</p></div>",
    "<table><tr><th>{}</th><td>{}</td></tr><tr><th>{}</th><td>{}</td></tr></table><ul><li>{}</li><li>{}</li></ul>",
)
_TITLES = ("How it began", "The northern shore", "What to bring", "Years of trade", "Maps")


def _article(n: int) -> tuple[str, list[str]]:
    """The n-th article and the text of each of its blocks."""
    texts = [_SENTENCES[(n + k) % len(_SENTENCES)] for k in range(2 + n % 4)]
    long = " ".join(" ".join([_SENTENCES[(n + k) % len(_SENTENCES)] for k in range(4)] * (1 + n % 3)).split())
    html = "<h1>{}</h1><p>{}</p>" + "<p>{}</p>" * len(texts)
    blocks = [f"A short history, part {n}", "So it was.", *texts]
    for part in (_PARTS[n % len(_PARTS)], _PARTS[(n // 3 + 4) % len(_PARTS)]):
        html += part
        for k, tag in enumerate(re.findall(r"<(\w+)>{}", part)):
            short = tag in ("h2", "h3", "h4", "h5", "h6", "th", "dt", "caption")
            blocks.append((_TITLES if short else _SENTENCES)[(n + k) % 5])
    html = (html + "<p>{}</p>").format(*blocks, long).replace("So it was.", 'So <a href="/was">it was</a>.')
    return html, [*blocks, long]


def labelled_pages(spark: SparkSession, pages: int = 96) -> DataFrame:
    """Made-up pages: ``html`` and the main ``text``, one block a line."""
    rows = []
    for n in range(pages):
        pick = lambda parts, by: parts[n // by % len(parts)]
        opened, closed = pick(_FRAMES, 1)
        body, blocks = _article(n)
        before = pick(_BEFORE, 2) + pick(_NOTICES, 3) + pick(_ADVERTS, 1)
        after = pick(_SIDES, 1) + pick(_FORMS, 2) + pick(_COMMENTS, 1) + pick(_AFTER, 1)
        inside = pick(_ADVERTS, 5) if n % 4 == 0 else ""
        wrapped, unwrapped = pick(_WRAPPERS, 1)
        rows.append((f"<html><head><title>{blocks[0]}</title></head><body>{wrapped}{before}{opened}{body}{inside}{closed}{after}{unwrapped}</body></html>",
                     "\n".join(blocks)))
    return spark.createDataFrame(rows, "html string, text string")
