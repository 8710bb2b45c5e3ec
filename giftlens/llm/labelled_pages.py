"""Web pages in which every text is labelled as main text or not.

Labels are attributes: ``data-label="text"`` or ``"other"`` holds for everything
inside an element until another label. Pages labelled by hand can be added in the same form.
The ones here are made up: each combines the ways in which sites commonly mark up their parts.
"""

from __future__ import annotations

from random import Random

MAIN = ("article", "main", "section", "div", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry-content"',
        'div class="article-text"', 'div class="text"', 'div class="story"', 'div id="article"', 'section class="page"', 'div id="main" role="main"', 'div itemprop="articleBody"',
        'article class="post"', 'div class="wrapper container"', 'td class="body"')

#: Start tag of each part that isn't main text, by what the part holds.
LINKS = ("nav", 'nav class="navbar"', 'div id="menu"', 'ul class="menu"', 'div class="navigation main-nav"', 'div role="navigation"',
         'ol class="breadcrumb"', 'div class="breadcrumbs"', 'div class="pagination pager"', "aside", 'div class="sidebar"', 'div id="sidebar"',
         'aside class="widget"', 'div class="related"', 'div class="recommended popular"', 'section class="more trending"', 'div class="tags"',
         'ul class="share social"', 'div class="toc"', "div", "ul", "table", 'table class="nav"')
#: Parts that hold links without saying what they are for. Within the main text they belong to it, as lists of sources do.
UNNAMED = ("div", "ul", "table")
SHORT = ("header", 'div id="header"', 'div class="site-header masthead"', 'div class="topbar banner"', 'div class="logo branding"', "footer",
         'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'footer class="colophon legal"', "form", 'form class="search"',
         'div class="login signup"', 'form id="contact"', 'div class="share"')
PROSE = ('div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="promo sponsored"', 'div id="ad-banner"',
         "aside", 'aside class="sidebar"', 'div class="widget about"', 'div class="cookie-notice"', 'div id="cookie-banner"', 'div class="consent gdpr"',
         'div role="dialog"', 'div class="modal popup"', 'div class="notice alert" role="alert"', 'div class="newsletter subscribe"', 'div class="disclaimer"',
         'div class="paywall message"', 'div role="complementary"', 'div class="footer"', 'div class="cc-window cc-banner"', 'div class="cc-window"',
         'div id="cookieconsent"', 'div class="cmp-banner"', 'div class="privacy-notice"', 'div class="notification-bar"', 'div class="gdpr-banner"')
COMMENTS = ('section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div class="discussion thread"', 'div id="disqus_thread"',
            'div class="responses replies"', 'section class="reader-comments"', 'div class="reviews"', 'div class="feedback"')


def _words(random: Random, least: int, most: int) -> str:
    return " ".join("x" * random.randint(2, 9) for _ in range(random.randint(least, most)))


def _sentences(random: Random, least: int, most: int) -> str:
    return " ".join(_words(random, 4, 18).capitalize() + "." for _ in range(random.randint(least, most)))


def _inside(start: str, body: str, label: str = "") -> str:
    return f"<{start}{f' data-label="{label}"' if label else ''}>{body}</{start.split()[0]}>"


def _links(random: Random, start: str) -> str:
    """An element with links alone, written as its tag has it."""
    links = [f'<a href="/">{_words(random, 1, 6)}</a>' for _ in range(random.randint(2, 9))]
    if start.startswith("table"):
        across = random.random() < 0.5
        return _inside(start, "<tr>" * across + "".join(f"<td>{x}</td>" if across else f"<tr><td>{x}</td></tr>" for x in links) + "</tr>" * across)
    tag = random.choice(("li", "li", "p", ""))
    body = "".join(f"<{tag}>{x}</{tag}>" for x in links) if tag else " ".join(links)
    return _inside(start, body if start[:2] in ("ul", "ol") or tag != "li" else f"<ul>{body}</ul>")


def _other(random: Random, links: tuple[str, ...] = LINKS) -> str:
    kind = random.choice("llsspp")
    if kind == "l":
        start = random.choice(links)
        return _links(random, start).replace(f"<{start}", f'<{start} data-label="other"', 1)
    if kind == "s":
        body = _words(random, 1, 12)
        return _inside(random.choice(SHORT), random.choice((body, f"<p>{body}</p>", f"<h1>{body}</h1>", f"<div>{body}</div><label>{body}</label>")), "other")
    body = _sentences(random, 1, 4)
    return _inside(random.choice(PROSE), random.choice((body, f"<p>{body}</p>", f"<h3>{_words(random, 1, 4)}</h3><p>{body}</p>")), "other")


def _comments(random: Random) -> str:
    each = ('div class="comment"', 'li class="comment"', 'article class="reply"', "li", "div")
    start = random.choice(each)
    said = [_inside(start, f"<b>{_words(random, 1, 2)}</b><p>{_sentences(random, 1, 6)}</p>") for _ in range(random.randint(1, 5))]
    return _inside(random.choice(COMMENTS), f"<h2>{_words(random, 1, 2)}</h2>{''.join(said)}", "other")


def _main(random: Random) -> str:
    parts = [random.choice(("<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h2>{}</h2>", "{}", "", "")).format(_words(random, 2, 12))]
    parts += [f"<p>{_words(random, 1, 12)}</p>"] * (random.random() < 0.3 or not parts[0])
    for _ in range(random.choice((0, 1, 2, 4, 7, 12))):
        kind = random.random()
        if kind < 0.7:
            parts.append(f"<p>{_sentences(random, 1, 8)}</p>")
        elif kind < 0.78:
            parts.append(f'<p>{_sentences(random, 1, 3)} <a href="/">{_words(random, 1, 5)}</a> {_sentences(random, 1, 3)}</p>')
        elif kind < 0.84:
            parts.append(f"<h2>{_words(random, 1, 8)}</h2>")
        elif kind < 0.87:
            parts.append(f'<p><a href="/">{random.choice((_words(random, 2, 12), _sentences(random, 1, 2)))}</a></p>')
        elif kind < 0.92:
            items = "".join(f"<li>{_words(random, 1, 20)}</li>" for _ in range(random.randint(2, 6)))
            parts.append(random.choice((f"<ul>{items}</ul>", f"<blockquote>{_sentences(random, 1, 4)}</blockquote>", f"<pre>{_words(random, 3, 30)}</pre>",
                                        f"<table><tr><td>{_words(random, 1, 4)}</td><td>{_words(random, 1, 4)}</td></tr></table>",
                                        f"<figure><figcaption>{_words(random, 3, 15)}</figcaption></figure>", f"<div>{_sentences(random, 1, 5)}</div>")))
        else:
            parts.append(_other(random, tuple(x for x in LINKS if x not in UNNAMED)))
    if random.random() < 0.25:
        parts += [random.choice(("<h2>{}</h2>", "<h3>{}</h3>", "<p>{}</p>", "")).format(_words(random, 1, 3)), _links(random, random.choice(("ul", "ul", "ol", "div")))]
    return _inside(random.choice(MAIN), "".join(parts), "text")


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """``count`` different pages, always the same for one ``seed``."""
    random, pages = Random(seed), []
    for _ in range(count):
        before = [_other(random) for _ in range(random.randint(0, 5))]
        after = [_comments(random)] * (random.random() < 0.4) + [_other(random) for _ in range(random.randint(0, 5))]
        middle = _main(random)
        if random.random() < 0.4:
            start = random.choice(("div", 'div class="wrapper"', 'div id="page"', 'div class="container row"', "main"))
            cut = random.randint(0, len(after))
            middle, after = _inside(start, middle + "".join(after[:cut])), after[cut:]
        elif random.random() < 0.2:
            # Old pages are laid out as a table, with the menu in a cell beside the text.
            menu = random.choice((" ", "<br>", "")).join(f'<a href="/">{_words(random, 1, 3)}</a>' for _ in range(random.randint(2, 9)))
            cells = [f'<td data-label="other">{menu}</td>', f"<td>{middle}</td>"]
            middle = f"<table><tr>{''.join(cells if random.random() < 0.7 else cells[::-1])}</tr></table>"
        pages.append(f"<html><body>{''.join(before)}{middle}{''.join(after)}</body></html>")
    return pages
