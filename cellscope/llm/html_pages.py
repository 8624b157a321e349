"""Made-up web pages with known main text, for training the extractor.

Sites name and nest their parts in many ways.  Each page picks one of them at
random for every part; an attribute ``data-main`` marks the elements of the
article, which the parser hands over as labels and never as input.
"""

from __future__ import annotations

import random

#: Names that sites give to the box of the article, and to other parts.
ARTICLE = """article main content post entry story body-text article-body post-content entry-content
main-content story-body text article-text page-content blog-post single-post prose""".split()
OTHER = {
    "links": """nav menu navbar navigation breadcrumb breadcrumbs toc sidebar side-bar related related-posts
        recommended tags categories pagination pager share social share-buttons widget links more-stories top-bar""".split(),
    "notes": """ad ads advert advertisement banner promo promotion sponsor sponsored cookie cookie-notice notice consent gdpr
        alert popup modal newsletter subscribe signup paywall disclaimer copyright footer site-footer header site-header
        masthead byline-box author-box widget aside""".split(),
    "talk": "comments comment comment-list discussion replies reply responses reader-comments respond".split(),
    "form": "form search search-form login contact-form signup-form newsletter-form comment-form".split(),
}
_TAGS = {"links": ("nav", "div", "aside", "ul", "section"), "notes": ("div", "aside", "footer", "header", "section"),
         "talk": ("div", "section", "ol"), "form": ("form", "div")}


def labelled_page(r: random.Random) -> str:
    """One page."""
    def words(low: int, high: int) -> str:
        out = ["".join(r.choice("aeiourstlnmdé") for _ in range(r.randint(2, 9))) for _ in range(r.randint(low, high))]
        return " ".join(w + r.choice(["", "", "", "", "", ",", "."]) for w in out).capitalize() + r.choice(["", "."])

    def link(n: int = 3) -> str:
        return f'<a href="/{r.randint(0, 999)}">{words(1, n)}</a>'

    def named(tag: str, name: str, inner: str, mark: str = "") -> str:
        where = r.choice(["class", "class", "id"])
        given = f' {where}="{name}"' if tag in ("div", "section", "ul", "ol") or r.random() < 0.4 else ""
        return f"<{tag}{given}{mark}>{inner}</{tag}>"

    def other(kind: str) -> str:
        if kind == "links":
            inner = "".join(f"<li>{link()}</li>" for _ in range(r.randint(2, 8)))
            inner = r.choice([f"<ul>{inner}</ul>", inner, f"<h3>{words(1, 3)}</h3><ul>{inner}</ul>"])
        elif kind == "notes":
            inner = r.choice([words(2, 25), f"<p>{words(3, 40)}</p>", f"&copy; 2020 {words(1, 4)} &middot; {link()}",
                              f"<h1>{words(1, 4)}</h1>{link()}", f"<p>{words(5, 20)} {link()}</p><button>{words(1, 2)}</button>"])
        elif kind == "talk":
            inner = f"<h3>{words(1, 3)}</h3>" * r.randint(0, 1) + "".join(
                r.choice([f"<p>{words(3, 60)}</p>", f'<div class="comment"><b>{words(1, 2)}</b><p>{words(3, 60)}</p></div>',
                          f"<li><p>{words(3, 50)}</p></li>"]) for _ in range(r.randint(1, 5)))
        else:
            inner = f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>" + f"<p>{words(3, 12)}</p>" * r.randint(0, 1)
        return named(r.choice(_TAGS[kind]), r.choice(OTHER[kind]), inner)

    m = " data-main"

    def block() -> str:
        kind = r.random()
        if kind < 0.72:
            text = words(*r.choice([(1, 4), (5, 40), (30, 120)]))
            text = r.choice([text, text, f"{text} {link()} {words(2, 12)}", f"<b>{text}</b>", f"{text}<br>{words(2, 9)}"])
            return f"<p{m}>{text}</p>"
        if kind < 0.8:
            return f"<h2{m}>{words(1, 7)}</h2>"
        if kind < 0.87:
            return f"<ul{m}>" + "".join(f"<li{m}>{words(2, 20)}</li>" for _ in range(r.randint(2, 5))) + "</ul>"
        if kind < 0.91:
            return f"<blockquote{m}><p{m}>{words(5, 40)}</p></blockquote>"
        if kind < 0.94:
            return f"<table{m}><tr{m}>" + f"<td{m}>{words(1, 4)}</td>" * 3 + "</tr></table>"
        if kind < 0.96:
            return f"<pre{m}>{words(3, 20)}</pre>"
        return f"<div{m}><p{m}>{words(8, 60)}</p></div>"

    kinds = list(OTHER)
    story = [f"<h1{m}>{words(2, 10)}</h1>", *(block() for _ in range(r.randint(1, 12)))]
    for _ in range(r.choice([0, 0, 1, 2])):
        story.insert(r.randint(1, len(story)), other(r.choice(kinds)))
    tag = r.choice(["article", "article", "main", "div", "div", "section"])
    page = named(tag, r.choice(ARTICLE), "".join(story), m)
    if r.random() < 0.3:
        page = named(r.choice(["main", "div"]), r.choice(["content", "main", "wrapper", "page"]), page + other("talk") * r.randint(0, 1), m)
    before = "".join(other(r.choice(["links", "notes", "notes", "form"])) for _ in range(r.randint(0, 4)))
    after = "".join(other(r.choice(kinds)) for _ in range(r.randint(0, 4)))
    if r.random() < 0.3:
        return f'<html><body><div class="{r.choice(["wrapper", "container", "page", "site"])}"{m}>{before}{page}{after}</div></body></html>'
    return f"<html><body>{before}{page}{after}</body></html>"


def labelled_pages(n: int, seed: int = 1) -> list[str]:
    r = random.Random(seed)
    return [labelled_page(r) for _ in range(n)]
