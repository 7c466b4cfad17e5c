"""Synthetic websites with a seeded layout per site and generated text per page."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_text

# Section markup styles: HTML5 tags, descriptive class names, opaque class names, or no markers.
STYLES = ("semantic", "named", "opaque", "bare")

_TAGS = dict(
    header="header", menu="nav", post="article", sidebar="aside", footer="footer"
)


def make_site_page(style: str, site_id: int, page_number: int) -> tuple[str, str]:
    """Generate one page of a site and return its HTML and article text."""
    site_rng = random.Random(site_id)
    page_rng = random.Random(f"{site_id} {page_number}")

    def wrap(section: str, inner_html: str) -> str:
        if style == "semantic" and section in _TAGS:
            return f"<{_TAGS[section]}>{inner_html}</{_TAGS[section]}>"
        opaque_name = "".join(
            random.Random(f"{site_id} {section}").choices("qxzjk", k=6)
        )
        class_name = dict(opaque=opaque_name, bare="").get(style, section)
        return f"<div class='{class_name}'>{inner_html}</div>"

    def make_text(min_words: int, max_words: int) -> str:
        return generate_text(
            page_rng.getrandbits(40), page_rng.randint(min_words, max_words)
        )

    def make_boilerplate(num_words: int) -> str:
        return generate_text(site_rng.getrandbits(40), num_words)

    def make_links() -> str:
        return f"<ul>{''.join(f'<li><a href=/>{make_text(1, 6)}</a>' for _ in range(5))}</ul>"

    def maybe_include(markup: str) -> str:
        return markup * (site_rng.random() < 0.5)

    blocks = [("h1", make_text(3, 8)), ("p", make_text(20, 90))]
    for tag in page_rng.choices(
        ["p", "p", "p", "h2", "blockquote", "li"], k=page_rng.randint(0, 9)
    ):
        blocks.append(
            (tag, make_text(2, 9) if tag in ("h2", "li") else make_text(5, 90))
        )
    title, *body_blocks = (
        f"<ul><li>{text}</ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"
        for tag, text in blocks
    )
    body_blocks.insert(
        page_rng.randint(1, len(body_blocks)),
        maybe_include(wrap("ad", f"<a href=/>{make_text(4, 12)}</a>")),
    )
    body = "".join(body_blocks) + maybe_include(wrap("share", make_boilerplate(5)))
    post = wrap(
        "post", title + (wrap("text", body) if site_rng.random() < 0.4 else body)
    )

    comments = (
        f"<b>{make_text(1, 2)}</b><p>{make_text(5, 120)}</p>"
        for _ in range(page_rng.randint(0, 6))
    )
    thread = f"<h3>{make_boilerplate(2)}</h3>" + "".join(
        wrap("comment", comment) for comment in comments
    )
    form = maybe_include(f"<form><p>{make_boilerplate(12)}</p><input name=mail></form>")
    main_column = (
        post
        + maybe_include(wrap("related", make_links()))
        + maybe_include(wrap("comments", thread))
        + form
    )
    teasers = "".join(
        f"<h4><a href=/>{make_text(3, 6)}</a></h4><p>{make_text(8, 25)}"
        for _ in range(2)
    )
    columns = [
        wrap("column", main_column) if site_rng.random() < 0.5 else main_column,
        maybe_include(
            wrap(
                "sidebar",
                f"<h3>{make_boilerplate(2)}</h3>{make_links()}{maybe_include(teasers)}",
            )
        ),
    ]
    site_rng.shuffle(columns)
    content = (
        wrap("row", "".join(columns)) if site_rng.random() < 0.5 else "".join(columns)
    )
    header = wrap(
        "header",
        maybe_include(f"<h1>{make_boilerplate(2)}</h1>") + wrap("menu", make_links()),
    )
    header += maybe_include(
        wrap("notice", f"<p>{make_boilerplate(60)}</p>")
    ) + maybe_include(wrap("ad", make_text(5, 15)))
    footer = wrap(
        "footer",
        f"<p>{make_boilerplate(40)}</p>" + maybe_include(f"<p>{make_text(3, 10)}</p>"),
    )
    return header + content + footer, "\n".join(text for _, text in blocks)
