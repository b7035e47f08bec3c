"""Page parsers on small hand-built pages, covering every skip and defect.

The pages are made up for the tests; they carry only the structure each
parser reads, plus the noise crawled pages have (comments, scripts, unclosed
tags, entities).
"""

from __future__ import annotations

from catalogsmith.functions import html as H


def card(headline, name, summary=None, href="/products/x", extra=""):
    parts = [f"<div>{name}</div>"] if name is not None else ["<div> </div>"]
    if summary is not None:
        parts.append(f"<div>{summary}</div>")
    head = f' track-metadata-child_headline="{headline}"' if headline is not None else ""
    link = f' href="{href}"' if href is not None else ""
    return f'<a track-type="card"{head}{link}{extra}>{"".join(parts)}</a>'


def section(sid, name, *cards):
    ident = f' id="{sid}"' if sid is not None else ""
    return (f'<section class="cws-jump-section x"{ident} data-cws-menu-text="{name}">'
            + "".join(cards) + "</section>")


def sibling_page(containers):
    """Containers each followed, two blocks later, by their card block."""
    out = []
    for cid, heading, cards in containers:
        ident = f' id="{cid}"' if cid is not None else ""
        h2 = f"<h2> {heading} </h2>" if heading is not None else ""
        out.append(f'<div><div><div class="container"{ident}>{h2}</div></div></div>'
                   f"<div>spacer</div><div>{''.join(cards)}</div>")
    return "<body>" + "".join(out) + "</body>"


def sib_card(label="Lab", href="/en/products/lab/", summary="Labs.", h3=True, link=True):
    body = ("<h3>t</h3>" if h3 else "") + (
        f'<a aria-label="{label}" href="{href}">go</a>' if link else "") + (
        f"<p>{summary}</p>" if summary is not None else "")
    return f'<div class="card-body">{body}</div>'


def grouped_page(groups, root="root-cls"):
    body = []
    for name, items in groups:
        lis = "".join(items)
        body.append(f"<div><h2>{name}</h2><ul>{lis}</ul></div>")
    return f'<div class="{root}">' + "".join(body) + "</div>"


def li(name="Docs", href="/products/docs/", label="suite Docs"):
    return f'<li><a href="{href}" data-g-action="{label}"><span>{name}</span></a></li>'


def test_html_to_text():
    assert H.html_to_text(None) == ""
    assert H.html_to_text("") == ""
    assert H.html_to_text("<p>Fast &amp; simple</p>\r\n<ul><li>one</li><li>two</li></ul>"
                          "<!-- hidden --><script>x()</script>") == "Fast & simpleonetwo"
    assert H.html_to_text("  plain  text \n") == "plain  text"
