"""Hand-made captured pages for tests.  All names, parties and courts are made up."""

from __future__ import annotations

import datetime as dt

SUMMARY_DEFAULT = [
    ("Case Number:", "CV00000001"),
    ("Court:", "Municipal Civil"),
    ("Case Caption:", "Elm &amp; Oak LLC vs. Tenant One"),
    ("Judge:", "&nbsp;"),
    ("Filed Date:", "6/6/2022"),
    ("Case Type:", "Eviction"),
    ("Amount:", "$1,250.00"),
    ("Disposition:", "06/27/2022 - Dismissed"),
]

PARTIES_DEFAULT = [
    ["Elm &amp; Oak LLC", "1 Elm St<br>Sampleton", "P 1", "Counsel One"],
    ["Tenant One", "2 Oak St<br>Sampleton", "D 1"],
]


def summary_table(rows) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in (r if isinstance(r, (list, tuple)) else [r])) + "</tr>\n"
        for r in rows
    )
    return f'<table id="case_summary_table"><tbody>\n{body}</tbody></table>'


def party_table(rows) -> str:
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>\n" for r in rows)
    return (
        '<table id="party_info_table">\n<thead><tr><th>Name</th><th>Address</th><th>Party</th>'
        f"<th>Attorney</th></tr></thead><tbody>\n{body}</tbody></table>"
    )


def case_page(summary=SUMMARY_DEFAULT, parties=PARTIES_DEFAULT) -> str:
    parts = ["<html><head><script>var x='<table>';</script></head><body><!-- c -->"]
    if summary is not None:
        parts.append(f"<table><tbody><tr><td><div>{summary_table(summary)}</div></td></tr></tbody></table>")
    if parties is not None:
        parts.append(party_table(parties))
    parts.append("</body></html>")
    return "\n".join(parts)


def listing_page(rows) -> str:
    body = "".join(
        f"<tr><td>{num}</td><td></td><td></td><td></td><td>{'<form method=post></form>' if link else ''}</td></tr>\n"
        for num, link in rows
    )
    return (
        '<html><body><table id="munciv_classlist_table"><thead><tr><th>Case</th></tr></thead>'
        f"<tbody>\n{body}</tbody></table></body></html>"
    )


CAPTURED = dt.datetime(2022, 7, 1, 12, 0, 0)


def case_pages_df(spark, pages):
    """pages: list of (page_id, case_number, html[, fetched_at[, status]])."""
    from docketflow import schema

    rows = []
    for p in pages:
        page_id, case_number, html = p[:3]
        fetched = p[3] if len(p) > 3 else CAPTURED
        status = p[4] if len(p) > 4 else "ok"
        rows.append((page_id, case_number, fetched, status, html))
    return spark.createDataFrame(rows, schema.CASE_PAGES)


def listing_pages_df(spark, pages):
    """pages: list of (page_id, window_start, window_end, fetched_at, rows[, class, court])."""
    from docketflow import schema

    rows = []
    for p in pages:
        page_id, ws, we, fetched, listed = p[:5]
        cls = p[5] if len(p) > 5 else "G"
        court = p[6] if len(p) > 6 else "M0001"
        rows.append((page_id, court, cls, ws, we, fetched, listing_page(listed)))
    return spark.createDataFrame(rows, schema.LISTING_PAGES)
