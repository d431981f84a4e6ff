"""A slow, independent reading of the pages in plain Python, for cross-checks.

It walks the markup with the standard library's HTML parser instead of
regular expressions, and applies the record rules row by row.
"""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

BLOCKS = {
    "address", "article", "aside", "blockquote", "caption", "center", "dd", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "tbody", "tfoot",
    "thead", "tr", "ul",
}


def _strip(s: str) -> str:
    return "".join(s).strip()


class TableReader(HTMLParser):
    """Collects the complete body rows of the table with one id, as lists of cell texts."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.depth = 0  # nesting depth inside the target table, 0 when outside
        self.in_head = False
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None
        self.raw_cell: list[str] | None = None
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.depth == 0:
            if tag == "table" and dict(attrs).get("id") == self.table_id and not self.found:
                self.found = True
                self.depth = 1
            return
        if tag == "thead":
            self.in_head = True
        elif tag == "tr" and not self.in_head:
            self.row = []
        elif tag in ("td", "th") and self.row is not None:
            self.cell, self.raw_cell = [], []
        elif self.cell is not None:
            if tag == "br" or tag in BLOCKS:
                self.cell.append("\n")
            if tag == "form":
                self.raw_cell.append("<form")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.depth == 0:
            return
        if tag == "table":
            self.depth = 0
        elif tag == "thead":
            self.in_head = False
        elif tag in ("td", "th") and self.cell is not None:
            self.row.append((self.cell, self.raw_cell))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None
        elif self.cell is not None and tag in BLOCKS:
            self.cell.append("\n")

    def handle_data(self, data):
        if self.cell is not None and not self.skip:
            self.cell.append(re.sub(r"[ \t\n\r\f]+", " ", data))


def table_rows(html: str, table_id: str):
    reader = TableReader(table_id)
    reader.feed(html or "")
    return reader.found, reader.rows


def cell_text(parts, sep="\n") -> str:
    lines = [line.strip() for line in "".join(parts).split("\n")]
    return sep.join(lines).strip()


def listing_rows(html: str):
    _, rows = table_rows(html, "munciv_classlist_table")
    out = []
    for pos, cells in enumerate(rows):
        num = cell_text(cells[0][0]) if cells else ""
        linked = len(cells) >= 5 and "<form" in "".join(cells[4][1])
        out.append((pos, num or None, linked))
    return out


def parse_date(text):
    if text is None:
        return None
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        m, d, y = (int(x) for x in text.split("/"))
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T].*)?", text, re.S)
    if m:
        try:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None
    return None


LABELS = {
    "CASE NUMBER": "case_number", "COURT": "court", "CASE CAPTION": "case_caption", "JUDGE": "judge",
    "FILED DATE": "filed_text", "CASE TYPE": "case_type", "AMOUNT": "amount", "DISPOSITION": "disposition",
}


def page_record(html: str, status):
    """(reason, page filed date, record dict) of one captured case page."""
    has_summary, srows = table_rows(html, "case_summary_table")
    has_parties, prows = table_rows(html, "party_info_table")
    fields, bad_row = {}, False
    for cells in srows:
        text = " ".join(cell_text(c[0]) for c in cells).strip()
        parts = text.upper().split(":")
        if len(parts) != 2:
            bad_row = True
            continue
        label, value = parts[0].strip(), parts[1].strip()
        if label in LABELS:
            fields[LABELS[label]] = value or None
    parties = [[cell_text(c[0], "") for c in cells] for cells in prows]
    filed = parse_date(fields.get("filed_text"))
    if status != "ok":
        reason = "timeout"
    elif bad_row:
        reason = "bad_summary_row"
    elif any(len(p) < 3 for p in parties):
        reason = "short_party_row"
    elif not has_summary or not fields.get("case_number"):
        reason = "no_case_number"
    elif fields.get("filed_text") and filed is None:
        reason = "bad_filed_date"
    else:
        reason = None
    rec = {k: v for k, v in fields.items() if k != "filed_text"}
    rec["filed_date"] = filed
    plaintiffs = [p for p in parties if len(p) >= 3 and p[2] == "P 1"]
    first_d = next((i for i, p in enumerate(parties) if len(p) >= 3 and "D" in p[2]), None)
    defendants = [p for i, p in enumerate(parties) if len(p) >= 3 and (i == first_d or p[2] == "D 1")]
    for side, accepted in (("plaintiff", plaintiffs), ("defendant", defendants)):
        last = accepted[-1] if accepted else None
        with_att = [p for p in accepted if len(p) >= 4]
        rec[f"{side}_name"] = (last[0] or None) if last else None
        rec[f"{side}_address"] = (last[1] or None) if last else None
        rec[f"{side}_attorney"] = (with_att[-1][3] or None) if with_att else None
    return reason, filed, rec


def backfill(listing_rows_by_page, case_pages, start, end, class_code="G"):
    """Cases and issues of a backfill from plain Python rows.

    listing_rows_by_page: (page_id, court, class, ws, we, fetched_at, html);
    case_pages: (page_id, case_number, fetched_at, status, html).
    """
    newest = {}
    for row in listing_rows_by_page:
        page_id, court, cls, ws, we, fetched, html = row
        if cls != class_code or ws > end or we < start:
            continue
        key = (court, cls, ws, we)
        if key not in newest or (fetched, page_id) > newest[key][0]:
            newest[key] = ((fetched, page_id), html)
    listed = set()
    for _, html in newest.values():
        for _, num, linked in listing_rows(html):
            if linked and num is not None:
                listed.add(num)
    latest = {}
    for page_id, num, fetched, status, html in case_pages:
        if num not in latest or (fetched, page_id) > latest[num][0]:
            latest[num] = ((fetched, page_id), status, html)
    cases, issues = {}, {}
    for num in listed:
        if num not in latest:
            issues[num] = "page_missing"
            continue
        _, status, html = latest[num]
        reason, filed, rec = page_record(html, status)
        if filed is not None and not (start <= filed <= end):
            continue
        if reason:
            issues[num] = reason
        else:
            cases[num] = rec
    return cases, issues
