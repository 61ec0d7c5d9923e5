"""Render a table as paginated HTML."""

from __future__ import annotations

import hashlib
import html
import math
import os
import socket
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.layout import concat_in_order, render_html_row
from rollbook.operators.ordering import ChunkedRows
from rollbook.specs import ID

END_OF_ROWS = "</tbody>"

_HEADER_TEMPLATE = """<!DOCTYPE html>
<html lang="{language}">
<head>
<meta charset="utf-8">
<title>{title}</title>
<style>table {{ border-spacing: 0 }} th, td {{ border-bottom: thin solid silver; padding: 0.3em 1em }}</style>
</head>
<body>
<h1>{title}</h1>
<table>
<thead><tr>{headings}</tr></thead>
<tbody>"""

_FOOTER_TEMPLATE = """
</table>
<footer>App version: {version} · host: {host}</footer>
</body>
</html>
"""


@dataclass(frozen=True)
class PageLayout:
    """Page rendering settings. ``headings`` maps each displayed column to its heading.

    A page is a complete document: :attr:`head`, a body of table rows, and :attr:`foot`.
    """

    title: str
    headings: Mapping[str, str]
    language: str = "en"
    rows_per_page: int = 100
    escape: bool = True
    null_text: str = ""
    version: str = field(default_factory=lambda: os.environ.get("APP_VERSION", "v1"))
    host: str = field(default_factory=socket.gethostname, repr=False)

    @property
    def head(self) -> str:
        headings = "".join(
            f"<th>{html.escape(heading)}</th>" for heading in self.headings.values()
        )
        return _HEADER_TEMPLATE.format(
            language=html.escape(self.language),
            title=html.escape(self.title),
            headings=headings,
        )

    @property
    def foot(self) -> str:
        return END_OF_ROWS + _FOOTER_TEMPLATE.format(
            version=html.escape(self.version), host=html.escape(self.host)
        )

    @property
    def fingerprint(self) -> str:
        """Hash of all settings except ``host``, so existing pages keep the name of the host that rendered them."""
        return hashlib.sha256(repr(self).encode()).hexdigest()

    def page_count(self, row_count: int) -> int:
        """Return the number of pages needed for ``row_count`` rows. Empty input produces one empty page."""
        return max(1, math.ceil(row_count / self.rows_per_page))


def render_html_pages(chunks: ChunkedRows, layout: PageLayout) -> DataFrame:
    """Render one page per chunk: 1-based ``page_no``, ``row_count``, ``body`` (table rows), ``first_id`` and ``last_id``."""
    if chunks.count:
        row_html = render_html_row(
            chunks.rows, list(layout.headings), layout.escape, layout.null_text
        )
        pages_df = chunks.agg(
            F.count("*"), concat_in_order(row_html), F.min(ID), F.max(ID)
        )
    else:
        pages_df = chunks.rows.sparkSession.sql(
            "SELECT 1L, 0L, '', bigint(NULL), bigint(NULL)"
        )
    return pages_df.toDF("page_no", "row_count", "body", "first_id", "last_id")
