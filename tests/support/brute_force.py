"""Pure-Python reference implementations of the page jobs, using a full element tree, lists and dictionaries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser

from tests.support.made_up import ALBUM_CELLS, CHART_CELLS


@dataclass(eq=False)
class Node:
    tag: str
    css_class: str | None = None
    parent: "Node | None" = None
    children: list = field(default_factory=list)

    def find(self, tag: str, css_class: str | None = None) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and (css_class is None or child.has(css_class)):
                    yield child
                yield from child.find(tag, css_class)

    def has(self, css_class: str) -> bool:
        return css_class in (self.css_class or "").split()

    def above(self, tag: str) -> list["Node"]:
        return (
            [self.parent] * (self.parent.tag == tag) + self.parent.above(tag)
            if self.parent
            else []
        )

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("")

    def handle_starttag(self, tag, attributes):
        classes = [value or "" for name, value in attributes if name == "class"]
        node = Node(tag, classes[-1] if classes else None, self.current)
        self.current.children.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        candidates = Node("", parent=self.current).above(tag)
        if candidates:
            self.current = candidates[0].parent

    def handle_data(self, text):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(text)


def tree(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed((html or "") + "<br>")
    return builder.root


def record(row: Node, cell_classes: Sequence[str]) -> tuple:
    cells = [next(row.find("td", name), None) for name in cell_classes]
    return tuple(cell and cell.text().strip() for cell in cells)


def album_rows(html: str | None) -> list[tuple]:
    rows = [
        row
        for row in tree(html).find("tr")
        if any(table.has("albumlist") for table in row.above("table"))
    ]
    return [record(row, ALBUM_CELLS) for row in rows[1:]]


def chart_rows(html: str | None) -> list[tuple]:
    table = next(tree(html).find("table", "chartlist"), Node(""))
    return [record(row, CHART_CELLS) for row in table.find("tr")][1:]


def table_cells(html: str | None) -> list[tuple]:
    root = tree(html)
    ordinals = {
        node: ordinal
        for tag in ("table", "tr")
        for ordinal, node in enumerate(root.find(tag), 1)
    }
    cells_in_tables = [cell for cell in root.find("td") if cell.above("table")]
    cells = [
        (cell, cell.above("table")[0], next(iter(cell.above("tr")), None))
        for cell in cells_in_tables
    ]
    return [
        (
            ordinals[table],
            ordinals.get(row),
            table.css_class,
            cell.css_class,
            cell.text().strip(),
        )
        for cell, table, row in cells
    ]


def missing_cells(row: tuple, cell_classes: Sequence[str]) -> str:
    return ",".join(name for name, text in zip(cell_classes, row) if text is None)


def get_successful_fetches(pages: list) -> list:
    """Return successful fetches, deduplicated by fetch ID and sorted by run timestamp, then fetch ID."""
    fetches = {page.fetch_id: page for page in pages if page.status == 200}
    return sorted(fetches.values(), key=lambda page: (page.run_ts, page.fetch_id))


def crawls(pages: list) -> dict[datetime, list]:
    """Return the latest fetch of each page per run, ordered by run timestamp, year and page number."""
    latest = {
        (page.run_ts, page.page_year, page.page_no): page
        for page in sorted(pages, key=lambda page: page.fetch_id)
    }
    runs = {}
    for key in sorted(latest):
        runs.setdefault(key[0], []).append(latest[key])
    return runs


def scraped(crawl: list) -> list[tuple]:
    return [
        (page.page_year, page.page_no, row_no, *row)
        for page in crawl
        if page.status == 200
        for row_no, row in enumerate(album_rows(page.html), 1)
    ]


def lands(crawl: list) -> bool:
    return all(page.error in (None, "ssl") for page in crawl) and all(
        None not in row for row in scraped(crawl)
    )


def page_state(page) -> str:
    if page is None:
        return "unanswered"
    rows = album_rows(page.html)
    problems = {
        "fatal": page.error not in (None, "ssl"),
        "skipped": page.status != 200,
        "empty": not rows,
        "incomplete": any(None in row for row in rows),
    }
    return next(filter(problems.get, problems), "sound")


def repair_crawls(pages: list) -> dict[datetime, dict[tuple, tuple]]:
    """For each run, map every page seen so far to its first and selected fetch (None if not fetched in that run)."""
    runs, seen_keys = {}, set()
    for run_ts in sorted({page.run_ts for page in pages}):
        fetches = sorted(
            (page for page in pages if page.run_ts == run_ts),
            key=lambda page: page.fetch_id,
        )
        first, latest = (
            {(page.page_year, page.page_no): page for page in ordered}
            for ordered in (fetches[::-1], fetches)
        )
        seen_keys |= set(latest)
        selected = {
            key: (first if page_state(first.get(key)) == "sound" else latest).get(key)
            for key in sorted(seen_keys)
        }
        runs[run_ts] = {key: (first.get(key), page) for key, page in selected.items()}
    return runs


def charts_data(catalog_pages: list) -> list[tuple]:
    latest_by_run = {
        page.run_ts: page
        for page in sorted(catalog_pages, key=lambda page: page.fetch_id)
    }
    page = latest_by_run[
        max(
            run_ts
            for run_ts, page in latest_by_run.items()
            if page.error in (None, "ssl")
        )
    ]
    complete_rows = [
        row for row in chart_rows(page.html) if None not in row and page.status == 200
    ]
    return [(chart_id, *row) for chart_id, row in enumerate(complete_rows, 1)]


def silver(bronze_rows: Sequence[tuple]) -> list[tuple]:
    positions = {}
    for position, artist, title, year, entries in bronze_rows:
        for token in [] if entries is None else entries.strip().split(","):
            positions.setdefault((artist, title, year, token), position)
    return [(position, *key) for key, position in positions.items()]


def build_flat_star(silver_rows: Sequence[tuple]) -> list[tuple]:
    artist_ids, album_ids, token_ids = {}, {}, {}
    for _, artist, title, year, token in silver_rows:
        for surrogate_keys, natural_key in (
            (artist_ids, artist),
            (album_ids, (artist, title, year)),
            (token_ids, token),
        ):
            surrogate_keys.setdefault(natural_key, len(surrogate_keys) + 1)
    facts = [
        (album_id, artist_ids[artist], token_ids[token], *album, token, position)
        for position, artist, title, _, token in silver_rows
        for album, album_id in album_ids.items()
        if album[0] == artist and album[1] == title
    ]
    return [(fact_id, *fact) for fact_id, fact in enumerate(facts, 1)]
