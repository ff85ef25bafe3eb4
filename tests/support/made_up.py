"""Small edge-case test tables. All names, pages and malformed strings are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from html import escape
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartlake.functions.naming import GOLD_TABLES, bronze_key, gold_key, silver_key
from chartlake.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

SITE_URL = "https://rankings.example/music/"
# The first two runs start within the same second. The third falls in the US daylight saving time gap.
RUNS = [
    datetime(2024, 3, 7, 2, 0, 5, 100),
    datetime(2024, 3, 7, 2, 0, 5, 900),
    datetime(2024, 3, 10, 2, 30, 0),
    datetime(2024, 3, 11, 2, 0, 9),
]
MAX_LENGTH_TEXT = "🎻" * 255
OVERLONG_TEXT = "é" * 256

ARTISTS = [
    *(
        None,
        "",
        " ",
        "Ana",
        "ana",
        "Ana ",
        "Béla Vorun",
        "Béla  Vorun",
        "BELA VORUN",
        "Bela Voruns",
    ),
    *(
        "Bela Vorunas",
        "Bela Vorn",
        "Cy",
        "Cyd",
        "Oru & Velm, Trio",
        "Ａnna",
        "🎻 Strings",
        "Сони Банд",
        OVERLONG_TEXT,
    ),
    *(
        "Ana feat. Cy",
        "Cy feat.  Dee\t",
        "Dee feat. Eli feat. Dee feat. Cy",
        " feat. Flo",
        "Gus Feat. Ana",
    ),
]
TITLES = [
    *(
        None,
        "",
        "X",
        "abc",
        "ABC",
        "Aurora",
        "aurora",
        "Aurora (Deluxe)",
        "Hits",
        "Hits ",
        'It\'s "Hits"; --',
    ),
    *(
        "Songs for the Long Road",
        "Songs for the Long Roads",
        "Songs for the Long Road II",
        MAX_LENGTH_TEXT,
        OVERLONG_TEXT,
    ),
]
YEARS = [
    *(None, "", "1951", "1952", "1953", "1955", "1960", "1961", "2029", "2030", "0999"),
    *("196?", "1974/75", "１９５１", "1951\n"),
]
POSITIONS = [
    None,
    "",
    "1",
    "2",
    "3",
    "4",
    "10",
    "007",
    "0",
    "=7",
    "-1",
    " 5",
    "70000",
    "999999999",
    "1000000000",
    "٣",
]
CHARTS = [
    "Velm Top 40",
    "velm top 40",
    "Oru Jazz",
    "Oru Folk",
    "Ørn R&B",
    "🎻 Hits",
    "Ａ List",
    "Unlisted",
]
PEAKS = [("", "1"), (" ", "1 (May"), (" ", "25 (Jun; 2 weeks)")]
TOKENS = [
    *(
        "",
        " ",
        "7",
        " 7",
        " 1953)",
        "Jade disc in Oru",
        "Oru Jazz 1000",
        "Oru Jazz\t3",
        "Oru Jazz ３",
        "(Oru Jazz 3)",
    ),
    *(
        "Oru Jazz 3\n",
        " Oru Folk  007　(4 weeks)\t",
        "Oru Folk 2 (12345 weeks)",
        "Oru Folk 0 (x;2 weeks)",
    ),
    *("Award (3 weeks)", "Velm Top 40", OVERLONG_TEXT),
    *(f"{prefix}{chart} {peak}" for chart in CHARTS for prefix, peak in PEAKS),
]
ALBUM_CELLS = ("pos", "aat", "att", "ayr", "ach")
CHART_CELLS = ("nam", "sta", "max", "ent", "reg", "typ", "des")


def make_arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_html_table(
    table_class: str, cell_classes: Sequence[str], rows: Sequence[Sequence]
) -> str:
    """Render an HTML table with a header row, omitting cells whose value is None."""

    def render_cells(row: Sequence) -> str:
        non_null_cells = [
            (name, text) for name, text in zip(cell_classes, row) if text is not None
        ]
        return "".join(
            f'<td class="{name}">{escape(text)}</td>' for name, text in non_null_cells
        )

    body = "".join(f"<tr>{render_cells(row)}</tr>" for row in rows)
    return f'<table class="{table_class}"><tr><th>Header</th></tr>{body}</table>'


def make_album_page(rows: Sequence[Sequence]) -> str:
    return make_html_table("albumlist", ALBUM_CELLS, rows)


def make_catalog_page(rows: Sequence[Sequence]) -> str:
    return make_html_table("chartlist", CHART_CELLS, rows)


def make_artist_fetch(
    fetch_id: int,
    run_ts: datetime,
    artist: str | None,
    page_no: int = 1,
    error: str = "",
) -> tuple:
    """Build an `album_pages` row with one album by `artist`, or a connection error if `error` is set."""
    response = (
        (None, error, None)
        if error
        else (200, None, make_album_page([("1", artist, "Hits", "1951", "US 1")]))
    )
    return (
        fetch_id,
        run_ts,
        1951,
        page_no,
        f"{SITE_URL}ay1951.htm?page={page_no}",
        run_ts,
        *response,
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all ten tables. Most are skewed, with one hot key holding about a third of the rows."""
    generator = _TestDataGenerator(seed)
    tables = {name: getattr(generator, name)() for name in SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _TestDataGenerator(random.Random):
    def album(self) -> tuple:
        if self.random() < 0.33:
            return "Assorted", "Sampler", self.choice(YEARS[:5])
        return self.choice(ARTISTS), self.choice(TITLES), self.choice(YEARS)

    def entry_list(self) -> str:
        return ",".join(self.choices(TOKENS, k=self.choice([0, 1, 2, 3, 5, 12])))

    def ids(self, num_ids: int) -> list[int]:
        return self.sample(range(-(2**62), 2**62 - 1), num_ids)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        )

    def album_pages(self) -> list[tuple]:
        """Generate five runs: the first three succeed, the fourth has malformed rows, the fifth a fatal fetch error."""
        rows, fetch_ids = [], count(1, 3)

        def add_fetch(run_ts, year, page_no, status=200, error=None, html=None):
            url = f"{SITE_URL}{'ay' if year % 10 else 'da'}{year}.htm" + (
                f"?page={page_no}" if page_no != 1 else ""
            )
            fetched_at = run_ts + timedelta(seconds=self.choice([0, 599.5, 600, 4000]))
            rows.append(
                (
                    next(fetch_ids),
                    run_ts,
                    year,
                    page_no,
                    url,
                    fetched_at,
                    status,
                    error,
                    html,
                )
            )

        def random_html() -> str:
            albums = [
                (self.choice(POSITIONS), *self.album(), self.entry_list())
                for _ in range(self.randint(1, 9))
            ]
            return make_album_page([[text or "" for text in album] for album in albums])

        unchanged_html = random_html()
        irregular_cell = "<TD align=left CLASS='x aat'><b>&nbsp;"
        for run_ts in RUNS:
            add_fetch(run_ts, 1950, 1, html=unchanged_html)
            add_fetch(run_ts, 1951, 1, None, "timeout")
            add_fetch(
                run_ts,
                1951,
                1,
                html=f"<!-- {random_html()} --><script>{random_html()}</script>{random_html().upper().lower()}",
            )
            add_fetch(
                run_ts,
                1951,
                2**40,
                html=random_html().replace('<td class="aat">', irregular_cell),
            )
            add_fetch(
                run_ts, 1951, 10, html=random_html().removesuffix("</td></tr></table>")
            )
            add_fetch(run_ts, 1952, 1, html=random_html())
            add_fetch(run_ts, 1952, 1, 503, html=random_html())
            add_fetch(run_ts, 1953, 1, None, "ssl")
            add_fetch(run_ts, 1953, -2, 206, html=random_html())
            add_fetch(
                run_ts,
                1954,
                1,
                html=(
                    self.choice([None, "", "<p>Slow down</p>"])
                    if run_ts != RUNS[0]
                    else random_html()
                ),
            )
        add_fetch(RUNS[3], 1950, 1, html=random_html() + random_html())
        add_fetch(
            RUNS[3],
            1955,
            1,
            html=make_album_page(
                [("1", "Ana", None, "1955", None), ("2", "", "", "", "")]
            ),
        )
        add_fetch(RUNS[3] + timedelta(days=1), 1951, 1, 200, "dns", random_html())
        add_fetch(RUNS[3] + timedelta(days=1), 1951, 10, html=random_html())
        add_fetch(RUNS[3] + timedelta(days=1), 1952, 1, 404)
        return self.with_copies(rows)

    def catalog_pages(self) -> list[tuple]:
        def random_html() -> str:
            cell_values = [
                "",
                "a",
                "b",
                "b",
                "b",
                "b",
                "b",
                "b",
                "b",
                "b",
                None,
                MAX_LENGTH_TEXT,
                OVERLONG_TEXT,
            ]
            return make_catalog_page(
                [
                    (self.choice([*CHARTS, None]), *self.choices(cell_values, k=6))
                    for _ in range(14)
                ]
            )

        unchanged_html = random_html()
        responses = [
            (200, unchanged_html),
            (200, unchanged_html),
            (503, random_html()),
            (200, None),
            (200, "<p></p>"),
        ]
        responses += [(200, random_html()), (200, random_html() + unchanged_html)]
        fetch_ids = [5, 6, 9, 10, 11, 2, 3]
        runs = [RUNS[i // 2] for i in range(5)] + [RUNS[3]] * 2
        return self.with_copies(
            [
                (fetch_id, run_ts, f"{SITE_URL}charts.htm", run_ts, status, None, html)
                for fetch_id, run_ts, (status, html) in zip(fetch_ids, runs, responses)
            ]
        )

    def bronze_rows(self) -> list[tuple]:
        albums = [
            (self.choice(POSITIONS), *self.album(), self.entry_list())
            for _ in range(110)
        ]
        albums += [("1", "Ana", title, "1951", "Oru Jazz 1") for title in TITLES]
        rows = []
        for run_ts in RUNS:
            for position, *album, entries in self.sample(albums, 110):
                position = position if self.random() < 0.8 else self.choice(POSITIONS)
                entries = (
                    entries
                    if self.random() < 0.8
                    else self.choice([None, "", f"\t{entries}, "])
                )
                rows.append(
                    (
                        run_ts,
                        self.choice([1950, 1950, 1951, 1952]),
                        position,
                        *album,
                        entries,
                    )
                )
        rows.append((RUNS[-1], 1999, "1", "Alone on its page", "X", "1999", None))
        rows.append((RUNS[0] - timedelta(days=5), 1950, None, None, None, None, None))
        return [(row_id, *row) for row_id, row in zip(self.ids(len(rows)), rows)]

    def silver_rows(self) -> list[tuple]:
        albums = [self.album() for _ in range(60)]
        tokens = [*TOKENS, "New 1", " New 2"]
        return [
            (
                row_id,
                self.choice(RUNS),
                self.choice(POSITIONS),
                *self.choice(albums),
                self.choice(tokens),
            )
            for row_id in self.ids(900)
        ]

    def served_artists(self) -> list[tuple]:
        return list(
            zip(
                range(1, 80, 2),
                ["Assorted", *ARTISTS[:4], *ARTISTS[9:], "Ana", None, "Cy feat. Ana"],
            )
        )

    def served_albums(self) -> list[tuple]:
        albums = [(album_id, *self.album()) for album_id in range(-3, 300, 2)]
        return [
            (
                album_id,
                title,
                1 if artist == "Assorted" else self.choice([None, 4, *range(1, 40, 2)]),
                artist,
                year,
            )
            for album_id, artist, title, year in albums
        ]

    def served_entries(self) -> list[tuple]:
        return list(enumerate(TOKENS + TOKENS[-9:], start=3))

    def served_facts(self) -> list[tuple]:
        album_ids = [None, 2, *range(-3, 280, 2), *[7] * 70]
        entry_ids = [None, *range(len(TOKENS) + 14)]
        return [
            (
                3 * n,
                self.choice(album_ids),
                self.choice(entry_ids),
                self.choice(POSITIONS),
            )
            for n in range(1500)
        ]

    def served_charts(self) -> list[tuple]:
        names = [*CHARTS[:-1], "Oru Jazz", "Unused", ""]
        numbers = ["10", "40", "n/a", "", "1,204", "1234567890"]
        regions = ["Velm", "Oru", ""]
        return [
            (
                50 - 2 * n,
                name,
                "1950-1990",
                self.choice(numbers),
                self.choice(numbers),
                regions[n % 3],
                "Album",
                "",
            )
            for n, name in enumerate(names)
        ]

    def bucket_objects(self) -> list[tuple]:
        rows = []
        for bucket in ["landing"] * 3 + ["Landing", "", "other"]:
            for run_ts in RUNS:
                source_key = bronze_key(run_ts)
                keys = [
                    source_key,
                    silver_key(source_key),
                    *[gold_key(table, run_ts) for table in GOLD_TABLES],
                ]
                keys += [
                    source_key.upper(),
                    f"tmp/{source_key}",
                    "bronzeXalbums_1",
                    "gold_dim_albums.csv",
                    silver_key(keys[1]),
                ]
                written_at = run_ts.replace(microsecond=0)
                for key in keys:
                    delays = (
                        [0, 1, 59, 60, 60.5, 61]
                        if key.startswith("gold")
                        else [-1, 0, 0.5, 3600, 3600.5]
                    )
                    written_at += timedelta(seconds=self.choice(delays))
                    if self.random() < 0.85:
                        rows.append((key, bucket, written_at, 100))
        return self.with_copies(rows)
