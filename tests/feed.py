"""Builders for small test feeds. All names, URLs, texts and malformed response bodies are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.operators.enrich import flatten_source
from broadsheet.schemas import ARTICLE_SCHEMA, FEED_TABLE_SCHEMAS


def at(text: str) -> datetime:
    """Parse an ISO timestamp. Naive values represent UTC, as in collected results."""
    return datetime.fromisoformat(text)


def to_utc(value: str | datetime | None) -> datetime | None:
    return (
        None
        if value is None
        else (at(value) if isinstance(value, str) else value).replace(tzinfo=UTC)
    )


def article(
    article_id: int, published: str | datetime | None = "2024-01-05 12:00", **fields
) -> dict:
    """Build an ``articles`` row. Its batch defaults to page 1 of the publication date."""
    published_at = to_utc(published)
    batch_date = fields.pop("batch_date", None) or (
        published_at.date() if published_at else "2024-01-05"
    )
    row = {
        "article_id": article_id,
        "phrase": "tides",
        "batch_date": date.fromisoformat(str(batch_date)),
        "page": 1,
        "fetched_at": to_utc(fields.pop("fetched", "2024-04-01")),
        "source": {
            "id": fields.pop("source_id", None),
            "name": fields.pop("source_name", None),
        },
        "published_at": published_at,
        "url": f"u{article_id}",
    }
    return row | fields


def entry(
    url: str | None, published: object = "2024-01-05T12:00:00Z", **fields
) -> dict:
    """Build one element of an API response's ``articles`` array."""
    source = {
        "id": fields.pop("source_id", None),
        "name": fields.pop("source_name", None),
    }
    return {"source": source, "url": url, "publishedAt": published} | fields


def make_envelope(*entries, total: object = None) -> str:
    total_results = len(entries) if total is None else total
    return json.dumps(
        {"status": "ok", "totalResults": total_results, "articles": entries}
    )


def make_response(
    response_id: int, body: str | None, code: int | None = 200, **fields
) -> dict:
    """Build a logged API response. The fetch time increases with the ID unless ``fetched`` is given."""
    fetched_at = to_utc(
        fields.pop("fetched", at("2024-04-01") + timedelta(minutes=response_id))
    )
    batch_date = date.fromisoformat(str(fields.pop("batch_date", "2024-01-05")))
    row = {
        "response_id": response_id,
        "run_id": response_id,
        "phrase": "tides",
        "batch_date": batch_date,
    }
    return (
        row
        | {
            "page": 1,
            "fetched_at": fetched_at,
            "page_size": 100,
            "code": code,
            "body": body,
        }
        | fields
    )


def make_reload(
    reload_id: int, batch_date: str | date, articles: list[dict] | None, **fields
) -> dict:
    """Build a refetched batch. The fetch time increases with the ID unless ``fetched`` is given."""
    fetched_at = to_utc(
        fields.pop("fetched", at("2024-05-01") + timedelta(minutes=reload_id))
    )
    article_list = articles and [
        a and {name: a.get(name) for name in ARTICLE_SCHEMA.names} for a in articles
    ]
    parsed_date = date.fromisoformat(str(batch_date))
    row = {
        "reload_id": reload_id,
        "phrase": "tides",
        "batch_date": parsed_date,
        "page": 1,
    }
    return row | {"fetched_at": fetched_at, "article_list": article_list} | fields


def run(run_id: int, started: str | datetime, **fields) -> dict:
    row = {
        "run_id": run_id,
        "started_at": to_utc(started),
        "phrase": "tides",
        "run_date": "2024-01-05",
    }
    return (
        row | {"database_name": "desk", "table_name": "news", "has_key": True} | fields
    )


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, FEED_TABLE_SCHEMAS[name]), FEED_TABLE_SCHEMAS[name]
    )


def articles(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return flatten_source(table(spark, "articles", rows))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(schema.names, row)) for row in rows], schema), schema
    )


def write_file(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, FEED_TABLE_SCHEMAS[name]), path)


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each feed table as up to three Parquet files. Tables not in ``tables`` are written empty."""
    for name in FEED_TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for part in range(3 if rows else 1):
            write_file(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(output_dir)


def week_of_articles() -> list[dict]:
    """Build eight articles across three batches and two months, each a boundary case for the report."""
    rows = [
        ("2021-06-28 09:00:00", "alpha", "Alpha", "Ann", "T1", "a<b>=c"),
        ("2021-06-28 09:30:00", None, "Blog One", None, "T2", "café\r\nok"),
        ("2021-06-28 10:00:00", None, "Blog Two", "Bo", "T3", None),
        ("2021-06-28 23:50:00", "beta", "Beta", "Cy", None, "5% & up [+9]"),
        ("2021-06-29 00:10:00", "alpha", "Alpha", "Ann", "T5", None),
        ("2021-06-29 01:10:01", "beta", "Beta", "Cy", "T6", "x~y"),
        ("2021-07-01 23:30:00", "alpha", "Alpha", "Ann", "T7", "p"),
        ("2021-07-01 23:30:00", "alpha", "Alpha", "Ann", "T8", "q"),
    ]
    field_names = ("source_id", "source_name", "author", "title", "content")
    return [
        article(i, row[0], **dict(zip(field_names, row[1:])))
        for i, row in enumerate(rows, 1)
    ]


PHRASES = ["zorvanex", "zorvanex", "Zorvanex", "tides", "a/b 5%", "é", ""]
DAYS = [date(2023, 12, 31), date(2024, 1, 23), date(2024, 1, 24), date(2024, 1, 25)]
DAYS += [date(2024, 2, 29), date(2024, 3, 10)]
SOURCE_IDS = [
    None,
    None,
    None,
    "wire",
    "wire",
    "Wire",
    "N/A",
    "",
    "post",
    'q"uote',
    "😀",
    "\uffee",
]
SOURCE_NAMES = [None, "", " ", "Wire", " Wire ", "The Post", "N/A", "wire"]
AUTHORS = [
    None,
    "",
    "Ann",
    " ANN ,bo,, Ann",
    "HTTPS://a.example/ann, Émile",
    "staff",
    "\tBo",
]
TITLES = [
    None,
    "",
    "Morning briefing",
    "Zorvanex rises; ZORVANEX falls",
    "naïve cafe\u0301 x2y",
]
TITLES += [
    f"{pad}Harbour opens gate number {n}" for n in range(30) for pad in ("", " ")
]
CONTENTS = [
    None,
    "",
    " \r\n ",
    "日本語 😀",
    "5% of c++ a_b … [+12 chars]",
    "x… [+5 chars]\n",
]
CONTENTS += ["… [+1234567890 chars]", "… [+007 chars]", "zorva", "zorvanex " * 400]
CONTENTS += [
    f"Story {n}: the same long text that several publishers ran{end}"
    for n in range(20)
    for end in ("", " é")
]
TIMES = [
    "2024-01-24T10:00:00Z",
    "2024-01-24 10:30:00.5+02:00",
    "2024-02-29T23:59:59",
    None,
    "",
]
TIMES += [
    "2024-01-24",
    "2023-02-29T00:00:00Z",
    "2024-01-24T24:00:00Z",
    "1969-12-31T23:59:59Z",
    "soon",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "<html>",
    '{"articles":null}',
    '{"articles":{}}',
]
BAD_BODIES += [
    '{"status":"ok","articles":[{"url":"u1"}',
    '{"articles":[]} x',
    "{'articles':[]}",
]
BAD_BODIES += ['[{"articles":[]}]', '{"status":"error"}']


def _random_edge_case_article(rng: random.Random, article_id: int) -> dict:
    batch_date = rng.choice(DAYS)
    midnight = datetime.combine(batch_date, datetime.min.time())
    seconds = rng.choice([0, 3_600, 7_200, 7_201, 86_399, 1_800 * rng.randrange(48)])
    published_at = midnight + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 1, 999_999])
    )
    outlier_times = [
        None,
        at("1970-01-01"),
        at("1969-12-31 23:30:00.5"),
        published_at - timedelta(days=7),
    ]
    host = rng.choice(["Wire", "www.wire", "post"])
    url = f"https://{host}.example{rng.choice('/?#:')}{article_id % 120}"
    row = article(
        article_id,
        rng.choice([published_at] * 16 + outlier_times),
        batch_date=batch_date,
        phrase=rng.choice(PHRASES),
        page=rng.choice([1, 1, 2]),
        fetched=midnight + timedelta(hours=rng.choice([5, 25, 26])),
        source_id=rng.choice(SOURCE_IDS),
        source_name=rng.choice(SOURCE_NAMES),
        author=rng.choice(AUTHORS),
        title=rng.choice(TITLES[:5] if article_id % 2 else TITLES),
        description=rng.choice([None, "nex", "About ZORVANEX"]),
        content=rng.choice(CONTENTS[:10] if article_id % 3 else CONTENTS),
        url=rng.choice(
            [url, url, url, "https://hot.example/", None, "no scheme", "x:///a"]
        ),
    )
    if row["url"] == "https://hot.example/":
        row |= {"title": rng.choice("AAB"), "description": None, "content": None}
    return row | {"source": None} if rng.random() < 0.05 else row


def _random_edge_case_response(rng: random.Random, response_id: int) -> dict:
    entries = [
        entry(
            rng.choice([None, "u1", "u2", "u3"]),
            rng.choice(TIMES),
            source_id=rng.choice(SOURCE_IDS),
            author=rng.choice(AUTHORS),
            title=rng.choice(TITLES),
            content=rng.choice(CONTENTS),
        )
        for _ in range(rng.randrange(6))
    ]
    entries += rng.choice(
        [[], [], [None], [{}], [7, "text"], [{"source": None, "extra": [{}]}]]
    )
    valid_body = make_envelope(
        *entries, total=rng.choice([None, None, 0, 250, "12", 1.5, 2**40, -3])
    )
    pretty_body = json.dumps(
        json.loads(valid_body), indent=1, sort_keys=True, ensure_ascii=False
    )
    return make_response(
        response_id,
        rng.choice([valid_body, valid_body, pretty_body, rng.choice(BAD_BODIES)]),
        rng.choice([200] * 7 + [299, 199, 300, 429, 500, None]),
        run_id=rng.randrange(70),
        phrase=rng.choice(PHRASES[2:5]),
        batch_date=rng.choice(DAYS[1:4]),
        page=rng.choice([1, 1, 2, 5]),
        fetched=at("2024-03-31 23:50")
        + timedelta(seconds=rng.choice([0, 0.4, 300, 600, 601, 1500])),
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all tables with nulls, ties, duplicates, hot keys, sub-second times and malformed bodies."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 8)
        return rng.sample(rows, len(rows))

    article_rows = [
        _random_edge_case_article(rng, article_id) for article_id in range(-3, 420)
    ]
    reloads = [
        make_reload(
            reload_id,
            rng.choice([*DAYS[2:], date(2024, 4, 2)]),
            rng.choice(
                [
                    None,
                    [],
                    [None],
                    rng.sample(article_rows, 6),
                    rng.sample(article_rows, 2) * 2,
                ]
            ),
            phrase=rng.choice(PHRASES),
            fetched=at("2024-01-25 01:00") + timedelta(days=rng.choice([-40, 0, 60])),
        )
        for reload_id in range(40)
    ]
    first_batch = [
        a
        for a in article_rows
        if (a["phrase"], a["batch_date"], a["page"]) == ("tides", DAYS[1], 1)
    ]
    reloads.append(
        make_reload(
            40, DAYS[1], [first_batch[0] | {"title": "Edited"}, *first_batch[2:]]
        )
    )
    invalid_overrides = [
        {"phrase": " "},
        {"phrase": None},
        {"has_key": False},
        {"table_name": None},
    ]
    invalid_overrides += [
        {"run_date": day} for day in (None, "2024-02-30", "2024-1-5", "2024-01-05\n")
    ]
    invalid_overrides += [
        {"database_name": name} for name in ("", "a b", "desk\n", "é")
    ]
    runs = [
        run(
            i,
            at("2024-03-31 23:50") + timedelta(seconds=rng.choice([0, 0.5, 1, 900])),
            **overrides,
        )
        for i, overrides in enumerate(invalid_overrides + [{}] * 55)
    ]
    searches = [
        ("zorvanex", None, None, None, None),
        ("ZORVANEX", DAYS[1], DAYS[2], 7, 2),
        ("zorvanex", DAYS[2], None, 2**31 - 1, 2**31 - 1),
        ("zorvanex", DAYS[3], DAYS[1], 10, 1),
        *(
            (phrase, None, DAYS[4], 5, 1)
            for phrase in ("5%", "c++", ".*", "😀", "NAÏVE", "a_b", "e")
        ),
        *((phrase, None, None, 5, 1) for phrase in (None, "", "  ")),
        ("gate", None, None, 0, 1),
        ("gate", None, None, 5, -1),
    ]
    search_fields = FEED_TABLE_SCHEMAS["saved_searches"].names
    publishers = [
        ("wire", "Wire", "wire.example", "general", "en", "us"),
        ("post", "Post", "POST.example", None, "en", None),
        ("post2", "Post 2", "post.example", None, None, None),
        ("", "Nameless", None, None, None, None),
    ]
    return {
        "articles": add_duplicates(article_rows),
        "responses": add_duplicates(
            [_random_edge_case_response(rng, response_id) for response_id in range(110)]
        ),
        "reloads": add_duplicates(reloads),
        "job_runs": runs,
        "saved_searches": [
            dict(zip(search_fields, (i, *s))) for i, s in enumerate(searches)
        ],
        "publishers": [
            dict(zip(FEED_TABLE_SCHEMAS["publishers"].names, p)) for p in publishers
        ],
        "section_labels": [
            {"article_id": i, "section": rng.choice(["sports", "culture"])}
            for i in range(-3, 500, 3)
        ],
    }


def make_incompressible_pages(pages: int = 4, rows: int = 100) -> list[dict]:
    """Build one day's pages with random, incompressible content, making their digests many times larger."""
    return [
        article(
            n,
            f"2024-01-05 {n // pages // 60:02}:{n // pages % 60:02}",
            page=n % pages + 1,
            source_id=f"s{n // pages % 3}",
            content=random.Random(n).randbytes(500).hex(),
        )
        for n in range(pages * rows)
    ]
