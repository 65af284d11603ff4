"""Generate synthetic input tables for the tests, including malformed strings.

Values have low cardinality, so ties and boundary cases are common. The data is skewed: one channel, run, video,
title and song each account for about a third of their table. The date range spans the end of daylight saving time.
"""

import json
import random
import unicodedata
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunelift.sources.schemas import AUDIO_FEATURES, CHART_FIELDS

START = datetime(2024, 10, 21, tzinfo=UTC)
CHART_DAYS = 24

CHART_TITLES = [
    "Café del mar",
    unicodedata.normalize("NFD", "Café del mar"),
    "NA",
    "",
    'Say "hi", twice \\',
    "Ночной город",
    "🎵 Midnight run",
    "Ｍidnight run",
    *(f"Song number {i} - Remastered" for i in range(12)),
]
TITLES = [
    *CHART_TITLES,
    "café  del mar ",
    "Cafe del mars",
    "na",
    "Ночной горох",
    "🎶 Midnight ru",
    "Unheard",
    "a\nb",
]
ARTISTS = [
    "Zoë",
    unicodedata.normalize("NFD", "Zoë, Bo"),
    "bo,  Cy , , Cy",
    "Cy,Di",
    "Di, Ed, Flo, Bo",
    "Solo",
    "",
]
TEXTS = [
    "#Été #ete #été",
    unicodedata.normalize("NFD", "x#ÉTÉ#a_1-b"),
    "# none",
    'line\nbreak "q" 🎵 #ключ',
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "nope",
    "2024-02-30T08:15:00Z",
    "2024-11-01T10:00:00",
    "2024-11-01 10:00:00Z",
    "2024-11-01T24:00:00Z",
    "2024-11-01T10:00:00.1234567Z",
    "2024-11-01T10:00:00Z\n",
    "2024-11-1T10:00:00Z",
]
INVALID_COUNTS = [None, "", "1.2K", "-5", " 7", "7\n", "٧", "1" * 19]
INVALID_JSON = [
    None,
    "",
    "  ",
    "\t",
    "null",
    "[]",
    "42",
    "words",
    '"text"',
    "{",
    "{'video_id': 'x'}",
    '[{"video_id": "x"}]',
]
DURATIONS = [
    "PT45S",
    "PT1M",
    "PT60S",
    "PT61S",
    "P0D",
    "P1DT2S",
    "PT1H2M3S",
    "P1DT",
    "P999999999D",
]
DURATIONS += ["P", "PT", "0:45", "pt45s", "PT45S\n", "PT1234567890S", "PT4.5S", None]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, chance=0.1):
        return self.choice(edge_cases) if self.random() < chance else default

    def hot(self, choices):
        return choices[0] if self.random() < 1 / 3 else self.choice(choices)

    def name(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.hot(range(cardinality))}"

    def moment(self, days: int = CHART_DAYS + 4) -> datetime:
        return START + timedelta(
            hours=6 * self.randrange(4 * days),
            microseconds=self.mostly(0, -1, 1, 60_000_000),
        )

    def instant(self, timestamp: datetime) -> str | None:
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -480])))
        text = (
            timestamp.astimezone(tz)
            .isoformat()
            .replace("+00:00", self.choice(["Z", "+00:00"]))
        )
        return self.mostly(text, *INVALID_TIMESTAMPS)

    def status(self, chance=0.15) -> int | None:
        return self.mostly(200, None, 403, 500, chance=chance)

    def items(self, *items) -> list | None:
        return self.mostly(
            list(items), None, [], [None], [None, *items], [dict.fromkeys(items[0])]
        )

    def count(self, scale: int) -> int | None:
        return self.mostly(
            int(scale * self.paretovariate(0.7)),
            None,
            -1,
            0,
            1000,
            5_000_000_000,
            chance=0.2,
        )

    def track(self) -> dict:
        track = {
            "title": self.hot(TITLES),
            "artist": self.hot(ARTISTS),
            "album": "Album",
            "release_date": "2020-01-01",
        }
        return {
            key: self.mostly(value, None, 1999)
            for key, value in track.items()
            if self.random() < 0.95
        }

    def json(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.mostly(None, 1)
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            text + text,
            text + "]",
            f"{text},{text}",
            text[:-1] + ",}",
        ]
        return self.mostly(
            self.mostly(text, f" \n{text}\n"), *INVALID_JSON, *malformed, chance=0.12
        )

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[3]] * (len(rows) // 4)
        )
        return self.sample(rows, len(rows))


def _generate_response_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    runs = [
        {
            "run_id": 2**33 + run,
            "channel_id": rng.name("ch", 5),
            "started_at": rng.moment(),
        }
        for run in range(60)
    ]
    channel_responses = []
    for run in runs[:1] + runs[2:]:
        name = rng.choice(
            ["Zoë", unicodedata.normalize("NFD", "Zoë"), "Zoë", "zoë", None]
        )
        counts = {
            key: rng.mostly(str(rng.randrange(10**11)), *INVALID_COUNTS, chance=0.3)
            for key in ("subscriberCount", "viewCount")
        }
        item = {"snippet": {"title": name}, "statistics": counts}
        response = {"http_status": 200, "items": [item]}
        if channel_responses:
            response = {"http_status": rng.status(), "items": rng.items(item)}
        channel_responses.append(run | response)

    polls = []
    for poll_index in range(900):
        run_index = rng.hot(range(14))
        run, step = runs[run_index], rng.randrange(150)
        search_items = []
        for offset in range(rng.choice([1, 1, 2, 3])):
            video_index = step // 25 * 2 - offset - rng.mostly(0, 2)
            published_at = run["started_at"] + timedelta(
                seconds=1250 * video_index - rng.mostly(0, 30)
            )
            snippet = {
                "title": rng.choice(TEXTS),
                "description": rng.choice(TEXTS),
                "publishedAt": rng.instant(published_at),
            }
            search_items.append(
                {
                    "id": {
                        "videoId": rng.mostly(
                            f"p{run_index % 8 * 11 + video_index}", "", None
                        )
                    },
                    "snippet": snippet,
                }
            )
        polls.append(
            {
                "poll_id": 2**34 + poll_index,
                "run_id": run["run_id"],
                "channel_id": rng.mostly(run["channel_id"], "ch9"),
                "polled_at": run["started_at"]
                + timedelta(seconds=100 * step, microseconds=rng.mostly(0, 1)),
                "http_status": rng.status(0.4),
                "items": rng.items(*search_items),
            }
        )

    def make_response_metadata(index: int) -> dict:
        return {
            "response_id": 2**35 + index,
            "video_id": rng.name("p", 90),
            "fetched_at": rng.moment(),
            "http_status": rng.status(),
        }

    def make_recognition_body() -> dict:
        error_body = {
            "status": "error",
            "error": {"error_code": rng.choice([900, "x", None])},
        }
        result = rng.mostly(
            rng.track(), None, {}, [1], "text", {"timecode": None}, chance=0.3
        )
        return rng.mostly(
            {"status": rng.mostly("success", "Success", None), "result": result},
            error_body,
            {},
        )

    video_responses = [
        make_response_metadata(n)
        | {"items": rng.items({"contentDetails": {"duration": rng.hot(DURATIONS)}})}
        for n in range(260)
    ]
    return {
        "search_responses": rng.with_copies(polls),
        "channel_responses": channel_responses,
        "video_responses": rng.with_copies(video_responses),
        "recognition_responses": rng.with_copies(
            [
                make_response_metadata(n) | {"body": rng.json(make_recognition_body())}
                for n in range(200)
            ]
        ),
    }


def _generate_video_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    publish_times = {f"v{i}": rng.moment() for i in range(400)}

    def make_channel_info() -> dict:
        return {
            "channel_id": rng.mostly(rng.name("ch", 7), None),
            "channel_name": rng.mostly(rng.hot(ARTISTS), None),
            "total_subscribers": rng.choice(
                [0, 9, 999, 1000, 10_000, 999_999, 1_000_000, 6_000_000_000]
            ),
            "total_views": rng.count(10_000),
        }

    def make_video_metadata(video_id: str, published_at: datetime) -> dict:
        return {
            "video_id": video_id,
            "title": rng.choice(TEXTS),
            "description": rng.choice(TEXTS),
            "published_at": rng.instant(published_at),
        }

    events = []
    for i in range(700):
        video_id = rng.name("v", len(publish_times))
        channel_info = make_channel_info()
        channel_info["total_subscribers"] = rng.mostly(
            channel_info["total_subscribers"], "0012", 12.0, -1, True, *INVALID_COUNTS
        )
        event = make_video_metadata(
            rng.mostly(video_id, "", None, 17, chance=0.05),
            rng.mostly(publish_times[video_id], rng.moment(), chance=0.3),
        )
        event["channel_info"] = rng.mostly(
            channel_info, None, json.dumps(channel_info), [channel_info], chance=0.05
        )
        event["music_track"] = rng.mostly(
            rng.track(),
            False,
            None,
            True,
            "false",
            {},
            json.dumps(rng.track()),
            chance=0.3,
        )
        event |= rng.mostly(
            {},
            {"host": {"url": 1}, "@version": "1", "Host": None},
            {"labels": [1.5, {"log": None}]},
            chance=0.3,
        )
        received_at = publish_times[video_id] + timedelta(
            seconds=rng.choice([0, 60, 21_600, 86_400, 900_000])
        )
        events.append(
            {
                "event_no": 2**32 + i,
                "message_key": channel_info["channel_id"],
                "received_at": received_at,
                "payload": rng.json(event),
            }
        )

    stats = []
    for i in range(1500):
        video_id = rng.name("v", len(publish_times) + 10)
        age = timedelta(
            hours=rng.choice([-1, 0, 3, 6, 24, 24, 30, 72, 168, 200]),
            microseconds=rng.mostly(0, -1, 1),
        )
        stats.append(
            {
                "reading_id": 2**36 + i,
                "video_id": video_id,
                "channel_id": rng.name("ch", 3),
                "read_at": rng.mostly(
                    publish_times.get(video_id, START) + age, rng.moment(), chance=0.3
                ),
                **{
                    name: rng.count(300)
                    for name in ("view_count", "like_count", "comment_count")
                },
            }
        )

    history = []
    for i in range(700):
        channel_info = make_channel_info()
        history.append(
            {
                "line_no": 2**32 + i,
                **make_video_metadata(
                    rng.mostly(rng.name("v", 900), None, ""),
                    rng.moment(600) - timedelta(days=500),
                ),
                "channel_info": rng.mostly(
                    channel_info,
                    None,
                    channel_info | {"total_subscribers": -1},
                    channel_info | {"total_subscribers": None},
                ),
                "music_track": rng.mostly(rng.randrange(3), None, 3, -1),
                **{
                    f"video_n{metric}": rng.count(20)
                    for metric in ("views", "likes", "comments")
                },
            }
        )
    return {
        "upload_events": rng.sample(events, len(events)),
        "video_stats": rng.with_copies(stats),
        "video_history": history,
    }


def _generate_chart_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    songs = [
        {
            "spotify_id": f"s{i}",
            "name": CHART_TITLES[i // 2],
            "artists": rng.choice(ARTISTS),
            "duration_ms": rng.randrange(4),
        }
        for i in range(2 * len(CHART_TITLES))
    ]

    def make_chart_entry(day: int) -> dict:
        song = rng.hot([songs[0], *songs[day : day + 12]])
        date = (START + timedelta(days=day)).date().isoformat()
        fields = (
            dict.fromkeys(CHART_FIELDS, 1)
            | song
            | {"album_name": "null", "album_release_date": "2020"}
        )
        fields |= {
            name: rng.mostly(rng.randrange(9) / 8, float("nan"), chance=0.03)
            for name in AUDIO_FEATURES
        }
        fields |= {
            "daily_rank": rng.mostly(rng.randint(1, 9), 0, -1, 5000),
            "country": rng.hot(["IT", "US", "BR", "FR", "JP", "it"]),
            "snapshot_date": rng.mostly(
                date, "2025-02-30", "2025-1-5", f"{date} ", "unknown", chance=0.04
            ),
            "is_explicit": rng.random() < 0.5,
            "liveness": 0.1,
        }
        return {
            name: rng.mostly(value, None, chance=0.04) for name, value in fields.items()
        }

    def make_csv_line(fields: dict) -> str:
        cells = ["" if value is None else str(value) for value in fields.values()]
        cells[rng.choice([3, 9, 13])] = rng.mostly(
            "",
            "7",
            "2147483648",
            "5.0",
            "tRUE",
            "yes",
            "1e-3",
            " 4",
            "1f",
            "Infinity",
            chance=0.6,
        )
        cells = rng.mostly(
            ["" if value is None else str(value) for value in fields.values()],
            cells,
            chance=0.3,
        )
        line = ",".join(
            (
                '"' + cell.replace('"', '""') + '"'
                if "," in cell or rng.random() < 0.2
                else cell
            )
            for cell in cells
        )
        headers = [
            ",".join(CHART_FIELDS),
            ",".join(f'"{name}"' for name in CHART_FIELDS),
            "spotify_id",
        ]
        return rng.mostly(
            line,
            "",
            " ",
            line + ",",
            line.rsplit(",", 1)[0],
            '"' + line,
            '"a"b' + line,
            *headers,
        )

    days = [day for day in range(CHART_DAYS) if day != 9]
    entries = [
        {"line_no": 2**32 + i, **make_chart_entry(rng.choice(days))} for i in range(900)
    ]
    updates = []
    for i in range(400):
        day = rng.randrange(CHART_DAYS, CHART_DAYS + 3)
        delivered_at = START + timedelta(days=day, hours=rng.choice([6, 18]))
        updates.append(
            {
                "line_no": i,
                "delivered_at": delivered_at,
                "csv_line": make_csv_line(
                    make_chart_entry(day - rng.choice([0, 0, 1, 3]))
                ),
            }
        )
    regions = {
        "IT": "Europe",
        "FR": "Europe",
        "US": "North America",
        "BR": "South America",
        "NZ": "Oceania",
    }
    markets = [
        {"country": country, "region_name": region}
        for country, region in regions.items()
    ]
    return {
        "chart_entries": rng.sample(entries, len(entries)),
        "chart_updates": updates,
        "markets": markets,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all ten tables as Parquet files."""
    rng = _RandomDataGenerator(seed)
    declared_types = {**CHART_FIELDS, "http_status": "int", "music_track": "int"}
    arrow_types = {"int": pa.int32(), "float": pa.float32()}
    for name, rows in (
        _generate_response_tables(rng)
        | _generate_video_tables(rng)
        | _generate_chart_tables(rng)
    ).items():
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            field.with_type(arrow_types.get(declared_types.get(field.name), field.type))
            for field in table.schema
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")
