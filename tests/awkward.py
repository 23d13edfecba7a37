"""Synthetic warehouse tables with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates, nulls, non-finite numbers and boundary
timestamps occur frequently. Some responses and files are deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from daymark.functions.times import DAY_MS, HOUR_MS, date_range, utc_instant
from daymark.schemas import FROZEN_RANK, MEASURES, SAMPLE_MEASURES
from daymark.sources.csv_files import KINDS, data_columns
from tests.builders import at, day, ms

IDS = ["0041", "41", "a", "A", "a ", "\u00e9", "e\u0301", "\uffee", "\U0001f600"]
IDS += [f"coin-{n}" for n in range(9)]
TEXTS = [None, "", "x", "X", "x ", " x", "nan", "null"]
TEXTS += ['a,"b"', "c\\", "two\nlines", "cr\r\nlf", "星"]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    1.0,
    1.0,
    2.0,
    2.0,
    3.0,
    4.0,
    0.1,
    1e-7,
]
TIMES_OF_DAY = [
    0,
    0,
    1,
    HOUR_MS,
    12 * HOUR_MS - 1,
    12 * HOUR_MS,
    23 * HOUR_MS,
    DAY_MS - 1,
]
BAD_PAIRS = [[1], [1, 2, 3], [1.5, 2], [None, 2], [1, "2"], None, 7]
FIELDS = [
    *[
        "",
        "1",
        "2.0",
        "2.5",
        "-3",
        "1e3",
        ".5",
        "1,5",
        " 1",
        "1d",
        "nan",
        "inf",
        "1e999",
        "9" * 12,
    ],
    *[
        "2026-01-05",
        "2026-02-30",
        "2026-1-5",
        "2026-01-05 ",
        "2026-01-05T23:30:00-05:00",
    ],
    *[
        "2026-01-05 10:00:00Z",
        "2026-01-05T10:00:00.123456+05:30",
        "2026-01-05T10:00:00",
        "soon",
    ],
]


class EdgeCaseTableGenerator:
    """Generates all test tables deterministically from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        tracked_ids = self.random.sample(IDS, 14)
        feed = [{"sample_id": sample_id, **self.sample()} for sample_id in range(900)]
        return {
            "universe": [
                {**self.asset(), "id": i, FROZEN_RANK: self.rank()} for i in tracked_ids
            ],
            "listing_pages": [self.page() for _ in range(20)],
            "chart_payloads": [self.payload() for _ in range(500)],
            "price_samples": feed + self.random.sample(feed, 100),
            "price_history": [self.history_row() for _ in range(900)],
            "daily_markets": self.daily_rows(),
            "retry_queue": [self.queue_row() for _ in range(150)],
            "csv_files": [self.csv_file() for _ in range(60)],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def rank(self) -> int | None:
        return self.pick([None, 1, 2, 3, 4])

    def asset(self) -> dict:
        skewed_id = IDS[0] if self.chance(1 / 3) else self.pick(IDS)
        return {"id": skewed_id, "symbol": self.pick(TEXTS), "name": self.pick(TEXTS)}

    def measures(self, columns: list[str]) -> dict:
        return {column: self.pick(NUMBERS) for column in columns}

    def time_ms(self, max_days_back: int) -> int:
        midnight = ms("2026-01-16") - self.random.randint(0, max_days_back) * DAY_MS
        return midnight + self.pick(TIMES_OF_DAY)

    def instant(self, epoch_ms: int) -> dt.datetime:
        return at("1970-01-01") + dt.timedelta(milliseconds=epoch_ms)

    def stamp(self) -> dt.datetime | None:
        return None if self.chance(0.2) else self.instant(self.time_ms(2))

    def landed(self, value: object) -> dict:
        body = json.dumps(
            value, indent=self.pick([None, 1]), ensure_ascii=self.chance(0.5)
        )
        if self.chance(0.2):
            body = self.pick(
                [None, "", "null", "{}", "<html>", body[:-1], body + "]", body + "}"]
            )
        return {"body": body, "error": "made-up failure" if self.chance(0.15) else None}

    def page(self) -> dict:
        entries = [
            {
                **self.asset(),
                "market_cap_rank": self.rank(),
                "market_cap": self.pick([None, 5, 5.0, 7.5, -1, 0, 1e12]),
            }
            for _ in range(8)
        ]
        sparse_entries = [
            {k: v for k, v in entry.items() if self.chance(0.9)} for entry in entries
        ]
        fetch_time = self.pick(
            ["2025-12-01", "2026-01-15", "2026-01-15 23:59:59.999", "2026-01-16"]
        )
        return {
            "fetched_at": at(fetch_time),
            "page_no": 1,
            **self.landed(sparse_entries),
        }

    def payload(self) -> dict:
        timestamps = [self.time_ms(8) for _ in range(self.pick([0, 1, 3, 12, 40]))]
        is_aligned = self.chance(0.3)
        body = {}
        for series in self.random.sample(["prices", "market_caps", "total_volumes"], 3):
            series_timestamps = (
                sorted(set(timestamps))
                if is_aligned
                else self.random.choices(timestamps, k=len(timestamps))
            )
            body[series] = [
                [ts, self.pick([None, 0, -1, 1, 2, 2.5, 1e-7])]
                for ts in series_timestamps
            ]
        if self.chance(0.1):
            body["prices"].append(self.pick(BAD_PAIRS))
        return {
            "id": self.asset()["id"],
            "job": self.pick(["daily", "daily", "daily", "retry", "backfill"]),
            "pass_no": self.pick([1, 2]),
            "fetched_at": self.instant(self.time_ms(self.pick([1, 6]))),
            "http_status": self.pick([None, 200, 429]),
            **self.landed(body),
        }

    def sample(self) -> dict:
        epoch_ms = self.time_ms(self.pick([3, 50]))
        delay_ms = self.pick(
            [-DAY_MS, 0, HOUR_MS + 1, HOUR_MS + 2, 13 * HOUR_MS, 3 * DAY_MS]
        )
        time_fields = {
            "timestamp_ms": epoch_ms,
            "received_at": self.instant(epoch_ms + delay_ms),
        }
        return {
            "id": self.asset()["id"],
            **time_fields,
            **self.measures(SAMPLE_MEASURES),
        }

    def history_row(self) -> dict:
        epoch_ms = self.time_ms(40)
        return {
            **self.asset(),
            **self.measures(MEASURES),
            "id": self.pick(IDS[:1] * 4 + IDS[:10]),
            "timestamp_ms": epoch_ms,
            "timestamp_utc": self.instant(epoch_ms),
            "market_cap_rank": self.rank(),
            "note": self.pick(TEXTS),
        }

    def daily_rows(self) -> list[dict]:
        rows = []
        for index, asset_id in enumerate(IDS[:-2]):
            prices = (
                [1.0]
                if index % 5 == 4
                else [1.0, 1.5, 2.0, 4.0, 1 + self.random.random()]
            )
            start_date = self.pick(
                [day("2025-08-20"), day("2025-08-20"), day("2025-12-20")]
            )
            for date in date_range(start_date, day("2026-01-17")):
                is_recent = date >= day("2026-01-08")
                for _ in range(
                    self.pick([0, 0, 1] if is_recent else [0, *[1] * 20, 2, 3])
                ):
                    row = {
                        **self.asset(),
                        **self.measures(MEASURES),
                        "id": asset_id,
                        "date": date,
                    }
                    if self.chance(0.9):
                        row |= {
                            "current_price": self.pick(prices),
                            "symbol": "s",
                            "name": "n",
                        }
                    delay = dt.timedelta(
                        days=self.pick([-1, 0, 1, 7, 8]), microseconds=index
                    )
                    last_run_utc = (
                        utc_instant(date) + delay if self.chance(0.9) else None
                    )
                    rows.append({**row, "last_run_utc": last_run_utc})
        self.random.shuffle(rows)
        return rows

    def queue_row(self) -> dict:
        return {
            **self.asset(),
            "date": self.instant(self.time_ms(self.pick([8, 8, 200]))).date(),
            "status": self.pick([None, "queued", "error", "Error"]),
            "attempts": self.pick([None, 0, 3]),
            "last_error": self.pick(TEXTS),
            "first_seen_utc": self.stamp(),
            "last_attempt_utc": self.stamp(),
        }

    def csv_file(self) -> dict:
        kind = self.pick(list(KINDS))
        header = [
            name for name in [*data_columns(kind), "ID", "id"] if self.chance(0.9)
        ]
        self.random.shuffle(header)
        lines = [header] + [
            [self.csv_value(name) for name in header][: self.pick([1, *[None] * 9])]
            for _ in range(self.pick([0, 15]))
        ]
        line_ending = self.pick(["\n", "\r\n", "\n\n"])
        text = line_ending.join(",".join(map(self.csv_field, line)) for line in lines)
        body = self.pick(["", "\ufeff", "\r\n"]) + text + self.pick(["", line_ending])
        return {
            "kind": kind if self.chance(0.9) else "other",
            "file_name": "made-up.csv",
            "landed_at": at("2026-01-15"),
            "body": (
                body if self.chance(0.9) else self.pick([None, "", "\ufeff", "\n\r\n"])
            ),
        }

    def csv_value(self, column: str) -> str:
        if column == "date" and self.chance(0.5):
            return "2026-01-05"
        return self.pick(FIELDS + TEXTS) or ""

    def csv_field(self, text: str) -> str:
        if self.chance(0.2) or any(char in text for char in ',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text
