"""Small input tables sampled from a few edge-case values, so ties, duplicates and invalid values often coincide.

All symbols, prices and response bodies, including the malformed ones, are synthetic.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from quotelake.schemas import DELETE, INSERT, POSTIMAGE, PREIMAGE
from quotelake.sources.inputs import INPUT_SCHEMAS
from tests.support import create_arrow_table

HOT = "ZUVEX11"
WATCHLIST_SYMBOLS = [HOT, "AAA3", "BBB4", "CCC3", "DDD3", "FLAT3", "ÉÇÃ3", "", "NEVER3"]
TRADED_SYMBOLS = [*WATCHLIST_SYMBOLS[:-1], "aaa3", "AAA3 ", "OFF3"]
PRICES = [10.0, 10.0, 10.01, 10.2, 9.8, 11.0, 9.0, 1.005, 0.01, 100.0, 20.0, 5.0]
BAD_PRICES = [None, None, 0.0, -10.0, math.nan, math.inf, -math.inf, 0.004]
VOLUMES = [None, -5, 0, 100, 100, 7_000_000_000]
NAMES = ["Alfa  SA", " Alfa SA ", "Ômega", "", "   ", None]
CURRENCIES = ["BRL", "BRL", " brl ", "", None]
PRICE_RANGES = [
    "8.10 - 14.75",
    "14,75-8,10",
    " 9 - 9 ",
    "8.10 - ",
    "1.2.3 - 4",
    "8 - 9\n",
    "-1 - 2",
    "N/A",
    None,
]
CHANGE_TYPES = [INSERT, DELETE, PREIMAGE, PREIMAGE, POSTIMAGE, POSTIMAGE]
DAYS = [date(2024, 5, 1) + timedelta(n) for n in range(215)]
TRADING_DAYS = [day for day in DAYS if day.weekday() < 5 and day.day != 15]
# Timestamps that exercise cutoff, midnight and daylight saving time (DST) boundaries.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 10, 16),
    datetime(2024, 10, 30, 20),
    datetime(2024, 11, 1),
    datetime(2024, 11, 11),
]
DST_TRANSITIONS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 45),
    datetime(2024, 11, 3, 6),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"results":[{"symbol":"AAA3"',
    '{"results":[{"symbol":"AAA3"}]} x',
]
NO_RESULT_BODIES = [
    "{}",
    '{"results":[]}',
    '{"results":{"symbol":"AAA3"}}',
    '{"results":[7,{"symbol":"AAA3"}]}',
]


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    return {
        "watchlist": [
            (symbol, rng.choice(["energy", "energy", "banks", None]), rng.group())
            for symbol in WATCHLIST_SYMBOLS
        ],
        "trading_days": [
            (day, datetime.combine(day, time()) + timedelta(hours=rng.closing()))
            for day in TRADING_DAYS
        ],
        "stored_quotes": rng.with_copies([rng.quote() for _ in range(30)]),
        "daily_bars": rng.with_copies(
            [*rng.histories(), *(rng.bar() for _ in range(150))]
        ),
        "quote_changes": rng.feed([rng.quote() for _ in range(1500)]),
        "bar_changes": rng.feed([rng.bar() for _ in range(600)]),
        "api_responses": rng.with_copies(
            [rng.response(response_id) for response_id in range(250)]
        ),
        "corporate_actions": [rng.action(action_id) for action_id in range(60)],
    }


class _RandomDataGenerator(random.Random):
    def symbol(self) -> str:
        return HOT if self.random() < 1 / 3 else self.choice(TRADED_SYMBOLS)

    def group(self) -> int | None:
        return self.choice([1, 1, 1, 2, None])

    def closing(self) -> int:
        return self.choice([20, 20, 20, 17, 24, 44])

    def price(self) -> float | None:
        return self.choice(PRICES if self.random() < 0.8 else BAD_PRICES)

    def near(self, timestamps: list[datetime]) -> datetime:
        offset_seconds = self.choice(
            [0, 0, -0.000001, 0.9, 1, 300, 301, 600, 900, 5400, -86_400]
        )
        return self.choice(timestamps) + timedelta(seconds=offset_seconds)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def quote(self) -> tuple:
        quoted_at = (
            self.near(BOUNDARY_TIMESTAMPS + DST_TRANSITIONS)
            if self.random() < 0.9
            else None
        )
        return (
            self.symbol(),
            self.choice(NAMES),
            self.choice(CURRENCIES),
            self.price(),
            self.choice(PRICE_RANGES),
            quoted_at,
        )

    def bar(self) -> tuple:
        trade_date = self.choice(
            [None, date(1970, 1, 1), date(2024, 12, 25), *DAYS[174:186]]
        )
        return (
            self.symbol(),
            trade_date,
            *(self.price() for _ in range(4)),
            self.choice(VOLUMES),
        )

    def histories(self) -> list[tuple]:
        market_returns = {
            day: self.gauss(0, 0.02) for day in TRADING_DAYS if day < date(2024, 11, 1)
        }
        bars = []
        for symbol in TRADED_SYMBOLS[:-3]:
            price = 10.0
            noise_stddev = self.choice([0.002, 0.012, 0.03])
            for day, market_return in market_returns.items():
                price *= (
                    1
                    if symbol == "FLAT3"
                    else 1 + market_return + self.gauss(0, noise_stddev)
                )
                close = round(price, 2)
                if self.random() < 0.9:
                    bars.append(
                        (
                            symbol,
                            day,
                            close,
                            close + 0.5,
                            close - 0.5,
                            close,
                            self.choice([100, 200]),
                        )
                    )
        return bars

    def feed(self, rows: list[tuple]) -> list[tuple]:
        change_ids = self.sample(range(-100, 3 * len(rows)), len(rows))
        return self.with_copies(
            [
                (
                    n,
                    *row,
                    self.choice(CHANGE_TYPES),
                    self.randrange(4),
                    self.near(BOUNDARY_TIMESTAMPS),
                )
                for n, row in zip(change_ids, rows)
            ]
        )

    def action(self, action_id: int) -> tuple:
        tickers = [*TRADED_SYMBOLS, *(f"OLD{n}" for n in range(25))]
        action_type = self.choice(["split", "rename", "rename", "Split"])
        ratio = self.choice([2.0, 0.1, 3.0, *BAD_PRICES[1:6]])
        symbol = self.symbol() if action_type == "split" else self.choice(tickers)
        return (
            action_id,
            symbol,
            action_type,
            self.choice(DAYS[::23]),
            ratio,
            self.choice([*tickers, None]),
        )

    def response(self, response_id: int) -> tuple:
        ticker = self.symbol()
        fetched_at = self.near(
            [
                datetime(2024, 11, 1, 13),
                datetime(2024, 11, 5),
                datetime(2024, 11, 7, 13),
            ]
        )
        results = [
            self.result(ticker),
            *self.choice([[], [], [7], [self.result("BBB4")]]),
        ]
        body = (
            json.dumps({"results": results})
            if self.random() < 0.8
            else self.choice(MALFORMED_BODIES + NO_RESULT_BODIES)
        )
        return (
            response_id,
            ticker,
            fetched_at,
            200 if self.random() < 0.75 else self.choice([None, 429, 500]),
            body,
        )

    def result(self, ticker: str) -> dict:
        market_times = [
            "2024-11-03T01:30:00.750Z",
            "2024-03-09T23:30:00-03:00",
            "2024-11-03T06:30:00Z",
            "soon",
            "",
            17,
            None,
        ]
        fields = {
            "symbol": (
                ticker if self.random() < 0.85 else self.choice(["NEW3", 7, None])
            ),
            "shortName": self.choice([*NAMES, 'A "quoted" name', 12]),
            "currency": self.choice([*CURRENCIES, True]),
            "regularMarketPrice": self.choice(
                [*PRICES, 12, "12.5", "NaN", None, {"raw": 1}]
            ),
            "fiftyTwoWeekRange": self.choice([*PRICE_RANGES, [8, 9]]),
            "regularMarketTime": self.choice(market_times),
            "historicalDataPrice": (
                self.sent_bars()
                if self.random() < 0.85
                else self.choice([None, [], "none", {}])
            ),
            "venue": {"symbol": "X"},
        }
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def sent_bars(self) -> list:
        is_well_formed = self.random() < 0.5
        return [self.sent_bar(is_well_formed) for _ in range(self.randrange(1, 7))]

    def sent_bar(self, is_well_formed: bool) -> dict | int | None:
        epoch = (
            1_730_160_000
            + 86_400 * self.randrange(10)
            + self.choice([0, -1, 5400, 46_800])
        )
        bar = {
            "date": epoch,
            "volume": 100,
            **{name: self.choice(PRICES) for name in ("open", "high", "low", "close")},
        }
        malformed_fields = [{"date": str(epoch)}, {"date": "n/d"}, {"date": True}]
        malformed_fields += [{"close": None}, {"close": "9"}, {"volume": 1.5}]
        return (
            bar
            if is_well_formed
            else self.choice(
                [None, 7, *({**bar, **field} for field in malformed_fields)]
            )
        )
