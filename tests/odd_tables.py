"""Small input tables full of nulls, duplicates, ties, boundary values and hot keys.

All data, including tokens, emails, addresses and malformed text, is synthetic.
Values are deliberately drawn from short lists so that timestamps, scores and keys often collide.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

WORDS = [
    *"steel brass Berries berry glasses cactus series pies ropes rope the of OTHER x1 42 größe søm ткань 部品".split(),
    *(
        "Café",
        "cafe\u0301",
        "CAFE",
        "nuts & bolts",
        "<m8>",
        "&amp;",
        "📦",
        'say "hi"',
        "a,b",
        "back\\slash",
        '\\"',
    ),
    *(
        "line\nbreak",
        "dos\r\nline",
        "lone\rreturn",
        "\ttab",
        " padded ",
        "no\u00a0break",
        "\\N",
        "null",
        "#note",
    ),
]
MODES = [
    "sample",
    "sample_link",
    "artist_radio",
    "people_radio",
    "lib",
    "waveform",
    "download",
    "download",
]
EDGE_CASE_MODES = ["viral_download", "webradio", "LIB", "", None]
ADDRESSES = [
    *(
        "192.0.2.1",
        "192.0.2.1",
        "010.000.002.255",
        "0.0.0.0",
        "192.0.2.256",
        "192.0.2",
        "192.0.2.1\n",
        " 192.0.2.1",
    ),
    *("192.0.2.1, 198.51.100.7", "2001:db8::1", "١.٢.٣.٤", "", None),
]
START = datetime(2024, 3, 9, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


class EdgeCaseTables:
    """Generates rows for every input table, as tuples in schema column order."""

    def __init__(self, seed: int = 7):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        return {**self._codes(), **self._billing(), **self._media()}

    def _pick(self, *values):
        return self.random.choice(values)

    def _hot(self, hot_value, other_values):
        """Simulate skew: return ``hot_value`` a third of the time, otherwise one of ``other_values``."""
        return (
            hot_value
            if self.random.random() < 1 / 3
            else self.random.choice(other_values)
        )

    def _text(self, max_words: int = 5) -> str | None:
        text = " ".join(self.random.choices(WORDS, k=self.random.randint(1, max_words)))
        return self._pick(*[text] * 12, None, "", " ", "of the")

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 8)
            + [rows[len(rows) // 2]] * (len(rows) // 4)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def _codes(self) -> dict[str, list[tuple]]:
        ids = self.random.sample(range(1, 400), 170)
        parents = dict.fromkeys(ids[:3], -5)
        parents.update(zip(ids[3:23], ids[2:22]))
        parents.update(
            {
                code: self._hot(ids[4], ids[:index])
                for index, code in enumerate(ids[23:110], 23)
            }
        )
        parents.update({ids[110]: None, ids[111]: 9999, ids[112]: None})
        for cycle in (ids[113:114], ids[114:116], ids[116:120], ids[120:139]):
            parents.update(zip(cycle, cycle[1:] + cycle[:1]))
        parents.update(
            {
                code: self.random.choice(ids[110:index])
                for index, code in enumerate(ids[139:], 139)
            }
        )

        def make_description(row_id: int, *edge_case_codes) -> tuple:
            return (
                row_id,
                self._hot(ids[5], [*ids[:60], *ids[108:125], 9999, *edge_case_codes]),
                self._text(3),
            )

        queue = [
            make_description(row_id, None, -5)
            for row_id in (*range(-3, 150), *range(4090, 4110), 2**40, 2**40 + 1)
        ]
        queue += [
            (200, ids[5], "é" * 8000),
            (201, ids[5], "📦" * 8001),
            (202, None, "x " * 4001),
        ]
        queue += [
            (203, ids[6], " ".join(WORDS)),
            (204, 9999, "retired code"),
            (205, -5, "the roots' marker"),
        ]
        misspelt = [
            "stel",
            "bras berrry",
            "ткан",
            "部",
            "z",
            "rpoe",
            "grösse",
            "unheardof",
            "glassware",
        ]
        return {
            "code_master": [
                (
                    code,
                    parent,
                    self._text(),
                    self._pick(True, True, False, None),
                    self._pick(1, 1, 2, None),
                )
                for code, parent in parents.items()
            ],
            "code_documents": [
                (code, self._text(9)) for code in (*ids[2:50], *ids[90:130], 9999)
            ],
            "description_queue": self._with_repeats(queue),
            "description_history": [
                make_description(row_id) for row_id in range(10, 9000, 37)
            ],
            "search_queries": [
                (
                    query_id,
                    text,
                    self._pick(None, 1, 2, 77),
                    self._pick(None, -1, 0, 1, 5, 40),
                )
                for query_id, text in enumerate(
                    [self._text(3) for _ in range(40)] + misspelt
                )
            ],
            "documents": [
                (doc_id, self._hot("brass ropes for the café", [self._text(60)]))
                for doc_id in range(50)
            ],
            "benchmark": [(benchmark_id, self._text(12)) for benchmark_id in range(10)],
        }

    def _billing(self) -> dict[str, list[tuple]]:
        def make_user() -> tuple:
            start = self._pick(
                date(2022, 12, 31),
                date(2024, 1, 31),
                date(2024, 6, 30),
                date(2024, 12, 1),
            )
            start += timedelta(days=self._pick(-200, -14, 0, 0, 1, 10, 29, 31))
            end_dates = [
                start + timedelta(days=n) for n in (-3, -1, 0, 1, 10, 14, 45, 400)
            ]
            end = self._pick(None, date(2099, 1, 1), *end_dates)
            user_fields = (
                self._hot(1, range(30)),
                self._pick("A", None),
                self._hot(1, range(9)),
            )
            return *user_fields, self._pick(*[start] * 9, None), end

        prices = [359, 45, 5, -45, 0, None, 2**53 + 1, 1, 100, 77]
        customer_ids = [1, 1, 2, 3, 4, 5, 6, 7, 50, 3]
        return {
            "subscriptions": [
                (100 + index, *fields)
                for index, fields in enumerate(zip(customer_ids, prices))
            ],
            "subscription_users": self._with_repeats([make_user() for _ in range(160)])
            + [(1, None, 60, None, None)],
        }

    def _request(self, request_id: int, tokens: list[str]) -> tuple:
        token = self._hot(tokens[0], [*tokens, "unknown", "", tokens[1].upper()])
        email = self._hot(
            "a@example.com",
            [" A@Example.com ", " ", "", *(f"{n}@example.com" for n in range(25))],
        )
        decoded_token = token.replace("+", " ")
        parameters = self._pick(
            *[{"s": "deck"}, {"d": decoded_token}, {"sa": decoded_token}] * 3,
            *[{"trid": self._pick("t1", "t2", "t3", "T1", ""), "EMail": email}] * 3,
            {"S": "DECK", "s": "other", "d": decoded_token},
            {"s": None, "D": decoded_token},
            {"s": self._pick("", "dec\N{KELVIN SIGN}")},
            {"trid": "t1", "email": None, "sa": self._pick("", " ", decoded_token)},
            self._pick({}, None),
        )
        visitor = self._pick("", None, None, None, *(f"v{n}" for n in range(25)))
        cookies = self._pick(
            *[{"Deck": None, "deck": token, "DECK": "second", "VRadio": visitor}] * 9,
            {},
            None,
        )
        requested_at = (
            START
            + timedelta(minutes=30 * self._hot(50, range(-4, 150)))
            + self._pick(0, 0, 0, 1) * MICROSECOND
        )
        delay = (
            timedelta(hours=self._pick(0, 0, 0, 0, 0, -1, 2, 24))
            + self._pick(0, 0, 1) * MICROSECOND
        )
        session_id = self._hot(1, [*range(12), None])
        addresses = self.random.choices(ADDRESSES, k=2)
        return (
            request_id,
            session_id,
            requested_at,
            parameters,
            cookies,
            *addresses,
            self._text(),
            requested_at + delay,
        )

    def _delivery(
        self, request_id: int, requested_at: datetime, request_logged_at: datetime
    ) -> tuple:
        started_at = requested_at + timedelta(seconds=self._pick(0, 0, 0, 1, -1))
        ended_at = started_at + timedelta(
            seconds=self._pick(-5, 0, 2, 29.999999, 30, 30, 1800, 3600, 9000)
        )
        logged_at = request_logged_at + timedelta(
            hours=self._pick(0, 0, 0, 0, 1, -1, 24, -24)
        )
        logged_at += self._pick(0, 0, 1, -1) * MICROSECOND
        reason = self._pick(
            *["eof"] * 8, "disconnect", "disconnect", "error", "EOF", None
        )
        ended_at = self._pick(*[ended_at] * 12, None)
        return (
            request_id,
            started_at,
            ended_at,
            reason,
            self._pick(0, 4688, 7500, 2**45, -1, None),
            logged_at,
        )

    def _media(self) -> dict[str, list[tuple]]:
        def make_media_object(media_id: int) -> tuple:
            content = self._pick(
                None,
                b"",
                *(
                    self.random.randbytes(size)
                    for size in (10, 3750, 4096, 9001, 20000)
                ),
            )
            length = self._pick(None, 5, *[len(content or b"")] * 4)
            format_fields = self._pick(1, 1, 2, 3, 0, None, 2**31 - 1), self._pick(
                "mp3", "wav", "WAV", "xml", None
            )
            return (
                media_id,
                self._pick("t1", "t2", "t3", None),
                *format_fields,
                self._pick("track.mp3", None),
                length,
                content,
            )

        def make_grant(index: int) -> tuple:
            expires_at = self._pick(
                *[START + timedelta(days=9)] * 8, START + timedelta(hours=25), None
            )
            fraction = self._pick(
                None,
                *map(Decimal, "0 0.7 0.70000001 0.7004 0.99999999 1 9.5 -0.1".split()),
            )
            mode = self._pick(*MODES * 2, *EDGE_CASE_MODES)
            media_id = self._hot(1, [*range(26), None])
            token_id = self._hot(0, [*range(9), None])
            return f"t+{index}/x", media_id, mode, expires_at, fraction, token_id

        grants = [
            ("hot+token", 1, "artist_radio", START + timedelta(days=9), None, 1),
            *map(make_grant, range(120)),
        ]
        requests = [
            self._request(request_id, [row[0] for row in grants])
            for request_id in range(900)
        ]
        deliveries = [
            self._delivery(row[0], row[2], row[8])
            for row in requests
            if self.random.random() < 0.92
        ]
        deliveries += [self._delivery(-index, START, START) for index in range(1, 20)]
        return {
            "media_objects": [make_media_object(media_id) for media_id in range(24)],
            "media_tokens": list(enumerate([7, 12, 1, 2, 3, 0, -1, None])),
            "media_grants": grants,
            "media_requests": self._with_repeats(requests),
            "media_deliveries": self._with_repeats(deliveries),
        }
