"""Small synthetic source tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates, boundary values and collisions are common.
"""

import random
from datetime import date, datetime, timedelta

EXTRACT_DAYS = ["2024-01-15", "2024-01-16", "2024-02-01", "2024-03-10"]

OPERATOR_IDS = [
    *(
        "HOT",
        "hot",
        "\u00a0HOT",
        "A1",
        "a1 ",
        "B2",
        "\u001cc3\u3000",
        "STRAßE",
        "straße1234",
        "D4",
    ),
    *("n/a", "", " ", "ELEVENCHARS", "𝒳𝒳𝒳𝒳𝒳𝒳", "Ｚ", "E5", "F6", "G7", "H8"),
    *('q,"\r\nx', "\\N", "#x"),
]
NAMES = [None, "", " ", "Alfa", "ALFA ", "Beta", "Gamma", "Delta"]
NAMES += ["ß" * 51, "x" * 100, "Desconocido"]
COUNTRY_IDS = ["es", "ES", "gt"] * 4 + [None, "", "xx", "yy", "zz"]
STATUSES = [
    None,
    "",
    "activo",
    " ACTIVO",
    "inactivo",
    "SUSPENDIDO",
    "pendiente de alta",
    "s" * 21,
]
TYPES = [
    None,
    "",
    "gprs",
    "GPRS",
    " Portal",
    "CAMEL\t",
    "sms",
    "portal - voz",
    "t" * 31,
]
COSTS = [
    None,
    "0",
    "0.10004",
    "0.10005",
    "0.1",
    "-0.00005",
    "2.5",
    "999999.99994",
    "999999.99995",
]
CURRENCIES = [None, *["SDR"] * 3, "sdr ", *["USD"] * 3, "EUR", "GBP", "JPY", "", "EURO"]
FACTORS = [
    None,
    "0",
    "-1",
    "1.3",
    "1.3000004",
    "1.3000005",
    "0.75",
    "150",
    "999999.9999995",
]
AMOUNTS = [
    None,
    "0",
    "0.1",
    "1.5",
    "-1.5",
    "-0.5",
    "60",
    "150",
    "-200",
    "200",
    "999999.9999",
]
SEND_STATUSES = [
    *(
        "ENV",
        "ENV",
        " env",
        "ERR",
        "ERR",
        "err",
        "RECH",
        "RECH",
        "PEN",
        None,
        "",
        "desconocido",
    ),
    *("ENV" + " " * 30, "m" * 31, "rechazado"),
]
DAYS = [
    *(
        "2023-12-31",
        "2024-01-01",
        "2024-01-10",
        "2024-01-14",
        "2024-01-15",
        "2024-01-16",
    ),
    *(
        "2024-01-31",
        "2024-02-01",
        "2024-02-29",
        "2024-03-01",
        "2024-03-10",
        "2024-03-31",
    ),
]
TIMES_OF_DAY = (
    "00:00 00:00:00.000001 01:00 01:30 02:00 02:30 23:30 23:59:59.999999".split()
)
RESET_TIMES = [None, "1970-01-01", "2019-12-31 23:59:59.999999", "2020-01-01"]
RESET_TIMES += ["2031-01-01", "1899-05-05"]
DELAYS = [
    timedelta(hours=hours)
    for hours in (-1.5, -1, -0.0001, 0, 0, 0.5, 1, 24, 72, 72.5, 900)
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime:
        return datetime.fromisoformat(f"{choice(DAYS)} {choice(TIMES_OF_DAY)}")

    def make_event_and_arrival_times() -> tuple:
        event_time = make_timestamp()
        return (
            event_time if rng.random() < 0.9 else choice(RESET_TIMES)
        ), event_time + choice(DELAYS)

    def make_operator_id() -> str | None:
        return (
            "HOT"
            if rng.random() < 0.35
            else choice([*OPERATOR_IDS, None, "GHOST", "N/A", "C3"])
        )

    def make_master_tables(
        name: str, keys: list, samplers: list
    ) -> dict[str, list[tuple]]:
        snapshot_rows, current_rows = [], []
        for key in keys:
            values = [sampler() for sampler in samplers]
            for day in [*EXTRACT_DAYS, None]:
                values = [
                    f() if rng.random() < 0.3 else v for f, v in zip(samplers, values)
                ]
                if rng.random() < 0.85:
                    (snapshot_rows if day else current_rows).append((key, *values, day))
        return {name: current_rows, f"{name}_cortes": snapshot_rows}

    def make_usage_rows(count: int, quantities: list | None) -> list[tuple]:
        rows = []
        for _ in range(count):
            event_time, arrival_time = make_event_and_arrival_times()
            quantity = [choice(quantities)] if quantities else []
            record = (
                make_operator_id(),
                choice([*tariff_ids, None, 999]),
                event_time,
                *quantity,
            )
            record += (choice(AMOUNTS), choice(AMOUNTS))
            delay_days = choice([[0], [0], [0, 0], [0, 50]])
            rows += [(*record, arrival_time + timedelta(delay)) for delay in delay_days]
        return rows

    def make_transmission() -> tuple:
        created_time, arrival_time = make_event_and_arrival_times()
        sent_time = choice(
            [None, make_event_and_arrival_times()[0], arrival_time + timedelta(2)]
        )
        measures = (
            choice([None, 0, 1, 5, -3, 2**31 - 1]),
            choice(AMOUNTS),
            choice([None, 0, 1, 2]),
        )
        return (
            make_operator_id(),
            created_time,
            sent_time,
            choice(SEND_STATUSES),
            *measures,
            arrival_time,
        )

    def make_sampler(values: list):
        return lambda: choice(values)

    tariff_ids = [-1, 0, 2**40, *range(1, 25)]
    daily_usage_with_spike = [
        ("B2", 1, event_time, "1", "1", event_time)
        for day in range(20)
        for event_time in [datetime(2024, 2, 3 + day, 9)]
        * (30 if day == 7 else 1 + day % 3)
    ]
    return {
        "pais": [
            ("es", " España", "+34a "),
            ("ES", None, None),
            ("gt", "Guatemala", "+502"),
            ("xx", "p" * 101, "1"),
            ("yy", "Y", "+1234567890"),
        ],
        **make_master_tables(
            "operadores",
            OPERATOR_IDS,
            [*map(make_sampler, (NAMES, STATUSES, COUNTRY_IDS))],
        ),
        **make_master_tables(
            "tarifas",
            tariff_ids,
            [
                *(
                    make_sampler(values)
                    for values in (TYPES, COSTS, CURRENCIES, [None, *DAYS[:8]])
                ),
                make_sampler(
                    [None] * 10 + [*DAYS, date(2999, 12, 31), date(9000, 1, 1)]
                ),
            ],
        ),
        **make_master_tables(
            "tasa_de_cambio",
            list(range(-1, 120)),
            [
                *(make_sampler(values) for values in (CURRENCIES, CURRENCIES, FACTORS)),
                lambda: (
                    make_event_and_arrival_times()[0]
                    if rng.random() < 0.1
                    else make_timestamp()
                ),
                lambda: choice([None, make_timestamp(), make_timestamp()]),
            ],
        ),
        "byte_gprs_sv": make_usage_rows(
            400, [None, "0", "15", "-15", "0.05", "9999999999.99"]
        ),
        "byte_portal_sv": make_usage_rows(
            400, [None, "0", "-1", "0.01", "30", "60", "1440", "4000.5"]
        ),
        "byte_camel_sv": make_usage_rows(200, None) + daily_usage_with_spike,
        "byte_envio_tap_log": [
            row for _ in range(300) for row in [make_transmission()] * choice([1, 1, 2])
        ],
    }
