"""A small school dataset of mostly edge-case values, with few distinct keys so joins hit many combinations.

All names, secrets and malformed strings are synthetic test data.
"""

import hashlib
import itertools
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support.data import append_table_files, make_point

IDS = [-7, 0, 1, 2, 3, 4, 5, 6, 7, 21, 2**40, 2**62]
FOREIGN_KEYS = [*IDS, *IDS, 99, None]
TEXTS = [
    "",
    " ",
    "null",
    "TOTAL",
    "Álgebra",
    "A\u0301lgebra",
    "Dibujo",
    "Botánica",
    "Lógica Arcaica",
    " María Pérez ",
    'Marta "la, de\\" Díez',
    "Lara\nGómez\r\nbis\r",
    "Arez 100%_\\",
    "#ezar",
    "C\nlle de la\nVilla",
    "calle 😀 villa",
    "😀" * 255,
    "ez" * 128,
]
# Boundaries of the default periods. TIMESTAMPS adds two times around daylight saving transitions.
BOUNDARY_DATES = (
    "2023-04-01 2024-09-01 2024-09-30 2024-10-05 2024-12-01 2024-12-31 2025-01-01"
)
TIMESTAMPS = [
    datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    + timedelta(microseconds=offset_us)
    for text in [*BOUNDARY_DATES.split(), "2024-03-10T02:30", "2024-11-03T05:30"]
    for offset_us in (-1, 0, 1)
]
BIRTH_DATES = (
    "0001-01-01 1990-01-01 2004-02-29 2005-02-28 2006-12-31 2025-06-01 2030-03-01"
)
BIRTHDAYS = [None, *map(date.fromisoformat, BIRTH_DATES.split())]
AMOUNTS = [
    "0",
    "0",
    "-0.01",
    "0.5",
    "20",
    "50",
    "100",
    "1000",
    "1000.01",
    "5000",
    "5000.01",
    "99999999.99",
]
TEXTS_OR_NULL = [None, *TEXTS]
AMOUNTS_OR_NULL = [None, *AMOUNTS]
GRADES = [
    None,
    "-1.01",
    "0",
    "0.99",
    "4.5",
    "5",
    "6.99",
    "7",
    "7.5",
    "9",
    "10",
    "99.99",
]
NEAR_POINTS = [
    make_point(0.0, 0.0),
    make_point(0.001, 0.002),
    make_point(0.0031, 0.001),
    make_point(-0.002, -0.02),
    make_point(0.002, 0.0005),
]
FAR_POINTS = [
    make_point(180, 0),
    make_point(-180, 0),
    make_point(179.999, 0.001),
    make_point(12, 90),
    make_point(-170, 89.995),
    make_point(0, 39.6),
]
INVALID_POINTS = [
    None,
    make_point(None, 1.0),
    make_point(math.nan, 0.0),
    make_point(0.0, math.inf),
    make_point(-200.0, 10.0),
    make_point(10.0, 90.5),
]
POINTS = NEAR_POINTS * 4 + FAR_POINTS + INVALID_POINTS
JSON_DOCUMENTS = [
    None,
    "",
    "null",
    "{}",
    '[{"esp": "a", "eng": "b"}]',
    '{"esp": "a\\u00f1o \\"1\\"", "eng": "tab\\t \\\\ \\u00e9/"}',
    '{"esp": null, "eng": null}',
    '{"esp": 101, "eng": "101"}',
    ' {"esp": {"z": [1, true], "a": null}, "eng": {"z": 1.5, "a": "x y"}} ',
    '{"ESP": "a", "otros": {"esp": "b", "eng": "c"}}',
    '{"esp": "a", "eng": "b"} trailing',
    '{"esp": "a", "eng": "b"}, {"esp": "c"}',
    "{'esp': 'a', 'eng': 'b'}",
    '{"esp": "a", "eng": "cut',
]
ESCAPED_QUERY_STRINGS = [
    "q=%zz%2&d=100%",
    "n+m=%C3%91+%2B&f=a%3D=b",
    "x=%FF%E2%82a%ED%A0%80ñ",
]
QUERY_STRINGS = [None, None, "", "&&", "a=1&a=2&A=3", "=&b", *ESCAPED_QUERY_STRINGS]
SECRETS = [None, "", "aula-abierta", "aula-abierta ", "contraseña"]
DIGESTS = [None, *[hashlib.md5(secret.encode()).hexdigest() for secret in SECRETS[1:]]]
INVALID_NUMBERS = [
    None,
    "",
    "99999999.995",
    "2147483648",
    "1e3",
    "1.",
    ".5",
    "1,5",
    "1\n",
    "١",
]
NUMBER_CELLS = ["1", " 12.5 ", "+007", "-0.005"] * 4 + INVALID_NUMBERS
INVALID_DATES = [
    "2003-02-29",
    "2001-5-4",
    "0000-01-01",
    "2001-05-04\n",
    "2001-05-04T00:00",
]
DATE_CELLS = ["2004-02-29", " 1500-03-01 ", None, ""] * 3 + INVALID_DATES
COSTS = [0.0, 1.0, 1.0, 2.0, 250.25, None, -1.0, math.nan, math.inf]
INVALID_WKT_SHAPES = [
    None,
    "",
    "LINESTRING EMPTY",
    "LINESTRING(1 1)",
    "LINESTRING(1 1, 2 2",
    "LINESTRING(1 1, 1e1 2)",
    "LINESTRING(1 1, 180.01 2, 3 3)",
    "LINESTRING(1 1, 2 -90.5)",
    "LINESTRING(1 1 1, 2 2 2)",
    "LINESTRING(1 1,, 2 2)",
    "POINT(1 1, 2 2)",
    "POINT(1800 1)",
    "POINT(- 1)",
]
WKT_SHAPES = [
    *INVALID_WKT_SHAPES,
    " point ( -180.0  +90 ) ",
    "linestring (179.99999 0,180 0)",
    "LINESTRING(-180 0, -0179.5 09)",
]


class RowGenerator(random.Random):
    """Generates random rows from per-column value pools."""

    def rows(self, count: int, **pools: Sequence) -> list[dict]:
        """Generate rows with a random value from each column's pool."""
        return [
            {name: self.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def records(self, id_column: str, **pools: Sequence) -> list[dict]:
        """Generate a row for each id in ``IDS``, which the feeds reference, plus unreferenced rows for searches."""
        ids = [*IDS, *range(1000, 1150)]
        generated_rows = self.rows(
            len(ids), modified_at=[None, *TIMESTAMPS], geom=POINTS, **pools
        )
        return [{id_column: key, **row} for key, row in zip(ids, generated_rows)]

    def feed(self, id_column: str, count: int, **pools: Sequence) -> list[dict]:
        """Generate rows with sequential ids, plus duplicates to simulate redelivery."""
        unique_rows = [
            {id_column: row_id, **row}
            for row_id, row in enumerate(self.rows(count, **pools))
        ]
        return unique_rows + self.choices(unique_rows, k=count // 5)


def build_edge_case_dataset(data_dir: str, seed: int = 1) -> str:
    """Write all tables to a data directory and return its path."""
    generator = RowGenerator(seed)
    return append_table_files(
        data_dir,
        **_generate_school_records(generator),
        web_requests=_generate_web_requests(generator),
        record_changes=_generate_record_changes(generator),
        service_calls=_generate_service_calls(generator),
        employee_writes=_generate_employee_writes(generator),
        upload_rows=_generate_upload_rows(generator),
        ways=_generate_ways(generator),
        lineitem=_generate_order_lines(generator),
        sales_changes=_generate_sales_changes(generator),
        part=[{"p_type": part_type} for part_type in ("PROMO", "promo", "SMALL", None)],
    )


def _generate_school_records(generator: RowGenerator) -> dict[str, list[dict]]:
    pairs = generator.sample(
        list(itertools.product([*IDS[2:], 99], [*IDS[:-2], 99])), 45
    )
    enrollments = zip(
        pairs, generator.rows(len(pairs), modified_at=[None, *TIMESTAMPS], grade=GRADES)
    )
    return {
        "students": generator.records(
            "student_id",
            first_name=TEXTS,
            last_name=TEXTS,
            street_address=TEXTS,
            birthday=BIRTHDAYS,
            balance=AMOUNTS,
            secret_md5=DIGESTS,
            note_cipher=[None, b"", bytes(40)],
        ),
        "teachers": generator.records(
            "teacher_id", teacher_name=TEXTS, note=TEXTS_OR_NULL, secret_md5=DIGESTS
        ),
        "courses": generator.records(
            "course_id",
            teacher_id=[None, 0, 1, 2, 3, 4, 5, 99],
            course_name=TEXTS,
            price=AMOUNTS_OR_NULL,
            seats=[None, -1, 0, 1, 3, 50],
            translations=JSON_DOCUMENTS,
        ),
        "places": generator.records(
            "place_id", place_name=TEXTS, place_kind=["farmacia", "correos", "Farmacia"]
        ),
        "enrollments": [
            {"student_id": student_id, "course_id": course_id, **row}
            for (student_id, course_id), row in enrollments
        ],
        "evaluations": generator.rows(
            100, enrollment_id=[None, *range(50)], grade=GRADES
        ),
    }


def _generate_web_requests(generator: RowGenerator) -> list[dict]:
    return generator.feed(
        "request_id",
        300,
        event_time=[None, *TIMESTAMPS],
        arrived_at=TIMESTAMPS,
        student_id=[None, None, None, 0, 7, 99],
        header_user=[None, None, "", "anonimo", "7", "007", "+7", " 7", "-7", "9" * 30],
        session_id=[None, "", "a", "A", "b", "c", "d"],
        header_session=[None, "h"],
        url_path=[
            "/static/a",
            "/Static/os",
            "/static",
            "/cursos",
            "/CURSOS",
            "/os\n%",
            "",
        ],
        endpoint=[None, "", "home", "Home", "2024-12-01"],
        query_string=QUERY_STRINGS,
        json_body=[*JSON_DOCUMENTS, '{"a": 1, "b": 2, "a": null}'],
        elapsed_us=[None, -1500, 0, 999, 1_000_999, 1_001_000, 2**50],
        auth_event=[None, "login", "login", "logout", "register", "Login"],
    )


def _generate_record_changes(generator: RowGenerator) -> list[dict]:
    return generator.feed(
        "change_id",
        500,
        entity=["student", "teacher", "course", "enrollment", "evaluation", "Student"],
        op=["I", "I", "U", "U", "U", "D", "u", ""],
        stamp=TIMESTAMPS,
        actor=[None, "portal_web", "portal_web", "Tutor", ""],
        student_id=FOREIGN_KEYS,
        teacher_id=FOREIGN_KEYS,
        course_id=[None, 0, 1, 2, 99],
        evaluation_id=[None, *range(95, 105)],
        enrollment_id=[None, *range(40, 50)],
        first_name=TEXTS_OR_NULL,
        last_name=TEXTS_OR_NULL,
        street_address=TEXTS_OR_NULL,
        balance=[*AMOUNTS_OR_NULL, "-100000000"],
        record_name=TEXTS_OR_NULL,
        grade=[*GRADES, "12345.67"],
        detail=[
            None,
            "",
            "beca/pago",
            "becario",
            "URGENTE!",
            "béca",
            "beca2",
            "a_beca",
        ],
    )


def _generate_service_calls(generator: RowGenerator) -> list[dict]:
    calls = generator.rows(
        600,
        called_at=TIMESTAMPS,
        service=[
            "transfer",
            "enroll",
            "unlock",
            "renumber",
            "locate",
            "checkin",
            "nearby",
            "route",
            "route",
            "Route",
        ],
        subject_kind=[None, "student", "teacher", "teacher", "course", "Student"],
        target_kind=[None, "place", "course", "course", ""],
        student_id=FOREIGN_KEYS,
        other_student_id=[*FOREIGN_KEYS, 97, 98],
        teacher_id=FOREIGN_KEYS,
        course_id=FOREIGN_KEYS,
        place_id=FOREIGN_KEYS,
        amount=AMOUNTS_OR_NULL,
        secret_text=SECRETS,
        radius_m=[None, 0.0, -1.0, 300.0, 25_000.0, 1.5e7, math.inf, math.nan],
    )
    return [call | (generator.choice(POINTS) or {}) for call in calls]


def _generate_employee_writes(generator: RowGenerator) -> list[dict]:
    return generator.feed(
        "write_id",
        80,
        written_at=TIMESTAMPS[:5],
        write_kind=["put", "patch", "patch", "PUT"],
        employee_id=range(20),
        full_name=[None, "", "Ana-Luz", "al", "l"],
        age=[None, 27, 28, 30, 32, 35, 36],
        department=[None, "", "Secretaría", "secretaría", "Becas/Ayudas", "alumnos"],
        salary=[None, -1, 0, 900],
    )


def _generate_upload_rows(generator: RowGenerator) -> list[dict]:
    def generate_sheet_rows(
        kind: str, count: int, **cell_pools: Sequence
    ) -> list[dict]:
        header = ",".join(cell_pools)
        headers = [header] * 8 + [
            f"extra,{header}",
            header.replace(",", ", "),
            header.upper(),
        ]
        id_pools = {
            "upload_id": range(count // 2),
            "student_id": [None, None, 0, 7, 99],
        }
        return generator.rows(
            count, sheet_kind=[kind], header_line=headers, **id_pools, **cell_pools
        )

    text_pools = dict.fromkeys(
        ["first_name", "last_name", "street_address"], TEXTS_OR_NULL
    )
    return [
        *generate_sheet_rows(
            "students", 150, **text_pools, birthday=DATE_CELLS, balance=NUMBER_CELLS
        ),
        *generate_sheet_rows(
            "courses",
            80,
            course_name=TEXTS_OR_NULL,
            price=NUMBER_CELLS,
            seats=["3"] * 30 + NUMBER_CELLS,
        ),
    ]


def _generate_ways(generator: RowGenerator) -> list[dict]:
    def generate_intersection() -> str:
        return " ".join(
            f"{generator.randrange(4) / 1000 + generator.choice([0, 0, 0.00006, -0.00007]):.5f}"
            for _ in "xy"
        )

    lines = [
        f"LINESTRING({generate_intersection()}, 5 5, {generate_intersection()})"
        for _ in range(30)
    ]
    return [
        generator.rows(1, forward_cost=COSTS, reverse_cost=COSTS)[0] | {"wkt": wkt}
        for wkt in lines + WKT_SHAPES
    ]


def _generate_order_lines(generator: RowGenerator) -> list[dict]:
    return generator.feed(
        "l_orderkey",
        120,
        l_partkey=[None, 1, 2, 3, 4, 5],
        l_linenumber=[None, 1],
        l_quantity=[None, -2.9, 0.0, 3.9, 1e6, 1e7, math.nan],
        l_extendedprice=[
            None,
            1.005,
            -2.675,
            0.1 + 0.2,
            19.99,
            1e6,
            9999999999.995,
            1e30,
            math.nan,
            -math.inf,
        ],
        l_returnflag=[None, "R", "A", "N"],
        l_linestatus=[None, "O", "F"],
        l_shipdate=[
            None,
            datetime(1969, 12, 31, 23, 59),
            datetime(2024, 2, 29),
            datetime(2024, 3, 10, 2, 30),
        ],
    )


def _generate_sales_changes(generator: RowGenerator) -> list[dict]:
    amounts = [None, Decimal("-0.01"), Decimal("9999999999.99")]
    measures = {
        "amount_sold": amounts,
        "units_sold": [None, 2**31 - 1],
        "amount_cost": amounts,
    }
    images = generator.rows(12, time_key=[None, 1, 2], **measures)
    date_keys = [
        20240229,
        20240229,
        20241231,
        15821010,
        20230229,
        2024011,
        202401011,
        -20240101,
    ]
    images += generator.rows(
        24,
        time_key=date_keys,
        **{name: values[1:] for name, values in measures.items()},
    )
    image_pools = dict.fromkeys(["before_image", "after_image"], [None, None, *images])
    key_pools = dict.fromkeys(["product_key", "store_key"], [None, *IDS])
    return generator.feed(
        "sale_change_id",
        400,
        changed_at=TIMESTAMPS,
        op="IIUUUDx",
        sale_id=range(60),
        **key_pools,
        **image_pools,
    )
