"""Explicit schemas for the input tables, so that no job relies on schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ID = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
GRADE = DecimalType(10, 2)
POINT = build_struct(lon=DOUBLE, lat=DOUBLE)
SALES_FACT = build_struct(
    time_key=INTEGER,
    amount_sold=DecimalType(12, 2),
    units_sold=LongType(),
    amount_cost=DecimalType(12, 2),
)
# The sales CDC feed uses a narrower integer type for units_sold.
SALE_CHANGE_IMAGE = build_struct(
    **{field.name: field.dataType for field in SALES_FACT} | {"units_sold": INTEGER}
)

# Maximum length of a name or address in the school tables, in code points.
MAX_TEXT_LENGTH = 255

SCHEMAS = {
    "teachers": build_struct(
        teacher_id=ID,
        teacher_name=TEXT,
        modified_at=TIMESTAMP,
        note=TEXT,
        secret_md5=TEXT,
        geom=POINT,
    ),
    "students": build_struct(
        student_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        street_address=TEXT,
        birthday=DATE,
        modified_at=TIMESTAMP,
        balance=MONEY,
        note_cipher=BinaryType(),
        secret_md5=TEXT,
        geom=POINT,
    ),
    "courses": build_struct(
        course_id=ID,
        teacher_id=ID,
        course_name=TEXT,
        modified_at=TIMESTAMP,
        price=MONEY,
        seats=INTEGER,
        translations=TEXT,
        geom=POINT,
    ),
    "enrollments": build_struct(
        enrollment_id=ID,
        student_id=ID,
        course_id=ID,
        modified_at=TIMESTAMP,
        grade=GRADE,
    ),
    "evaluations": build_struct(
        evaluation_id=ID, enrollment_id=ID, grade=DecimalType(4, 2), evaluated_on=DATE
    ),
    "web_requests": build_struct(
        request_id=ID,
        event_time=TIMESTAMP,
        arrived_at=TIMESTAMP,
        student_id=ID,
        header_user=TEXT,
        session_id=TEXT,
        header_session=TEXT,
        http_method=TEXT,
        url_path=TEXT,
        endpoint=TEXT,
        query_string=TEXT,
        json_body=TEXT,
        elapsed_us=LongType(),
        status_code=INTEGER,
        client_ip=TEXT,
        user_agent=TEXT,
        auth_event=TEXT,
    ),
    "record_changes": build_struct(
        change_id=ID,
        entity=TEXT,
        op=TEXT,
        stamp=TIMESTAMP,
        actor=TEXT,
        student_id=ID,
        teacher_id=ID,
        course_id=ID,
        evaluation_id=ID,
        enrollment_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        street_address=TEXT,
        balance=DecimalType(14, 2),
        record_name=TEXT,
        grade=GRADE,
        detail=TEXT,
        client_ip=TEXT,
    ),
    "service_calls": build_struct(
        call_id=ID,
        called_at=TIMESTAMP,
        service=TEXT,
        subject_kind=TEXT,
        target_kind=TEXT,
        student_id=ID,
        other_student_id=ID,
        teacher_id=ID,
        course_id=ID,
        place_id=ID,
        amount=DecimalType(12, 2),
        secret_text=TEXT,
        lon=DOUBLE,
        lat=DOUBLE,
        radius_m=DOUBLE,
    ),
    "upload_rows": build_struct(
        row_id=ID,
        upload_id=ID,
        sheet_kind=TEXT,
        header_line=TEXT,
        student_id=ID,
        first_name=TEXT,
        last_name=TEXT,
        street_address=TEXT,
        birthday=TEXT,
        balance=TEXT,
        course_name=TEXT,
        price=TEXT,
        seats=TEXT,
    ),
    "employee_writes": build_struct(
        write_id=ID,
        written_at=TIMESTAMP,
        actor=TEXT,
        write_kind=TEXT,
        employee_id=ID,
        full_name=TEXT,
        age=INTEGER,
        department=TEXT,
        salary=INTEGER,
    ),
    "places": build_struct(
        place_id=ID,
        place_name=TEXT,
        place_kind=TEXT,
        address=TEXT,
        description=TEXT,
        geom=POINT,
        modified_at=TIMESTAMP,
    ),
    "ways": build_struct(
        way_id=ID, way_name=TEXT, forward_cost=DOUBLE, reverse_cost=DOUBLE, wkt=TEXT
    ),
    # Order lines and products of the sales warehouse; only the columns that the reports use.
    "lineitem": build_struct(
        l_orderkey=ID,
        l_partkey=ID,
        l_linenumber=INTEGER,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_returnflag=TEXT,
        l_linestatus=TEXT,
        l_shipdate=TimestampNTZType(),
    ),
    "part": build_struct(p_partkey=ID, p_type=TEXT),
    "sales_changes": build_struct(
        sale_change_id=ID,
        changed_at=TIMESTAMP,
        op=TEXT,
        sale_id=ID,
        product_key=ID,
        store_key=ID,
        before_image=SALE_CHANGE_IMAGE,
        after_image=SALE_CHANGE_IMAGE,
    ),
}

# The entity tables in dependency order, parents before children.
SCHOOL_TABLES = ("teachers", "students", "courses", "enrollments", "evaluations")


def get_id_column(table: str) -> str:
    """Return the name of a table's serial id column, which is its first column."""
    return SCHEMAS[table].names[0]
