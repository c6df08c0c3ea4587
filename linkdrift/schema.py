"""Explicit schemas and keys for all tables. Schemas are never inferred from files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# Width of MediaWiki's title and category columns.
MAX_TITLE_BYTES = 255

# MediaWiki namespace ids for project pages and category pages.
PROJECT_NAMESPACE = 4
CATEGORY_NAMESPACE = 14

SECONDS_PER_DAY = 86_400

PAGE_NAME_COLUMNS = ["page_namespace", "page_title"]
TARGET_NAME_COLUMNS = ["pl_namespace", "pl_title"]

# Join and window keys for page names. Spark sorts by a prefix of the first key, so the selective column goes first.
PAGE_NAME_JOIN_KEY = ["page_title", "page_namespace"]
TARGET_JOIN_KEY = ["pl_title", "pl_namespace"]


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extended(schema: StructType, **types: DataType) -> StructType:
    return StructType(schema.fields + columns(**types).fields)


# Schema of each table in a dump. Column order matches the values in an INSERT tuple.
STAGING_TABLES = {
    "page": columns(
        page_id=BIGINT,
        page_namespace=INT,
        page_title=STRING,
        page_is_redirect=INT,
        page_random=DOUBLE,
        page_touched=BINARY,
        page_len=BIGINT,
        page_content_model=STRING,
        page_lang=STRING,
    ),
    "pagelinks": columns(
        pl_from=BIGINT, pl_namespace=INT, pl_title=STRING, pl_from_namespace=INT
    ),
    "categorylinks": columns(
        cl_from=BIGINT,
        cl_to=STRING,
        cl_sortkey=BINARY,
        cl_timestamp=TIMESTAMP_NTZ,
        cl_type=STRING,
    ),
}

BASE_TABLES = {
    "page": columns(
        page_id=BIGINT,
        page_namespace=INT,
        page_title=STRING,
        page_touched=TIMESTAMP_NTZ,
    ),
    "pagelinks": columns(pl_from=BIGINT, pl_namespace=INT, pl_title=STRING),
    "categorylinks": columns(cl_from=BIGINT, cl_to=STRING),
}

RESULT_TABLES = {
    "pageoutdatedness": columns(page_id=BIGINT, page_behind=BIGINT),
    "categoryoutdated": columns(
        category=STRING,
        page_id=BIGINT,
        page_namespace=INT,
        page_title=STRING,
        page_outdatedness=BIGINT,
    ),
}

PUBLISHED_TABLES = BASE_TABLES | RESULT_TABLES

UNIQUE_KEYS = {
    "page": [["page_id"], PAGE_NAME_COLUMNS],
    "pagelinks": [["pl_from", *TARGET_NAME_COLUMNS]],
    "categorylinks": [["cl_from", "cl_to"]],
    "pageoutdatedness": [["page_id"]],
    "categoryoutdated": [["category"]],
}

DUMP_LINES_SCHEMA = columns(
    line_id=BIGINT, dump_table=STRING, file_name=STRING, line=BINARY
)
LOOKUP_REQUESTS_SCHEMA = columns(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    logged_at=TIMESTAMP_NTZ,
    category=STRING,
)
SQL_REQUESTS_SCHEMA = columns(sql_id=BIGINT, sql_text=STRING)


@dataclass(frozen=True)
class LinkTable:
    """A table of links from a source page id to a target title. All of its columns form a composite key."""

    name: str
    source: str
    title: str

    @property
    def key(self) -> list[str]:
        return BASE_TABLES[self.name].fieldNames()


PAGELINKS = LinkTable("pagelinks", source="pl_from", title="pl_title")
CATEGORYLINKS = LinkTable("categorylinks", source="cl_from", title="cl_to")
LINK_TABLES = (PAGELINKS, CATEGORYLINKS)
