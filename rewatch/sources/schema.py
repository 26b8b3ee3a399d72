"""The twelve catalogue tables as data: column types, keys, widths and rules.

Every audit and admission rule reads its column lists from here, so a change to
the declared model is made in one place.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG, INT, STR, TS = LongType(), IntegerType(), StringType(), TimestampNTZType()

_TITLE_COLUMNS = [
    ("name", STR),
    ("description", STR),
    ("duration_min", INT),
    ("released_at", TS),
    ("expires_at", TS),
    ("origin_country", STR),
    ("multi_language", STR),
    ("video_type", STR),
]

COLUMNS: dict[str, list[tuple[str, object]]] = {
    "categories": [("category_id", LONG), ("name", STR)],
    "users": [
        ("user_id", LONG),
        ("login", STR),
        ("password", STR),
        ("last_name", STR),
        ("first_name", STR),
        ("birth_date", TS),
        ("email", STR),
        ("signed_up_at", TS),
        ("newsletter", STR),
        ("country", STR),
    ],
    "videos": [("video_id", LONG)] + _TITLE_COLUMNS,
    "archived_titles": [("archive_id", LONG)] + _TITLE_COLUMNS,
    "shows": [
        ("show_id", LONG),
        ("name", STR),
        ("description", STR),
        ("released_at", TS),
        ("expires_at", TS),
        ("origin_country", STR),
        ("multi_language", STR),
        ("status", STR),
    ],
    "show_episodes": [("show_id", LONG), ("video_id", LONG), ("archive_id", LONG)],
    "viewings": [
        ("viewing_id", LONG),
        ("video_id", LONG),
        ("archive_id", LONG),
        ("user_id", LONG),
        ("viewed_at", TS),
    ],
    "user_categories": [("user_id", LONG), ("category_id", LONG)],
    "favourites": [("user_id", LONG), ("video_id", LONG), ("archive_id", LONG)],
    "subscriptions": [("user_id", LONG), ("show_id", LONG)],
    "video_categories": [("video_id", LONG), ("archive_id", LONG), ("category_id", LONG)],
    "show_categories": [("show_id", LONG), ("category_id", LONG)],
}

TABLES: list[str] = list(COLUMNS)

SCHEMAS: dict[str, StructType] = {
    name: StructType([StructField(c, t, True) for c, t in cols]) for name, cols in COLUMNS.items()
}

# Changes of the newsletter flag, in arrival order. They are a feed beside the catalogue,
# not one of its tables.
NEWSLETTER_CHANGES = StructType(
    [
        StructField("change_id", LONG),
        StructField("user_id", LONG),
        StructField("newsletter", STR),
        StructField("changed_at", TS),
    ]
)

# Primary keys; tables missing here have no key and are identified by all columns.
KEYS: dict[str, list[str]] = {
    "categories": ["category_id"],
    "users": ["user_id"],
    "videos": ["video_id"],
    "archived_titles": ["archive_id"],
    "shows": ["show_id"],
    "viewings": ["viewing_id"],
    "user_categories": ["user_id", "category_id"],
    "subscriptions": ["user_id", "show_id"],
    "show_categories": ["show_id", "category_id"],
}


def row_key_columns(table: str) -> list[str]:
    """The key columns of a table, or all its columns when it has no key."""
    return KEYS.get(table, [c for c, _ in COLUMNS[table]])


ENTITY_TABLES = ["categories", "users", "videos", "archived_titles", "shows"]
LINK_TABLES = [
    "show_episodes",
    "viewings",
    "user_categories",
    "favourites",
    "subscriptions",
    "video_categories",
    "show_categories",
]
# Tables that point at a title through video_id (live) or archive_id (archived).
TITLE_LINK_TABLES = ["viewings", "show_episodes", "favourites", "video_categories"]


def required_columns(table: str) -> list[str]:
    """Columns declared NOT NULL: all columns of the entity tables; in link tables
    every id except the two title references; in viewings only the key."""
    if table in ENTITY_TABLES:
        return [c for c, _ in COLUMNS[table]]
    if table == "viewings":
        return ["viewing_id"]
    return [c for c, _ in COLUMNS[table] if c not in ("video_id", "archive_id")]


_TITLE_WIDTHS = {
    "name": 255,
    "description": 512,
    "origin_country": 128,
    "multi_language": 1,
    "video_type": 8,
}

# Declared character widths of text columns.
WIDTHS: dict[str, dict[str, int]] = {
    "categories": {"name": 128},
    "users": {
        "login": 128,
        "password": 255,
        "last_name": 128,
        "first_name": 128,
        "email": 255,
        "newsletter": 1,
        "country": 128,
    },
    "videos": dict(_TITLE_WIDTHS),
    "archived_titles": dict(_TITLE_WIDTHS),
    "shows": {
        "name": 255,
        "description": 512,
        "origin_country": 128,
        "multi_language": 1,
        "status": 8,
    },
}

# Allowed values of flag, type and status columns (compared case-sensitively).
YES_NO = ["N", "Y"]
VIDEO_TYPES = ["Movie", "Episode"]
SHOW_STATUSES = ["ACTIVE", "ARCHIVE"]
DOMAINS: dict[str, dict[str, list[str]]] = {
    "users": {"newsletter": YES_NO},
    "videos": {"multi_language": YES_NO, "video_type": VIDEO_TYPES},
    "archived_titles": {"multi_language": YES_NO, "video_type": VIDEO_TYPES},
    "shows": {"multi_language": YES_NO, "status": SHOW_STATUSES},
}

# Declared references: (child table, column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("show_episodes", "show_id", "shows", "show_id"),
    ("subscriptions", "show_id", "shows", "show_id"),
    ("show_categories", "show_id", "shows", "show_id"),
    ("viewings", "user_id", "users", "user_id"),
    ("user_categories", "user_id", "users", "user_id"),
    ("favourites", "user_id", "users", "user_id"),
    ("subscriptions", "user_id", "users", "user_id"),
    ("user_categories", "category_id", "categories", "category_id"),
    ("video_categories", "category_id", "categories", "category_id"),
    ("show_categories", "category_id", "categories", "category_id"),
    ("show_episodes", "video_id", "videos", "video_id"),
    ("viewings", "video_id", "videos", "video_id"),
    ("favourites", "video_id", "videos", "video_id"),
    ("video_categories", "video_id", "videos", "video_id"),
    ("show_episodes", "archive_id", "archived_titles", "archive_id"),
    ("viewings", "archive_id", "archived_titles", "archive_id"),
    ("favourites", "archive_id", "archived_titles", "archive_id"),
    ("video_categories", "archive_id", "archived_titles", "archive_id"),
]

# Error codes raised by the admission rules.
ERR_FAVOURITES_CAP = -20104
ERR_NOT_EXPIRED = -20105
ERR_RATE_LIMIT = -20105
ERR_ARCHIVE_DATES = -20106
ERR_NOT_RELEASABLE = -20107
ERR_FUTURE_VIEWING = -20108
ERR_SHORT_AVAILABILITY = -20109
ERR_FUTURE_RELEASE = -20110

# Availability labels of the title union.
AVAILABLE = "DISPONIBLE"
UNAVAILABLE = "INDISPONIBLE"

# Declared column defaults: the value a new row gets when its batch lacks the
# column ("now" is the batch's as_of). An explicit null is kept as null.
AS_OF = "as_of"
DEFAULTS: dict[str, dict[str, str]] = {
    "users": {"signed_up_at": AS_OF, "newsletter": "N"},
    "videos": {"released_at": AS_OF, "multi_language": "N"},
    "archived_titles": {"released_at": AS_OF, "multi_language": "N"},
    "shows": {"released_at": AS_OF, "multi_language": "N", "status": "ACTIVE"},
    "viewings": {"viewed_at": AS_OF},
}
