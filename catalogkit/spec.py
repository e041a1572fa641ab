"""Catalog schema specifications, including the default film and TV catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# A catalog or other set of tables, keyed by name: a store snapshot, a folder, a database or a plain dictionary.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Field:
    """A single-valued column of the entity table. ``type`` is string, int, bigint or date."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    max_bytes: int | None = None

    @property
    def is_integer(self) -> bool:
        return self.type in ("int", "bigint")


@dataclass(frozen=True)
class ListSpec:
    """A multi-valued string column and the dimension and link tables derived from it.

    ``keep_empty`` keeps empty tokens as dimension values. If ``folded`` is set, token matching is
    case- and accent-insensitive; otherwise tokens must match exactly.
    """

    column: str
    dimension: str
    link_table: str
    id_column: str
    separator: str = ","
    keep_empty: bool = False
    max_length: int | None = None
    folded: bool = True


@dataclass(frozen=True)
class CatalogSpec:
    """Specification of a flat export and the normalized tables it is loaded into.

    ``label`` is the column used for searching and sorting. ``header_aliases`` maps a raw column to
    its CSV header name where the two differ. ``optional_columns`` may be absent from a file.
    """

    entity: str
    key: str
    label: str
    raw_columns: tuple[str, ...]
    fields: tuple[Field, ...]
    lists: tuple[ListSpec, ...]
    header_aliases: tuple[tuple[str, str], ...] = ()
    optional_columns: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def date_fields(self) -> list[Field]:
        return [field for field in self.fields if field.type == "date"]

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from each raw column to its CSV header name."""
        aliases = dict(self.header_aliases)
        return {column: aliases.get(column, column) for column in self.raw_columns}

    @property
    def required_headers(self) -> list[str]:
        return [
            header
            for column, header in self.headers.items()
            if column not in self.optional_columns
        ]

    @property
    def raw_schema(self) -> str:
        return ", ".join(f"`{column}` string" for column in self.raw_columns)

    @property
    def schemas(self) -> dict[str, str]:
        """The schema of each normalized table, with parent tables before the link tables that reference them."""
        return {
            self.entity: ", ".join(
                f"`{field.name}` {field.type}" for field in self.fields
            ),
            **{item.dimension: "id bigint, name string" for item in self.lists},
            **{
                item.link_table: f"`{self.key}` string, `{item.id_column}` bigint"
                for item in self.lists
            },
        }

    @property
    def tables(self) -> list[str]:
        return list(self.schemas)

    @property
    def document_schema(self) -> str:
        """The schema of a search result: the entity's fields and one array per list."""
        array_columns = (f"`{item.dimension}` array<string>" for item in self.lists)
        return ", ".join([self.schemas[self.entity], *array_columns])

    @property
    def flat_schema(self) -> str:
        """The schema of the denormalized catalog: the entity's fields and one string column per list."""
        return ", ".join(
            [
                self.schemas[self.entity],
                *(f"`{item.column}` string" for item in self.lists),
            ]
        )


DIRECTORS = ListSpec(
    "director", "directors", "titles_directors", "director_id", max_length=255
)
COUNTRIES = ListSpec(
    "country",
    "countries",
    "titles_countries",
    "country_id",
    keep_empty=True,
    max_length=100,
)
CATEGORIES = ListSpec(
    "listed_in",
    "categories",
    "titles_categories",
    "category_id",
    keep_empty=True,
    max_length=100,
)
CAST = ListSpec("cast_names", "actors", "titles_actors", "actor_id")

TITLE_CATALOG = CatalogSpec(
    entity="titles",
    key="show_id",
    label="title",
    # The columns of an export, in file order.
    raw_columns=(
        "show_id",
        "type",
        "title",
        "director",
        "cast_names",
        "country",
        "date_added",
        "release_year",
        "rating",
        "duration",
        "listed_in",
        "description",
    ),
    # The columns of the titles table, with their size limits in a relational target.
    fields=(
        Field("show_id", required=True, max_length=10),
        Field("title", required=True, max_length=255),
        Field("type", max_length=10),
        Field("release_year", "int"),
        Field("rating", max_length=10),
        Field("duration", max_length=20),
        Field("date_added", "date"),
        Field("description", max_bytes=65_535),
    ),
    lists=(DIRECTORS, COUNTRIES, CATEGORIES),
    header_aliases=(("cast_names", "cast"),),
    optional_columns=("cast_names",),
)
