"""Expressions that parse the delimited entity lists in article annotations.

Records are separated by ``;``. Names are not trimmed or case-folded, and an empty record yields an empty name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
)

# Source annotation column for each entity type.
ENTITY_SOURCE_COLUMNS = {
    "person": "v2persons",
    "organization": "v2organizations",
    "theme": "v2themes",
    "location": "v2locations",
    "place": "v2locations",
}
# Zero-based index of the entity name among the "#"-separated fields of a location record.
LOCATION_FIELDS = {"place": 1, "location": 2}
# Truncated entity lists used in summaries: output column -> (entity type, maximum number of names).
ENTITY_LIST_SPECS = {
    "processed_persons": ("person", 10),
    "processed_organizations": ("organization", 10),
    "processed_locations": ("location", 10),
    "processed_themes": ("theme", 4),
}


def parse_record_names(records: Column) -> Column:
    """Extract the text before each record's first comma, replacing spaces with underscores."""
    without_offsets = regexp_replace(records, ",[^;]*", "")
    return split(replace(without_offsets, lit(" "), lit("_")), ";")


def parse_location_fields(records: Column, field_index: int) -> Column:
    """Extract one of the first three ``#``-separated fields of each record, skipping records with fewer than three."""
    return regexp_extract_all(
        records, lit("(?:^|;)([^;#]*+)#([^;#]*+)#([^;#]*+)"), field_index + 1
    )


def extract_entity_names(entity_type: str) -> Column:
    """Extract all names of one entity type from an annotation row, in order, including duplicates and empty names."""
    records = col(ENTITY_SOURCE_COLUMNS[entity_type])
    return (
        parse_location_fields(records, LOCATION_FIELDS[entity_type])
        if entity_type in LOCATION_FIELDS
        else parse_record_names(records)
    )


def extract_nonempty_entity_names(entity_type: str) -> Column:
    """Like :func:`extract_entity_names`, but drop empty names."""
    return array_remove(extract_entity_names(entity_type), "")


def join_distinct_names(names: Column, limit: int) -> Column:
    """Join the first ``limit`` distinct names with commas. A null array yields an empty string."""
    return coalesce(array_join(F.slice(array_distinct(names), 1, limit), ", "), lit(""))


def entity_list_columns() -> dict[str, Column]:
    """Return expressions for the four truncated entity lists of an annotation row, keyed by column name."""
    return {
        column: join_distinct_names(extract_entity_names(entity_type), limit)
        for column, (entity_type, limit) in ENTITY_LIST_SPECS.items()
    }
