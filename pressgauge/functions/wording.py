"""Expressions that render events as text: score bands, class labels and summaries for embedding."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    isnan,
    lit,
    nullif,
    try_element_at,
    when,
)

from pressgauge.functions.entities import ENTITY_LIST_SPECS
from pressgauge.functions.numbers import plain_decimal

# Labels for the four event classes.
CLASS_LABELS = {
    1: "Verbal Cooperation",
    2: "Material Cooperation",
    3: "Verbal Conflict",
    4: "Material Conflict",
}

# Summary templates. Stored vectors are keyed by text, so changing a template forces a full re-embedding.
OPENING_TEMPLATE = "On %s, an event occurred with the following details."
DETAILS_TEMPLATE = (
    "It has the CAMEO code %s. "
    "The event is classified as %s. "
    "The Goldstein scale value is %s, indicating %s. "
    "The average tone was %s, suggesting %s. "
    "The primary actors involved were %s and %s. "
    "This event was mentioned %s times across %s sources in %s articles."
)
ENTITIES_TEMPLATE = "Involved persons: %s. Involved organizations: %s. Locations: %s. Themes associated: %s."


def default_if_blank(value: Column, default: str) -> Column:
    """Cast the value to string, using ``default`` if it is null or empty. Zero and whitespace are preserved."""
    return coalesce(nullif(value.cast("string"), lit("")), lit(default))


def tone_band(tone: Column) -> Column:
    """Bucket an article's tone score into a descriptive label."""
    return (
        when(tone.isNull() | isnan(tone), "an unknown tone")
        .when(tone > 5, "a very positive tone")
        .when(tone > 0, "a somewhat positive tone")
        .when(tone == 0, "a neutral tone")
        .when(tone > -5, "a somewhat negative tone")
        .otherwise("a very negative tone")
    )


def impact_band(impact: Column) -> Column:
    """Bucket an event's Goldstein conflict-cooperation score into a descriptive label."""
    return (
        when(impact.isNull() | isnan(impact), "an event with unknown impact")
        .when(impact > 7, "a highly cooperative event")
        .when(impact > 3, "a moderately cooperative event")
        .when(impact > -3, "a neutral to slightly impactful event")
        .when(impact > -7, "a moderately conflictual event")
        .otherwise("a highly conflictual event")
    )


def class_label(event_class: Column) -> Column:
    """Look up the label for an event class, truncating fractional values first."""
    labels = create_map(
        *(lit(item) for entry in CLASS_LABELS.items() for item in entry)
    )
    return coalesce(
        try_element_at(labels, event_class.try_cast("int")),
        lit("Unknown classification"),
    )


def event_description_columns() -> dict[str, Column]:
    """Return text expressions for an event's tone, impact, class, code and actors, keyed by column name."""
    return {
        "tone_band": tone_band(col("avgtone")),
        "impact_band": impact_band(col("goldsteinscale")),
        "class_label": class_label(col("quadclass")),
        "code": default_if_blank(col("eventcode"), "unknown"),
        "actor1": default_if_blank(col("actor1name"), "unknown"),
        "actor2": default_if_blank(col("actor2name"), "unknown"),
    }


def summary(event_date: Column) -> Column:
    """Build an event's summary text. Requires the four entity list columns in ``ENTITY_LIST_SPECS``."""
    return concat_ws(" ", _format_opening(event_date), _format_entities())


def long_summary(event_date: Column) -> Column:
    """Like :func:`summary`, adding the event's code, class, impact, tone, actors and coverage after the opening."""
    return concat_ws(
        " ", _format_opening(event_date), _format_details(), _format_entities()
    )


def _format_opening(event_date: Column) -> Column:
    return _format_template(
        OPENING_TEMPLATE,
        default_if_blank(event_date.cast("timestamp_ntz"), "an unknown date"),
    )


def _format_entities() -> Column:
    return _format_template(
        ENTITIES_TEMPLATE,
        *(default_if_blank(col(name), "None mentioned") for name in ENTITY_LIST_SPECS),
    )


def _format_details() -> Column:
    descriptions = event_description_columns()
    impact, tone = (
        default_if_blank(plain_decimal(col(name)), "unknown")
        for name in ("goldsteinscale", "avgtone")
    )
    coverage = (
        default_if_blank(col(name), "an unknown number of")
        for name in ("nummentions", "numsources", "numarticles")
    )
    return _format_template(
        DETAILS_TEMPLATE,
        descriptions["code"],
        descriptions["class_label"],
        impact,
        descriptions["impact_band"],
        tone,
        descriptions["tone_band"],
        descriptions["actor1"],
        descriptions["actor2"],
        *coverage,
    )


def _format_template(template: str, *values: Column) -> Column:
    """Fill ``%s`` placeholders using ``concat``, since ``format_string`` re-parses the template for every row."""
    prefix, *suffixes = template.split("%s")
    parts = [
        part
        for value, suffix in zip(values, suffixes, strict=True)
        for part in (value, lit(suffix))
    ]
    return concat(lit(prefix), *parts)
