"""Detect credentials and distinguish live secrets from examples by their owner and repository counts.

A tutorial key appears under many unrelated owners, while a leaked key stays with one owner however often it is
copied. The scan uses only native Spark expressions, and only hashes of the secrets are persisted or shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pressgauge.llm.corpus import let, sanitize_text
from pressgauge.llm.lookups import materialize_lookup_table
from pressgauge.sources.files import materialize
from pressgauge.sources.sizing import repartition_if_small


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Capture ``group`` holds the value and must end where the match ends.

    Matches of a ``base`` rule are always reported. Other matches are reported only if classified as live.
    """

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    base: bool = False


# Rule order breaks ties when sorting spans with the same start offset.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
        base=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", base=True),
    SecretRule("hex", r"[0-9a-f]{16,}", base=True),
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_|hf_)[\w-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer\x20++([\w+/.=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]{8,}+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
# Matches values that are all digits or contain a common placeholder keyword.
PLACEHOLDER_PATTERN = (
    r"(?i)^\d+$|example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
)
MIN_DISTINCT_CHARS = 6
CANDIDATES_TYPE = "array<struct<rule:int,place:int,advance:int,length:int,chars:int,digest:string,plausible:boolean>>"


@dataclass(frozen=True)
class ExampleThresholds:
    """An example secret has at least ``owners`` owners, or multiple owners and at least ``repositories`` repositories."""

    owners: int = 3
    repositories: int = 10


def find_secrets(
    documents: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    thresholds: ExampleThresholds = ExampleThresholds(),
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and the ``secrets`` in its full text, sorted by start and then kind.

    Each secret has a ``kind``, the ``start`` and exclusive ``end`` of its match in code points, and the ``value_start``
    and SHA-256 ``digest`` of its value. ``owners`` and ``repositories`` are corpus-wide distinct counts for that value.
    The ``verdict`` is ``example`` if the value is widely copied, otherwise ``placeholder`` if it does not look random,
    otherwise ``live``. Matches are leftmost and non-overlapping within a kind. A match of a non-base rule is dropped if
    its value is contained in the span of an earlier value.

    Null in ``owner_col`` or ``repository_col`` counts as one more distinct value. Null or empty texts have no secrets.
    Null ids and duplicate rows are preserved, and duplicates do not inflate the counts. Empty input returns no rows,
    and other columns are ignored. Scan time is linear in the text length.
    """
    candidates = let(
        sanitize_text(),
        lambda text: concat(
            *(
                _extract_candidates(text, rule_index)
                for rule_index in range(len(SECRET_RULES))
            )
        ),
    )
    ownership_cols = col(owner_col).alias("owner"), col(repository_col).alias(
        "repository"
    )
    row_id = monotonically_increasing_id().alias("row")
    scanned_df = materialize(
        repartition_if_small(documents).select(
            row_id, "doc_id", *ownership_cols, candidates.alias("candidates")
        )
    )
    matches_df = scanned_df.select("row", "owner", "repository", inline("candidates"))

    ownership_df = materialize_lookup_table(_count_owners_and_repositories(matches_df))
    n_owners = col("owners")
    n_repositories = col("repositories")
    is_example = (n_owners >= thresholds.owners) | (
        (n_owners > 1) & (n_repositories >= thresholds.repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("plausible"), "live")
        .otherwise("placeholder")
    )
    classified_df = (
        _resolve_spans(matches_df)
        .join(ownership_df, "digest")
        .withColumns({"verdict": verdict, "kind": _rule_attribute("name")})
    )
    reported_df = classified_df.filter(
        _rule_attribute("base") | (col("verdict") == "live")
    )

    secret = struct(
        "kind",
        "start",
        "end",
        "value_start",
        "digest",
        "owners",
        "repositories",
        "verdict",
    )
    sorted_secrets = sort_array(
        collect_list(struct("start", "rule", secret.alias("secret")))
    ).secret
    secrets_df = reported_df.groupBy("row").agg(sorted_secrets.alias("secrets"))
    return scanned_df.join(secrets_df, "row", "left").select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def _extract_candidates(text: Column, rule_index: int) -> Column:
    """Extract the matches of one rule. ``advance`` is each match's end offset relative to the previous match's end."""
    rule = SECRET_RULES[rule_index]

    def build_candidate(parts: Column, match_index: Column) -> Column:
        has_enough_distinct_chars = (
            size(array_distinct(split(parts.secret, ""))) >= MIN_DISTINCT_CHARS
        )
        is_plausible = has_enough_distinct_chars & ~parts.secret.rlike(
            PLACEHOLDER_PATTERN
        )
        lengths = length(parts.match), length(parts.secret)
        end_delta = length(parts.gap) + lengths[0]
        return struct(
            lit(rule_index),
            match_index,
            end_delta,
            *lengths,
            sha2(parts.secret, 256),
            is_plausible
        )

    def matches_to_candidates(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        secrets = regexp_extract_all(text, lit(rule.pattern), rule.group)
        parts = arrays_zip(gaps, matches, secrets).cast(
            "array<struct<gap:string,match:string,secret:string>>"
        )
        return when(
            size(matches) > 0, transform(parts, build_candidate).cast(CANDIDATES_TYPE)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), matches_to_candidates)


def _resolve_spans(matches_df: DataFrame) -> DataFrame:
    """Convert relative offsets to spans, dropping short values and non-base values contained in an earlier one."""
    end_offset = F.sum("advance").over(
        Window.partitionBy("row", "rule").orderBy("place")
    )
    spans_df = matches_df.repartition("row").withColumn("end", end_offset)
    spans_df = spans_df.withColumns(
        {"start": col("end") - col("length"), "value_start": col("end") - col("chars")}
    )
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("value_start", "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = spans_df.filter(col("chars") >= _rule_attribute("min_chars")).withColumn(
        "reach", F.max("end").over(preceding_window)
    )
    return spans_df.filter(
        _rule_attribute("base") | (coalesce("reach", lit(0)) < col("end"))
    )


def _count_owners_and_repositories(matches_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value. Each step pre-aggregates hot keys before the shuffle."""
    distinct_df = (
        matches_df.filter(col("chars") >= _rule_attribute("min_chars"))
        .select("digest", "owner", "repository")
        .distinct()
    )
    per_owner_df = distinct_df.groupBy("digest", "owner").count()
    return per_owner_df.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _rule_attribute(attribute: str) -> Column:
    return lit([getattr(rule, attribute) for rule in SECRET_RULES])[col("rule")]
