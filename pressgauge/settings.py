"""User-configurable job settings."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pressgauge.models.attention import AttentionSettings
from pressgauge.models.embedders import Embedder, HashingEmbedder
from pressgauge.models.families import ModelSettings, validate_family
from pressgauge.operators.news import Lookback
from pressgauge.operators.series import ROWS_PER_TASK
from pressgauge.operators.splits import TEST_SPLIT_DIVISOR
from pressgauge.sources.evolution import ColumnDefaults
from pressgauge.sources.readers import Location
from pressgauge.sources.schemas import SCHEMAS

BAR_SOURCES = ("price_bars", "intraday_bars")


@dataclass(frozen=True)
class Settings:
    """Configuration for a job.

    Attributes:
        as_of: Reference time as a naive UTC datetime. Jobs never read the system clock, so runs are reproducible.
        lookback_hours: Length of the news lookback window ending at ``as_of``.
        pairs: The (country, symbol) pairs to analyze. Defaults to the pairs in the ``market_pairs`` table.
        bar_source: ``price_bars``, or ``intraday_bars`` to use intraday bars resampled to UTC hours instead. In that
            case, the default pairs are the cross join of all intraday symbols and all countries in ``market_pairs``.
        model_name: Model family that a study trains: ``logistic``, ``forest``, ``boosted`` or ``network``.
        store_dir: Output directory for stages, models and reports, which later runs can reuse or resume from. By
            default, every run gets a new folder under ``spark.checkpoint.dir``.
        use_cache: Whether to persist and reuse the news stages.
        raw_expiry: Time to live (TTL) of a cached raw extract.
        enriched_expiry: TTL of a cached enriched table.
        reuse_forecast_table: Whether training and scoring jobs read the existing forecast table in ``store_dir``
            instead of rebuilding it from the current news and prices.
        embedder: Embedder used to convert summaries to vectors.
        previous_model: Model ID of the embedder whose stored texts are re-embedded during a migration.
        max_unused_vectors: Maximum fraction of unused vectors in the store before a refresh deletes them.
        interest: Query template describing the user's topic of interest, with a ``{country}`` placeholder for the
            country code.
        top_events: Number of events to return per country when ranking by relevance to ``interest``.
        vector_model: Hosted model whose saved vectors are joined to events.
        models: Random seed and hyperparameters for each model family.
        attention: Hyperparameters for the sequence forecaster.
        file_format: File format of the input tables, also used as their file extension.
        locations: Location overrides for input tables outside the data directory: a path, ``table:`` followed by a
            catalog table name, or a :class:`~pressgauge.sources.connections.Connection`.
        optional_columns: Optional input columns, each with a default for missing, null or empty values.
        reload_days: Ingestion dates to reload even if they have not changed.
        live: Whether streaming jobs read from landing directories, which may still be empty and are batched by bytes.
        task_rows: Maximum number of rows of one series per task. Longer series are split into chunks.
    """

    as_of: datetime = datetime(2024, 4, 10)
    lookback_hours: float = 2160
    pairs: tuple[tuple[str, str], ...] | None = None
    bar_source: str = "price_bars"
    model_name: str = "boosted"
    store_dir: str | None = None
    use_cache: bool = True
    raw_expiry: timedelta = timedelta(days=5)
    enriched_expiry: timedelta = timedelta(days=7)
    reuse_forecast_table: bool = False
    embedder: Embedder = HashingEmbedder()
    previous_model: str = HashingEmbedder().model_id
    max_unused_vectors: float = 0.05
    interest: str = "Economic growth and technology sector in {country}"
    top_events: int = 100
    vector_model: str = "text-32"
    models: ModelSettings = ModelSettings()
    attention: AttentionSettings = AttentionSettings()
    file_format: str = "parquet"
    locations: Mapping[str, Location] = field(default_factory=dict)
    optional_columns: ColumnDefaults = field(default_factory=dict)
    reload_days: tuple[date, ...] = ()
    live: bool = False
    task_rows: int = ROWS_PER_TASK

    def __post_init__(self) -> None:
        validate_family(self.model_name)
        if self.bar_source not in BAR_SOURCES:
            raise ValueError(
                f"Unknown bar source {self.bar_source!r}; choose one of: {', '.join(BAR_SOURCES)}"
            )
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of must be a UTC time without a zone")
        if self.lookback_hours <= 0:
            raise ValueError("lookback_hours must be positive")
        if not 0 <= self.max_unused_vectors <= 1:
            raise ValueError("max_unused_vectors must be a share from 0 to 1")
        if unknown_tables := sorted(self.locations.keys() - SCHEMAS.keys()):
            raise ValueError(
                f"Unknown input table {unknown_tables[0]!r}; choose from: {', '.join(SCHEMAS)}"
            )

    def location(self, data_dir: str, table_name: str) -> Location:
        """Return the location of an input table."""
        return self.locations.get(
            table_name, f"{data_dir}/{table_name}.{self.file_format}"
        )

    @property
    def lookback(self) -> Lookback:
        return Lookback(self.as_of, self.lookback_hours)

    @property
    def cut_time(self) -> datetime:
        """The train/test cutoff for forecasts. The test period is the last 20% of the lookback window."""
        return self.as_of - timedelta(hours=self.lookback_hours) / TEST_SPLIT_DIVISOR


DEFAULT_SETTINGS = Settings()
