"""Resumable rebuild of the silver and gold layers from bronze."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers import gold, silver
from tillvoice.schemas import GOLD_SCHEMAS
from tillvoice.session import run_concurrently
from tillvoice.sources.lake import Lake, CommitMetadata, TableVersion

log = logging.getLogger(__name__)

SILVER_TABLES = ("silver.sales", "silver.tweets")
GOLD_TABLES = tuple(f"gold.{name}" for name in GOLD_SCHEMAS)
BUILT_TABLES = SILVER_TABLES + GOLD_TABLES
PREVIEW_ROWS = 10
# Commit metadata key that records which bronze version a silver table was built from.
BRONZE_VERSION_KEY = "bronze_version"


@dataclass(frozen=True)
class LakeBuild:
    """A single attempt to rebuild the six silver and gold tables.

    Each table is committed with the ``run_id``. A retry with the same id skips the tables already committed
    under it, so a scheduler can safely retry a failed run. Gold is computed from the committed silver
    tables, so the layers are consistent and bronze is cleaned only once.
    """

    lake: Lake
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    rules: KeywordRules = DEFAULT_KEYWORD_RULES
    regions: gold.RegionRule = gold.DEFAULT_REGION_RULE

    def run(
        self,
        bronze_sales: DataFrame | None = None,
        bronze_tweets: DataFrame | None = None,
    ) -> list[Row]:
        """Build the missing tables, by default from the lake's bronze, and return a preview of the main gold table."""
        log.info("run %s, attempt %d", self.run_id, self.attempt)
        commit_all(self.stage_silver(bronze_sales, bronze_tweets))
        commit_all(self.stage_gold())
        if self.attempt > 1:
            for name in GOLD_TABLES:
                self.lake.table(name).committed().show_in_catalog()
        preview = (
            self.lake.read("gold.sales_vs_complaints")
            .orderBy(F.desc("total_sales"))
            .take(PREVIEW_ROWS)
        )
        log.info(
            "run %s is complete; sales_vs_complaints begins:\n%s",
            self.run_id,
            "\n".join(map(str, preview)),
        )
        return preview

    def stage_silver(
        self, sales: DataFrame | None = None, tweets: DataFrame | None = None
    ) -> list[TableVersion]:
        """Stage the silver tables missing from this run, using stored bronze rows. Does not commit."""

        def stage_table(
            name: str, current: TableVersion, metadata: CommitMetadata
        ) -> TableVersion:
            source_df = sales if name == "silver.sales" else tweets
            if source_df is None:
                bronze = self.lake.table(name.replace("silver", "bronze")).committed()
                source_df = bronze.read()
                metadata = {**metadata, BRONZE_VERSION_KEY: bronze.number}
            if name == "silver.sales":
                return current.stage(
                    silver.clean_sales(source_df, is_stored=True), metadata
                )
            return current.stage(
                silver.clean_tweets(source_df, self.rules, to_store=True), metadata
            )

        return self._stage(self._missing(SILVER_TABLES), stage_table)

    def stage_gold(self, names: Iterable[str] = GOLD_TABLES) -> list[TableVersion]:
        """Stage the named gold tables that are missing from this run or built from older silver. Does not commit."""
        sales, tweets = (self.lake.table(name).committed() for name in SILVER_TABLES)
        source_versions = {
            "sales_version": sales.number,
            "tweets_version": tweets.number,
        }
        pending = self._missing(names, **source_versions)
        with gold.GoldTables(sales.read(), tweets.read(), self.regions).prepared_for(
            pending
        ) as tables:
            return self._stage(
                pending,
                lambda name, current, metadata: current.stage(
                    tables.compute(name), metadata
                ),
                **source_versions,
            )

    @cached_property
    def attempt(self) -> int:
        """The attempt number: one more than the last attempt of this run that committed a table."""
        table_metadata = [
            self.lake.table(name).current().notes for name in BUILT_TABLES
        ]
        return 1 + max(
            (
                metadata["attempt"]
                for metadata in table_metadata
                if metadata.get("run_id") == self.run_id
            ),
            default=0,
        )

    def _missing(
        self, names: Iterable[str], **source_versions: int
    ) -> dict[str, TableVersion]:
        """Return the current version of each table that this run has not yet built from the given source versions."""
        lineage = {"run_id": self.run_id, **source_versions}
        current_versions = {name: self.lake.table(name).current() for name in names}
        return {
            name: version
            for name, version in current_versions.items()
            if not lineage.items() <= version.notes.items()
        }

    def _stage(
        self,
        missing: Mapping[str, TableVersion],
        stage_table: Callable[[str, TableVersion, CommitMetadata], TableVersion],
        **source_versions: int,
    ) -> list[TableVersion]:
        metadata = {"run_id": self.run_id, **source_versions, "attempt": self.attempt}
        return run_concurrently(
            self.lake.spark,
            lambda name: stage_table(name, missing[name], metadata),
            missing,
        )


def commit_all(staged: Iterable[TableVersion]) -> None:
    """Commit a layer's tables after all are staged, to minimise the time in which they are inconsistent."""
    for version in staged:
        version.commit()
