"""The cleaned warehouse tables as lazy DataFrames over the raw exports.

Each table is built on first use and shared by every report that asks for it,
so one Spark plan per question contains only the work that question needs.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.config import DEFAULT_POLICY, Policy
from ticketlake.operators import cleaning, kb
from ticketlake.operators.keywords import KeywordDictionary
from ticketlake.plans import storage
from ticketlake.sources.exports import RawExports


class CleanTables:
    """Cleaned and enriched service-desk tables derived from one set of raw exports."""

    def __init__(
        self,
        raw: RawExports,
        policy: Policy = DEFAULT_POLICY,
        dictionary: KeywordDictionary | None = None,
    ):
        self.raw = raw
        self.policy = policy
        self._dictionary = dictionary
        self.as_of = policy.as_of_date()

    @classmethod
    def from_dir(
        cls, spark: SparkSession, raw_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> "CleanTables":
        return cls(RawExports.from_dir(spark, raw_dir), policy)

    @cached_property
    def dictionary(self) -> KeywordDictionary:
        if self._dictionary is not None:
            return self._dictionary
        return KeywordDictionary.from_table(self.raw.keyword_map)

    # ------------------------------------------------------------ dimensions

    @cached_property
    def departments_staged(self) -> DataFrame:
        return cleaning.clean_departments(self.raw.departments)

    @property
    def departments(self) -> DataFrame:
        return self.departments_staged.select("dept_id", "dept_name", "location")

    @cached_property
    def users_staged(self) -> DataFrame:
        return cleaning.clean_users(self.raw.users, self.departments)

    @property
    def users(self) -> DataFrame:
        return self.users_staged.select("user_id", "full_name", "email", "dept_id")

    @cached_property
    def assets_staged(self) -> DataFrame:
        return cleaning.clean_assets(self.raw.assets, self.users, self.as_of)

    @property
    def assets(self) -> DataFrame:
        return self.assets_staged.select(*cleaning.ASSET_COLUMNS)

    # ------------------------------------------------------------ tickets

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Kept, measured and tagged ticket lines, references not yet checked."""
        return cleaning.kept_ticket_lines(self.raw.tickets, self.policy, self.dictionary)

    def with_stored_tickets(self) -> "CleanTables":
        """The same tables over a stored copy of the kept lines.

        Jobs that ask several questions of the tickets parse and tag their text once this way,
        and a lost executor reads the copy instead of repeating that work.
        """
        derived = ("categories", "tickets_resolved", "ticket_keywords", "resolution_metrics")
        tables = copy(self)
        tables.__dict__ = {name: value for name, value in self.__dict__.items() if name not in derived}
        tables.kept_lines = storage.stored(self.kept_lines, "kept_tickets")
        return tables

    @cached_property
    def hot_references(self) -> tuple[DataFrame, DataFrame]:
        """Frequent raw reporter and asset-tag values (at most 1 / HOT_SHARE each)."""
        return cleaning.hot_references(self.raw.tickets)

    @cached_property
    def categories(self) -> DataFrame:
        return cleaning.category_dimension(self.kept_lines)

    @cached_property
    def tickets_resolved(self) -> DataFrame:
        """Kept lines with reporter and asset references checked and the category id."""
        t = cleaning.resolve_ticket_references(
            self.kept_lines, self.users, self.assets, self.hot_references
        )
        return cleaning.attach_category_id(t, self.categories)

    @property
    def tickets(self) -> DataFrame:
        return self.tickets_resolved.select(*cleaning.TICKET_COLUMNS)

    @cached_property
    def ticket_keywords(self) -> DataFrame:
        """(ticket_id, keyword) of kept tickets; already distinct, so no shuffle."""
        return self.kept_lines.select(
            "ticket_id", F.explode(F.col("keywords")).alias("keyword")
        )

    # ------------------------------------------------------------ knowledge base

    @cached_property
    def kb_articles_staged(self) -> DataFrame:
        return kb.kb_articles(self.raw.kb_articles)

    @property
    def kb_articles(self) -> DataFrame:
        return self.kb_articles_staged.select("kb_id", "title", "category", "keywords", "body")

    @property
    def kb_articles_loadable(self) -> DataFrame:
        return kb.loadable_kb_articles(self.kb_articles_staged).select(
            "kb_id", "title", "category", "keywords", "body"
        )

    @cached_property
    def kb_keywords(self) -> DataFrame:
        return kb.kb_keywords(self.raw.kb_articles)

    # ------------------------------------------------------------ metrics

    @cached_property
    def resolution_metrics(self) -> DataFrame:
        from ticketlake.plans.reports import resolution_metrics

        return resolution_metrics(self)
