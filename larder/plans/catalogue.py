"""The catalogue: every derived table, built lazily from the three raw inputs.

``Catalogue`` wires the operators together. Each property is a lazy
DataFrame; nothing runs until an action.

Decoding the page bodies is the costliest step and every table starts from it.
A job that writes several tables keeps the decoded fetches while it runs
(``persist_parsed``) and releases them at its end. Report queries over a folder
share one decode between them: it is kept in memory, spilling to disk, under a
stamp of the folder's files. When files are added or rewritten the stamp
changes, the old decode is released and the new files are read. Set
``spark.larder.cacheDecodedFeed=false`` to keep nothing between queries.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import dimensions, fetches as fetch_ops, normalize
from larder.sources import tables


CACHE_CONF = "spark.larder.cacheDecodedFeed"


def cache_decoded_feed(spark: SparkSession) -> bool:
    """Whether decoded fetches are kept cached for reuse (default true)."""
    return spark.conf.get(CACHE_CONF, "true").lower() == "true"


#: Tables kept for later queries: by application and raw table, the stamp of its files and the tables.
_KEPT: dict[tuple[str, str], tuple[str, dict[str, DataFrame]]] = {}


def _stamp(df: DataFrame, path: str) -> str:
    """One short text for the names, total size and time of a table's files."""
    context = df.sparkSession.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(context._jsc.hadoopConfiguration())
    found = (sorted(df.inputFiles()), fs.getContentSummary(location).getLength(),
             fs.getFileStatus(location).getModificationTime())
    return hashlib.sha256(repr(found).encode()).hexdigest()


def _stamped(df: DataFrame, source: tuple[str, str]) -> DataFrame:
    """Make plans over changed files differ from kept ones, and release what the old files gave."""
    stamp = _stamp(df, source[1])
    old, tables_ = _KEPT.get(source, ("", {}))
    if old != stamp:
        for table in tables_.values():
            table.unpersist()
        _KEPT[source] = (stamp, {})
    return df.where(F.lit(stamp).isNotNull())


class Catalogue:
    """Derived tables over raw ``feed_pages``, ``taxonomy_docs`` and ``report_requests``."""

    def __init__(self, feed_pages: DataFrame, taxonomy_docs: DataFrame | None = None,
                 report_requests: DataFrame | None = None, keep_ingredient_json: bool = False,
                 folder: str | None = None):
        self.feed_pages = feed_pages
        self.taxonomy_docs = taxonomy_docs
        self.report_requests = report_requests
        self.keep_ingredient_json = keep_ingredient_json
        self.folder = folder

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Catalogue":
        """Read the three raw tables from ``folder`` (``<name>.parquet`` each)."""
        raw = [tables.read_feed_pages(spark, folder), tables.read_taxonomy_docs(spark, folder)]
        if not cache_decoded_feed(spark):
            return cls(*raw, tables.read_report_requests(spark, folder), **kwargs)
        raw = [_stamped(df, cls._source(spark, folder, name)) for df, name in zip(raw, ("feed_pages", "taxonomy_docs"))]
        return cls(*raw, tables.read_report_requests(spark, folder), folder=folder, **kwargs)

    @staticmethod
    def _source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
        return spark.sparkContext.applicationId, f"{folder.rstrip('/')}/{name}.parquet"

    @property
    def spark(self) -> SparkSession:
        return self.feed_pages.sparkSession

    # Fetch level -----------------------------------------------------------------
    @cached_property
    def fetches(self) -> DataFrame:
        kind = "nested" if self.keep_ingredient_json else "fetches"
        return self._kept(self._decoded(), "feed_pages", kind)

    def _decoded(self) -> DataFrame:
        return fetch_ops.parse_fetches(self.feed_pages, self.keep_ingredient_json)

    def _kept(self, df: DataFrame, source: str, kind: str) -> DataFrame:
        """Share a table with later queries over the same, unchanged files of a folder."""
        if self.folder is None:
            return df
        _KEPT[self._source(self.spark, self.folder, source)][1][kind] = df
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def persist_parsed(self) -> "Catalogue":
        """Keep the decoded fetches so that several outputs of one job share one decode."""
        self.fetches.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        """Release what ``persist_parsed`` kept."""
        self.fetches.unpersist()

    @cached_property
    def good_fetches(self) -> DataFrame:
        return fetch_ops.good_fetches(self.fetches)

    @cached_property
    def failed_fetches(self) -> DataFrame:
        return fetch_ops.failed_fetches(self.fetches)

    @cached_property
    def load_counts(self) -> DataFrame:
        return fetch_ops.fetch_load_counts(self.fetches)

    # Product level ---------------------------------------------------------------
    @cached_property
    def admitted(self) -> DataFrame:
        return normalize.admitted_products(self.fetches)

    def admitted_with(self, *values: Column) -> DataFrame:
        """Admitted products with their ids and these fields of ``v`` only.

        For reports that pass over the products many times: these rows are kept
        in place of the decoded fetches, of which each pass would read everything.
        """
        few = normalize.admitted_products(self._decoded()).select("product_id", "child_id", F.struct(*values).alias("v"))
        return self._kept(few, "feed_pages", f"admitted with {values}")

    @cached_property
    def page_products(self) -> DataFrame:
        return normalize.page_products(self.fetches)

    @cached_property
    def products(self) -> DataFrame:
        return normalize.products(self.admitted)

    @cached_property
    def product_ingredients(self) -> DataFrame:
        return normalize.product_ingredients(self.admitted)

    @cached_property
    def product_allergens(self) -> DataFrame:
        return normalize.product_allergens(self.admitted)

    @cached_property
    def product_nutrients(self) -> DataFrame:
        return normalize.product_nutrients(self.admitted)

    @cached_property
    def product_brands(self) -> DataFrame:
        return normalize.product_brands(self.admitted)

    @cached_property
    def product_categories(self) -> DataFrame:
        return normalize.product_categories(self.admitted)

    def data_tables(self) -> dict[str, DataFrame]:
        return {"products": self.products, "product_ingredients": self.product_ingredients,
                "product_allergens": self.product_allergens,
                "product_nutrients": self.product_nutrients,
                "product_brands": self.product_brands,
                "product_categories": self.product_categories}

    # Lookup tables ---------------------------------------------------------------
    @cached_property
    def allergens_reference(self) -> DataFrame:
        return self._kept(dimensions.allergens_reference(self.taxonomy_docs), "taxonomy_docs", "allergens_reference")

    @cached_property
    def ingredients_reference(self) -> DataFrame:
        return self._kept(dimensions.ingredients_reference(self.taxonomy_docs), "taxonomy_docs", "ingredients_reference")

    @cached_property
    def nutrients_reference(self) -> DataFrame:
        return self._kept(dimensions.nutrients_reference(self.taxonomy_docs), "taxonomy_docs", "nutrients_reference")

    @cached_property
    def brands_reference(self) -> DataFrame:
        return self._kept(dimensions.brands_reference(self.taxonomy_docs), "taxonomy_docs", "brands_reference")

    @cached_property
    def categories_reference(self) -> DataFrame:
        return self._kept(dimensions.categories_reference(self.taxonomy_docs), "taxonomy_docs", "categories_reference")

    def reference_tables(self) -> dict[str, DataFrame]:
        return {"allergens_reference": self.allergens_reference,
                "ingredients_reference": self.ingredients_reference,
                "nutrients_reference": self.nutrients_reference,
                "brands_reference": self.brands_reference,
                "categories_reference": self.categories_reference}
