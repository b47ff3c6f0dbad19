"""Jobs that write stored tables: ingest, lookup refresh, aggregate refresh, merges.

Each job takes its inputs as DataFrames and a ``Store``. Validation always
comes before any write, so a failed fetch adds only its log row, and a
broken taxonomy snapshot stops the lookup refresh before anything is
replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.text import size_or_zero
from larder.operators import dimensions, history, normalize, prevalence, quality, ranking, reports
from larder.operators.fetches import is_admitted
from larder.plans.catalogue import Catalogue
from larder.plans.published import PublishedSet
from larder.plans.store import Store
from larder.session import apply_recommended_conf, state_root
from larder.sources import page_documents

LOG_COLUMNS = ["page", "products", "allergens", "ingredients", "nutrients", "error_processing"]


def _summary(spark: SparkSession, counts: list[tuple[str, int]], column: str) -> DataFrame:
    return spark.createDataFrame(counts, f"table_name STRING, {column} BIGINT")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns as the stored table declares them."""
    fields = [f.strip().split(" ", 1) for f in schemas.STORED[table].split(",")]
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])


def ingest_product_pages(feed_pages: DataFrame, store: Store) -> DataFrame:
    """Append one run's products, five child tables and audit log; quarantine failed fetches.

    Returns table_name, rows_added for the seven tables. The decoded fetches
    are cached once and feed every write; each table write is a narrow
    generator over them.
    """
    return _append_catalogue(Catalogue(feed_pages), store)


def _append_catalogue(cat: Catalogue, store: Store) -> DataFrame:
    cat.persist_parsed()
    try:
        counts = rows_per_table(cat.fetches)
        for name, df in cat.data_tables().items():
            store.append(name, conform(df, name))
        log = cat.load_counts.select(*LOG_COLUMNS)
        store.append("logging", conform(log, "logging"))
        store.append("quarantine", cat.failed_fetches)
    finally:
        cat.unpersist()
    return _summary(store.spark, counts, "rows_added")


def load_page_documents(spark: SparkSession, location: str, store: Store, start_page: int = 1,
                        page_size: int = 24) -> DataFrame:
    """Append the products, child rows and log of a range of page documents.

    The range runs from ``start_page`` to the last page that the product total
    in page 1's document implies; without a total nothing is loaded. Documents
    outside it are not opened, page 1's excepted. Returns the log's row of each
    page that has a document.
    """
    documents = page_documents.all_page_documents(spark, location)
    last = quality.last_page(Catalogue(documents.where(F.col("page_no") == 1)).fetches, page_size)
    cat = Catalogue(documents.where(F.col("page_no").between(start_page, last or 0))).persist_parsed()
    try:
        state_root(spark)  # names the checkpoint folder if the session has none
        log = conform(cat.load_counts, "logging").checkpoint()  # else the documents would be opened again for it
        _append_catalogue(cat, store)
    finally:
        cat.unpersist()
    return log


def rows_per_table(fetches: DataFrame) -> list[tuple[str, int]]:
    """Rows each stored table receives from these fetches, from one aggregate pass."""
    admitted = F.filter(F.col("products"), is_admitted)

    def total(field: str):
        return F.aggregate(admitted, F.lit(0).cast("bigint"),
                           lambda acc, p: acc + size_or_zero(p["v"][field]))

    good = fetches.where(F.col("reason").isNull())
    sums = good.agg(
        F.sum(F.size(admitted)).alias("products"),
        F.sum(total("ingredients")).alias("product_ingredients"),
        F.sum(total("allergens_tags")).alias("product_allergens"),
        F.sum(total("nutriments")).alias("product_nutrients"),
        F.sum(total("brands_tags")).alias("product_brands"),
        F.sum(total("categories_tags")).alias("product_categories"),
    ).select("*", fetches.agg(F.count("*")).scalar().alias("logging")).first()
    return [(name, int(sums[name] or 0)) for name in (*schemas.DATA_TABLES, "logging")]


def quarantine_failed_pages(feed_pages: DataFrame, store: Store) -> DataFrame:
    """Write the failed fetches with their reason to the quarantine table and return it."""
    cat = Catalogue(feed_pages)
    store.replace("quarantine", cat.failed_fetches)
    return store.read("quarantine")


def refresh_dimensions(taxonomy_docs: DataFrame, store: Store) -> DataFrame:
    """Replace the five lookup tables from the latest snapshots; returns table_name, rows.

    Raises before replacing anything when a latest-snapshot document is not
    JSON or lacks its record array.
    """
    problems = dimensions.snapshot_problems(taxonomy_docs).limit(5).collect()
    if problems:
        ids = ", ".join(f"{r['taxonomy']} doc {r['doc_id']}" for r in problems)
        raise ValueError(f"taxonomy snapshot without its record array: {ids}")
    cat = Catalogue(taxonomy_docs.sparkSession.createDataFrame([], schemas.FEED_PAGES),
                    taxonomy_docs)
    counts = [(name, store.replace(name, conform(df, name)))
              for name, df in cat.reference_tables().items()]
    return _summary(taxonomy_docs.sparkSession, counts, "rows")


def refresh_aggregates(store: Store) -> DataFrame:
    """Recompute and replace the three aggregate tables; returns table_name, rows.

    The ranked nutrients are kept while their table is written, since ranking
    passes over them several times.
    """
    products = store.read("products")
    nutrient_side, product_side = ranking.nutrient_rank_inputs(store.read("product_nutrients"), products)
    tables = {
        "allergens_agg": prevalence.allergens_agg(store.read("product_allergens"),
                                                  store.read("allergens_reference"), products),
        "ingredients_agg": prevalence.ingredients_agg(store.read("product_ingredients"), products),
        "nutrients_agg": ranking.wide_nutrients(nutrient_side.persist(StorageLevel.MEMORY_AND_DISK), product_side),
    }
    try:
        counts = [(name, store.replace(name, conform(df, name))) for name, df in tables.items()]
    finally:
        nutrient_side.unpersist()
    return _summary(store.spark, counts, "rows")


def replace_aggregate(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Replace one aggregate table with ``df`` and return the stored table."""
    store.replace(name, conform(df, name))
    return store.read(name)


def merge_products_latest(feed_pages: DataFrame, store: Store,
                          table: str = "products_current") -> DataFrame:
    """Merge the admitted products of a batch of fetches into the keyed current-state table."""
    cat = Catalogue(feed_pages)
    batch = history.product_versions(cat.admitted)
    current = store.read(table) if store.exists(table) else None
    store.replace(table, history.merge_latest(current, batch))
    return history.current_state_view(store.read(table))


def publish_current_catalogue(feed_pages: DataFrame, store: Store, name: str = "current_catalogue") -> DataFrame:
    """Publish the product table and its child tables, built from each product's latest version only.

    The six tables replace the ones published before as one set. Returns
    table_name, rows and products (distinct product ids) as published.
    """
    current = history.current_versions(Catalogue(feed_pages).admitted).persist(StorageLevel.MEMORY_AND_DISK)
    published = PublishedSet(store, name)
    try:
        published.publish({table: conform(df, table) for table, df in normalize.data_tables(current).items()})
    finally:
        current.unpersist()
    counts = [df.agg(F.lit(table).alias("table_name"), F.count("*").alias("rows"),
                     F.count_distinct("product_id").alias("products")) for table, df in published.read_all().items()]
    return reduce(DataFrame.unionByName, counts)


def _replace_history(store: Store, table: str, admitted: DataFrame, build: Callable[[DataFrame], DataFrame],
                     value: Column) -> DataFrame:
    """Replace a stored history built from one value of each product occurrence, and return it.

    A history passes over its occurrences several times. They are kept while it
    is written, with that value only, so that the pages are decoded once.
    """
    occurrences = admitted.select("product_id", "fetched_at", "fetch_id", "position", F.struct(value).alias("v"))
    occurrences.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.replace(table, build(occurrences))
    finally:
        occurrences.unpersist()
    return store.read(table)


def product_name_history(feed_pages: DataFrame, store: Store,
                         table: str = "product_name_history") -> DataFrame:
    """Rebuild the stored name history from all fetches and return it."""
    name = F.col("v")["product_name"].alias("product_name")
    return _replace_history(store, table, Catalogue(feed_pages).admitted, history.name_history, name)


def product_nutrient_history(feed_pages: DataFrame, store: Store,
                             table: str = "product_nutrient_history") -> DataFrame:
    """Rebuild the stored nutrient history from all fetches and return it."""
    ranked = F.map_filter(F.col("v")["nutriments"], lambda name, _: name.isin(*ranking.RANKED_NUTRIENTS))
    return _replace_history(store, table, Catalogue(feed_pages).admitted, history.nutrient_history,
                            ranked.alias("nutriments"))


def save_query_result(store: Store, query: str, table: str, types: list[str]) -> DataFrame:
    """Run SQL text over the stored tables and replace ``table`` with its result.

    The query names stored tables directly. ``types`` declares the result's
    column types in order. A query that fails leaves the table as it was.
    """
    session = store.spark.newSession()  # keeps the table names out of the caller's session
    apply_recommended_conf(session)
    stored = Store(session, store.root)
    for name in schemas.STORED:
        if stored.exists(name):
            stored.read(name).createOrReplaceTempView(name)
    result = session.sql(query)
    if len(types) != len(result.columns):
        raise ValueError(f"{len(types)} column types for {len(result.columns)} columns")
    stored.replace(table, result.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(result.columns, types)]))
    return store.read(table)


def publish_reports(built: dict[str, DataFrame], store: Store) -> DataFrame:
    """Save every report under its headings; returns what each saved column holds."""
    counts = None
    for name, report in built.items():
        store.replace(name, reports.with_headings(report, name))
        found = reports.heading_counts(store.read(name), name)
        counts = found if counts is None else counts.unionByName(found)
    return counts
