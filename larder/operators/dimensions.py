"""Lookup tables built from the latest snapshot of each taxonomy.

A snapshot is all documents of one taxonomy sharing its greatest
``fetched_at``; a large taxonomy is split over several documents. The
latest-snapshot key per taxonomy is at most one row for each of the five
known taxonomies, so it is joined back as a broadcast of proven size and
the document bodies never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.text import is_json_object

TAG_TAXONOMIES = ("allergens", "ingredients", "brands", "categories")


def latest_snapshot_docs(taxonomy_docs: DataFrame, taxonomy: str | None = None) -> DataFrame:
    """Documents of the latest snapshot of each known taxonomy (or of one)."""
    known = list(schemas.TAXONOMIES) if taxonomy is None else [taxonomy]
    docs = taxonomy_docs.where(F.col("taxonomy").isin(known))
    latest = docs.groupBy("taxonomy").agg(F.max("fetched_at").alias("fetched_at"))
    # At most one row per known taxonomy: a bounded broadcast.
    return docs.join(F.broadcast(latest), ["taxonomy", "fetched_at"], "left_semi")


def _records(docs: DataFrame, ddl: str, field: str) -> DataFrame:
    parsed = docs.select("doc_id", "taxonomy", F.from_json("body", ddl)[field].alias("records"))
    return parsed.select("doc_id", "taxonomy", F.explode("records").alias("r"))


def tag_records(taxonomy_docs: DataFrame, taxonomy: str) -> DataFrame:
    """Tag records of the latest snapshot: id, known, name, products, url, sameAs."""
    docs = latest_snapshot_docs(taxonomy_docs, taxonomy)
    return _records(docs, schemas.TAG_TAXONOMY, "tags").select("r.*")


def nutrient_records(taxonomy_docs: DataFrame) -> DataFrame:
    """Top-level nutrient records of the latest nutrient snapshot; children dropped."""
    docs = latest_snapshot_docs(taxonomy_docs, "nutrients")
    return _records(docs, schemas.NUTRIENT_TAXONOMY, "nutrients").select("r.*")


def snapshot_problems(taxonomy_docs: DataFrame) -> DataFrame:
    """Latest-snapshot documents that are not JSON or lack their record array."""
    docs = latest_snapshot_docs(taxonomy_docs)
    field = F.when(F.col("taxonomy") == "nutrients", F.lit("nutrients")).otherwise(F.lit("tags"))
    raw = F.when(F.col("taxonomy") == "nutrients",
                 F.get_json_object("body", "$.nutrients")).otherwise(
                 F.get_json_object("body", "$.tags"))
    return docs.select("doc_id", "taxonomy", field.alias("record_array"), raw.alias("raw"),
        is_json_object(F.col("body")).alias("is_json")).where(
        ~F.col("is_json") | F.col("raw").isNull() | ~F.startswith(F.ltrim(F.col("raw")), F.lit("[")))


def _tag_reference(taxonomy_docs: DataFrame, taxonomy: str, prefix: str,
                   with_same_as: bool) -> DataFrame:
    r = tag_records(taxonomy_docs, taxonomy)
    cols = [F.col("id").alias(f"{prefix}_id"), F.col("known"), F.col("name").alias(f"{prefix}_name"),
            F.col("products"), F.col("url")]
    if with_same_as:
        cols.append(F.col("sameAs").alias("same_as"))
    return r.select(*cols)


def allergens_reference(taxonomy_docs: DataFrame) -> DataFrame:
    """allergen_id, known, allergen_name, products, url, same_as."""
    return _tag_reference(taxonomy_docs, "allergens", "allergen", True)


def ingredients_reference(taxonomy_docs: DataFrame) -> DataFrame:
    """ingredient_id, known, ingredient_name, products, url, same_as."""
    return _tag_reference(taxonomy_docs, "ingredients", "ingredient", True)


def brands_reference(taxonomy_docs: DataFrame) -> DataFrame:
    """brand_id, known, brand_name, products, url."""
    return _tag_reference(taxonomy_docs, "brands", "brand", False)


def categories_reference(taxonomy_docs: DataFrame) -> DataFrame:
    """category_id, known, category_name, products, url."""
    return _tag_reference(taxonomy_docs, "categories", "category", False)


def nutrients_reference(taxonomy_docs: DataFrame) -> DataFrame:
    """nutrient_id, important, display_in_edit_form, nutrient_name."""
    r = nutrient_records(taxonomy_docs)
    return r.select(F.col("id").alias("nutrient_id"), "important", "display_in_edit_form",
                    F.col("name").alias("nutrient_name"))


def taxonomy_duplicate_ids(taxonomy_docs: DataFrame) -> DataFrame:
    """Ids listed more than once within the latest snapshot of a taxonomy.

    Columns: taxonomy, tag_id, copies, distinct_counts (0 for nutrients).
    """
    tags = None
    for taxonomy in TAG_TAXONOMIES:
        part = tag_records(taxonomy_docs, taxonomy).select(
            F.lit(taxonomy).alias("taxonomy"), F.col("id").alias("tag_id"), "products")
        tags = part if tags is None else tags.unionByName(part)
    nutrients = nutrient_records(taxonomy_docs).select(
        F.lit("nutrients").alias("taxonomy"), F.col("id").alias("tag_id"),
        F.lit(None).cast("int").alias("products"))
    records = tags.unionByName(nutrients).where(F.col("tag_id").isNotNull())
    return (records.groupBy("taxonomy", "tag_id")
            .agg(F.count("*").cast("int").alias("copies"),
                 F.count_distinct("products").cast("int").alias("distinct_counts"))
            .where(F.col("copies") > 1))


def taxonomy_snapshot_changes(taxonomy_docs: DataFrame) -> DataFrame:
    """Tags that differ between the two latest snapshots of each taxonomy.

    Columns: taxonomy, tag_id, change ('added', 'removed' or 'changed'),
    old_name, new_name, old_products, new_products. Of an id listed several
    times in a snapshot the least name and the greatest count are compared. A
    taxonomy with a single snapshot gives no rows.
    """
    times = taxonomy_docs.select("taxonomy", "fetched_at").distinct()
    by_age = Window.partitionBy("taxonomy").orderBy(F.col("fetched_at").desc())
    latest = times.select("*", F.row_number().over(by_age).alias("age"),
                          F.lead("fetched_at").over(by_age).isNotNull().alias("has_older"))
    pair = latest.where((F.col("age") == 2) | ((F.col("age") == 1) & F.col("has_older"))).drop("has_older")
    record = "ARRAY<STRUCT<id: STRING, name: STRING, products: INT>>"
    body = F.from_json("body", f"tags {record}, nutrients {record}")
    records = taxonomy_docs.join(pair, ["taxonomy", "fetched_at"]).select("taxonomy", "age", body.alias("body")).select(
        "taxonomy", "age", F.inline(F.when(F.col("taxonomy") == "nutrients", F.col("body")["nutrients"])
                                    .otherwise(F.col("body")["tags"])))
    new, old = F.col("age") == 1, F.col("age") == 2
    tags = records.where(F.col("id").isNotNull()).groupBy("taxonomy", F.col("id").alias("tag_id")).agg(
        F.bool_or(old).alias("in_old"), F.bool_or(new).alias("in_new"),
        F.min(F.when(old, F.col("name"))).alias("old_name"), F.min(F.when(new, F.col("name"))).alias("new_name"),
        F.max(F.when(old, F.col("products"))).alias("old_products"),
        F.max(F.when(new, F.col("products"))).alias("new_products"))
    same = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_products").eqNullSafe(F.col("new_products"))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").when(~same, "changed")
    return tags.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "taxonomy", "tag_id", "change", "old_name", "new_name", "old_products", "new_products")
