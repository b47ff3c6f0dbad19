"""Parse and validate feed page fetches.

A fetch is one distinct ``fetch_id``; a fetch delivered twice repeats its
whole row, so copies are dropped first, with the one shuffle of the ingest.
Each body is then decoded into the envelope fields and a compact typed array
of products, keeping for every product the list of keys it carries (a
missing key and a null value mean different things).

Every failure is a predicate, evaluated with higher-order functions over the
product array, so a bad page never raises. The first reason that applies is
recorded:

``unreadable``   body null, empty, or not one JSON object
``no_products``  ``products`` absent, null or not an array
``no_page``      ``page`` absent or not an integer (number or quoted number)
``no_lang``      some product lacks the ``lang`` key
``bad_product``  an admitted product lacks ``id``; or lacks ``_id`` while
                 carrying ``ingredients``, ``nutriments`` or a non-empty tag
                 list; or has a tag list that is null
``bad_id``       an id that would be stored is not plain digits within
                 signed 64 bits
``too_long``     a string that would be stored exceeds 255 characters

A product is admitted when ``lang`` is exactly ``en`` and it has a
``product_name`` key, whatever that key's value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.text import (
    has_key, integer_or_null, is_int64_text, json_object, size_or_zero, too_long,
)

TAG_LISTS = ("allergens_tags", "brands_tags", "categories_tags")

REASONS = ("unreadable", "no_products", "no_page", "no_lang", "bad_product", "bad_id", "too_long")


def _decode_products(texts: Column, keep_ingredient_json: bool = False) -> Column:
    """Decode every product text, each once.

    Setting a field repeats the expression of its struct for every other field,
    so the ingredients are decoded in a second step over the decoded products.
    """
    def read(text: Column) -> Column:
        return F.struct(F.json_object_keys(text).alias("keys"), F.from_json(text, schemas.PRODUCT).alias("v"))

    def with_ingredients(p: Column) -> Column:
        ingredients = F.transform(p["v"]["ingredients"], lambda i: F.from_json(i, schemas.INGREDIENT))
        fields = [p["keys"].alias("keys"), p["v"].withField("ingredients", ingredients).alias("v")]
        if keep_ingredient_json:
            fields.append(p["v"]["ingredients"].alias("ingredients_json"))
        return F.struct(*fields)

    return F.transform(F.transform(texts, read), with_ingredients)


def is_admitted(p: Column) -> Column:
    """Admission rule: ``lang`` exactly ``en`` and a ``product_name`` key present."""
    return F.coalesce(p["v"]["lang"] == F.lit("en"), F.lit(False)) & has_key(p["keys"], "product_name")


def _nonempty(arr: Column) -> Column:
    return size_or_zero(arr) > 0


def yields_child_rows(p: Column) -> Column:
    """True when a product adds at least one row to a child table (so its ``_id`` is stored)."""
    v = p["v"]
    return (_nonempty(v["ingredients"]) | _nonempty(v["nutriments"])
            | _nonempty(v["allergens_tags"]) | _nonempty(v["brands_tags"])
            | _nonempty(v["categories_tags"]))


def _lacks_lang(p: Column) -> Column:
    return ~has_key(p["keys"], "lang")


def _bad_product(p: Column) -> Column:
    keys, v = p["keys"], p["v"]
    needs_child_id = (has_key(keys, "ingredients") | has_key(keys, "nutriments")
                      | _nonempty(v["allergens_tags"]) | _nonempty(v["brands_tags"])
                      | _nonempty(v["categories_tags"]))
    null_tags = F.lit(False)
    for tag in TAG_LISTS:
        null_tags = null_tags | (has_key(keys, tag) & v[tag].isNull())
    return is_admitted(p) & (~has_key(keys, "id") | (~has_key(keys, "_id") & needs_child_id)
                             | null_tags)


def _bad_id(p: Column) -> Column:
    v = p["v"]
    bad_id = v["id"].isNotNull() & ~is_int64_text(v["id"])
    bad_child_id = yields_child_rows(p) & v["_id"].isNotNull() & ~is_int64_text(v["_id"])
    return is_admitted(p) & (bad_id | bad_child_id)


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _too_long(p: Column) -> Column:
    v = p["v"]
    long_value = (
        too_long(v["product_name"])
        | _any(v["ingredients"], lambda i: too_long(i["id"]) | too_long(i["text"]))
        | _any(F.map_keys(v["nutriments"]), too_long)
        | _any(F.map_values(v["nutriments"]), too_long))
    for tag in TAG_LISTS:
        long_value = long_value | _any(v[tag], too_long)
    return is_admitted(p) & long_value


def failure_reason(parse_ok: Column, products: Column, body_page: Column) -> Column:
    """First failure reason of a fetch, null for a good fetch."""
    return (F.when(~parse_ok, F.lit("unreadable"))
            .when(products.isNull(), F.lit("no_products"))
            .when(body_page.isNull(), F.lit("no_page"))
            .when(_any(products, _lacks_lang), F.lit("no_lang"))
            .when(_any(products, _bad_product), F.lit("bad_product"))
            .when(_any(products, _bad_id), F.lit("bad_id"))
            .when(_any(products, _too_long), F.lit("too_long")))


def _with(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    A filter on a plain column would repeat its expression, which for decoded
    JSON costs as much as all the rest; one on a generated column does not.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def decode_fetches(feed_pages: DataFrame, keep_ingredient_json: bool = False) -> DataFrame:
    """Decode and judge every delivered row (copies included), as ``parse_fetches`` returns them.

    With ``keep_ingredient_json`` each product also keeps the JSON text of every
    ingredient, for unfolding sub-ingredients of any depth.
    """
    env = F.col("env")
    read = _with(feed_pages, env=json_object(F.col("body"), schemas.ENVELOPE)).select(
        "fetch_id", "page_no", "fetched_at", "landed_at", env.isNotNull().alias("parse_ok"),
        integer_or_null(env["page"], "int").alias("body_page"),
        integer_or_null(env["count"], "bigint").alias("body_count"),
        F.when(env["products"].isNotNull(), F.size(env["products"])).alias("n_products"),
        env["products"].alias("texts"))
    decoded = _with(read, products=_decode_products(F.col("texts"), keep_ingredient_json))
    return _with(decoded.drop("texts"), reason=failure_reason(F.col("parse_ok"), F.col("products"), F.col("body_page")))


def parse_fetches(feed_pages: DataFrame, keep_ingredient_json: bool = False) -> DataFrame:
    """One row per distinct fetch with its envelope fields, typed products and failure reason.

    Columns: fetch_id, page_no, fetched_at, landed_at, parse_ok, body_page,
    body_count, n_products, products (array of ``{keys, v}``), reason.
    """
    # One shuffle of the raw rows removes copies and spreads the decoding.
    spark = feed_pages.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return decode_fetches(feed_pages.repartition(parts, "fetch_id").dropDuplicates(["fetch_id"]), keep_ingredient_json)


def good_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that passed every check."""
    return fetches.where(F.col("reason").isNull())


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Quarantine list: one row per failed fetch with its first reason."""
    return fetches.where(F.col("reason").isNotNull()).select(
        "fetch_id", "page_no", "fetched_at", "reason")


def envelope(fetches: DataFrame) -> DataFrame:
    """Envelope fields of every fetch, malformed ones included."""
    return fetches.select(
        "fetch_id", "page_no", "fetched_at", "landed_at", "parse_ok", "body_page",
        "body_count", "n_products")


def fetch_load_counts(fetches: DataFrame) -> DataFrame:
    """Per fetch, the rows it adds to products and to three child tables, and its error flag.

    Computed per row with higher-order functions over the product array, so
    no join or shuffle is needed. A failed fetch counts zero everywhere.
    """
    admitted = F.filter(F.col("products"), is_admitted)

    def total(field: str) -> Column:
        return F.aggregate(admitted, F.lit(0), lambda acc, p: acc + size_or_zero(p["v"][field]))

    good = F.col("reason").isNull()
    zero = F.lit(0)
    return fetches.select(
        "fetch_id",
        F.col("page_no").alias("page"),
        F.when(good, F.size(admitted)).otherwise(zero).alias("products"),
        F.when(good, total("allergens_tags")).otherwise(zero).alias("allergens"),
        F.when(good, total("ingredients")).otherwise(zero).alias("ingredients"),
        F.when(good, total("nutriments")).otherwise(zero).alias("nutrients"),
        (~good).alias("error_processing"))
